"""Test SimHash pigeonring bucketing and graph contraction against an all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tests.support import to_pandas
from tillguard.llm.components import connected_components, local_connected_components
from tillguard.llm.simhash import (
    _link_buckets,
    link_similar_fingerprints,
    compute_fingerprints,
)
from tillguard.runtime import create_local_df


def clusters_from_labels(labels: dict) -> set[frozenset]:
    nodes_by_label = {}
    for node, label in labels.items():
        nodes_by_label.setdefault(label, set()).add(node)
    return {frozenset(nodes) for nodes in nodes_by_label.values() if len(nodes) > 1}


@pytest.mark.parametrize("shingle_words", [1, 5])
def test_fingerprints_match_reference_for_custom_shingle_sizes(spark, shingle_words):
    actual = to_pandas(
        compute_fingerprints(make_documents_df(spark, EDGE_CASE_TEXTS), shingle_words),
        "doc_id",
    ).fingerprint.tolist()
    assert [value % 2**64 for value in actual] == [
        brute_force.simhash(text, shingle_words) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(0, 1_024), (1, 1_024), (2, 24), (3, 200)]
)
def test_clusters_match_reference_for_regular_and_oversized_buckets(
    spark, monkeypatch, max_distance, bucket_size
):
    monkeypatch.setattr("tillguard.llm.simhash.BUCKET_SIZE", bucket_size)
    rng = random.Random(2)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    dense_cluster = [flip_bits(0x0123456789ABCDEF, 4) for _ in range(600)]
    base_values = [*dense_cluster, *(rng.getrandbits(64) for _ in range(400))]
    values = sorted(
        {
            value - 2**63
            for base in base_values
            for value in (base, flip_bits(base, rng.randint(1, 4)))
        }
    )
    edges = to_pandas(
        link_similar_fingerprints(
            create_local_df(spark, zip(values), "fingerprint long"), max_distance
        )
    )
    labels = dict(
        zip(*local_connected_components(edges.node.to_numpy(), edges.other.to_numpy()))
    )
    assert clusters_from_labels(labels) == clusters_from_labels(
        dict(zip(values, brute_force.hamming_classes(values, max_distance)))
    )


def test_contraction_handles_long_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr("tillguard.llm.components.FINAL_LINKS", 150)
    edges = [
        *zip(range(300), range(1, 301)),
        *((-1, -n) for n in range(2, 200)),
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    labels = dict(
        connected_components(
            create_local_df(spark, edges, "node long, other long")
        ).collect()
    )
    assert clusters_from_labels(labels) == {
        frozenset(range(301)),
        frozenset(range(-199, 0)),
        frozenset({900, 901}),
    }


@pytest.mark.parametrize("other, n_links", [(0x0101, 1), (0x0003, 0)])
def test_bucket_skips_similar_pair_exceeding_prefix_distance_threshold(other, n_links):
    bucket = pa.record_batch({"members": [[0, other]], "prefixes": [[0xFF]]})
    assert (
        sum(map(len, _link_buckets([bucket], budgets=[1], max_distance=2))) == n_links
    )
