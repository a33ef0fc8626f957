"""Near-duplicate text detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

The 64 bits of a fingerprint are split into a ring of m segments. If two fingerprints are within Hamming
distance d, there is a starting segment from which every chain of n consecutive segments contains at most
n * d / m differing bits. Chains with a budget below one bit must match exactly, so they serve as the bucket
key. Longer chains prune candidate pairs within a bucket before the full distance is computed.

Oversized buckets are split instead of compared pairwise. Their members share the key and can differ only in
the remaining bits, so applying the same scheme to those bits subdivides the bucket without losing any edges.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.llm.components import connected_components, local_connected_components
from tillguard.llm.corpus import (
    ROW_KEYS,
    TEXT,
    TEXT_HASH,
    ascii_lower,
    sql_literal,
    pack_rows,
    unpack_rows,
    extract_words,
)
from tillguard.llm.kernels import iter_slices
from tillguard.operators.joins import join_lookup
from tillguard.runtime import materialize

BUCKET_SIZE = 1_024
MEMBERS_PER_BATCH = 8_192
HASHES_PER_BATCH = 2**18

CHAINS_TYPE = "map<string, array<struct<mask long, prefixes array<long>>>>"


def compute_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and the SimHash ``fingerprint`` of its ASCII-lowercased ``text``.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates. A text with
    fewer than ``shingle_size`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    shingle = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_size)
    )
    hashes_sql = f"""IF(size(words) = 0, array(), transform(
        sequence(0, greatest(0, size(words) - {shingle_size})), start -> xxhash64(concat_ws(' ', {shingle}))))"""
    tokenized = docs.selectExpr(
        "doc_id", TEXT_HASH, f"{extract_words(ascii_lower(TEXT))} AS words"
    )
    hashed = tokenized.selectExpr(*ROW_KEYS, f"{hashes_sql} AS hashes")
    return hashed.mapInArrow(
        _simhash_batches,
        tokenized.selectExpr(*ROW_KEYS, "bigint(NULL) AS fingerprint").schema,
    )


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint``, cluster ``label`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is a cluster.
    ``component_id`` is the smallest id in the cluster, and is null only if all its ids are null. Null texts and
    texts with no words are clustered through fingerprint 0. Duplicate rows are preserved, other columns are
    ignored, texts are hashed in full regardless of length, and empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_size))
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct = materialize(
        by_fingerprint.agg(
            F.expr("min(doc_id) AS first_id"), F.expr("count(*) AS n_rows")
        )
    )
    labels = connected_components(link_similar_fingerprints(distinct, max_distance))
    linked = materialize(
        labels.withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint")
    )
    min_ids = linked.groupBy("label").agg(F.expr("min(first_id) AS component_id"))
    near = join_lookup(linked, min_ids, ["label"], "fingerprint").select(
        "fingerprint", "label", "component_id"
    )
    exact = distinct.filter("n_rows > 1").join(linked, "fingerprint", "left_anti")
    clusters = near.union(
        exact.selectExpr(
            "fingerprint", "fingerprint AS label", "first_id AS component_id"
        )
    )
    return join_lookup(fingerprints, clusters, ["fingerprint"], "doc_id").selectExpr(
        *fingerprints.columns,
        "coalesce(label, fingerprint) AS label",
        "coalesce(component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster, dropping exact duplicates too."""
    clusters = find_near_duplicates(docs, shingle_size, max_distance)
    members = materialize(
        clusters.selectExpr(*ROW_KEYS, "label", "doc_id <=> component_id AS is_first")
    )
    duplicates = members.filter("NOT is_first")
    canonical = members.filter("is_first")
    packed = pack_rows(docs, "doc_id", TEXT_HASH)

    # Rows can tie for a cluster's smallest id only when ids are null or duplicated.
    tied_clusters = materialize(
        canonical.groupBy("label").count().filter("count > 1").select("label")
    )
    if tied_clusters.isEmpty():
        return unpack_rows(
            join_lookup(
                packed,
                duplicates.select(*ROW_KEYS).distinct(),
                ROW_KEYS,
                "to_json(whole_row)",
                "left_anti",
            )
        )
    tied = join_lookup(canonical, tied_clusters, ["label"], "text_hash", "left_semi")
    flagged = join_lookup(
        packed, duplicates.union(tied).distinct(), ROW_KEYS, "to_json(whole_row)"
    )
    deduplicated = (
        flagged.filter("is_first")
        .groupBy("label")
        .agg(F.expr("min_by(whole_row, to_json(whole_row)) AS whole_row"))
    )
    return unpack_rows(flagged.filter("is_first IS NULL")).union(
        unpack_rows(deduplicated)
    )


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct fingerprints.

    The edges yield the same connected components as the set of all pairs within ``max_distance``.
    """
    n_segments = 2 * max_distance + 1
    budgets = [
        length * max_distance // n_segments for length in range(1, n_segments + 1)
    ]

    # Any bucket above this size has enough free bits that every starting segment adds at least one to the key.
    max_bucket_size = max(BUCKET_SIZE, 2 ** (max_distance + 1))
    bucket_keys = ["mask", "prefixes", "key"]
    members, masks, buckets = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        chains = sql_literal(
            {mask: _build_ring_masks(mask, budgets) for mask in masks}, CHAINS_TYPE
        )
        keyed = members.selectExpr("fingerprint", f"inline({chains}[string(mask)])")
        keyed = keyed.selectExpr("*", "fingerprint & mask AS key")
        oversized = materialize(
            keyed.groupBy(*bucket_keys).count().filter(f"count > {max_bucket_size}")
        )
        if masks := [row.mask for row in oversized.select("mask").distinct().collect()]:
            with_counts = join_lookup(keyed, oversized, bucket_keys, "fingerprint")
            keyed = with_counts.filter("count IS NULL")
            members = materialize(
                with_counts.filter("count IS NOT NULL")
                .select("fingerprint", "mask")
                .distinct()
            )
        grouped = keyed.groupBy(*bucket_keys).agg(
            F.expr("collect_list(fingerprint) AS members")
        )
        buckets.append(
            grouped.filter("size(members) > 1").select("prefixes", "members")
        )
    find_edges = partial(
        _link_buckets,
        budgets=[budget for budget in budgets[:-1] if budget],
        max_distance=max_distance,
    )
    return reduce(DataFrame.union, buckets).mapInArrow(
        find_edges, "node long, other long"
    )


def _build_ring_masks(
    fixed_mask: int, budgets: Sequence[int]
) -> list[dict[str, object]]:
    """Return the key mask and longer-chain masks for each starting segment of the bits outside ``fixed_mask``."""
    free_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not fixed_mask >> bit & 1
    ]
    bounds = [len(free_bits) * n // len(budgets) for n in range(len(budgets) + 1)]
    segments = [sum(free_bits[start:end]) for start, end in zip(bounds, bounds[1:])]
    chains = (
        list(accumulate(segments[start:] + segments[:start]))
        for start in range(len(segments))
    )
    n_key_segments = budgets.count(0)
    return [
        {
            "mask": fixed_mask | chain[n_key_segments - 1],
            "prefixes": chain[n_key_segments:-1],
        }
        for chain in chains
    ]


def _link_buckets(
    batches: Iterator[pa.RecordBatch], budgets: Sequence[int], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's members pairwise and yield a spanning forest of the pairs within ``max_distance``."""
    for batch in batches:
        for buckets in iter_slices(
            batch, pc.list_value_length(batch["members"]).to_numpy(), MEMBERS_PER_BATCH
        ):
            fingerprints = buckets["members"].flatten().to_numpy()
            sizes = pc.list_value_length(buckets["members"]).to_numpy()
            prefixes = (
                buckets["prefixes"]
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(len(sizes), len(budgets))
            )
            prefixes = np.repeat(prefixes.T, sizes, axis=1)
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            active, edges = np.arange(len(fingerprints)), []
            for offset in range(1, sizes.max()):
                candidates = active = active[active + offset < bucket_ends[active]]
                diff_bits = (
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                ).view(np.uint64)
                for prefix, budget in zip(prefixes, budgets):
                    within_budget = (
                        np.bitwise_count(diff_bits & prefix[candidates]) <= budget
                    )
                    candidates = candidates[within_budget]
                    diff_bits = diff_bits[within_budget]
                matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
                edges.append(
                    np.stack([fingerprints[matches], fingerprints[matches + offset]])
                )
            nodes, roots = local_connected_components(*np.concatenate(edges, axis=1))
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
            )


def _simhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each row's SimHash, deriving the bit counts from a histogram of each hash byte."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    for batch in batches:
        for rows in iter_slices(
            batch,
            pc.list_value_length(batch["hashes"]).to_numpy() + 256,
            HASHES_PER_BATCH,
        ):
            sizes = pc.list_value_length(rows["hashes"]).to_numpy()
            bin_offsets = np.repeat(np.arange(len(rows)) * 256, sizes)
            bit_counts = [
                np.bincount(bin_offsets + column, minlength=256 * len(rows)).reshape(
                    -1, 256
                )
                @ byte_to_bits
                for column in rows["hashes"]
                .flatten()
                .to_numpy()
                .view(np.uint8)
                .reshape(-1, 8)
                .T
            ]
            fingerprints = np.packbits(
                2 * np.hstack(bit_counts) > sizes[:, None], bitorder="little"
            ).view(np.int64)
            yield rows.drop_columns("hashes").append_column(
                "fingerprint", pa.array(fingerprints)
            )
