"""Test Merkle roots and inclusion proofs against a pure Python reference implementation."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tillguard.llm.manifest import Manifest, folded_root

SCHEMA = DOCUMENT_SCHEMA.append(pa.field("n_chars", pa.int64()))


def make_corpus_rows(source_counts: dict) -> list[dict]:
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return [
        {
            "doc_id": n * 37 % 1_009 - 9,
            "source": source,
            "text": EDGE_CASE_TEXTS[n % 10],
        }
        | {"lang": "é" if n % 3 else None, "n_chars": n % 5 or None}
        for n, source in enumerate(sources)
    ]


def make_corpus_df(spark, rows: list[dict]):
    table = pa.Table.from_pylist(rows, SCHEMA)
    return spark.createDataFrame(
        with_conflicting_columns(table.append_column("leaf", table["lang"]))
    )


def entries(proofs_df) -> Counter:
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in proofs_df.collect()
    )


def test_deep_trees_handle_source_skew_nulls_and_duplicates(spark, small_limits):
    rows = make_corpus_rows(
        {"hot": 250, None: 9, "": 1, "*": 4, "￮": 3, "𝒜": 10, "Zed": 2}
    )
    rows += [rows[0]] * 30 + [
        rows[1] | {"doc_id": None},
        rows[2] | {"text": "same id, " * 400_000},
    ]
    proofs_df = Manifest.build(make_corpus_df(spark, rows), fan_out=3).proofs()
    assert entries(proofs_df) == Counter(brute_force.merkle_entries(rows, 3))
    assert proofs_df.filter(f"{folded_root('leaf', 'proof')} != root").isEmpty()


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 17}])
def test_handles_empty_single_document_and_single_source_corpora(spark, sizes):
    manifest = Manifest.build(make_corpus_df(spark, make_corpus_rows(sizes)))
    expected = brute_force.merkle_entries(make_corpus_rows(sizes), 16)
    assert entries(manifest.proofs()) == Counter(expected) and manifest.root == (
        expected[0][3] if expected else None
    )


def test_saved_manifest_detects_tampered_and_unknown_rows(spark, store):
    rows = make_corpus_rows({"a": 40, "b": 1})
    rows += [
        rows[0] | {"text": "another text under the same id"},
        rows[1] | {"doc_id": None},
    ]
    Manifest.build(make_corpus_df(spark, rows)).save(store)
    tampered_rows = [
        rows[0] | {"text": ""},
        rows[40] | {"source": "a"},
        rows[5] | {"doc_id": 5_000},
    ]
    result_df = Manifest.load(store).verify(
        make_corpus_df(spark, [*rows, rows[3], *tampered_rows])
    )
    assert set(entries(result_df.filter("verified"))) == set(
        brute_force.merkle_entries(rows, 16)
    )
    failed = {
        row.doc_id: row.folded_root is not None
        for row in result_df.filter("NOT verified").collect()
    }
    assert (
        failed == {rows[0]["doc_id"]: True, rows[40]["doc_id"]: True, 5_000: False}
        and result_df.count() == 47
    )
