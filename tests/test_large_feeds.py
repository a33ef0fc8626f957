"""Tests that payment feed jobs keep the number of groups per task bounded as the input grows."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, timestamp_at
from tillguard.evaluation.curves import score_curve
from tillguard.operators.ordering import scan_per_key
from tillguard.runtime import new_scratch_path, scratch_scope

TASK_ROWS, N_USABLE, N_UNUSABLE = 100, 800, 800


@pytest.fixture
def scratch(spark, monkeypatch) -> Iterator[Path]:
    """Lower the rows per task to ``TASK_ROWS`` and yield the scratch directory for intermediate tables."""
    monkeypatch.setattr("tillguard.runtime.TASK_ROWS", TASK_ROWS)
    with scratch_scope(spark):
        yield Path(new_scratch_path(spark)).parent


def assert_written_by_small_tasks(directory: Path | str, column: str) -> None:
    """Assert that files containing ``column`` have bounded row counts. Each file is the output of one task."""
    files = (
        file
        for file in Path(directory).rglob("part-*.parquet")
        if column in pq.read_schema(file).names
    )
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert max(row_counts) < 1.5 * TASK_ROWS and sum(row_counts) > 6 * TASK_ROWS


def test_hot_key_is_deduplicated_with_bounded_task_size(spark, scratch, monkeypatch):
    monkeypatch.setattr("tillguard.operators.ordering.MIN_BLOCK_ROWS", 2)
    # Card 0 has 700 payments that appear twice, some with a null label, and one that appears 400 times.
    payments = spark.range(2000).selectExpr("IF(id < 400, 0, id div 2) AS txn_id")
    df = payments.selectExpr(
        "txn_id",
        "IF(txn_id < 900, 0, txn_id) AS card",
        "nullif(txn_id % 3, 2) AS label",
    )
    assert_same_rows(
        scan_per_key(df, "card", lambda deduplicated_df, _: deduplicated_df),
        df.distinct(),
    )
    assert_written_by_small_tasks(scratch, "txn_id")


def test_score_curve_aggregates_materialized_input_with_bounded_task_size(
    spark, scratch, monkeypatch
):
    score_expr = "CASE id % 8 WHEN 0 THEN 0.5D WHEN 1 THEN NULL WHEN 2 THEN 0D * sin(id) ELSE sin(id) END AS score"
    df = spark.range(1600).selectExpr(
        "nullif(int(id % 7 div 3), 2) AS label", score_expr, "id / 4 AS amount"
    )
    with scratch_scope(spark):
        expected = score_curve(df, amount="amount").toArrow()
    monkeypatch.setattr("tillguard.operators.ordering.MIN_BLOCK_ROWS", 2)
    assert_same_rows(score_curve(df, amount="amount", stored=True), expected)
    assert_written_by_small_tasks(scratch, "frauds_at")
