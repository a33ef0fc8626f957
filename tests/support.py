"""Building small tables, and comparing results with DuckDB and with each other."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillguard.operators.vectors import to_list_array
from tillguard.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def shrink_limits(patch: pytest.MonkeyPatch) -> None:
    """Make small tables take the ways that large ones do: split keys, no broadcasts, several passes."""
    limits = {
        "runtime.BROADCAST_ROWS": 20,
        "operators.ordering.MIN_BLOCK_ROWS": 2,
        "operators.ordering.parallelism": lambda spark: 8,
        "operators.quantiles.LARGE_GROUP": 200,
        "operators.neighbours.POINTS_PER_GROUP": 100,
        "operators.neighbours.QUERIES_PER_GROUP": 150,
        "operators.neighbour_descent.LEAF_POINTS": 64,
        "operators.neighbours.VISITORS_PER_PIVOT": 8,
        "operators.beam_search.MAX_LANE_VISITS": 300,
        "operators.beam_search.CENSUS_BLOCKS": 3,
        "models.neighbour_graph.BLOCK_POINTS": 200,
        "operators.bloom.MAX_WORDS": 4,
        "sources.key_ranges.N_PARTS": 3,
        "streaming.late_labels.IDS_PER_PART": 700,
        "streaming.late_labels.WINDOWS_PER_PART": 1,
        "investigation.context.DISPUTES_PER_STEP": 3,
        "monitoring.drift.SMALL_BASELINE_VALUES": 10,
        "streaming.card_memory.TESTS_PER_STEP": 50,
    }
    for name, value in limits.items():
        patch.setattr(f"tillguard.{name}", value)


def to_pandas(df: DataFrame, *index: str) -> pd.DataFrame:
    rows = df.toArrow().to_pandas()
    return rows.set_index(list(index)).sort_index() if index else rows


def make_vectors_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "vector": to_list_array(matrix)})
    )


def count_scanned_rows(scan: DataFrame) -> int:
    """How many rows a filtered scan takes out of its files."""
    scan.collect()
    return (
        scan._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def timestamp_at(seconds: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=float(seconds))


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Rows of an input table. Columns that a row leaves out are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """The same columns and rows in any order, with doubles equal to 1e-9."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_equal(found[name], wanted[name]) for name in found
        ), f"{found} instead of {wanted}"


def average_precision(labels: Iterable[int], scores: Iterable[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    frauds = np.sort(scores[labels == 1])
    flagged_frauds, flagged = (
        len(group) - np.searchsorted(group, frauds)
        for group in (frauds, np.sort(scores))
    )
    return float(np.mean(flagged_frauds / flagged))


def lift(labels: Iterable[float], scores: Iterable[float]) -> float:
    """Average precision over the labelled rows, as a multiple of what random scores would reach."""
    labels = np.asarray(labels, dtype=float)
    scores = np.asarray(scores)
    known = np.isin(labels, (0, 1))
    return average_precision(labels[known], scores[known]) / labels[known].mean()


def _sorted_rows(rows: pa.Table) -> list[dict]:
    flat = [field for field in rows.schema if not pa.types.is_nested(field.type)]
    doubles_last = sorted(flat, key=lambda field: pa.types.is_floating(field.type))
    return rows.sort_by(
        [(field.name, "ascending") for field in doubles_last]
    ).to_pylist()


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
