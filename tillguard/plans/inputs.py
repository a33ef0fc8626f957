"""Input and output helpers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillguard.features.cards import LIVE_INPUTS
from tillguard.functions.numeric import all_finite
from tillguard.models.isolation_forest import IsolationForest
from tillguard.runtime import resolve_output_dir, repartition_small_scan
from tillguard.sources.store import Store
from tillguard.sources.tables import MODEL_INPUTS, read_table


def output_store(spark: SparkSession, output_dir: str | None, job_name: str) -> Store:
    return Store(spark, resolve_output_dir(spark, output_dir, job_name))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_rows")


def read_complete_rows(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = MODEL_INPUTS,
    many_passes: bool = True,
    table: str = "training_rows",
) -> DataFrame:
    """Read ``row_id``, ``label`` and ``columns`` from ``table``, keeping rows where all of ``columns`` are finite."""
    df = (
        read_table(spark, data_dir, table)
        .filter(all_finite(columns))
        .select("row_id", "label", *columns)
    )
    return repartition_small_scan(df, many_passes)


def load_batch_detector(spark: SparkSession, data_dir: str) -> IsolationForest:
    return IsolationForest.load(spark, data_dir, "batch", MODEL_INPUTS)


def load_live_detector(spark: SparkSession, data_dir: str) -> IsolationForest:
    return IsolationForest.load(spark, data_dir, "live", LIVE_INPUTS)
