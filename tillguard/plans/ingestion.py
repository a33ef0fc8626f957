"""Idempotent jobs that ingest raw data into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.plans.inputs import output_store
from tillguard.runtime import repartition_small_scan
from tillguard.sources.card_history import (
    build_feed_entries,
    merge_card_history,
    read_card_history,
    build_request_entries,
)
from tillguard.sources.requests import REQUEST_COLUMNS, load_requests
from tillguard.sources.tables import read_table
from tillguard.sources.training_csv import load_training_lines


def ingest_training_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse training CSV lines into a typed table and quarantine invalid lines with a rejection reason."""
    lines = repartition_small_scan(read_table(spark, data_dir, "training_lines"))
    return load_training_lines(lines, output_store(spark, output_dir, "training-csv"))


def ingest_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw JSON scoring requests and return typed fields or a rejection reason for each."""
    raw_requests = repartition_small_scan(read_table(spark, data_dir, "score_requests"))
    parsed_requests = load_requests(
        raw_requests, output_store(spark, output_dir, "requests")
    )
    return parsed_requests.select("request_id", *REQUEST_COLUMNS, "error_reason")


def card_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert feed transactions and valid requests into the card history, retaining the latest 10,000 per card."""
    store = output_store(spark, output_dir, "card-history")
    merge_card_history(
        store, build_feed_entries(read_table(spark, data_dir, "card_txns"))
    )
    merge_card_history(
        store,
        build_request_entries(
            repartition_small_scan(read_table(spark, data_dir, "score_requests"))
        ),
    )
    return read_card_history(store)
