"""Input table schemas, readers and filters for usable rows.

Feeds have at-least-once delivery: rows with the same ID are duplicates and are counted once.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tillguard.functions.numeric import is_finite

COMPONENTS = tuple(f"v{index}" for index in range(1, 29))
MODEL_INPUTS = (*COMPONENTS, "amount")
NUMERIC_COLUMNS = ("elapsed_s", *MODEL_INPUTS)

# The detectors to compare, in tie-breaking order.
MODEL_NAMES = (
    "isolation_forest",
    "one_class_svm",
    "local_outlier_factor",
    "random_forest",
    "ensemble",
)

TRAINING_FIELDS = (
    ", ".join(f"{column} double" for column in NUMERIC_COLUMNS) + ", label int"
)

SCHEMAS = {
    "training_rows": f"row_id bigint, {TRAINING_FIELDS}",
    "next_export_rows": f"row_id bigint, {TRAINING_FIELDS}",
    "training_lines": "line_id bigint, file_name string, line_no bigint, raw_line string",
    "card_txns": (
        "txn_id bigint, card_id string, merchant string, amount double, epoch_s bigint, "
        "received_at timestamp, additional_features map<string, string>, label int"
    ),
    "score_requests": "request_id bigint, received_at timestamp, body string",
    "prediction_log": (
        "log_id bigint, logged_at timestamp, features map<string, double>, score double, "
        "prediction boolean, actual int, latency_ms double, error_text string"
    ),
    "late_labels": "label_id bigint, log_id bigint, labelled_at timestamp, actual int",
    "baseline_rows": "baseline_id bigint, features map<string, double>, score double, label int",
    "holdout_scores": "holdout_id bigint, txn_date date, fold int, label int, "
    + ", ".join(f"{model} double" for model in (*MODEL_NAMES, "segment_forest")),
    "model_runs": "run_id bigint, model_name string, fold int, training_s double, inference_s double",
    "fraud_cases": "case_id string, txn_id bigint, opened_at timestamp",
    "case_feedback": "feedback_id bigint, case_id string, submitted_at timestamp, feedback map<string, string>",
    "saved_detectors": (
        "detector string, n_estimators int, sample_size int, contamination double, "
        "score_offset double, threshold double"
    ),
    "forest_nodes": (
        "detector string, tree_no int, node_no int, is_leaf boolean, feature string, cut double, n_rows int"
    ),
}

PAYMENT_COLUMNS = ("txn_id", "card_id", "merchant", "amount", "epoch_s")
IS_USABLE_PAYMENT = f"card_id IS NOT NULL AND merchant IS NOT NULL AND epoch_s IS NOT NULL AND {is_finite('amount')}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def get_component_columns(df: DataFrame) -> list[str]:
    """Return all anonymized component columns (v1, v2, ...) present in a training table."""
    return [column for column in df.columns if re.fullmatch(r"v\d+", column)]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return a training table's time, component and amount columns. The ID and label are never features."""
    return ["elapsed_s", *get_component_columns(df), "amount"]


def filter_usable_payments(card_txns: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep rows with a card, merchant, event time and finite amount, without deduplicating."""
    return card_txns.filter(IS_USABLE_PAYMENT).select(*PAYMENT_COLUMNS, *extra_columns)


def get_unique_usable_payments(card_txns: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated usable payments."""
    return filter_usable_payments(card_txns, *extra_columns).distinct()


def get_scored_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return predictions with a finite score, renaming ``actual`` to ``label``. Duplicates are kept."""
    return prediction_log.filter(is_finite("score")).withColumnRenamed(
        "actual", "label"
    )


def get_labelled_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return scored, labelled predictions with the payment ``amount``, deduplicated by ``log_id``."""
    labelled_df = get_scored_predictions(prediction_log).filter("label IN (0, 1)")
    return labelled_df.selectExpr("*", "features['amount'] AS amount").dropDuplicates(
        ["log_id"]
    )


def explode_features(df: DataFrame, *keys: str) -> DataFrame:
    """Explode the ``features`` map into (``feature``, ``value``) rows, keeping only finite values."""
    return df.selectExpr(*keys, "explode(features) AS (feature, value)").filter(
        is_finite("value")
    )
