"""Streaming feature and scoring jobs for payments. Output is append-only and late rows are never dropped."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillguard.features.cards import CARD_FEATURES, LIVE_INPUT_MAP, LIVE_INPUTS
from tillguard.models.isolation_forest import IsolationForest
from tillguard.sources.card_history import ENTRY_COLUMNS, HISTORY_DEPTH
from tillguard.sources.requests import validate_requests
from tillguard.sources.store import Store
from tillguard.sources.tables import IS_USABLE_PAYMENT
from tillguard.streaming.card_memory import recall
from tillguard.streaming.job import MicroBatch, StreamJob
from tillguard.streaming.monitor import read_latest_drift_flag
from tillguard.streaming.releases import LIVE_DETECTOR_NAME, Release


class CardFeatureStream(StreamJob):
    """Appends each usable payment's card features to ``card_features``."""

    table, id_column, arrival_column = "card_txns", "txn_id", "received_at"

    def __init__(self, store: Store, depth: int = HISTORY_DEPTH):
        super().__init__(store)
        self.depth = depth

    def select(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(IS_USABLE_PAYMENT).select("txn_id", *ENTRY_COLUMNS)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        features_df = recall(batch_df, batch, "txn_id", self.depth)
        batch.draft.write(
            "card_features", features_df.select("txn_id", "card_id", *CARD_FEATURES)
        )


class ScoringStream(StreamJob):
    """Appends each request's scoring result to ``audit_log``, and to ``prediction_log`` for monitoring.

    Fails closed: a request that is invalid or cannot be scored is flagged as fraud, and invalid requests
    do not update the card's history. Latency is measured from the start of the batch until the row is scored.
    Each batch uses the latest detector published to ``releases``, and every result records its detector.
    """

    table, id_column, arrival_column = "score_requests", "request_id", "received_at"

    def __init__(
        self,
        store: Store,
        detector: IsolationForest,
        monitor_store: Store | None = None,
        depth: int = HISTORY_DEPTH,
        releases: Store | None = None,
    ):
        super().__init__(store)
        self.release = Release(detector)
        self.monitor = monitor_store
        self.depth = depth
        self.releases = releases

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        detector: str,
        output_dir: str,
        monitor_dir: str | None = None,
    ) -> Self:
        """Create a job that loads the 'live' detector from the ``detector`` directory and polls it for new releases."""
        live_detector = IsolationForest.load(
            spark, detector, LIVE_DETECTOR_NAME, LIVE_INPUTS
        )
        monitor_store = Store(spark, monitor_dir) if monitor_dir else None
        return cls(
            Store(spark, output_dir),
            live_detector,
            monitor_store,
            releases=Store(spark, detector),
        )

    @property
    def detector(self) -> IsolationForest:
        return self.release.detector

    def select(self, source_df: DataFrame) -> DataFrame:
        return validate_requests(source_df).select(
            "request_id", *ENTRY_COLUMNS, "error_reason"
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.release = self.release.or_newer(self.releases)
        valid_df = batch_df.filter("error_reason IS NULL")
        scored_df = self.detector.transform(
            recall(valid_df, batch, "request_id", self.depth)
        )
        # current_timestamp() is constant within a query, so read the executor's clock instead.
        elapsed_expr = f"double(reflect('java.lang.System', 'currentTimeMillis')) - {batch.started_ms}L"
        results_df = scored_df.withColumn(
            "latency_ms", F.expr(f"greatest(0D, {elapsed_expr})")
        ).unionByName(
            batch_df.filter("error_reason IS NOT NULL").withColumn(
                "is_fraud", F.lit(True)
            ),
            allowMissingColumns=True,
        )
        audit_columns = {
            "detector": F.lit(self.release.name),
            "detector_version": F.lit(self.release.version).cast("int"),
            "threshold": F.lit(self.detector.threshold).cast("double"),
            "drift_detected": F.lit(read_latest_drift_flag(self.monitor)),
        }
        audit_df = batch.draft.write("audit_log", results_df.withColumns(audit_columns))
        batch.draft.write("prediction_log", _to_prediction_log(audit_df))


def start_live_scoring(
    spark: SparkSession,
    requests_dir: str,
    detector_dir: str,
    output_dir: str,
    monitor_dir: str | None = None,
    every: str | None = "1 minute",
) -> StreamingQuery:
    """Start a query that scores the files in ``requests_dir`` with the latest 'live' detector in ``detector_dir``."""
    job = ScoringStream.from_folders(spark, detector_dir, output_dir, monitor_dir)
    return job.start(job.read_files(requests_dir), every)


def _to_prediction_log(audit_df: DataFrame) -> DataFrame:
    return audit_df.selectExpr(
        "request_id AS log_id",
        "received_at AS logged_at",
        f"IF(error_reason IS NULL, {LIVE_INPUT_MAP}, NULL) AS features",
        "score",
        "is_fraud AS prediction",
        "int(NULL) AS actual",
        "latency_ms",
        "error_reason AS error_text",
    )
