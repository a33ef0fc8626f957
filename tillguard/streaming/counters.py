"""Streaming counts of payments per event-time window and of feedback entries that trigger model updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.features.timing import BUCKET_WIDTHS_S
from tillguard.functions.clock import seconds_between
from tillguard.investigation.feedback import FEEDBACK_BATCH
from tillguard.sources.store import Store
from tillguard.streaming.job import MicroBatch, StreamJob


class VolumeStream(StreamJob):
    """Maintains payment counts per time bucket. There is no watermark, so late payments are always counted."""

    table, id_column, arrival_column = "card_txns", "txn_id", "received_at"

    def select(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter("epoch_s IS NOT NULL").select(
            "txn_id", "received_at", "epoch_s"
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        widths_expr = (
            f"explode(array({', '.join(map(str, BUCKET_WIDTHS_S))})) AS window_s"
        )
        bucket_start_expr = seconds_between("pmod(epoch_s, window_s)", "epoch_s")
        bucketed_df = batch_df.selectExpr("epoch_s", widths_expr).selectExpr(
            "window_s", f"{bucket_start_expr} AS bucket_start_s"
        )
        buckets = bucketed_df.groupBy("window_s", "bucket_start_s")
        batch.draft.write("added_volumes", buckets.agg(F.expr("count(*) AS n_txns")))

    def volumes(self) -> DataFrame:
        """Return current counts by summing per-batch deltas. Batches append deltas without reading the totals."""
        buckets = self.store.log("added_volumes").groupBy("window_s", "bucket_start_s")
        return buckets.agg(F.expr("sum(n_txns) AS n_txns"))


class FeedbackTriggerStream(StreamJob):
    """Appends a row to ``update_signals`` for every ``batch_size`` feedback entries."""

    table, id_column, arrival_column = "case_feedback", "feedback_id", "submitted_at"

    def __init__(self, store: Store, batch_size: int = FEEDBACK_BATCH):
        super().__init__(store)
        self.batch_size = batch_size

    def select(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("feedback_id", "submitted_at", "case_id")

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        closed_windows = self.continue_windows(batch_df, batch, self.batch_size).filter(
            "NOT is_open"
        )
        signals = closed_windows.groupBy(F.expr("window_no AS batch_no")).agg(
            F.expr("min_by(feedback_id, place) AS first_feedback_id"),
            F.expr("max_by(feedback_id, place) AS last_feedback_id"),
            F.expr("max(submitted_at) AS triggered_at"),
            F.expr("bigint(size(collect_set(case_id))) AS n_cases"),
        )
        batch.draft.write("update_signals", signals)
