"""Streaming drift and performance monitoring on the prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.config import MonitoringConfig
from tillguard.monitoring.alerts import raise_alerts, review_windows
from tillguard.monitoring.baseline import Baseline
from tillguard.monitoring.drift import ks_tests
from tillguard.sources.store import Store
from tillguard.sources.tables import get_scored_predictions
from tillguard.streaming.job import MicroBatch, StreamJob

# Batch and streaming jobs sum amounts in different orders. Round so floating-point error is not reported as drift.
ROUNDED_FEATURES = (
    "transform_values(features, (name, value) -> round(value, 6)) AS features"
)


class MonitorStream(StreamJob):
    """Appends to ``drift_tests``, ``window_reviews``, ``alerts`` and ``retraining_signals``.

    State consists of the open window, ``recent_reviews``, and metadata holding the latest drift flag and
    the timestamp of the last alert.
    """

    table, id_column, arrival_column = "prediction_log", "log_id", "logged_at"

    def __init__(
        self,
        store: Store,
        baseline: Baseline,
        config: MonitoringConfig = MonitoringConfig(),
    ):
        super().__init__(store)
        self.baseline = baseline
        self.config = config

    def select(self, source_df: DataFrame) -> DataFrame:
        return get_scored_predictions(source_df).select(
            "log_id", "logged_at", "features", "score", "label"
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        staged = batch.draft
        prev_reviews_df = batch.previous("recent_reviews")
        windows_df = self.continue_windows(batch_df, batch, self.config.window_size)
        drift_tests_df = staged.write(
            "drift_tests", ks_tests(windows_df, self.baseline.counts)
        )
        new_reviews_df = review_windows(
            windows_df,
            drift_tests_df,
            self.baseline.auprc,
            self.config,
            prev_reviews_df,
        )
        reviews_df = staged.write("window_reviews", new_reviews_df)
        combined_reviews_df = (
            reviews_df
            if prev_reviews_df is None
            else reviews_df.unionByName(prev_reviews_df)
        )
        recent_reviews_df = combined_reviews_df.orderBy(F.desc("window_no")).limit(
            self.config.recent_windows
        )

        # Rows carried over in the open window trigger their alerts again, but the persisted cooldown suppresses them.
        alerts_df = staged.write(
            "alerts",
            raise_alerts(
                windows_df,
                combined_reviews_df,
                self.config,
                staged.notes.get("last_alert_micros"),
            ),
        )
        signals_df = alerts_df.filter("retrain").select(
            "log_id", "logged_at", "window_no", "auprc_drop"
        )
        staged.write_all(
            {"retraining_signals": signals_df, "recent_reviews": recent_reviews_df}
        )

        last_review = recent_reviews_df.first()
        last_alert_micros = alerts_df.selectExpr("max(unix_micros(logged_at))").first()[
            0
        ]
        staged.notes["drift_detected"] = (
            last_review is not None and last_review.drift_detected
        )
        if last_alert_micros is not None:
            staged.notes["last_alert_micros"] = last_alert_micros


class LiveScoringMonitor(MonitorStream):
    """Monitors the live scoring prediction log. Includes every valid request and applies ``ROUNDED_FEATURES``."""

    def select(self, source_df: DataFrame) -> DataFrame:
        valid_df = source_df.filter("error_text IS NULL")
        return valid_df.selectExpr(
            "log_id", "logged_at", ROUNDED_FEATURES, "score", "actual AS label"
        )


def read_latest_drift_flag(monitor_store: Store | None) -> bool:
    """Return the monitor's latest committed drift flag, or False if there is none."""
    versions = monitor_store.versions() if monitor_store else []
    return bool(versions) and monitor_store.notes(versions[-1])["drift_detected"]
