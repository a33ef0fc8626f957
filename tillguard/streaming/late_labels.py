"""Re-evaluate monitoring windows as labels arrive, days or weeks after the predictions.

Predictions and labels are read as a single event stream. They can arrive in either order, and no label is
dropped by a watermark. Three partitioned tables keep a batch from having to scan the stream's full history:

- ``window_index`` maps a prediction ID to its closed window.
- ``window_rows`` holds the rows of closed windows, plus a row for each later revision of a prediction's label.
- ``waiting_labels`` holds the labels that matched no closed window on arrival.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.config import MonitoringConfig
from tillguard.functions.clock import MICROS_PER_SECOND
from tillguard.functions.numeric import double
from tillguard.monitoring.performance import performance_drop
from tillguard.operators.cooldown import apply_cooldown
from tillguard.operators.ordering import split_by_time
from tillguard.runtime import run_concurrently, materialize
from tillguard.sources.key_ranges import RangePartitionedTable
from tillguard.sources.store import Store
from tillguard.sources.tables import SCHEMAS, get_scored_predictions
from tillguard.streaming.job import MicroBatch, StreamJob

SOURCES = ("prediction_log", "late_labels")
IS_VALID_LABEL = "log_id IS NOT NULL AND label IN (0, 1)"

IDS_PER_PART = 65_536
WINDOWS_PER_PART = 64

# Immutable columns of a prediction in a closed window. Its latest label event is stored alongside them in ``late``.
PREDICTION_COLUMNS = ("window_no", "log_id", "arrived_at", "score", "label")


class LateLabelStream(StreamJob):
    """Appends a revision to ``window_ratings`` whenever a window closes or one of its labels is updated.

    A prediction takes its latest valid label, falling back to the logged one. Invalid labels go to ``rejected_labels``.
    Degraded revisions raise ``alerts``, subject to the cooldown, and large AUPRC drops also emit ``retraining_signals``.
    """

    id_column, arrival_column = "event_id", "arrived_at"

    def __init__(
        self,
        store: Store,
        baseline_auprc: float | None,
        config: MonitoringConfig = MonitoringConfig(),
    ):
        super().__init__(store)
        self.baseline_auprc = baseline_auprc
        self.config = config
        self.window_index = RangePartitionedTable(
            f"{store.folder}/window_index", "log_id", IDS_PER_PART
        )
        self.window_rows = RangePartitionedTable(
            f"{store.folder}/window_rows",
            "window_no",
            WINDOWS_PER_PART,
            config.window_size,
        )
        self.waiting_labels = RangePartitionedTable(
            f"{store.folder}/waiting_labels", "log_id", IDS_PER_PART
        )

    def read_files(self, input_dir: str, labels_dir: str | None = None) -> DataFrame:
        """Read predictions and labels as a single event stream.

        If ``labels_dir`` is omitted, ``input_dir`` must have a subdirectory for each of the ``SOURCES``.
        """
        paths = (
            (input_dir, labels_dir)
            if labels_dir
            else (f"{input_dir}/{source}" for source in SOURCES)
        )
        log_df, labels_df = (
            self.spark.readStream.schema(SCHEMAS[name]).parquet(path)
            for name, path in zip(SOURCES, paths)
        )
        prediction_events_df = get_scored_predictions(log_df).selectExpr(
            "'prediction ' || log_id AS event_id",
            "logged_at AS arrived_at",
            "log_id",
            "label",
            "score",
        )
        label_events_df = labels_df.selectExpr(
            "'label ' || label_id AS event_id",
            "labelled_at AS arrived_at",
            "log_id",
            "actual AS label",
            "label_id",
        )
        return prediction_events_df.unionByName(
            label_events_df, allowMissingColumns=True
        )

    def replay_both(
        self, log_df: DataFrame, labels_df: DataFrame, stops: int = 1
    ) -> Store:
        """Replay predictions and labels, each in its own arrival order, restarting the query ``stops`` times."""
        for chunks in zip(
            split_by_time(log_df, "logged_at", stops + 1),
            split_by_time(labels_df, "labelled_at", stops + 1),
        ):
            for source, chunk_df in zip(SOURCES, chunks):
                chunk_df.write.mode("append").parquet(f"{self._landing}/{source}")
            self.resume_replay()
        return self.store

    def select(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        staged = batch.draft
        label_events_df = batch_df.filter("label_id IS NOT NULL")
        valid_df = label_events_df.filter(IS_VALID_LABEL).selectExpr(
            "log_id", "struct(arrived_at, label_id, label) AS late"
        )
        labels_df = materialize(_get_latest_labels(valid_df, "log_id"))
        predictions_df = batch_df.filter("label_id IS NULL").select(
            "log_id", "arrived_at", "score", "label"
        )
        windows_df = self.continue_windows(
            predictions_df, batch, self.config.window_size, "log_id"
        )

        def join_latest_labels() -> DataFrame:
            candidate_labels_df = labels_df.union(
                batch.look_up(self.waiting_labels, windows_df, labels_df)
            )
            return materialize(
                windows_df.join(
                    _get_latest_labels(candidate_labels_df, "log_id"), "log_id", "left"
                )
            )

        index_df = windows_df.select("log_id", "window_no")
        labelled_df, indexed_labels_df = run_concurrently(
            self.spark,
            join_latest_labels,
            lambda: materialize(
                labels_df.join(
                    batch.look_up(self.window_index, labels_df, index_df),
                    "log_id",
                    "left",
                )
            ),
        )
        closed_df = labelled_df.filter("NOT is_open").select(
            *PREDICTION_COLUMNS, "late"
        )
        revised_windows_df = self._revised_windows(
            indexed_labels_df.filter("window_no IS NOT NULL").distinct(),
            closed_df,
            batch,
        )

        def evaluate_and_alert() -> None:
            resolved_df = _resolve_current_labels(
                closed_df.union(revised_windows_df.select(closed_df.columns))
            ).withColumn("batch_id", F.lit(batch.number))
            self._raise_alerts(
                staged.write("window_ratings", self._rated(resolved_df)), batch
            )

        rejected_df = label_events_df.filter(f"({IS_VALID_LABEL}) IS NOT TRUE").drop(
            "event_id", "score"
        )
        updates_df = revised_windows_df.filter("is_revised").select(closed_df.columns)
        open_df = labelled_df.filter("is_open").select(closed_df.columns)
        run_concurrently(
            self.spark,
            evaluate_and_alert,
            lambda: batch.remember(
                self.window_index, closed_df.select(index_df.columns)
            ),
            lambda: batch.remember(self.window_rows, closed_df.union(updates_df)),
            lambda: batch.remember(
                self.waiting_labels,
                indexed_labels_df.filter("window_no IS NULL").select(labels_df.columns),
            ),
            lambda: staged.write_all(
                {"rejected_labels": rejected_df, "open_labels": open_df}
            ),
        )

    def current_labels(self) -> DataFrame:
        """Return every prediction with its current ``label``."""
        last_batch_id = self.store.last_version()
        open_df = self.store.read("open_labels", [last_batch_id])
        closed_df = self.spark.read.schema(
            f"{open_df.schema.toDDL()}, batch_id int"
        ).parquet(self.window_rows.path)
        return _resolve_current_labels(
            _get_latest_labels(
                closed_df.filter(f"batch_id <= {last_batch_id}"), *PREDICTION_COLUMNS
            ).unionByName(open_df)
        )

    def current_ratings(self) -> DataFrame:
        revisions = self.store.log("window_ratings").groupBy("window_no")
        return revisions.agg(F.expr("max_by(struct(*), batch_id) AS rating")).select(
            "rating.*"
        )

    def _revised_windows(
        self, labels_df: DataFrame, template_df: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Return all rows of the closed windows in which an incoming label supersedes the stored value."""
        candidates_df = batch.look_up(self.window_rows, labels_df, template_df)
        stored_df = _get_latest_labels(
            candidates_df.join(labels_df, "window_no", "left_semi"), *PREDICTION_COLUMNS
        )
        joined_df = stored_df.join(
            labels_df.selectExpr("log_id", "late AS offer"), "log_id", "left"
        )
        latest_expr = "greatest(late, offer)"
        merged_df = joined_df.selectExpr(
            *PREDICTION_COLUMNS,
            f"{latest_expr} AS late",
            f"{latest_expr} IS DISTINCT FROM late AS is_revised",
        )
        flagged_df = merged_df.selectExpr(
            "*", "any(is_revised) OVER (PARTITION BY window_no) AS is_due"
        )
        return materialize(flagged_df.filter("is_due"))

    def _rated(self, df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("window_no", "batch_id").agg(
            F.expr("count_if(is_late) AS n_late"),
            F.expr("count_if(is_corrected) AS n_corrected"),
            F.expr("max(known_at) AS rated_at"),
        )
        closed_df = df.withColumn("is_open", F.lit(False))
        metrics_df = performance_drop(closed_df, self.baseline_auprc, self.config).join(
            counts_df, "window_no"
        )
        return metrics_df.selectExpr(
            "*",
            f"(auprc_drop > {double(self.config.retraining_drop)}) IS TRUE AS retrain_due",
        )

    def _raise_alerts(self, metrics_df: DataFrame, batch: MicroBatch) -> None:
        staged = batch.draft
        cooldown_micros = self.config.cooldown_s * MICROS_PER_SECOND
        degraded_df = metrics_df.filter("degraded").selectExpr(
            "*", "unix_micros(rated_at) AS micros"
        )
        unsuppressed_df = apply_cooldown(
            degraded_df,
            "micros",
            "window_no",
            cooldown_micros,
            staged.notes.get("last_alert_micros"),
        )
        alerts_df = staged.write(
            "alerts",
            unsuppressed_df.select(
                "rated_at", "window_no", "auprc", "auprc_drop", "retrain_due"
            ),
        )
        staged.write(
            "retraining_signals", alerts_df.filter("retrain_due").drop("retrain_due")
        )
        if (
            last_alert_micros := alerts_df.selectExpr(
                "max(unix_micros(rated_at))"
            ).first()[0]
        ) is not None:
            staged.notes["last_alert_micros"] = last_alert_micros


def _get_latest_labels(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.expr("max(late) AS late"))


def _resolve_current_labels(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "log_id",
        "window_no",
        "score",
        "coalesce(late.label, label) AS label",
        "late IS NOT NULL AS is_late",
        "(label IN (0, 1) AND late.label != label) IS TRUE AS is_corrected",
        "greatest(arrived_at, late.arrived_at) AS known_at",
    )
