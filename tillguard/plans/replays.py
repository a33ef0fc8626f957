"""Jobs that replay a stored table through a streaming job, stopping and restarting it midway.

A replay rebuilds a stream's output and state, for example before it goes live or after an incident.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.features.cards import CARD_FEATURES, LIVE_INPUT_MAP, card_features
from tillguard.functions.clock import utc_date
from tillguard.functions.numeric import double
from tillguard.models.isolation_forest import IsolationForest
from tillguard.monitoring.baseline import Baseline, overall_auprc
from tillguard.operators.ordering import split_in_half
from tillguard.plans.card_scoring import train_card_detector
from tillguard.plans.inputs import load_live_detector, output_store
from tillguard.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    repartition_small_scan,
)
from tillguard.sources.store import Store
from tillguard.sources.tables import read_table
from tillguard.streaming.counters import FeedbackTriggerStream, VolumeStream
from tillguard.streaming.job import StreamJob
from tillguard.streaming.late_labels import SOURCES, LateLabelStream
from tillguard.streaming.monitor import (
    ROUNDED_FEATURES,
    LiveScoringMonitor,
    MonitorStream,
)
from tillguard.streaming.releases import Release
from tillguard.streaming.scoring import CardFeatureStream, ScoringStream


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    monitor_dir: str | None = None,
) -> DataFrame:
    """Run live scoring: validate each request, look up its card history, score, flag and log it. Errors fail closed."""
    job = ScoringStream.from_folders(
        spark,
        data_dir,
        resolve_output_dir(spark, output_dir, "scoring-stream"),
        monitor_dir,
    )
    responses = _replay(job, data_dir).log("audit_log")
    return responses.select(
        "request_id",
        "card_id",
        "amount",
        "score",
        "is_fraud",
        "latency_ms",
        "error_reason",
    )


def stream_audit_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restart live scoring midway and again after completion, then reconcile the audit log by day."""
    job = ScoringStream.from_folders(
        spark, data_dir, resolve_output_dir(spark, output_dir, "scoring-stream")
    )
    _replay(job, data_dir)
    by_day = (
        job.resume_replay()
        .log("audit_log")
        .groupBy(F.expr(f"{utc_date('received_at')} AS received_date"))
    )
    return by_day.agg(
        F.expr("count(*) AS n_entries"),
        F.expr("count(DISTINCT request_id) AS n_requests"),
        F.expr("count(error_reason) AS n_errors"),
        F.expr("count_if(is_fraud) AS n_flagged"),
        F.expr("sum(amount) AS amount_sum"),
        F.expr("avg(score) AS score_mean"),
    )


def stream_detector_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    detector_dir: str | None = None,
) -> DataFrame:
    """Hot-swap in a retrained detector halfway through the requests, without stopping live scoring.

    The detector is loaded from ``detector_dir`` if given, or trained concurrently on the card transactions. It is
    not published if it was trained on fewer than two payments.
    """
    base_dir = resolve_output_dir(spark, output_dir, "detector-update")
    landing_store, release_store, scoring_store = (
        Store(spark, f"{base_dir}/{subdir}")
        for subdir in ("landing", "releases", "scoring")
    )
    job = ScoringStream(
        scoring_store, load_live_detector(spark, data_dir), releases=release_store
    )
    first_half, second_half = split_in_half(
        read_table(spark, data_dir, job.table), job.arrival_column, job.id_column
    )

    def load_or_train_detector() -> IsolationForest:
        detector_store = Store(spark, detector_dir or f"{base_dir}/training")
        if not detector_dir and not detector_store.holds("saved_detectors"):
            train_card_detector(spark, data_dir, detector_store.folder)
        return load_live_detector(spark, detector_store.folder)

    def submit_and_wait(requests: DataFrame) -> None:
        landing_store.write(requests=repartition_small_scan(requests))
        # Wait twice: the first call can return early if a file listing started before the write.
        for _ in range(2):
            query.processAllAvailable()

    query = job.start(
        job.read_files(landing_store.log_pattern("requests")), every="200 milliseconds"
    )
    try:
        new_detector, _ = run_concurrently(
            spark, load_or_train_detector, lambda: submit_and_wait(first_half)
        )
        if new_detector.sample_size >= 2:
            Release(new_detector, "retrained").publish(release_store)
        submit_and_wait(second_half)
    finally:
        query.stop()
    prediction_columns = ("score", "threshold", "is_fraud", "error_reason")
    return scoring_store.log("audit_log").select(
        "request_id", "detector", *CARD_FEATURES, *prediction_columns
    )


def stream_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each card's rolling 24-hour features as payments arrive, using its last 10,000 received payments."""
    job = CardFeatureStream(output_store(spark, output_dir, "card-feature-stream"))
    return _replay(job, data_dir).log("card_features")


def stream_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count payments in 30-minute and one-hour event-time windows, including late arrivals."""
    job = VolumeStream(output_store(spark, output_dir, "volume-stream"))
    _replay(job, data_dir)
    return job.volumes()


def stream_feedback_triggers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the feedback stream and emit one model update signal per 100 entries."""
    job = FeedbackTriggerStream(output_store(spark, output_dir, "feedback-stream"))
    return _replay(job, data_dir).log("update_signals")


def stream_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor incoming predictions for drift and performance degradation, returning one row per closed window."""
    baseline = Baseline.fit(read_table(spark, data_dir, "baseline_rows"))
    store = _replay(
        MonitorStream(output_store(spark, output_dir, "monitor-stream"), baseline),
        data_dir,
    )
    alerts = (
        store.log("alerts")
        .groupBy("window_no")
        .agg(F.expr("count(*) AS n"), F.expr("any(retrain) AS signal"))
    )
    return (
        store.log("window_reviews")
        .join(alerts, "window_no", "left")
        .selectExpr(
            "window_no",
            "closed_at",
            "drift_score",
            "drift_detected",
            "auprc",
            "auprc_drop",
            "coalesce(n, 0) AS n_alerts",
            "signal IS TRUE AS retrain",
        )
    )


def stream_late_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join late labels to logged predictions, re-evaluate affected windows and return each window's final metrics."""
    baseline_auprc = overall_auprc(read_table(spark, data_dir, "baseline_rows"))
    job = LateLabelStream(
        output_store(spark, output_dir, "late-label-stream"), baseline_auprc
    )
    job.replay_both(*(read_table(spark, data_dir, source) for source in SOURCES))
    count_columns = ("n_labelled", "n_frauds", "n_late", "n_corrected")
    return job.current_ratings().select(
        "window_no", *count_columns, "auprc", "auprc_drop", "degraded", "retrain_due"
    )


def monitor_live_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test the live prediction log for drift against a baseline of card transactions scored by the deployed detector.

    Writes the ``baseline``, ``scoring`` and ``monitor`` subdirectories. Scoring reads its drift flag from ``monitor``.
    """
    base_dir = resolve_output_dir(spark, output_dir, "live-monitor")
    detector = load_live_detector(spark, data_dir)
    baseline_store, scoring_store, monitor_store = (
        Store(spark, f"{base_dir}/{subdir}")
        for subdir in ("baseline", "scoring", "monitor")
    )

    def fit_and_save_baseline() -> int:
        scored = detector.transform(
            card_features(read_table(spark, data_dir, "card_txns"), "label")
        )
        with_feature_map = scored.selectExpr(
            f"{LIVE_INPUT_MAP} AS features", "score", "label"
        )
        baseline_rows = materialize(
            with_feature_map.selectExpr(
                ROUNDED_FEATURES, "round(score, 9) AS score", "label"
            )
        )
        Baseline.fit(baseline_rows, stored=True).save(baseline_store)
        return baseline_rows.count()

    scoring_job = ScoringStream(scoring_store, detector, monitor_store)
    n_baseline, _ = run_concurrently(
        spark, fit_and_save_baseline, lambda: _replay(scoring_job, data_dir)
    )
    monitor = LiveScoringMonitor(monitor_store, Baseline.load(baseline_store))
    monitor.start(
        monitor.read_files(scoring_store.log_pattern("prediction_log"))
    ).awaitTermination()
    return (
        monitor_store.log("drift_tests")
        .join(monitor_store.log("window_reviews"), "window_no")
        .selectExpr(
            "window_no",
            "feature",
            f"{n_baseline}L AS n_baseline",
            f"{double(monitor.baseline.auprc)} AS baseline_auprc",
            "ks_statistic",
            "p_value",
            "drift_score",
            "drift_detected",
        )
    )


def _replay(job: StreamJob, data_dir: str) -> Store:
    return job.replay(read_table(job.spark, data_dir, job.table))
