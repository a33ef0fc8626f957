"""Tests that streaming results are unaffected by batch boundaries, restarts, crashes and duplicates."""

import statistics
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    timestamp_at,
    to_pandas,
    count_scanned_rows,
    run_sql,
    table,
)
from tillguard.models.isolation_forest import forest_tables
from tillguard.operators.ordering import split_by_time
from tillguard.plans import replays, replays_sql
from tillguard.plans.inputs import load_live_detector
from tillguard.sources.key_ranges import RangePartitionedTable
from tillguard.sources.store import Store
from tillguard.sources.tables import read_table
from tillguard.streaming import card_memory
from tillguard.streaming.counters import FeedbackTriggerStream, VolumeStream
from tillguard.streaming.late_labels import LateLabelStream
from tillguard.streaming.releases import Release
from tillguard.streaming.scoring import (
    CardFeatureStream,
    ScoringStream,
    start_live_scoring,
)

PAYMENTS = st.tuples(
    st.sampled_from([False] * 15 + [True]),
    st.sampled_from([0, 1, 40_000, 86_400, 86_401, 172_800, -(2**63), 2**63 - 1]),
    st.sampled_from([0.1, 0.1, -3.0, 7.25, 1e12]),
    st.sampled_from("abc"),
)


@given(
    st.lists(PAYMENTS, min_size=1, max_size=60),
    st.integers(1, 30),
    st.sampled_from([1, 40, 40_000]),
)
@settings(deadline=None, database=None)
def test_recent_stats_match_brute_force(payments, depth, comparisons_per_step):
    payments = [(True, *payments[0][1:]), *payments[1:]]
    batch = pa.record_batch(
        list(map(pa.array, zip(*payments))),
        ["opens_group", "epoch_s", "amount", "merchant"],
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(card_memory, "TESTS_PER_STEP", comparisons_per_step)
        actual = pa.table(
            card_memory.compute_recent_stats(batch, np.arange(len(batch)), depth)
        ).to_pylist()
    history = []
    for (is_group_start, epoch_s, amount, merchant), stats in zip(payments, actual):
        history = [] if is_group_start else history[-depth:]
        recent = [entry for entry in history if 0 <= epoch_s - entry[0] <= 86_400]
        amounts = [entry[1] for entry in recent] or [0.0]
        assert stats["txn_count"] == len(recent) and stats["merchant_count"] == len(
            {entry[2] for entry in recent}
        )
        assert stats["amount_mean"] == pytest.approx(
            statistics.mean(amounts), rel=1e-12, abs=1e-12
        )
        assert stats["amount_std"] == pytest.approx(
            statistics.pstdev(amounts), rel=1e-12, abs=0
        )
        assert stats["previous_s"] == (history[-1][0] if history else None)
        history.append((epoch_s, amount, merchant))


def test_card_state_evicts_old_entries_across_micro_batches_and_arrow_batches(
    spark, awkward_dir, store, small_limits
):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    try:
        CardFeatureStream(store, depth=7).replay(
            read_table(spark, awkward_dir, "card_txns"), stops=3
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    short_history_sql = replays_sql.CARD_FEATURES_ON_ARRIVAL_SQL.replace(
        "- 10000", "- 7"
    )
    assert_same_rows(
        store.log("card_features"), run_sql(short_history_sql, awkward_dir)
    )


def test_state_lookup_skips_old_batches_for_high_volume_card(spark, store, monkeypatch):
    row_counts = []

    def spy_arrival_features(payments, *args, original=card_memory.arrival_features):
        row_counts.append(payments.count())
        return original(payments, *args)

    monkeypatch.setattr(card_memory, "arrival_features", spy_arrival_features)
    job = CardFeatureStream(store, depth=7)
    payment = {"merchant": "shop", "amount": 1.0, "epoch_s": 0}
    for batch_id, card_id in enumerate(["busy", "idle", "busy", "busy"]):
        ids = range(10 * batch_id, 10 * batch_id + 10)
        payments = [
            payment | {"txn_id": n, "card_id": card_id, "received_at": timestamp_at(n)}
            for n in ids
        ]
        job.handle_batch(job.select(table(spark, "card_txns", payments)), batch_id)
    assert row_counts == [10, 10, 20, 20] and set(
        to_pandas(store.latest("card_features")).txn_count
    ) == {7}


class CrashBeforeCommitScorer(ScoringStream):
    def process(self, arrivals, batch):
        super().process(arrivals, batch)
        raise OSError("lost before the commit")


class CrashAfterCommitScorer(ScoringStream):
    def handle_batch(self, batch_df, batch_id):
        super().handle_batch(batch_df, batch_id)
        raise OSError("lost after the commit")


def test_scoring_survives_crashes_and_redeliveries(spark, awkward_dir, store, tmp_path):
    requests = read_table(spark, awkward_dir, "score_requests")
    landing_dir = str(tmp_path / "landing")
    first_df, second_df, _ = split_by_time(requests, "received_at", 3)
    for batch_df, scorer_cls in (
        (first_df, CrashBeforeCommitScorer),
        (second_df.union(first_df), CrashAfterCommitScorer),
    ):
        batch_df.write.mode("append").parquet(landing_dir)
        job = scorer_cls(store, load_live_detector(spark, awkward_dir))
        with pytest.raises(StreamingQueryException, match="lost"):
            job.start(job.read_files(landing_dir)).awaitTermination()
        start_live_scoring(
            spark, landing_dir, awkward_dir, store.folder, every=None
        ).awaitTermination()
    requests.write.mode("append").parquet(landing_dir)
    for _ in range(2):
        start_live_scoring(
            spark, landing_dir, awkward_dir, store.folder, every=None
        ).awaitTermination()

    expected = run_sql(replays_sql.SCORING_RESPONSES, awkward_dir)
    audit_df = store.log("audit_log")
    assert store.versions() == [0, 1, 2]
    assert_same_rows(audit_df.select(expected.column_names), expected)
    assert audit_df.where(
        "coalesce(latency_ms > 0, false) != (error_reason IS NULL) OR drift_detected"
    ).isEmpty()


def test_running_stream_reloads_retrained_detector_and_preserves_state(
    spark, awkward_dir, store, monkeypatch
):
    start_counts = Counter()

    def spy_start(job, *args, original=ScoringStream.start, **kwargs):
        start_counts.update([type(job)])
        return original(job, *args, **kwargs)

    monkeypatch.setattr(ScoringStream, "start", spy_start)
    actual = replays.stream_detector_update(spark, awkward_dir, store.folder)
    expected = run_sql(replays_sql.DETECTOR_UPDATE_RESPONSES, awkward_dir)
    expected_without_scores = expected.drop_columns(["score", "is_fraud"])
    assert_same_rows(
        actual.select(expected_without_scores.column_names), expected_without_scores
    )
    expected_before_update = expected.filter(np.array(expected["detector"]) == "live")
    assert_same_rows(
        actual.where("detector = 'live'").select(expected.column_names),
        expected_before_update,
    )

    retrained = load_live_detector(spark, f"{store.folder}/training")
    after_update_df = (
        Store(spark, f"{store.folder}/scoring")
        .log("audit_log")
        .where("detector = 'retrained'")
    )
    assert_same_rows(
        *(
            df.select("request_id", "score", "is_fraud")
            for df in (after_update_df, retrained.transform(after_update_df))
        )
    )
    assert set(to_pandas(after_update_df).threshold) == {
        retrained.threshold
    } and start_counts == {ScoringStream: 1}


def test_restart_uses_latest_committed_release_and_ignores_partial_release(
    spark, awkward_dir, store, tmp_path
):
    releases = Store(spark, str(tmp_path / "releases"))
    deployed = load_live_detector(spark, awkward_dir)
    Release(replace(deployed, threshold=0.25), "strict").publish(releases)
    with pytest.raises(OSError), releases.commit() as transaction:
        transaction.write(
            "saved_detectors",
            forest_tables(spark, {"live": deployed})["saved_detectors"],
        )
        raise OSError("lost before the trees were written")
    job = ScoringStream(store, deployed, releases=releases)
    audit_df = job.replay(
        read_table(spark, awkward_dir, "score_requests"), stops=0
    ).log("audit_log")
    assert audit_df.select(
        "detector", "detector_version", "threshold"
    ).distinct().collect() == [("strict", 0, 0.25)]


def test_files_with_overlapping_time_ranges_produce_same_results(
    spark, awkward_dir, store, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    read_table(spark, awkward_dir, "score_requests").repartition(
        9, "request_id"
    ).write.parquet(landing_dir)
    start_live_scoring(
        spark, landing_dir, awkward_dir, store.folder, every=None
    ).awaitTermination()
    expected = run_sql(replays_sql.SCORING_RESPONSES, awkward_dir)
    assert_same_rows(store.log("audit_log").select(expected.column_names), expected)


def test_late_label_reads_one_window_regardless_of_history_size(
    spark, store, monkeypatch
):
    job = LateLabelStream(store, 0.9)
    event_exprs = (
        "'prediction ' || id AS event_id",
        "timestamp_seconds(id) AS arrived_at",
        "id AS log_id",
    )
    value_exprs = (
        "int(id % 10 = 0) AS label",
        "double(id % 10 = 0) AS score",
        "bigint(NULL) AS label_id",
    )
    for batch_id in range(2):
        job.handle_batch(
            spark.range(70_000 * batch_id, 70_000 * (batch_id + 1)).selectExpr(
                *event_exprs, *value_exprs
            ),
            batch_id,
        )
    rows_scanned = Counter()

    def spy_around(range_table, *args, original=RangePartitionedTable.around):
        result = original(range_table, *args)
        rows_scanned[Path(range_table.path).name] += count_scanned_rows(result)
        return result

    # Deliberately corrupt the first batch's committed files so that any attempt to read them fails.
    for path in Path(store.version_folder(0)).rglob("part-*.parquet"):
        path.write_bytes(b"not a table")
    monkeypatch.setattr(RangePartitionedTable, "around", spy_around)
    label_exprs = (
        "'label 1' AS event_id",
        *event_exprs[1:],
        "1 AS label",
        "double(NULL) AS score",
    )
    label_df = spark.range(12_345, 12_346).selectExpr(*label_exprs)
    job.handle_batch(label_df.selectExpr("*", "1L AS label_id"), 2)

    assert rows_scanned["window_rows"] == 1_000 and rows_scanned.total() < 10_000
    metrics_df = store.latest("window_ratings").select(
        "window_no", "n_frauds", "n_corrected"
    )
    assert metrics_df.collect() == [(12, 101, 1)]
    assert job.current_labels().selectExpr("count(*)", "sum(label)").first() == (
        140_000,
        14_001,
    )
    assert spark.read.parquet(job.window_rows.path).where("batch_id = 2").count() == 1


def test_counters_ignore_full_redelivery(spark, awkward_dir, tmp_path):
    volumes = VolumeStream(Store(spark, str(tmp_path / "volumes")))
    triggers = FeedbackTriggerStream(Store(spark, str(tmp_path / "triggers")))
    for job in (volumes, triggers):
        job.replay(read_table(spark, awkward_dir, job.table), stops=4)
        job.replay(read_table(spark, awkward_dir, job.table), stops=0)
    assert_same_rows(
        volumes.volumes(), run_sql(replays_sql.PAYMENT_VOLUMES_SQL, awkward_dir)
    )
    assert_same_rows(
        triggers.store.log("update_signals"),
        run_sql(replays_sql.UPDATE_SIGNALS_SQL, awkward_dir),
    )


def test_late_payment_writes_count_deltas_only_for_affected_windows(spark, store):
    job = VolumeStream(store)
    hourly = [
        {"txn_id": hour, "received_at": timestamp_at(hour), "epoch_s": 3600 * hour}
        for hour in range(100)
    ]
    late = [{"txn_id": 100, "received_at": timestamp_at(100), "epoch_s": 3601}]
    for batch_id, payments in enumerate((hourly, late)):
        job.handle_batch(job.select(table(spark, "card_txns", payments)), batch_id)
    assert store.latest("added_volumes").count() == 2
    counts = to_pandas(job.volumes(), "window_s", "bucket_start_s").n_txns
    assert len(counts) == 200 and counts[counts != 1].to_dict() == {
        (1800, 3600): 2,
        (3600, 3600): 2,
    }
