"""Batch jobs for the 'live' detector, which scores a payment based on its card's transaction history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillguard.evaluation.curves import score_curve
from tillguard.evaluation.errors import backtest
from tillguard.evaluation.thresholds import f1_threshold
from tillguard.features.cards import LIVE_INPUTS, card_features
from tillguard.functions.clock import utc_date, week_start
from tillguard.functions.numeric import all_finite, double
from tillguard.investigation import worklists
from tillguard.investigation.risk import assess_risk
from tillguard.models.isolation_forest import IsolationForest
from tillguard.operators.ordering import aggregate_by_keys
from tillguard.operators.sampling import IS_LABELLED
from tillguard.plans.inputs import load_live_detector, output_store
from tillguard.runtime import run_concurrently, materialize
from tillguard.sources.tables import IS_USABLE_PAYMENT, read_table


def train_card_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a detector on the live features, save it as 'live' with its best-F1 threshold, and score the feed."""
    features_df = card_features(read_table(spark, data_dir, "card_txns"), "label")
    inputs_df = materialize(features_df.select("txn_id", "label", *LIVE_INPUTS))
    forest = IsolationForest.fit(
        inputs_df.filter(all_finite(LIVE_INPUTS)), LIVE_INPUTS, id_column="txn_id"
    )
    labelled_df = materialize(
        forest.transform(inputs_df.filter(IS_LABELLED)).select("label", "score")
    )
    best_f1_row = (
        f1_threshold(score_curve(labelled_df, stored=True)).filter("f1 > 0").first()
    )

    store = output_store(spark, output_dir, "card-detector")
    replace(forest, threshold=best_f1_row.threshold if best_f1_row else None).save(
        store, "live"
    )
    saved_model = IsolationForest.from_tables(store.latest, "live", LIVE_INPUTS)
    threshold_expr = f"{double(saved_model.threshold)} AS threshold"
    return saved_model.transform(inputs_df).selectExpr(
        "txn_id", "label", "score", threshold_expr, "is_fraud"
    )


def backfill_card_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the whole feed with the live detector. Invalid payments are flagged as fraud with a null score."""
    card_txns_df = read_table(spark, data_dir, "card_txns")
    scored_df = (
        load_live_detector(spark, data_dir)
        .transform(card_features(card_txns_df))
        .select("txn_id", "score", "is_fraud")
    )
    invalid_ids_df = card_txns_df.filter(f"({IS_USABLE_PAYMENT}) IS NOT TRUE").select(
        "txn_id"
    )
    deduped_invalid_df = aggregate_by_keys(
        invalid_ids_df, ["txn_id"], lambda df: df.distinct()
    )
    result_df = scored_df.union(
        deduped_invalid_df.selectExpr("txn_id", "double(NULL)", "true")
    )
    return (
        output_store(spark, output_dir, "card-scores")
        .write(scores=result_df)
        .latest("scores")
    )


def backtest_live_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the live detector on the labelled feed, reporting weekly AUPRC, errors and cost."""
    labelled_df = card_features(
        read_table(spark, data_dir, "card_txns"), "label", "received_at"
    ).filter(IS_LABELLED)
    week_expr = f"{week_start(utc_date('received_at'))} AS week_start"
    scored_df = load_live_detector(spark, data_dir).transform(labelled_df)
    outcomes_df = materialize(
        scored_df.selectExpr(
            week_expr, "label", "amount", "score", "is_fraud AS prediction"
        )
    )
    return backtest(outcomes_df.filter("score IS NOT NULL"), "week_start")


def daily_review_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 100 highest-priority flagged payments that have no fraud case yet."""
    card_txns_df = read_table(spark, data_dir, "card_txns")
    detector, features_df, risk_df = run_concurrently(
        spark,
        lambda: load_live_detector(spark, data_dir),
        lambda: card_features(card_txns_df, "received_at"),
        lambda: assess_risk(card_txns_df),
    )
    cases_df = read_table(spark, data_dir, "fraud_cases")
    reviews_df = worklists.daily_review_lists(
        detector.transform(features_df), risk_df, cases_df
    )
    return reviews_df.select(
        "review_date",
        "review_rank",
        "txn_id",
        "card_id",
        "amount",
        "score",
        "risk_score",
        "priority",
    )
