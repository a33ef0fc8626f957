"""One nested report per case: its payment, risk factors, card context, similar cases and priority."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.features.cards import card_features
from tillguard.investigation.context import card_context
from tillguard.investigation.risk import (
    assess_risk,
    prefilter_by_disputed_cards,
    priority,
    with_model_factors,
    with_rule_factors,
)
from tillguard.investigation.similarity import similar_cases
from tillguard.models.isolation_forest import IsolationForest
from tillguard.operators.bloom import bloom_semi_join
from tillguard.runtime import run_concurrently, materialize, repartition_small_scan
from tillguard.sources.tables import PAYMENT_COLUMNS


def materialize_disputed_feed(cases: DataFrame, card_txns: DataFrame) -> DataFrame:
    """Materialize the subset of the feed that the cases need, for use as ``card_txns`` in case reporting."""
    return materialize(prefilter_by_disputed_cards(card_txns, cases))


def assessed_cases(cases: DataFrame, card_txns: DataFrame) -> DataFrame:
    """Join each case with a usable payment to that payment's rule-based risk assessment.

    Undisputed payments are only needed as card history, so they are filtered out before the join to avoid sorting them.
    """
    return cases.select("case_id", "txn_id").join(
        bloom_semi_join(assess_risk(card_txns), cases, "txn_id"), "txn_id"
    )


def disputed_inputs(cases: DataFrame, card_txns: DataFrame) -> DataFrame:
    """Return the live detector's input features, one row per usable disputed payment even if it has several cases."""
    features_df = bloom_semi_join(card_features(card_txns), cases, "txn_id")
    return features_df.join(cases.select("txn_id").distinct(), "txn_id", "left_semi")


def disputed_model_factors(
    cases: DataFrame, card_txns: DataFrame, detector: IsolationForest
) -> DataFrame:
    """Return the ``model_factors`` for each disputed ``txn_id``."""
    features_df = repartition_small_scan(materialize(disputed_inputs(cases, card_txns)))
    return with_model_factors(features_df, detector).select("txn_id", "model_factors")


def case_reports(
    cases: DataFrame,
    card_txns: DataFrame,
    feedback: DataFrame,
    detector: IsolationForest,
) -> DataFrame:
    """Build a report for every case with a usable payment. Array columns are empty rather than null."""
    card_txns = materialize_disputed_feed(cases, card_txns)

    def assess_and_match_cases() -> DataFrame:
        assessed_df = materialize(assessed_cases(cases, card_txns))
        ranked_ids = "sort_array(collect_list(struct(match_rank, similar_case_id))).similar_case_id"
        matches = (
            similar_cases(assessed_df, feedback)
            .groupBy("case_id")
            .agg(F.expr(f"{ranked_ids} AS matches"))
        )
        return with_rule_factors(assessed_df).join(matches, "case_id", "left")

    assessed_df, model_factors_df, context_df = run_concurrently(
        cases.sparkSession,
        assess_and_match_cases,
        lambda: disputed_model_factors(cases, card_txns, detector),
        lambda: _nest_context(card_context(card_txns, cases)),
    )
    risk_score = "aggregate(factors, 0D, (total, factor) -> total + factor.factor_score * factor.importance)"
    return (
        assessed_df.join(
            materialize(model_factors_df.join(context_df, "txn_id", "left")), "txn_id"
        )
        .selectExpr("*", "sort_array(concat(rule_factors, model_factors)) AS factors")
        .selectExpr("*", f"{risk_score} AS full_risk")
        .selectExpr(
            "case_id",
            *PAYMENT_COLUMNS,
            "factors",
            "factors.factor_name AS factor_names",
            "full_risk AS risk_score",
            f"{priority('full_risk', 'amount')} AS priority",
            "history_count",
            "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0)) AS hour_counts",
            "coalesce(by_merchant, array()) AS merchant_counts",
            "coalesce(matches, array()) AS similar_case_ids",
        )
    )


def unreported_cases(cases: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the cases that have no report, with the reason in ``error``."""
    error_expr = "IF(txn_id IS NULL, 'no transaction given', 'transaction unknown or incomplete') AS error"
    return cases.join(reports, "case_id", "left_anti").selectExpr(
        "case_id", "txn_id", error_expr
    )


def _nest_context(context_df: DataFrame) -> DataFrame:
    hour_counts = (
        "collect_list(IF(dimension = 'hour', struct(int(bucket), n_txns), NULL))"
    )
    merchant_counts = "collect_list(IF(dimension = 'merchant', named_struct('merchant', bucket, 'n_txns', n_txns), NULL))"
    return context_df.groupBy("txn_id").agg(
        F.expr(f"map_from_entries({hour_counts}) AS by_hour"),
        F.expr(f"sort_array({merchant_counts}) AS by_merchant"),
    )
