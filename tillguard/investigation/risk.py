"""Payment risk factors, from rules over the card's last 30 days and the live detector's feature attributions."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.explain.attributions import contributions
from tillguard.functions.clock import DAY_S, hour_of_day, is_night
from tillguard.functions.numeric import round_to_cents, double, text
from tillguard.models.isolation_forest import IsolationForest
from tillguard.operators.bloom import BloomFilter
from tillguard.operators.folds import Sum
from tillguard.operators.ordering import BlockPlanner, scan_per_key
from tillguard.operators.trailing import TrailingWindow
from tillguard.sources.tables import filter_usable_payments

HISTORY_S = 30 * DAY_S
UNUSUAL_AMOUNT_RATIO = 3
HISTORY_TOTALS = {
    "history_count": Sum("1"),
    "all_cents": Sum("cents"),
    "all_remainders": Sum("remainder"),
}

# A feature is a risk factor if its fraction of the positive contributions exceeds this threshold.
# MODEL_IMPORTANCE is the combined importance of all features.
MODEL_FACTOR_LEVEL = 0.1
MODEL_IMPORTANCE = 0.25


class RiskRule(NamedTuple):
    """A risk rule that fires when the boolean ``column`` is true. ``description`` is a SQL expression."""

    name: str
    column: str
    score: float
    importance: float
    description: str


RULES = (
    RiskRule(
        "Unusual Amount",
        "unusual_amount",
        0.8,
        0.3,
        """IF(amount_ratio IS NULL, 'The amount is high for a card whose recent average is zero',
              format_string('The amount is %.1fx the recent average of this card', amount_ratio))""",
    ),
    RiskRule(
        "Unusual Time",
        "unusual_time",
        0.6,
        0.2,
        "'The payment was made at an unusual hour of the night'",
    ),
    RiskRule(
        "Unusual Merchant",
        "unusual_merchant",
        0.7,
        0.25,
        "'The card has no recent payment to this merchant'",
    ),
)


def priority(risk_score: str, amount: str) -> str:
    """Return SQL for the investigation priority: the risk score, weighted slightly by the log of the amount."""
    return f"{risk_score} * (0.7D + 0.03D * ln(1 + greatest({amount}, 0)))"


def assess_risk(card_txns: DataFrame, history_s: int = HISTORY_S) -> DataFrame:
    """Return usable payments with their history count and mean, a flag per rule, ``risk_score`` and ``priority``.

    Amounts are compared in exact cents, so an amount of exactly three times the mean never fires the rule.
    The comparison falls back to doubles only for amounts that overflow the decimal range.
    """
    return scan_per_key(
        filter_usable_payments(card_txns), "card_id", partial(_with_risk, history_s)
    )


def assess_risk_broadcast(
    payments: DataFrame, card_txns: DataFrame, history_s: int = HISTORY_S
) -> DataFrame:
    """Add the ``assess_risk`` columns to a small, broadcast DataFrame of distinct rows with usable payments.

    Each row is joined to its card's payments and aggregated map-side, so there is no sort and a high-volume card
    stays distributed across tasks. Unlike ``assess_risk``, the cost grows with the number of rows in ``payments``.
    """
    card_payments = _with_cents(
        filter_usable_payments(card_txns)
        .join(payments, "card_id", "left_semi")
        .distinct()
    )
    past_payments = card_payments.selectExpr(
        "card_id", "cents", "remainder", "struct(txn_id, merchant, epoch_s) AS past"
    )
    in_history_window = f"""try_subtract(epoch_s, past.epoch_s) BETWEEN 0 AND {history_s}
        AND (past.epoch_s < epoch_s OR past.txn_id < txn_id)"""
    total_exprs = [
        f"{agg.only(in_history_window).of_rows()} AS {name}"
        for name, agg in HISTORY_TOTALS.items()
    ]
    seen_expr = (
        f"count_if({in_history_window} AND past.merchant = merchant) > 0 AS seen_before"
    )
    history_df = (
        past_payments.join(payments, "card_id")
        .groupBy(*payments.columns)
        .agg(*map(F.expr, [*total_exprs, seen_expr]))
    )
    return _with_rules(_with_cents(history_df), payments.columns)


def priority_upper_bound() -> str:
    """Return SQL for a payment's priority assuming every history-based rule fires. Requires no history."""
    rule_conditions = {rule.column: "true" for rule in RULES} | {
        "unusual_time": is_night(hour_of_day("epoch_s"))
    }
    return priority(f"({_risk_score(rule_conditions)})", "amount")


def prefilter_disputed_txns(
    card_txns: DataFrame, cases: DataFrame, n_cases: int
) -> DataFrame:
    """Select usable records that have a case, using a scan-time Bloom filter. May include false positives."""
    return filter_usable_payments(card_txns).filter(
        BloomFilter.of(cases, "txn_id", n_cases).might_contain("txn_id")
    )


def prefilter_by_cards(
    card_txns: DataFrame, cards: DataFrame, n_cards: int
) -> DataFrame:
    """Select usable records for ``cards``, plus Bloom filter false positives. Each card is kept or dropped in full."""
    return filter_usable_payments(card_txns).filter(
        BloomFilter.of(cards, "card_id", n_cards).might_contain("card_id")
    )


def prefilter_by_disputed_cards(card_txns: DataFrame, cases: DataFrame) -> DataFrame:
    """Apply ``prefilter_by_cards`` to the cards that have a case. Investigations need no other card's history.

    Two Bloom filters are applied at scan time, so the feed is not shuffled regardless of the number of cases:
    the first selects the disputed payments, and the second selects their cards.
    """
    n_cases = cases.count()
    return prefilter_by_cards(
        card_txns,
        prefilter_disputed_txns(card_txns, cases, n_cases).join(
            cases, "txn_id", "left_semi"
        ),
        n_cases,
    )


def with_rule_factors(assessed_df: DataFrame) -> DataFrame:
    """Add ``rule_factors``, an array with one struct per rule that fires."""
    factor_exprs = [
        f"IF({rule.column}, {_factor_struct(text(rule.name), double(rule.score), rule.importance, rule.description)}, NULL)"
        for rule in RULES
    ]
    return assessed_df.selectExpr(
        "*", f"array_compact(array({', '.join(factor_exprs)})) AS rule_factors"
    )


def with_model_factors(features_df: DataFrame, detector: IsolationForest) -> DataFrame:
    """Add ``model_factors``: the features with more than ``MODEL_FACTOR_LEVEL`` of the row's positive contributions."""
    feature_name = f"array({', '.join(map(text, detector.features))})[place]"
    factor_struct = _factor_struct(
        f"concat('Model Factor: ', {feature_name})",
        "try_divide(part, _positive_total)",
        MODEL_IMPORTANCE / len(detector.features),
        f"concat('Model identified unusual pattern in ', {feature_name})",
    )
    exceeds_threshold = f"factor -> factor.factor_score > {double(MODEL_FACTOR_LEVEL)}"
    factors_expr = f"filter(transform(_parts, (part, place) -> {factor_struct}), {exceeds_threshold}) AS model_factors"
    return (
        features_df.withColumn("_parts", contributions(detector))
        .selectExpr(
            "*",
            "aggregate(_parts, 0D, (total, part) -> total + greatest(part, 0)) AS _positive_total",
        )
        .selectExpr(*features_df.columns, factors_expr)
    )


def _with_cents(payments: DataFrame) -> DataFrame:
    cents_df = payments.selectExpr("*", f"{round_to_cents('amount')} AS cents")
    return cents_df.selectExpr("*", "amount - coalesce(double(cents), 0) AS remainder")


def _with_risk(history_s: int, payments: DataFrame, plan: BlockPlanner) -> DataFrame:
    window = TrailingWindow(["card_id"], "epoch_s", "txn_id", history_s, plan=plan)
    return _with_rules(
        window.aggregate(_with_cents(payments), HISTORY_TOTALS, seen="merchant"),
        payments.columns,
    )


def _risk_score(rule_conditions: Mapping[str, str]) -> str:
    return " + ".join(
        f"IF({rule_conditions[rule.column]}, {double(rule.score * rule.importance)}, 0D)"
        for rule in RULES
    )


def _with_rules(history_df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    is_unusual_amount = f"""history_count > 0 AND IF(cents IS NULL OR abs(all_remainders) > history_count,
        amount > {UNUSUAL_AMOUNT_RATIO} * history_mean,
        cents * history_count > {UNUSUAL_AMOUNT_RATIO} * all_cents)"""
    risk_score = _risk_score({rule.column: rule.column for rule in RULES})
    return (
        history_df.selectExpr(
            "*",
            "try_divide(double(all_cents) + all_remainders, history_count) AS history_mean",
        )
        .selectExpr(
            *passthrough_columns,
            "history_count",
            "history_mean",
            "try_divide(amount, history_mean) AS amount_ratio",
            f"{is_unusual_amount} AS unusual_amount",
            f"{is_night(hour_of_day('epoch_s'))} AS unusual_time",
            "NOT seen_before AS unusual_merchant",
        )
        .selectExpr("*", f"{risk_score} AS risk_score")
        .selectExpr("*", f"{priority('risk_score', 'amount')} AS priority")
    )


def _factor_struct(name: str, score: str, importance: float, description: str) -> str:
    return f"""named_struct('factor_name', {name}, 'factor_score', {score},
                            'importance', {double(importance)}, 'description', {description})"""
