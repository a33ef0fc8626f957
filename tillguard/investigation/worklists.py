"""Prioritised investigation queues, daily review lists and the payment history of each case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.config import CostConfig
from tillguard.functions.clock import utc_date
from tillguard.functions.numeric import double
from tillguard.investigation.reports import assessed_cases
from tillguard.investigation.risk import (
    HISTORY_S,
    assess_risk_broadcast,
    prefilter_disputed_txns,
    prefilter_by_cards,
    priority_upper_bound,
)
from tillguard.operators.bloom import bloom_semi_join
from tillguard.runtime import is_broadcastable, materialize_lookup, materialize
from tillguard.sources.tables import filter_usable_payments

QUEUE_LENGTH = 100

# Cases assessed per queue slot in the first pass. Affects performance only, not the result.
SHORTLIST_MULTIPLIER = 5


def investigation_queue(
    cases: DataFrame,
    feedback: DataFrame,
    card_txns: DataFrame,
    length: int = QUEUE_LENGTH,
) -> DataFrame:
    """Return the highest-priority cases that have no feedback, with their ``queue_rank``.

    A payment's hour and amount give an upper bound on its priority. A shortlist of the cases with the highest bounds
    is assessed first, and the priority at rank ``length`` becomes the threshold. If a case outside the shortlist could
    still reach that threshold, a second pass computes the histories of all candidates that could.
    """
    pending = cases.select("case_id", "txn_id").join(
        feedback.select("case_id").distinct(), "case_id", "left_anti"
    )
    candidates = pending.join(
        prefilter_disputed_txns(card_txns, cases, cases.count()), "txn_id"
    ).distinct()
    upper_bound = priority_upper_bound()
    shortlist_size = SHORTLIST_MULTIPLIER * length
    if shortlist_size and is_broadcastable(shortlist_size):
        shortlist = materialize_lookup(
            candidates.orderBy(F.expr(upper_bound).desc(), "case_id").limit(
                shortlist_size
            )
        )
        assessed = materialize(assess_risk_broadcast(shortlist, card_txns))
        threshold_expr = f"get(sort_array(collect_list(priority), false), {length - 1})"
        n_assessed, min_bound, threshold = (
            assessed.coalesce(1)
            .selectExpr("count(*)", f"min({upper_bound})", threshold_expr)
            .first()
        )
        if n_assessed < shortlist_size or min_bound < threshold:
            return _rank_by_priority(assessed, length)
        candidates = candidates.filter(f"{upper_bound} >= {double(threshold)}")
    candidates = materialize(candidates)
    histories = materialize(
        prefilter_by_cards(card_txns, candidates, candidates.count())
    )
    return _rank_by_priority(assessed_cases(candidates, histories), length)


def _rank_by_priority(assessed: DataFrame, length: int) -> DataFrame:
    top_cases = assessed.orderBy(F.desc("priority"), "case_id").limit(length)
    return top_cases.selectExpr(
        "row_number() OVER (ORDER BY priority DESC, case_id) AS queue_rank", "*"
    )


def case_history(
    queue: DataFrame, card_txns: DataFrame, history_s: int = HISTORY_S
) -> DataFrame:
    """Return each queued case's payment and its card's history within ``history_s``. Only those rows are shuffled."""
    case_lookup = materialize_lookup(
        queue.selectExpr(
            "case_id", "card_id", "txn_id AS case_txn_id", "epoch_s AS case_s"
        )
    )
    return (
        filter_usable_payments(card_txns)
        .join(case_lookup, "card_id")
        .filter(f"try_subtract(case_s, epoch_s) BETWEEN 0 AND {history_s}")
        .filter("epoch_s < case_s OR txn_id <= case_txn_id")
        .selectExpr(
            "case_id",
            "txn_id",
            "epoch_s",
            "amount",
            "merchant",
            "txn_id = case_txn_id AS is_current",
        )
        .distinct()
    )


def daily_review_lists(
    scored: DataFrame,
    assessed: DataFrame,
    cases: DataFrame,
    costs: CostConfig = CostConfig(),
) -> DataFrame:
    """Return each day's highest-priority flagged payments that have no case yet, up to the daily review capacity.

    Payments are grouped by arrival date, so late arrivals are still reviewed. Unflagged payments are filtered out
    before the joins.
    """
    flagged = scored.filter("is_fraud AND score IS NOT NULL")
    with_review_date = materialize(
        flagged.selectExpr(
            "txn_id", "score", f"{utc_date('received_at')} AS review_date"
        )
    )
    return (
        with_review_date.join(cases.select("txn_id").distinct(), "txn_id", "left_anti")
        .join(bloom_semi_join(assessed, with_review_date, "txn_id"), "txn_id")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY review_date ORDER BY priority DESC, txn_id) AS review_rank",
        )
        .filter(f"review_rank <= {costs.daily_review_capacity}")
    )
