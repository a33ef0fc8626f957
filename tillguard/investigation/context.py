"""Card usage by hour and merchant in the history window before each disputed payment.

Joining disputes to their history windows is quadratic for a high-volume card. Instead, a card's disputes are
numbered in time order, so that each payment falls in the windows of one contiguous range of disputes.
The payment emits +1 at the start of that range and -1 at its end, and running sums give the counts.
The cost is linear in the number of payments plus output rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.functions.clock import hour_of_day, seconds_between
from tillguard.investigation.risk import HISTORY_S
from tillguard.operators.folds import Min, Sum
from tillguard.operators.ordering import HotKeyBlocks, with_running_aggregates
from tillguard.runtime import materialize
from tillguard.sources.tables import get_unique_usable_payments

# Chunk size for exploding a count that applies to a long range of consecutive disputes.
DISPUTES_PER_STEP = 4_096


def card_context(
    card_txns: DataFrame, cases: DataFrame, history_s: int = HISTORY_S
) -> DataFrame:
    """Count prior payments (``n_txns``) by disputed ``txn_id``, ``dimension`` ('hour' or 'merchant') and ``bucket``."""
    payments = materialize(get_unique_usable_payments(card_txns))
    disputed_payments = materialize(
        payments.join(cases.select("txn_id").distinct(), "txn_id")
    )
    events = materialize(
        _with_window_boundary_counts(payments, disputed_payments, history_s)
    )

    hour_bucket = f"lpad(string({hour_of_day('epoch_s')}), 2, '0')"
    deltas = (
        events.filter("kind = 'payment'")
        .selectExpr(
            "*",
            f"stack(2, 'hour', {hour_bucket}, 'merchant', merchant) AS (dimension, bucket)",
        )
        .selectExpr("*", "stack(2, ended, 1, started, -1) AS (dispute_no, change)")
        .groupBy("card_id", "dimension", "bucket", "dispute_no")
        .agg(F.expr("sum(change) AS change"))
        .filter("change != 0")
    )
    running_counts = with_running_aggregates(
        deltas,
        ["card_id", "dimension", "bucket"],
        ["dispute_no"],
        through={"n_txns": Sum("change")},
        after={"until": Min("dispute_no")},
    )
    passthrough_columns = ("card_id", "dimension", "bucket", "n_txns")
    counts = (
        running_counts.filter("n_txns > 0")
        .selectExpr(
            *passthrough_columns,
            "until",
            f"explode(sequence(dispute_no, until - 1, {DISPUTES_PER_STEP})) AS since",
        )
        .selectExpr(
            *passthrough_columns,
            f"explode(sequence(since, least(since + {DISPUTES_PER_STEP}, until) - 1)) AS dispute_no",
        )
    )
    disputes = events.filter("kind = 'end'").selectExpr(
        "card_id", "ended AS dispute_no", "txn_id"
    )
    return counts.join(disputes, ["card_id", "dispute_no"]).select(
        "txn_id", "dimension", "bucket", "n_txns"
    )


def _with_window_boundary_counts(
    payments: DataFrame, disputed_payments: DataFrame, history_s: int
) -> DataFrame:
    """Count the history windows ``started`` and ``ended`` before each payment and each window end event."""
    start_s = seconds_between(f"{history_s}L", "epoch_s")
    events = (
        payments.selectExpr(
            "card_id", "epoch_s", "txn_id", "merchant", "'payment' AS kind"
        )
        .union(
            disputed_payments.selectExpr(
                "card_id", start_s, "txn_id", "NULL", "'start'"
            )
        )
        .union(
            disputed_payments.selectExpr(
                "card_id", "epoch_s", "txn_id", "NULL", "'end'"
            )
        )
    )
    sort_keys = ["epoch_s", "int(kind != 'start')", "txn_id", "int(kind = 'payment')"]
    events_with_counts = HotKeyBlocks.plan(events, ["card_id"], sort_keys).scan(
        events,
        before={
            "started": Sum("int(kind = 'start')"),
            "ended": Sum("int(kind = 'end')"),
        },
    )
    return events_with_counts.filter("kind != 'start' AND ended < started")
