"""Apply the adaptive threshold, derived from a stored history of each earlier day's minimum-cost threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.config import CostConfig
from tillguard.evaluation.thresholds import adaptive_threshold
from tillguard.functions.clock import utc_date
from tillguard.functions.numeric import double, finite_or_null
from tillguard.runtime import materialize_lookup, materialize
from tillguard.sources.store import Store

HISTORY_TABLE = "daily_threshold_history"

# Floating-point tolerance: the mean of equal thresholds may round to slightly above their value.
MARGIN = 1e-9


def apply_daily_thresholds(
    prediction_log: DataFrame,
    store: Store,
    periods: int = 5,
    costs: CostConfig = CostConfig(),
) -> DataFrame:
    """Append the log's new dates to the threshold history, then write and return ``flags`` for all predictions.

    A date's threshold is the mean of the previous ``periods`` entries; if there are none, the served flag is kept.
    When a threshold applies, a prediction with no score is flagged. History entries are immutable, so the log
    should end with a complete day.
    """
    columns = (
        "log_id",
        f"{utc_date('logged_at')} AS log_date",
        "score",
        "prediction",
        "actual AS label",
    )
    predictions = materialize(prediction_log.selectExpr(*columns).distinct())
    min_cost_thresholds = adaptive_threshold(
        predictions, "log_date", periods, costs
    ).select("log_date", "cost_threshold")
    store.write(
        **{
            HISTORY_TABLE: min_cost_thresholds.join(
                store.log(HISTORY_TABLE, min_cost_thresholds.limit(0)),
                "log_date",
                "left_anti",
            )
        }
    )

    # The unpartitioned windows below process only one row per calendar day.
    trailing_window = f"OVER (ORDER BY log_date ROWS {periods - 1} PRECEDING)"
    moving_averages = store.log(HISTORY_TABLE).selectExpr(
        "log_date + 1 AS log_date",
        f"struct(count(*) {trailing_window} AS n, avg(cost_threshold) {trailing_window} AS level) AS mean",
    )
    dates = (
        predictions.select("log_date")
        .distinct()
        .join(moving_averages, "log_date", "full")
    )
    effective_thresholds = materialize_lookup(
        dates.selectExpr(
            "log_date", "last(mean, true) OVER (ORDER BY log_date) AS held"
        ).selectExpr(
            "log_date", "coalesce(held.n, 0) AS n_history", "held.level AS threshold"
        )
    )
    is_flagged = (
        f"coalesce({finite_or_null('score')} >= threshold - {double(MARGIN)}, true)"
    )
    flags = predictions.join(effective_thresholds, "log_date").selectExpr(
        "*", f"IF(threshold IS NULL, prediction, {is_flagged}) AS flagged"
    )
    latest_average = moving_averages.orderBy(F.desc("log_date")).limit(1)
    next_threshold = latest_average.selectExpr(
        "log_date AS in_force_from", "mean.n AS n_history", "mean.level AS threshold"
    )
    return store.write(flags=flags, next_threshold=next_threshold).latest("flags")


def daily_costs(flags: DataFrame, costs: CostConfig = CostConfig()) -> DataFrame:
    """Aggregate ``apply_daily_thresholds`` output by date: error counts, their cost, and the served flags' cost."""

    def build_cost_expr(flag_column: str) -> str:
        return f"""{double(costs.false_positive_cost)} * count_if({flag_column} AND label = 0)
            + {double(costs.false_negative_cost)} * count_if(NOT {flag_column} AND label = 1)"""

    return flags.groupBy("log_date", "n_history", "threshold").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(flagged) AS n_flagged"),
        F.expr("count_if(flagged AND label = 0) AS false_positives"),
        F.expr("count_if(NOT flagged AND label = 1) AS false_negatives"),
        F.expr(f"{build_cost_expr('flagged')} AS total_cost"),
        F.expr(f"{build_cost_expr('prediction')} AS served_cost"),
    )
