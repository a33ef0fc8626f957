"""Confusion counts at every threshold, and the area under the precision-recall curve (AUPRC)."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.functions.numeric import (
    EPSILON,
    overflow_amount,
    round_to_cents,
    is_finite,
    ratio_or_zero,
    text,
)
from tillguard.operators.folds import Sum
from tillguard.operators.ordering import (
    HotKeyBlocks,
    aggregate_by_keys,
    with_running_aggregates,
    with_range_number,
)
from tillguard.operators.sampling import IS_LABELLED
from tillguard.runtime import create_local_df

IS_USABLE = f"({is_finite('score')} AND {IS_LABELLED})"

# Number of fraud score quantile bins used to estimate AUPRC.
ESTIMATE_BINS = 2_000


def unpivot_model_scores(
    scores: DataFrame, models: Sequence[str], *keys: str
) -> DataFrame:
    """Unpivot the labelled rows from one score column per model into ``model_name`` and ``score``."""
    stack_args = ", ".join(f"{text(model)}, {model}" for model in models)
    stack_expr = f"stack({len(models)}, {stack_args}) AS (model_name, score)"
    return scores.filter(IS_LABELLED).selectExpr(*keys, "label", stack_expr)


def score_curve(
    scored_df: DataFrame,
    keys: Sequence[str] = (),
    amount: str | None = None,
    small_groups: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Compute metrics per group, using each distinct score as a ``threshold`` that flags rows at or above it.

    The result has the confusion counts, ``precision``, ``recall`` and ``f1``. If ``amount`` is given, it also
    has ``missed_cents``, the total amount of the false negatives. Set ``small_groups`` if every group has a
    bounded size, to skip hot key detection. Set ``stored`` if the input is cheap to read, so that it can be
    aggregated in tasks of bounded size regardless of score cardinality.
    """
    return _counts_by_score(
        scored_df, keys, amount, small_groups, stored=stored
    ).filter("frauds_at + others_at > 0")


def average_precision(
    scored_df: DataFrame,
    keys: Sequence[str] = (),
    small_groups: bool = False,
    weight: str = "",
    stored: bool = False,
) -> DataFrame:
    """Return ``n_rows``, ``n_frauds`` and ``auprc`` per group, including groups with no usable rows.

    ``weight`` names an optional sample weight column. See ``score_curve`` for ``small_groups`` and ``stored``.
    """
    return area_under_pr_curve(
        _counts_by_score(scored_df, keys, None, small_groups, weight, stored), keys
    )


def area_under_pr_curve(curve: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute step-wise AUPRC, with tied scores grouped and no interpolation. Null if there are no frauds."""
    return curve.groupBy(*keys).agg(
        F.expr("coalesce(sum(frauds_at + others_at), 0) AS n_rows"),
        F.expr("coalesce(sum(frauds_at), 0) AS n_frauds"),
        F.expr("try_divide(sum(frauds_at * precision), sum(frauds_at)) AS auprc"),
    )


def estimate_average_precision(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Estimate each model's AUPRC to within 0.01, in two passes that shuffle a fixed number of rows.

    Scores are binned at quantiles of the fraud scores. A score equal to a bin edge gets its own bin,
    so heavily tied scores are handled exactly. Every other bin holds under 0.1% of the frauds, which are
    assigned the midpoint of the best-case and worst-case precision over all orderings within the bin.
    """
    usable_df = unpivot_model_scores(scores, models).filter(IS_USABLE)
    quantiles = f"from_json('{json.dumps([i / ESTIMATE_BINS for i in range(ESTIMATE_BINS + 1)])}', 'array<double>')"
    edges_expr = F.expr(
        f"array_distinct(percentile_approx(score + 0D, {quantiles}, {5 * ESTIMATE_BINS}))"
    )
    model_edges = (
        usable_df.filter("label = 1").groupBy("model_name").agg(edges_expr).collect()
    )
    boundaries = [
        (model, edge, side)
        for model, edges in model_edges
        for edge in edges
        for side in (-1, 1)
    ]
    indexed_df = with_range_number(
        usable_df, "struct(model_name, score, 0 AS side)", boundaries, "odd_on_an_edge"
    )
    binned_df = indexed_df.selectExpr("model_name", "label", "odd_on_an_edge AS score")

    frauds_above = "(true_positives - frauds_at)"
    best_case = ratio_or_zero(
        "true_positives", "true_positives + false_positives - others_at"
    )
    worst_case = f"({frauds_above} + 1) / ({frauds_above} + 1 + false_positives)"
    curve = score_curve(binned_df, ["model_name"], small_groups=True)
    midpoint_curve = curve.withColumn(
        "precision",
        F.expr(f"IF(threshold % 2 = 1, precision, ({best_case} + {worst_case}) / 2)"),
    )
    models_df = create_local_df(
        scores.sparkSession, [(model,) for model in models], "model_name string"
    )
    estimates = models_df.join(
        area_under_pr_curve(midpoint_curve, ["model_name"]), "model_name", "left"
    )
    return estimates.fillna(0, ["n_rows", "n_frauds"]).withColumnRenamed(
        "auprc", "auprc_estimate"
    )


def _counts_by_score(
    scored_df: DataFrame,
    keys: Sequence[str],
    amount: str | None,
    small_groups: bool,
    weight: str = "",
    stored: bool = False,
) -> DataFrame:
    def count_where(condition: str) -> str:
        return (
            f"sum(IF({condition}, {weight}, 0))" if weight else f"count_if({condition})"
        )

    is_fraud, is_non_fraud = (f"{IS_USABLE} AND label = {label}" for label in (1, 0))
    agg_exprs = [
        f"{count_where(is_fraud)} AS frauds_at",
        f"{count_where(is_non_fraud)} AS others_at",
    ]
    below_threshold_aggs = {
        "false_negatives": Sum("frauds_at"),
        "true_negatives": Sum("others_at"),
    }
    if amount:
        agg_exprs.append(
            f"sum(IF({is_fraud}, {round_to_cents(amount)}, NULL)) AS _cents_at"
        )
        agg_exprs.append(
            f"sum(IF({is_fraud}, {overflow_amount(amount)}, 0D)) AS _beyond_at"
        )
        below_threshold_aggs |= {
            "missed_cents": Sum("_cents_at"),
            "missed_beyond_cents": Sum("_beyond_at"),
        }
    threshold_df = scored_df.withColumn(
        "threshold", F.expr(f"IF({IS_USABLE}, score + 0D, 0D)")
    )
    group_keys = [*keys, "threshold"]

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(*map(F.expr, agg_exprs))

    counts = (
        aggregate_by_keys(threshold_df, group_keys, aggregate_counts)
        if stored
        else aggregate_counts(threshold_df)
    )

    window_aggs = {
        "before": below_threshold_aggs,
        "overall": {"_frauds": Sum("frauds_at"), "_others": Sum("others_at")},
    }
    if small_groups:
        totals = HotKeyBlocks(keys, ["threshold"]).scan(counts, **window_aggs)
    else:
        totals = with_running_aggregates(counts, keys, ["threshold"], **window_aggs)
    return (
        totals.selectExpr(
            "*",
            "_frauds - false_negatives AS true_positives",
            "_others - true_negatives AS false_positives",
        )
        .selectExpr(
            "*",
            f"{ratio_or_zero('true_positives', 'true_positives + false_positives')} AS precision",
            f"{ratio_or_zero('true_positives', '_frauds')} AS recall",
        )
        .selectExpr(
            "*", f"2 * precision * recall / (precision + recall + {EPSILON}) AS f1"
        )
        .drop("_frauds", "_others", "_cents_at", "_beyond_at")
    )
