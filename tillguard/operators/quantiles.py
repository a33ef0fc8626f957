"""Exact order statistics in two passes, without sorting the table.

Spark's exact ``percentile`` holds all distinct values of a group in one task. Here the first pass
uses a quantile sketch to bracket each target rank. The second pass only counts the values outside the
brackets and retains the few inside them, so only a small fraction of the rows is shuffled.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.functions.numeric import double, to_fraction, is_finite, text
from tillguard.operators.folds import Sum
from tillguard.operators.ordering import HotKeyBlocks, with_running_aggregates
from tillguard.runtime import materialize_lookup

SKETCH_ACCURACY = 2_000

# A bracket extends three times the sketch's relative error on each side. Groups too small for
# this margin to cover any extra ranks retain all their values.
BRACKET_MARGIN = 3 / SKETCH_ACCURACY
SMALL_GROUP_THRESHOLD = 2 * SKETCH_ACCURACY

# Above this group size, even the bracketed values (about 0.3% per rank) are too many for one task.
LARGE_GROUP = 50_000_000

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


class Rank(NamedTuple):
    """A zero-based rank. ``place`` is SQL in terms of ``n_values`` and must be within 2 of ``share * n_values``."""

    share: float
    place: str


def unpivot_features(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (``feature``, ``value``) rows, keeping only finite values."""
    names = ", ".join(map(text, columns))
    values = ", ".join(f"double({column})" for column in columns)
    exploded_df = df.selectExpr(
        *keys, f"posexplode(array({values})) AS (_place, value)"
    )
    unpivoted_df = exploded_df.selectExpr(
        *keys, f"array({names})[_place] AS feature", "value"
    )
    return unpivoted_df.filter(is_finite("value"))


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Rank],
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_values``, the ``value`` at each rank (null if out of range) and ``extra_aggs`` for each group.

    ``extra_aggs`` are additional aggregates computed in the first pass. Keys and values must not be null.
    """
    fractions = sorted({rank.share for rank in ranks.values()})
    bounds = [
        min(1, max(0, fraction + sign * BRACKET_MARGIN))
        for fraction in fractions
        for sign in (-1, 1)
    ]
    sketch_expr = f"percentile_approx(double(value), array({', '.join(map(double, bounds))}), {SKETCH_ACCURACY})"
    aggregates = ["count(*) AS n_values", f"{sketch_expr} AS _edges", *extra_aggs]
    group_stats_df = materialize_lookup(df.groupBy(*keys).agg(*map(F.expr, aggregates)))

    brackets = [
        (f"_edges[{2 * i}]", f"_edges[{2 * i + 1}]") for i in range(len(fractions))
    ]
    in_bracket = " OR ".join(
        f"double(value) BETWEEN {low} AND {high}" for low, high in brackets
    )
    gap_index = " + ".join(f"int(double(value) > {high})" for _, high in brackets)
    counts_df = (
        df.join(group_stats_df.select(*keys, "n_values", "_edges"), list(keys))
        .selectExpr(
            "*",
            f"{gap_index} AS _gap",
            f"IF(n_values <= {SMALL_GROUP_THRESHOLD} OR {in_bracket}, value, NULL) AS _kept",
        )
        .groupBy(*keys, "n_values", "_gap", "_kept")
        .agg(F.expr("count(*) AS _size"), F.expr("min(value) AS _first"))
    )
    running_count = {"_below": Sum("_size")}
    if group_stats_df.filter(f"n_values > {LARGE_GROUP}").isEmpty():
        ranked_df = HotKeyBlocks(keys, ["_first"]).scan(counts_df, before=running_count)
    else:
        ranked_df = with_running_aggregates(
            counts_df, keys, ["_first"], before=running_count
        )

    value_or_error = "coalesce(_kept, raise_error('a rank fell outside its bracket'))"
    rank_exprs = [
        f"max(IF(({rank.place}) - _below BETWEEN 0 AND _size - 1, {value_or_error}, NULL)) AS {name}"
        for name, rank in ranks.items()
    ]
    result_df = ranked_df.groupBy(*keys, "n_values").agg(*map(F.expr, rank_exprs))
    return (
        result_df.join(group_stats_df.drop("n_values", "_edges"), list(keys))
        if extra_aggs
        else result_df
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float | Fraction],
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles of ``value`` per group, interpolating linearly at ``probability * (n - 1)``."""
    ranks, quantile_exprs = {}, []
    for name, probability in probabilities.items():
        numerator, denominator = to_fraction(probability).as_integer_ratio()
        scaled_rank = f"(CAST(n_values - 1 AS DECIMAL(20, 0)) * {numerator})"
        low, high = f"_below_{name}", f"_above_{name}"
        ranks[low] = Rank(float(probability), f"{scaled_rank} div {denominator}")
        ranks[high] = Rank(
            float(probability), f"({scaled_rank} + {denominator - 1}) div {denominator}"
        )
        weight = f"(double({scaled_rank} % {denominator}) / {denominator})"
        quantile_exprs.append(f"{low} + ({high} - {low}) * {weight} AS {name}")
    return (
        values_at_ranks(df, keys, ranks, extra_aggs)
        .selectExpr("*", *quantile_exprs)
        .drop(*ranks)
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float | Fraction]
) -> dict[str, list[float | None]]:
    """Return exact quantiles of each column's finite values. Quantiles are None if a column has no finite values."""
    named_probs = {
        f"share_{i}": probability for i, probability in enumerate(probabilities)
    }
    rows = (
        quantiles(unpivot_features(df, columns), ["feature"], named_probs)
        .select("feature", *named_probs)
        .collect()
    )
    return {column: [None] * len(probabilities) for column in columns} | {
        row[0]: list(row[1:]) for row in rows
    }


def describe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of ``value`` per group."""
    extra_aggs = [
        "avg(value) AS mean_value",
        "stddev_samp(value) AS std_value",
        "min(value) AS min_value",
        "max(value) AS max_value",
    ]
    return quantiles(df, keys, QUARTILES, extra_aggs).select(
        *keys,
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )
