"""Quality filtering: two fixed thresholds, then robust multivariate outlier detection per language and source."""

import string
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.functions.numeric import double
from tillguard.llm.corpus import pack_rows, unpack_rows
from tillguard.llm.covariance import (
    robust_estimates,
    shrinkage_estimate,
    squared_distance,
)
from tillguard.llm.kernels import (
    factorize,
    apply_text_kernel,
    split_words,
    texts_to_bytes,
)
from tillguard.operators.joins import join_lookup
from tillguard.operators.quantiles import column_quantiles
from tillguard.runtime import materialize

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (*BASE_STATISTICS, "n_lines", "n_letters", "n_capitals", "n_digits")
SYMBOLS = "#*$%&|<>"
BASE_FAILED_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Maps each feature expression to its minimum standard deviation. Proportions use the arcsine square root transform,
# so the standard error over n items is 1 / (2 * sqrt(n)) for any proportion. The first three features vary in every
# text, so their scale is estimated and their floor is nominal. The others are 0 in most texts, so a robust half-sample
# fit cannot estimate their scale. Their floor is the standard error for the shortest valid text: 50 words in 4 lines.
AXES = {
    "ln(word_chars / n_words)": 0.005,
    "asin(sqrt(1 - (n_letters + n_digits) / word_chars))": 0.005,
    "asin(sqrt(n_capitals / greatest(1, n_letters)))": 0.005,
    "asin(sqrt(n_digits / word_chars))": 0.07,
    "asin(sqrt(n_repeat_words / n_words))": 0.07,
    "asin(sqrt(n_dup_lines / n_lines))": 0.25,
}

# The cohorts each text is compared with, from broadest to narrowest.
COHORTS = "array('[]', to_json(array(lang)), to_json(array(lang, source)))"

# Short texts have higher variance than long ones, so distances are more heavy-tailed than for Gaussian data.
MAX_DISTANCE = 10.0

# Interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


def score_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS`` of ``text``, ``base_failed``, ``distance`` and ``kept`` for each row.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or if more than half
    its words are in repeated trigrams. Other texts, regardless of length, are kept unless their Mahalanobis
    ``distance`` from the center of their ``lang`` and ``source`` cohort exceeds ``max_distance``.

    Each language and source, including nulls, has its own estimate. It is shrunk towards the language estimate, which
    is shrunk towards the corpus estimate, with stronger shrinkage for smaller cohorts. Texts with identical statistics
    count once, so duplicates cannot dominate the fit. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    scored_df = _with_quality_scores(
        docs.select("doc_id", "lang", "source", "text"), max_distance
    )
    return scored_df.select("doc_id", *STATISTICS, "base_failed", "distance", "kept")


def drop_low_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Return the rows kept by ``score_quality``. Rows are materialized with their statistics and never shuffled."""
    return unpack_rows(
        _with_quality_scores(
            pack_rows(docs, "doc_id", "lang", "source", "text"), max_distance
        ).filter("kept")
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    statistics = apply_text_kernel(
        lambda: _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    stats_df = df.withColumn("counts", statistics).selectExpr(
        "* EXCEPT (text, counts)", "counts.*"
    )
    return stats_df.selectExpr("*", f"{BASE_FAILED_SQL} AS base_failed")


def _with_quality_scores(df: DataFrame, max_distance: float) -> DataFrame:
    features = {
        f"axis_{i}": F.expr(f"IF(base_failed, NULL, {feature_sql})")
        for i, feature_sql in enumerate(AXES)
    }
    features_df = materialize(_with_statistics(df).withColumns(features))
    distinct_df = materialize(
        features_df.filter("NOT base_failed")
        .select("lang", "source", *features)
        .distinct()
    )
    point_sql, floors = _robust_scale_sql(
        column_quantiles(distinct_df, list(features), [0.25, 0.5, 0.75])
    )
    estimates_df = _fit_cohort_estimates(
        distinct_df.selectExpr("lang", "source", f"{point_sql} AS point"), floors
    )
    return (
        join_lookup(features_df, estimates_df, ["lang", "source"], "doc_id")
        .selectExpr(
            "*", f"explode_outer(IF(base_failed, NULL, array({point_sql}))) AS point"
        )
        .selectExpr(
            "*", f"sqrt({squared_distance('point', 'estimate', len(AXES))}) AS distance"
        )
        .selectExpr("*", f"(distance <= {double(max_distance)}) IS TRUE AS kept")
    )


def _robust_scale_sql(
    quartiles: Mapping[str, Sequence[float | None]],
) -> tuple[str, list[float]]:
    """Return SQL for the median-centered, IQR-scaled feature vector, and the rescaled standard deviation floors."""
    scaled_exprs, floors = [], []
    for (name, values), floor in zip(quartiles.items(), AXES.values()):
        q1, median, q3 = (value or 0 for value in values)
        scale = max(floor, (q3 - q1) / NORMAL_IQR)
        scaled_exprs.append(f"({name} - {double(median)}) / {double(scale)}")
        floors.append(floor / scale)
    return f"array({', '.join(scaled_exprs)})", floors


def _fit_cohort_estimates(df: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Fit a robust shrinkage ``estimate`` for each ``lang`` and ``source``."""
    estimates_df = robust_estimates(
        materialize(df.selectExpr(f"explode({COHORTS}) AS cohort", "point")), floors
    )
    hierarchy_df = (
        df.select("lang", "source")
        .distinct()
        .selectExpr("*", f"posexplode({COHORTS}) AS (depth, cohort)")
    )
    nested_col = F.expr(
        "sort_array(collect_list(struct(depth, n_points, estimate))) AS nested"
    )
    grouped_df = (
        join_lookup(hierarchy_df, estimates_df, ["cohort"], "lang, source", "inner")
        .groupBy("lang", "source")
        .agg(nested_col)
    )
    return grouped_df.select(
        "lang", "source", shrinkage_estimate("nested").alias("estimate")
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words, word_rows = split_words(texts)
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_rows = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    line_ids = factorize(
        factorize(lines.flatten().filter(is_nonblank)) * len(texts) + line_rows
    )
    is_duplicate_line = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0

    rows_by_stat = {
        "n_words": word_rows,
        "n_repeat_words": word_rows[_in_repeated_trigram(factorize(words), word_rows)],
        "n_lines": line_rows,
        "n_dup_lines": line_rows[is_duplicate_line],
    }
    counts = {
        name: np.bincount(rows, minlength=len(texts))
        for name, rows in rows_by_stat.items()
    } | _count_characters(texts)
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _in_repeated_trigram(word_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    ngram_ids = rows[starts]
    for offset in range(3):
        ngram_ids = factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = (
        True
    )
    return is_repeated


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count characters by class using their leading UTF-8 byte. Non-ASCII characters count as lowercase letters."""
    other, ignored, symbol, digit, uppercase, lowercase = classes = range(6)
    byte_classes = np.full(256, other, np.int32)
    byte_classes[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = ignored
    byte_classes[[*SYMBOLS.encode()]] = symbol
    byte_classes[[*string.digits.encode()]] = digit
    byte_classes[[*string.ascii_uppercase.encode()]] = uppercase
    byte_classes[[*string.ascii_lowercase.encode(), *range(0xC0, 0x100)]] = lowercase
    data, offsets = texts_to_bytes(texts)
    bins = (
        np.repeat(
            np.arange(len(texts), dtype=np.int32) * len(classes), np.diff(offsets)
        )
        + byte_classes[data]
    )
    counts = (
        np.bincount(bins, minlength=len(classes) * len(texts))
        .reshape(-1, len(classes))
        .T.copy()
    )
    return {
        "word_chars": counts.sum(axis=0) - counts[ignored],
        "n_symbols": counts[symbol],
        "n_letters": counts[uppercase] + counts[lowercase],
        "n_capitals": counts[uppercase],
        "n_digits": counts[digit],
    }
