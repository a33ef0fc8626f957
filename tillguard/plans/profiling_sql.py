"""DuckDB reference queries for the profiling jobs."""

from tillguard.plans.inputs_sql import SUMMARY_AGGREGATES, histogram
from tillguard.sources.tables import NUMERIC_COLUMNS

_CLASS_VALUES_CTE = f"""class_values AS (
    SELECT label, feature, value FROM training_rows UNPIVOT (value FOR feature IN ({", ".join(NUMERIC_COLUMNS)}))
    WHERE label IN (0, 1) AND isfinite(value))"""

_TOP_CORRELATIONS_CTE = """strongest AS (
    SELECT feature,
           row_number() OVER (ORDER BY abs_correlation DESC, try_cast(feature[2:] AS INT))::INT AS feature_rank,
           abs_correlation
    FROM (SELECT feature, abs(corr(value, label)) AS abs_correlation FROM class_values WHERE feature LIKE 'v%'
          GROUP BY ALL HAVING min(value) < max(value) AND min(label) < max(label))
    QUALIFY feature_rank <= 6)"""

MISSING_COUNTS = """
SELECT column_name, count(*) AS n_missing
FROM (SELECT COLUMNS(*)::DOUBLE FROM training_rows) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
WHERE isfinite(value) IS NOT TRUE GROUP BY ALL
"""

_IMPUTED_EXPRS = [
    f"IF(isfinite({c}), {c}, median({c}) FILTER (isfinite({c})) OVER ()) AS {c}"
    for c in NUMERIC_COLUMNS
]
MEDIAN_IMPUTED_ROWS = (
    f"SELECT row_id, {', '.join(_IMPUTED_EXPRS)}, label FROM training_rows"
)

CLASS_DISTRIBUTION = """
SELECT label, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM training_rows) AS percent_of_rows
FROM training_rows WHERE label IS NOT NULL GROUP BY label
"""

CLASS_HISTOGRAMS = f"""
WITH {_CLASS_VALUES_CTE},
ranged AS (SELECT *, min(value) OVER (PARTITION BY feature) AS lo, max(value) OVER (PARTITION BY feature) AS hi
           FROM class_values WHERE feature IN ('amount', 'elapsed_s'))
{histogram("ranged", "feature, label")}
"""

LABEL_CORRELATIONS = f"WITH {_CLASS_VALUES_CTE}, {_TOP_CORRELATIONS_CTE} FROM strongest"

CLASS_BOX_PLOTS = f"""
WITH {_CLASS_VALUES_CTE}, {_TOP_CORRELATIONS_CTE},
boxes AS (SELECT feature, label, {SUMMARY_AGGREGATES} FROM class_values SEMI JOIN strongest USING (feature) GROUP BY ALL)
SELECT feature, label, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
      FROM class_values JOIN boxes USING (feature, label))
GROUP BY ALL
"""

CLASS_SUMMARIES = f"WITH {_CLASS_VALUES_CTE} SELECT label, feature, {SUMMARY_AGGREGATES} FROM class_values GROUP BY ALL"

TIME_AMOUNT_COUNTS = """
SELECT label, floor(elapsed_s / 3600)::BIGINT AS hour_no, coalesce(power + 3, 0)::INT AS amount_bin, count(*) AS n_rows
FROM (FROM training_rows WHERE label IN (0, 1) AND isfinite(elapsed_s) AND isfinite(amount))
ASOF LEFT JOIN (SELECT power, ('1e' || power)::DOUBLE AS edge FROM range(-2, 309) powers(power)) ON amount >= edge
GROUP BY ALL
"""
