"""DuckDB reference queries for the feature engineering jobs."""

from tillguard.features.patterns import PERCENTILES, ROLLING_FIGURES, WINDOWS_S
from tillguard.plans.inputs_sql import CARD_INPUTS_CTE, PAYMENTS_CTE
from tillguard.sources.tables import COMPONENTS

_HOUR_OF_DAY = "((floor(elapsed_s / 3600) % 24 + 24) % 24)::INT"

_TIMELINE_CTE = """timeline AS (
    SELECT row_id, elapsed_s, amount, row_number() OVER (ORDER BY elapsed_s, row_id) AS place
    FROM training_rows WHERE isfinite(elapsed_s) AND isfinite(amount))"""

_ROLLING_CTES = """spans AS (SELECT *, unnest([1800, 3600, 86400]) AS window_s FROM timeline),
ending_at AS (
    SELECT p.place + 1 AS place, window_s, count(*) AS tx_count,
           IF(min(h.amount) = max(h.amount), min(h.amount), favg(h.amount)) AS amount_mean,
           stddev_samp(h.amount) * (min(h.amount) < max(h.amount))::INT AS amount_std,
           min(h.amount) AS amount_min, max(h.amount) AS amount_max
    FROM spans p JOIN timeline h ON h.place <= p.place AND h.elapsed_s > p.elapsed_s - window_s
    GROUP BY ALL),
rolling AS (
    SELECT row_id, window_s, tx_count, amount_mean, amount_std, amount_min, amount_max,
           (amount - amount_mean) / (amount_std + 1e-8) AS amount_deviation,
           amount / nullif(amount_mean + 1e-8, 0) AS amount_ratio
    FROM spans LEFT JOIN ending_at USING (place, window_s))"""

_AMOUNT_DIFFS_CTE = """steps AS (
    SELECT row_id, amount - b AS amount_diff, (amount - b) / nullif(b + 1e-8, 0) AS amount_diff_pct,
           (amount - b) - (b - c) AS amount_acceleration
    FROM (SELECT *, lag(amount) OVER (ORDER BY place) AS b, lag(amount, 2) OVER (ORDER BY place) AS c FROM timeline))"""


def _interpolated_quantile(numerator: int, denominator: int) -> str:
    """Build SQL for a linearly interpolated quantile of the sorted list ``amounts``, exact between equal values."""
    scaled_index = f"({numerator} * (len(amounts) - 1))"
    lower = f"amounts[{scaled_index} // {denominator} + 1]"
    upper = f"amounts[({scaled_index} + {denominator - 1}) // {denominator} + 1]"
    return f"{lower} + ({upper} - {lower}) * ({scaled_index} % {denominator} / {denominator})"


def _percentile_flags(source: str) -> str:
    amounts = f"(SELECT list(amount ORDER BY amount) AS amounts FROM {source} WHERE isfinite(amount))"
    return ", ".join(
        f"(amount > (SELECT {_interpolated_quantile(percentile, 100)} FROM {amounts}))::INT AS above_{percentile}th_percentile"
        for percentile in PERCENTILES
    )


CALENDAR_FEATURES = f"""
SELECT row_id, {_HOUR_OF_DAY} AS hour_of_day, ((floor(elapsed_s / 86400) % 7 + 13) % 7)::INT AS day_of_week,
       (day_of_week >= 5)::INT AS is_weekend, (hour_of_day <= 5)::INT AS unusual_hour,
       sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
       sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos
FROM (SELECT row_id, IF(isfinite(elapsed_s), elapsed_s, NULL) AS elapsed_s FROM training_rows)
"""

BUCKET_VELOCITIES = """
SELECT row_id, count(*) OVER (PARTITION BY floor(elapsed_s / 1800)) AS bucket_count_1800s,
       count(*) OVER (PARTITION BY floor(elapsed_s / 3600)) AS bucket_count_3600s,
       elapsed_s - lag(elapsed_s) OVER (ORDER BY elapsed_s, row_id) AS time_since_last
FROM training_rows WHERE isfinite(elapsed_s)
"""

HOURLY_DEVIATIONS = f"""
WITH {_TIMELINE_CTE}
SELECT row_id, {_HOUR_OF_DAY} AS hour_of_day, avg(amount) OVER (PARTITION BY {_HOUR_OF_DAY}) AS hour_mean,
       (amount - hour_mean) / nullif(hour_mean, 0) AS amount_hour_deviation
FROM timeline
"""

ROLLING_AMOUNTS = f"WITH {_TIMELINE_CTE}, {_ROLLING_CTES} FROM rolling"

PERCENTILE_FLAGS = f"SELECT row_id, {_percentile_flags('training_rows')} FROM training_rows WHERE isfinite(amount)"

AMOUNT_CHANGES = f"WITH {_TIMELINE_CTE}, {_AMOUNT_DIFFS_CTE} FROM steps"

_WINDOW_PIVOT_EXPRS = [
    f"max({stat}) FILTER (window_s = {window_s}) AS {stat}_{window_s}s"
    for window_s in WINDOWS_S
    for stat in ROLLING_FIGURES
]
PATTERN_FEATURES = f"""
WITH {_TIMELINE_CTE}, {_ROLLING_CTES}, {_AMOUNT_DIFFS_CTE},
wide AS (SELECT row_id, {", ".join(_WINDOW_PIVOT_EXPRS)} FROM rolling GROUP BY row_id)
SELECT coalesce(COLUMNS(*), 0) FROM (
    SELECT wide.*, {_percentile_flags("timeline")}, steps.* EXCLUDE (row_id),
           (amount > amount_mean_3600s + 2 * amount_std_3600s + 1e-9)::INT AS is_amount_spike,
           (tx_count_1800s > avg(tx_count_1800s) OVER () + 2 * stddev_samp(tx_count_1800s) OVER ())::INT
               AS is_rapid_sequence
    FROM wide JOIN timeline USING (row_id) JOIN steps USING (row_id))
"""

CARD_FEATURES = f"WITH {PAYMENTS_CTE}, {CARD_INPUTS_CTE} SELECT * EXCLUDE (amount, epoch_s, hour_of_day) FROM card_inputs"

_STANDARDISED_EXPRS = [
    f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1) AS {c}"
    for c in COMPONENTS
]
SCALED_FEATURES = f"""
SELECT row_id, {", ".join(_STANDARDISED_EXPRS)},
       (amount - median(amount) OVER ())
           / coalesce(nullif(quantile_cont(amount, 0.75) OVER () - quantile_cont(amount, 0.25) OVER (), 0), 1)
           AS amount_scaled
FROM (SELECT IF(isfinite(COLUMNS(*)::DOUBLE), COLUMNS(*), NULL) FROM training_rows)
"""

AMOUNT_SEGMENTS = f"""
SELECT row_id,
       CASE WHEN amount <= low_edge THEN 'low' WHEN amount <= high_edge THEN 'medium' ELSE 'high' END AS segment,
       low_edge, high_edge
FROM training_rows,
     (SELECT {_interpolated_quantile(1, 3)} AS low_edge, {_interpolated_quantile(2, 3)} AS high_edge
      FROM (SELECT list(amount ORDER BY amount) AS amounts FROM training_rows WHERE isfinite(amount)))
WHERE isfinite(amount)
"""
