"""DuckDB reference queries for the monitoring jobs."""

from tillguard.plans.inputs_sql import PREDICTIONS_CTE, auprc, histogram


def _window_ctes(condition: str = "true") -> str:
    return f"""{PREDICTIONS_CTE},
    numbered AS (
        SELECT *, row_number() OVER (ORDER BY logged_at, log_id) AS place, (place - 1) // 1000 AS window_no
        FROM predictions WHERE {condition}),
    windows AS (SELECT *, count(*) OVER (PARTITION BY window_no) < 1000 AS is_open FROM numbered)"""


def _feature_values(source: str, *keys: str) -> str:
    keys_sql = "".join(f"{key}, " for key in keys)
    return f"""(SELECT {keys_sql} key AS feature, value
        FROM (SELECT {keys_sql} unnest(map_entries(features), recursive := true) FROM {source}) WHERE isfinite(value))"""


_BASELINE_AUPRC = f"(SELECT auprc FROM {auprc('baseline_rows')})"

_DRIFT_TEST_CTES = f"""{_window_ctes()},
closed AS (SELECT window_no, max(logged_at) AS closed_at FROM windows WHERE NOT is_open GROUP BY ALL),
pooled AS (
    SELECT window_no, feature, value, 1 AS live FROM {_feature_values("windows WHERE NOT is_open", "window_no")}
    UNION ALL SELECT window_no, feature, value, 0 FROM closed, {_feature_values("baseline_rows")}),
gaps AS (
    SELECT window_no, feature, (sum(live) OVER whole)::BIGINT AS n_window,
           (sum(1 - live) OVER whole)::BIGINT AS n_baseline,
           abs(sum(live) OVER so_far / n_window - sum(1 - live) OVER so_far / n_baseline) AS gap
    FROM pooled WINDOW whole AS (PARTITION BY window_no, feature), so_far AS (whole ORDER BY value)),
tests AS (
    SELECT * EXCLUDE (l), IF(l < 0.2, 1, least(1, greatest(0,
               2 * list_sum([pow(-1, j - 1) * exp(-2 * j * j * l * l) FOR j IN range(1, 101)])))) AS p_value
    FROM (SELECT window_no, feature, n_window, n_baseline, max(gap) AS ks_statistic,
                 max(gap) * sqrt(n_window * n_baseline / (n_window + n_baseline)) AS l
          FROM gaps WHERE n_window > 0 AND n_baseline > 0 GROUP BY 1, 2, 3, 4))"""

STATUS_CTES = f"""{_DRIFT_TEST_CTES},
status AS (
    SELECT window_no, closed_at, drift_score,
           window_no > 0 AND coalesce(min(drift_score) OVER (ORDER BY window_no ROWS 9 PRECEDING) < 0.05, false)
               AS drift_detected
    FROM closed LEFT JOIN (SELECT window_no, avg(p_value) AS drift_score FROM tests GROUP BY ALL) USING (window_no)),
performance AS (
    SELECT window_no, coalesce(n_rows, 0) AS n_labelled, coalesce(n_frauds, 0) AS n_frauds, auprc,
           baseline_auprc, baseline_auprc - auprc AS auprc_drop, coalesce(auprc_drop > 0.1, false) AS degraded
    FROM (SELECT *, {_BASELINE_AUPRC} AS baseline_auprc FROM closed)
    LEFT JOIN {auprc("windows", "window_no")} USING (window_no))"""

ALERTS_CTES = f"""RECURSIVE {STATUS_CTES},
raised AS MATERIALIZED (
    SELECT place, log_id, logged_at, epoch_us(logged_at) AS micros, s.window_no, auprc_drop,
           place % 1000 = 0 AND degraded AS on_performance
    FROM numbered JOIN (FROM status JOIN performance USING (window_no)) s ON s.window_no = place // 1000 - 1
    WHERE on_performance OR drift_detected),
emitted AS (
    SELECT min(place) AS place, min(micros) AS micros FROM raised
    UNION ALL
    SELECT min(r.place), min(r.micros) FROM emitted e JOIN raised r ON r.micros > e.micros + 3600000000
    HAVING count(*) > 0),
alerts AS (
    SELECT log_id, logged_at, window_no,
           IF(on_performance, 'Performance Degradation', 'Data Drift Detected') AS alert_type,
           IF(on_performance, auprc_drop, NULL) AS auprc_drop, on_performance AND auprc_drop > 0.2 AS retrain
    FROM raised SEMI JOIN emitted USING (place))"""

BASELINE_DISTRIBUTIONS = f"""
SELECT feature, value AS feature_value, count(*) AS n_rows,
       sum(count(*)) OVER (PARTITION BY feature ORDER BY value) / sum(count(*)) OVER (PARTITION BY feature)
           AS cum_share,
       {_BASELINE_AUPRC} AS baseline_auprc
FROM {_feature_values("baseline_rows")} GROUP BY feature, value
"""

DRIFT_TESTS = f"WITH {_DRIFT_TEST_CTES} FROM tests"

DRIFT_STATUS = f"WITH {STATUS_CTES} FROM status"

PERFORMANCE_DROPS = f"WITH {STATUS_CTES} FROM performance"

# Alerts, excluding their JSON details.
ALERT_METRICS = f"WITH {ALERTS_CTES} FROM alerts"

HEALTH_REPORT = f"""
WITH {ALERTS_CTES}, recent AS (FROM status ORDER BY window_no DESC LIMIT 10)
FROM (SELECT count(*) AS n_windows FROM status),
     (SELECT last(drift_score ORDER BY window_no) AS current_drift_score,
             coalesce(last(drift_detected ORDER BY window_no), false) AS drift_detected,
             IF(count(drift_score) > 1, regr_slope(drift_score, window_no), NULL) AS drift_trend FROM recent),
     (SELECT last(auprc ORDER BY window_no) AS latest_auprc, last(auprc_drop ORDER BY window_no) AS latest_auprc_drop
      FROM performance WHERE auprc IS NOT NULL),
     (SELECT coalesce(list(log_id ORDER BY logged_at DESC)[:10], []) AS recent_alert_ids,
             coalesce(list(alert_type ORDER BY logged_at DESC)[:10], []) AS recent_alert_types FROM alerts),
     (SELECT count(*) > 0 AS retrain_recommended FROM alerts SEMI JOIN recent USING (window_no) WHERE retrain)
"""

AUPRC_HISTORY = f"""
WITH {_window_ctes("label IN (0, 1)")}
SELECT window_no AS chunk_no, n_rows, n_frauds, max(logged_at) AS ended_at, auprc
FROM windows JOIN {auprc("windows", "window_no")} USING (window_no) GROUP BY ALL
"""

SCORE_HISTOGRAMS = f"""
WITH {_window_ctes()},
ranged AS (SELECT window_no, is_open, score AS value, min(score) OVER (PARTITION BY window_no) AS lo,
                  max(score) OVER (PARTITION BY window_no) AS hi FROM windows)
SELECT window_no, bin_no, is_open, bin_low, bin_high, n_rows FROM ({histogram("ranged", "window_no, is_open")})
"""

RECENT_LATENCY = """
SELECT count(*) AS transactions_processed, avg(latency_ms) AS mean_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms, quantile_cont(latency_ms, 0.99) AS p99_latency_ms
FROM (SELECT DISTINCT logged_at, log_id, latency_ms FROM prediction_log
      WHERE error_text IS NULL AND isfinite(latency_ms)
      ORDER BY logged_at DESC, log_id DESC LIMIT 1000)
"""
