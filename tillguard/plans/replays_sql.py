"""DuckDB reference queries that compute the streaming jobs' final results in batch over full tables."""

from tillguard.plans.ingestion_sql import REQUESTS_CTES
from tillguard.plans.inputs_sql import (
    CARD_INPUTS_CTE,
    HOUR_OF_DAY,
    LIVE_INPUTS,
    PAYMENTS_CTE,
    HISTORY_AGGREGATES,
    forest_score_ctes,
    utc_date,
)
from tillguard.plans.investigation_sql import FEEDBACK_ENTRIES_CTE
from tillguard.plans.monitoring_sql import ALERTS_CTES, STATUS_CTES


def _card_history_ctes(source: str, id_column: str) -> str:
    return f"""arrivals AS (
        SELECT *, row_number() OVER by_arrival AS place,
               coalesce(epoch_s - lag(epoch_s) OVER by_arrival, 0) AS since_last_s
        FROM {source} WHERE card_id IS NOT NULL
        WINDOW by_arrival AS (PARTITION BY card_id ORDER BY received_at, {id_column})),
    recalled AS (
        SELECT *, {HOUR_OF_DAY} AS hour_of_day FROM (
            SELECT p.{id_column}, p.card_id, p.amount, p.epoch_s, {HISTORY_AGGREGATES}
            FROM arrivals p LEFT JOIN arrivals h ON h.card_id = p.card_id
                AND h.place BETWEEN p.place - 10000 AND p.place - 1
                AND h.epoch_s BETWEEN p.epoch_s - 86400 AND p.epoch_s
            GROUP BY ALL))"""


_RESPONSES_CTES = f"""RECURSIVE {REQUESTS_CTES}, {_card_history_ctes("requests", "request_id")},
{forest_score_ctes("recalled", "request_id", LIVE_INPUTS, "live")},
answers AS (
    SELECT request_id, received_at, card_id, amount, score, coalesce(is_fraud, true) AS is_fraud, error_reason
    FROM requests LEFT JOIN scores USING (request_id))"""

# Scoring responses, excluding the measured latency.
SCORING_RESPONSES = (
    f"WITH {_RESPONSES_CTES} SELECT * EXCLUDE (received_at) FROM answers"
)

# Responses as scored by the original detector, plus the detector expected to serve each request.
DETECTOR_UPDATE_RESPONSES = f"""
WITH {_RESPONSES_CTES}
SELECT request_id,
       IF(2 * row_number() OVER (ORDER BY received_at, request_id) <= count(*) OVER (), 'live', 'retrained')
           AS detector,
       txn_count, amount_mean, amount_std, since_last_s, merchant_count, score, is_fraud, error_reason
FROM answers LEFT JOIN recalled USING (request_id)
"""

DAILY_AUDIT = f"""
WITH {_RESPONSES_CTES}
SELECT {utc_date("received_at")} AS received_date, count(*) AS n_entries, count(*) AS n_requests,
       count(error_reason) AS n_errors, count(*) FILTER (is_fraud) AS n_flagged, fsum(amount) AS amount_sum,
       avg(score) AS score_mean
FROM answers GROUP BY ALL
"""

CARD_FEATURES_ON_ARRIVAL_SQL = f"""
WITH {PAYMENTS_CTE}, {_card_history_ctes("payments", "txn_id")} SELECT * EXCLUDE (amount, epoch_s, hour_of_day) FROM recalled
"""

PAYMENT_VOLUMES_SQL = """
SELECT window_s, epoch_s - (epoch_s % window_s + window_s) % window_s AS bucket_start_s,
       count(DISTINCT txn_id) AS n_txns
FROM card_txns, (VALUES (1800), (3600)) widths(window_s) WHERE epoch_s IS NOT NULL GROUP BY ALL
"""

UPDATE_SIGNALS_SQL = f"""
WITH {FEEDBACK_ENTRIES_CTE}
SELECT batch_no, first(feedback_id ORDER BY submitted_at, feedback_id) AS first_feedback_id,
       last(feedback_id ORDER BY submitted_at, feedback_id) AS last_feedback_id,
       max(submitted_at) AS triggered_at, count(DISTINCT case_id) AS n_cases
FROM entries GROUP BY batch_no HAVING count(*) = 100
"""

WINDOW_OUTCOMES_SQL = f"""
WITH {ALERTS_CTES}
SELECT status.*, auprc, performance.auprc_drop, count(log_id) AS n_alerts, coalesce(bool_or(retrain), false) AS retrain
FROM status JOIN performance USING (window_no) LEFT JOIN alerts USING (window_no) GROUP BY ALL
"""

REVISED_WINDOW_METRICS_SQL = f"""
WITH prediction_log AS (
    SELECT * REPLACE (coalesce(late, actual) AS actual), late + actual = 1 AS is_corrected
    FROM main.prediction_log LEFT JOIN (
        SELECT log_id, last(actual ORDER BY labelled_at, label_id) AS late
        FROM late_labels WHERE actual IN (0, 1) GROUP BY ALL) USING (log_id)),
{STATUS_CTES}
SELECT window_no, n_labelled, n_frauds, count(late) AS n_late, count(*) FILTER (is_corrected) AS n_corrected,
       auprc, auprc_drop, degraded, coalesce(auprc_drop > 0.2, false) AS retrain_due
FROM performance JOIN windows USING (window_no) GROUP BY ALL
"""

_ROUNDED_INPUTS = (
    "MAP {"
    + ", ".join(f"'{name}': round({name}::DOUBLE, 6)" for name in LIVE_INPUTS)
    + "} AS features"
)

LIVE_DRIFT_TESTS_SQL = f"""
WITH RECURSIVE {PAYMENTS_CTE}, {CARD_INPUTS_CTE}, {forest_score_ctes("card_inputs", "txn_id", LIVE_INPUTS, "live")},
baseline_rows AS MATERIALIZED (
    SELECT {_ROUNDED_INPUTS}, round(score, 9) AS score, label
    FROM card_inputs JOIN (SELECT txn_id, label FROM payments) USING (txn_id) JOIN scores USING (txn_id)),
{REQUESTS_CTES}, {_card_history_ctes("requests", "request_id")},
prediction_log AS MATERIALIZED (
    SELECT request_id AS log_id, received_at AS logged_at, {_ROUNDED_INPUTS}, 0e0 AS score, NULL::INT AS actual
    FROM recalled JOIN (SELECT request_id, received_at FROM requests) USING (request_id)),
{STATUS_CTES}
SELECT window_no, feature, (SELECT count(*) FROM baseline_rows) AS n_baseline, baseline_auprc, ks_statistic, p_value,
       drift_score, drift_detected
FROM tests JOIN status USING (window_no) JOIN performance USING (window_no)
"""
