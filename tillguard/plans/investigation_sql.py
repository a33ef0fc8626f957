"""DuckDB reference queries for the investigation jobs."""

from tillguard.plans.inputs_sql import HOUR_OF_DAY, PAYMENTS_CTE, in_history

_IN_HISTORY = in_history(2_592_000)

RISK_ASSESSMENT_CTE = f"""assessed AS (
    SELECT *, {HOUR_OF_DAY} <= 5 AS unusual_time,
           (0.24 * unusual_amount::INT + 0.12 * unusual_time::INT + 0.175 * unusual_merchant::INT)::DOUBLE
               AS risk_score,
           risk_score * (0.7 + 0.03 * ln(1 + greatest(amount, 0))) AS priority
    FROM (SELECT p.txn_id, count(h.txn_id) AS history_count, favg(h.amount) AS history_mean,
                 coalesce(any_value(p.amount)::DECIMAL(18, 2) * count(h.txn_id)
                          > 3 * sum(h.amount::DECIMAL(18, 2)), false) AS unusual_amount,
                 count(*) FILTER (h.merchant = p.merchant) = 0 AS unusual_merchant
          FROM payments p LEFT JOIN payments h ON {_IN_HISTORY} GROUP BY ALL)
    JOIN payments USING (txn_id))"""

FEEDBACK_ENTRIES_CTE = """entries AS (
    SELECT *, (row_number() OVER (ORDER BY submitted_at, feedback_id) - 1) // 100 AS batch_no
    FROM (SELECT DISTINCT feedback_id, case_id, submitted_at, feedback['verdict'] AS verdict FROM case_feedback))"""

_QUEUE_CTES = f"""{PAYMENTS_CTE}, {RISK_ASSESSMENT_CTE},
queue AS (
    SELECT row_number() OVER (ORDER BY priority DESC, case_id)::INT AS queue_rank, *
    FROM fraud_cases JOIN assessed USING (txn_id) ANTI JOIN case_feedback USING (case_id)
    QUALIFY queue_rank <= 100)"""

RISK_SCORES = f"""
WITH {PAYMENTS_CTE}, {RISK_ASSESSMENT_CTE} SELECT txn_id, card_id, history_count, history_mean, risk_score, priority FROM assessed
"""

# Risk factors, excluding their description text.
RISK_FACTOR_METRICS = f"""
WITH {PAYMENTS_CTE}, {RISK_ASSESSMENT_CTE}
SELECT txn_id, 'Unusual Amount' AS factor_name, 0.8e0 AS factor_score, 0.3e0 AS importance,
       amount / nullif(history_mean, 0) AS amount_ratio
FROM assessed WHERE unusual_amount
UNION ALL SELECT txn_id, 'Unusual Time', 0.6, 0.2, NULL FROM assessed WHERE unusual_time
UNION ALL SELECT txn_id, 'Unusual Merchant', 0.7, 0.25, NULL FROM assessed WHERE unusual_merchant
"""

QUEUED_CASES = f"WITH {_QUEUE_CTES} SELECT queue_rank, case_id, txn_id, card_id, amount, risk_score, priority FROM queue"

QUEUED_HISTORIES = f"""
WITH {_QUEUE_CTES}
SELECT case_id, txn_id, epoch_s, amount, merchant, true AS is_current FROM queue
UNION ALL SELECT case_id, h.txn_id, h.epoch_s, h.amount, h.merchant, false FROM queue p JOIN payments h ON {_IN_HISTORY}
"""

CASE_CONTEXTS = f"""
WITH {PAYMENTS_CTE},
histories AS (
    SELECT case_id, h.epoch_s, h.merchant
    FROM fraud_cases JOIN payments p USING (txn_id) JOIN payments h ON {_IN_HISTORY})
SELECT case_id, 'hour' AS dimension, printf('%02d', {HOUR_OF_DAY}) AS bucket, count(*) AS n_txns
FROM histories GROUP BY ALL
UNION ALL SELECT case_id, 'merchant', merchant, count(*) FROM histories GROUP BY ALL
"""

SIMILAR_CASES = f"""
WITH {PAYMENTS_CTE}, {RISK_ASSESSMENT_CTE},
cases AS (
    SELECT case_id, merchant, greatest(amount, 0) AS amount,
           unusual_amount AS x, unusual_time AS y, unusual_merchant AS z
    FROM fraud_cases JOIN assessed USING (txn_id)),
pairs AS (
    SELECT a.case_id, b.case_id AS similar_case_id,
           (coalesce(((a.x AND b.x)::INT + (a.y AND b.y)::INT + (a.z AND b.z)::INT)
                     / nullif((a.x OR b.x)::INT + (a.y OR b.y)::INT + (a.z OR b.z)::INT, 0), 1)
            + (a.merchant = b.merchant)::INT
            + coalesce(least(a.amount, b.amount) / nullif(greatest(a.amount, b.amount), 0), 1)) / 3 AS similarity
    FROM cases a JOIN (FROM cases SEMI JOIN case_feedback USING (case_id)) b ON a.case_id != b.case_id)
SELECT case_id,
       row_number() OVER (PARTITION BY case_id ORDER BY round(similarity, 12) DESC, similar_case_id)::INT AS match_rank,
       similar_case_id, similarity
FROM pairs QUALIFY match_rank <= 5
"""

CASE_STATES = f"""
WITH {FEEDBACK_ENTRIES_CTE}
SELECT case_id, txn_id, IF(n IS NULL, 'pending', 'reviewed') AS status, coalesce(n, 0) AS n_feedback,
       feedback_id AS last_feedback_id, submitted_at AS updated_at, verdict
FROM fraud_cases
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY case_id) AS n FROM entries
           QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY submitted_at DESC, feedback_id DESC) = 1)
USING (case_id)
"""

TRAINING_BATCHES = f"""
WITH {PAYMENTS_CTE}, {FEEDBACK_ENTRIES_CTE}
SELECT feedback_id, batch_no, case_id,
       CASE lower(trim(verdict, ' ')) WHEN 'fraud' THEN 1 WHEN 'legitimate' THEN 0 END AS label,
       txn_id, card_id, merchant, amount, epoch_s
FROM entries LEFT JOIN (FROM fraud_cases JOIN payments USING (txn_id)) USING (case_id)
QUALIFY count(*) OVER (PARTITION BY batch_no) = 100
"""
