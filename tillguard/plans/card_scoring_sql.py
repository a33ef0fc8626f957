"""DuckDB reference queries for the live detector's batch jobs."""

from tillguard.plans.inputs_sql import (
    CARD_INPUTS_CTE,
    LIVE_INPUTS,
    PAYMENTS_CTE,
    auprc,
    forest_score_ctes,
    utc_date,
)
from tillguard.plans.investigation_sql import RISK_ASSESSMENT_CTE

_SCORED_CTES = f"RECURSIVE {PAYMENTS_CTE}, {CARD_INPUTS_CTE}, {forest_score_ctes('card_inputs', 'txn_id', LIVE_INPUTS, 'live')}"

FEED_SCORES = f"""
WITH {_SCORED_CTES}
SELECT txn_id, score, coalesce(is_fraud, true) AS is_fraud
FROM (SELECT DISTINCT txn_id FROM card_txns) LEFT JOIN scores USING (txn_id)
"""

WEEKLY_BACKTEST = f"""
WITH {_SCORED_CTES},
outcomes AS (
    SELECT date_trunc('week', {utc_date("received_at")})::DATE AS week_start, label, amount, is_fraud,
           round(score, 9) AS score
    FROM payments JOIN scores USING (txn_id) WHERE label IN (0, 1))
SELECT week_start, n_rows, auprc, count(*) FILTER (is_fraud AND label = 1) AS true_positives,
       count(*) FILTER (is_fraud AND label = 0) AS false_positives,
       count(*) FILTER (NOT is_fraud AND label = 1) AS false_negatives,
       sum(CASE WHEN is_fraud THEN 10 * (1 - label) ELSE amount * label END) AS total_cost
FROM outcomes JOIN {auprc("outcomes", "week_start")} USING (week_start) GROUP BY ALL
"""

DAILY_REVIEWS = f"""
WITH {_SCORED_CTES}, {RISK_ASSESSMENT_CTE}
SELECT {utc_date("received_at")} AS review_date,
       row_number() OVER (PARTITION BY review_date ORDER BY priority DESC, txn_id)::INT AS review_rank,
       txn_id, card_id, amount, score, risk_score, priority
FROM assessed JOIN scores USING (txn_id) ANTI JOIN fraud_cases USING (txn_id)
WHERE is_fraud QUALIFY review_rank <= 100
"""
