"""DuckDB reference query for scoring with the saved batch detector."""

from tillguard.plans.inputs_sql import COMPLETE_ROWS_CTE, forest_score_ctes
from tillguard.sources.tables import MODEL_INPUTS

BATCH_SCORES = f"""
WITH RECURSIVE {COMPLETE_ROWS_CTE}, {forest_score_ctes("complete_rows", "row_id", MODEL_INPUTS, "batch")}
SELECT row_id, score,
       (score - min(score) OVER ()) / nullif(max(score) OVER () - min(score) OVER (), 0) AS anomaly_factor,
       coalesce(is_fraud, true) AS is_fraud
FROM training_rows LEFT JOIN scores USING (row_id)
"""
