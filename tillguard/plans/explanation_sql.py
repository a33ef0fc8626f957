"""DuckDB reference query for the decision paths of rows flagged by the saved batch detector."""

from tillguard.plans.inputs_sql import COMPLETE_ROWS_CTE, forest_score_ctes
from tillguard.sources.tables import MODEL_INPUTS

DECISION_PATHS = f"""
WITH RECURSIVE {COMPLETE_ROWS_CTE}, {forest_score_ctes("complete_rows", "row_id", MODEL_INPUTS, "batch")}
SELECT row_id, tree_no, list(node_no ORDER BY depth) AS node_path,
       list(feature ORDER BY depth)[:-2] AS split_features, arg_max(n_rows, depth) AS leaf_rows
FROM walk JOIN scores USING (row_id) WHERE is_fraud GROUP BY ALL
"""
