"""DuckDB reference queries for the evaluation jobs."""

from tillguard.plans.inputs_sql import (
    PREDICTIONS_CTE,
    SUMMARY_AGGREGATES,
    auprc,
    utc_date,
)
from tillguard.sources.tables import MODEL_NAMES

_LABELLED_CTES = (
    f"{PREDICTIONS_CTE}, labelled AS (FROM predictions WHERE label IN (0, 1))"
)


def _curve_ctes(partition_expr: str = "") -> str:
    return f"""{_LABELLED_CTES},
    counted AS (
        SELECT DISTINCT {f"{partition_expr} AS log_date," if partition_expr else ""} score AS threshold,
               count(*) FILTER (label = 1) OVER flagged AS tp, count(*) FILTER (label = 0) OVER flagged AS fp,
               count(*) FILTER (label = 1) OVER everything - tp AS fn,
               sum(loss) OVER everything - sum(loss) OVER flagged AS missed
        FROM (SELECT *, IF(label = 1 AND isfinite(features['amount']), features['amount'], 0)::DECIMAL(38, 2) AS loss
              FROM labelled)
        WINDOW everything AS ({f"PARTITION BY {partition_expr}" if partition_expr else ""}),
               flagged AS (everything ORDER BY score DESC)),
    curve AS (
        SELECT *, tp / (tp + fp) AS precision, IF(tp = 0, 0, tp / (tp + fn)) AS recall,
               2 * precision * recall / (precision + recall + 1e-8) AS f1,
               (10 * fp + missed)::DOUBLE AS total_cost, (tp + fp) / 30 AS daily_reviews
        FROM counted)"""


_CONFUSION_COUNTS = """count(*) FILTER (prediction AND label = 1) AS true_positives,
    count(*) FILTER (prediction AND label = 0) AS false_positives,
    count(*) FILTER (NOT prediction AND label = 1) AS false_negatives,
    count(*) FILTER (NOT prediction AND label = 0) AS true_negatives"""

_MODEL_SCORES_CTES = f"""holdout AS (
    SELECT DISTINCT *, date_trunc('week', txn_date)::DATE AS week_start FROM holdout_scores),
model_scores AS (
    FROM holdout UNPIVOT INCLUDE NULLS (score FOR model_name IN ({", ".join(MODEL_NAMES)})) WHERE label IN (0, 1)),
by_fold AS {auprc("model_scores", "model_name", "fold")}"""

_WEIGHTS_CTES = f"""{_MODEL_SCORES_CTES},
weekly AS (
    SELECT week_start, model_name, auprc AS performance,
           IF(week_start = min(week_start) OVER (), 1, 1 + coalesce(auprc, 0)) AS growth
    FROM (SELECT DISTINCT week_start, model_name FROM model_scores WHERE model_name IN {MODEL_NAMES[:3]})
    LEFT JOIN {auprc("model_scores", "week_start", "model_name")} USING (week_start, model_name)),
weights AS (
    SELECT * EXCLUDE (growth), product(growth) OVER (PARTITION BY model_name ORDER BY week_start) AS raw_weight
    FROM weekly)"""

PRECISION_RECALL_CURVE = (
    f"WITH {_curve_ctes()} SELECT threshold, precision, recall, f1 FROM curve"
)

EVALUATION_SUMMARY = f"""
WITH {_LABELLED_CTES}
SELECT n_rows, n_frauds, n_frauds / nullif(n_rows, 0) AS baseline, auprc, cells.*
FROM {auprc("labelled")}, (SELECT {_CONFUSION_COUNTS} FROM labelled) cells
"""

CLASSIFICATION_REPORT = f"""
WITH {_LABELLED_CTES},
tallies AS (
    SELECT class, (SELECT count(*) FROM labelled WHERE label = class AND prediction::INT = class) AS correct,
           (SELECT count(*) FROM labelled WHERE prediction::INT = class) AS predicted,
           (SELECT count(*) FROM labelled WHERE label = class) AS support
    FROM (VALUES (0), (1)) classes(class)),
figures AS (
    SELECT *, correct / greatest(predicted, 1) AS precision, correct / greatest(support, 1) AS recall,
           IF(correct = 0, 0, 2 * precision * recall / (precision + recall)) AS f1,
           support / greatest(sum(support) OVER (), 1) AS share
    FROM tallies)
SELECT class::VARCHAR AS line_name, precision, recall, f1, support FROM figures
UNION ALL SELECT 'accuracy', NULL, NULL, sum(correct) / greatest(sum(support), 1), sum(support)::BIGINT FROM figures
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM figures
UNION ALL SELECT 'weighted avg', sum(precision * share), sum(recall * share), sum(f1 * share), sum(support)::BIGINT
FROM figures
"""

ERROR_PROFILES = f"""
WITH {_LABELLED_CTES}
SELECT error_kind, key AS feature, {SUMMARY_AGGREGATES}
FROM (SELECT IF(prediction, 'false_positive', 'false_negative') AS error_kind,
             unnest(map_entries(features), recursive := true)
      FROM labelled WHERE prediction::INT != label)
WHERE isfinite(value) GROUP BY ALL
"""

POINT_AT_TARGET_PRECISION = f"""
WITH {_curve_ctes()}
SELECT threshold, precision, recall, f1 FROM curve ORDER BY abs(tp - 19 * fp) / (tp + fp), threshold LIMIT 1
"""

BEST_F1_POINT = f"""
WITH {_curve_ctes()}
SELECT threshold, 2 * tp / (2 * tp + fp + fn) AS f1, precision, recall FROM curve ORDER BY 2 DESC, 1 LIMIT 1
"""

COST_CURVE = f"""
WITH {_curve_ctes()}
SELECT threshold, tp AS true_positives, fp AS false_positives, fn AS false_negatives, precision, recall,
       10e0 * fp AS review_cost, 100e0 * fn AS missed_cost_flat, missed::DOUBLE AS missed_cost_amount,
       10e0 * fp + 100 * fn AS total_cost_flat, total_cost AS total_cost_amount, daily_reviews
FROM curve
"""

RECOMMENDED_THRESHOLDS = f"""
WITH {_curve_ctes()},
choices AS (
    (SELECT 'cost_optimal' AS strategy, * FROM curve ORDER BY total_cost, threshold LIMIT 1)
    UNION ALL (SELECT 'capacity_optimal', * FROM curve WHERE tp + fp <= 3000 ORDER BY tp DESC, threshold LIMIT 1)
    UNION ALL (SELECT 'precision_optimal', * FROM curve WHERE tp >= 19 * fp ORDER BY tp DESC, threshold LIMIT 1))
SELECT strategy, threshold, precision, recall, total_cost, daily_reviews, explanation
FROM (VALUES ('cost_optimal', 'Keeps the total cost of reviews and missed fraud lowest.'),
             ('capacity_optimal', 'Gives the best recall within the review capacity of 100 cases a day.'),
             ('precision_optimal', 'Gives the best recall at a target precision of at least 95%.')
     ) strategies(strategy, explanation)
LEFT JOIN choices USING (strategy)
"""

DAILY_THRESHOLDS = f"""
WITH {_curve_ctes(utc_date("logged_at"))}
SELECT *, avg(cost_threshold) OVER (ORDER BY log_date ROWS 4 PRECEDING) AS adaptive_threshold
FROM (SELECT log_date, threshold AS cost_threshold, 10e0 * fp + 100 * fn AS total_cost FROM curve
      QUALIFY row_number() OVER (PARTITION BY log_date ORDER BY 10 * fp + 100 * fn, threshold) = 1)
"""

DAILY_ADAPTIVE_COSTS = f"""
WITH history AS MATERIALIZED ({DAILY_THRESHOLDS}),
logged AS (SELECT DISTINCT log_id, {utc_date("logged_at")} AS log_date, score, prediction, actual FROM prediction_log),
in_force AS (
    SELECT log_date, count(cost_threshold) AS n_history, avg(cost_threshold) AS threshold
    FROM (SELECT d.log_date, cost_threshold
          FROM (SELECT DISTINCT log_date FROM logged) d LEFT JOIN history h ON h.log_date < d.log_date
          QUALIFY row_number() OVER (PARTITION BY d.log_date ORDER BY h.log_date DESC) <= 5)
    GROUP BY ALL),
flags AS (
    SELECT *, IF(threshold IS NULL, prediction, isfinite(score) IS NOT TRUE OR score >= threshold - 1e-9) AS flagged
    FROM logged JOIN in_force USING (log_date))
SELECT log_date, n_history, threshold, count(*) AS n_rows, count(*) FILTER (flagged) AS n_flagged,
       count(*) FILTER (flagged AND actual = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND actual = 1) AS false_negatives,
       10e0 * false_positives + 100 * false_negatives AS total_cost,
       10e0 * count(*) FILTER (prediction AND actual = 0) + 100 * count(*) FILTER (NOT prediction AND actual = 1)
           AS served_cost
FROM flags GROUP BY 1, 2, 3
"""

FOLD_AUPRCS = f"""
WITH {_MODEL_SCORES_CTES}
SELECT *, avg(auprc) OVER (PARTITION BY model_name) AS cv_mean,
       stddev_pop(auprc) OVER (PARTITION BY model_name) AS cv_std
FROM by_fold
"""

FRIEDMAN_STATISTIC = f"""
WITH {_MODEL_SCORES_CTES},
ranked AS (
    SELECT model_name, fold, round(auprc, 9) AS figure, count(*) OVER (PARTITION BY fold, figure) AS g,
           rank() OVER (PARTITION BY fold ORDER BY figure) + (g - 1) / 2 AS place
    FROM by_fold QUALIFY count(auprc) OVER (PARTITION BY fold) = 5)
SELECT b AS n_folds, (0.4e0 * squares / b - 18 * b) / nullif(1 - ties / (120 * b), 0) AS statistic,
       exp(-statistic / 2) * (1 + statistic / 2) AS p_value
FROM (SELECT count(DISTINCT fold) AS b FROM ranked),
     (SELECT sum(total * total) AS squares FROM (SELECT sum(place) AS total FROM ranked GROUP BY model_name)),
     (SELECT sum(g * g * g - g) AS ties FROM (SELECT DISTINCT fold, figure, g FROM ranked))
"""

RECOMMENDED_MODELS = f"""
WITH {_MODEL_SCORES_CTES},
figures AS (
    SELECT 'best_overall' AS criterion, model_name, auprc AS metric_value, -1 AS direction
    FROM {auprc("model_scores", "model_name")}
    UNION ALL SELECT 'fastest', model_name, avg(inference_s), 1 FROM model_runs WHERE isfinite(inference_s) GROUP BY 2
    UNION ALL SELECT 'most_stable', model_name, stddev_pop(auprc), 1 FROM by_fold GROUP BY 2),
winners AS (
    FROM figures WHERE metric_value IS NOT NULL AND model_name IN {MODEL_NAMES}
    QUALIFY row_number() OVER (PARTITION BY criterion
        ORDER BY direction * round(metric_value, 9), list_position({list(MODEL_NAMES)}, model_name)) = 1)
SELECT criterion, model_name, metric_value, explanation
FROM (VALUES ('best_overall', 'Best overall: it has the highest AUPRC over all folds together.'),
             ('fastest', 'Fastest: it has the lowest mean inference time.'),
             ('most_stable', 'Most stable: its AUPRC has the lowest deviation from fold to fold.')
     ) criteria(criterion, explanation)
LEFT JOIN winners USING (criterion)
"""

WEEKLY_WEIGHTS = f"""
WITH {_WEIGHTS_CTES} SELECT *, raw_weight / sum(raw_weight) OVER (PARTITION BY week_start) AS weight FROM weights
"""

WEIGHTED_VOTES = f"""
WITH {_WEIGHTS_CTES},
latest AS (
    SELECT coalesce(arg_max(raw_weight, week_start) FILTER (model_name = 'isolation_forest'), 1) AS a,
           coalesce(arg_max(raw_weight, week_start) FILTER (model_name = 'one_class_svm'), 1) AS b,
           coalesce(arg_max(raw_weight, week_start) FILTER (model_name = 'local_outlier_factor'), 1) AS c
    FROM weights)
SELECT holdout_id, IF(isfinite(total), total / (a + b + c + 3), NULL) AS vote_score,
       coalesce(vote_score >= 0.002, true) AS is_fraud
FROM (SELECT *, a * isolation_forest + b * one_class_svm + c * local_outlier_factor + segment_forest AS total
      FROM holdout, latest)
"""
