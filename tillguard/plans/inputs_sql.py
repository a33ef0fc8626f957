"""SQL fragments shared by the DuckDB reference queries of several jobs.

The queries are deliberately simple, using self-joins and global windows, so that they verify the
distributed algorithms independently. Constants ending in ``_CTE`` are common table expressions.
"""

from collections.abc import Sequence

from tillguard.sources.tables import MODEL_INPUTS

LIVE_INPUTS = (
    "amount",
    "hour_of_day",
    "txn_count",
    "amount_mean",
    "amount_std",
    "since_last_s",
    "merchant_count",
)

HOUR_OF_DAY = "((epoch_s % 86400 + 86400) % 86400 // 3600)"

COMPLETE_ROWS_CTE = f"""complete_rows AS (
    FROM training_rows WHERE {" AND ".join(f"isfinite({column})" for column in MODEL_INPUTS)})"""

PAYMENTS_CTE = """payments AS (
    SELECT DISTINCT txn_id, card_id, merchant, amount, epoch_s, received_at, label FROM card_txns
    WHERE card_id IS NOT NULL AND merchant IS NOT NULL AND epoch_s IS NOT NULL AND isfinite(amount))"""

PREDICTIONS_CTE = """predictions AS (
    SELECT *, actual AS label FROM prediction_log WHERE isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY log_id) = 1)"""

SUMMARY_AGGREGATES = """count(*) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value"""

HISTORY_AGGREGATES = """count(h.amount) AS txn_count, coalesce(avg(h.amount), 0) AS amount_mean,
    IF(min(h.amount) < max(h.amount), stddev_pop(h.amount), 0) AS amount_std,
    any_value(p.since_last_s) AS since_last_s, count(DISTINCT h.merchant) AS merchant_count"""


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def in_history(lookback_s: int) -> str:
    """Return a SQL predicate that checks whether payment ``h`` is in the lookback window of payment ``p``."""
    return f"""h.card_id = p.card_id AND h.epoch_s BETWEEN p.epoch_s - {lookback_s} AND p.epoch_s
        AND (h.epoch_s, h.txn_id) < (p.epoch_s, p.txn_id)"""


CARD_INPUTS_CTE = f"""card_inputs AS (
    SELECT *, {HOUR_OF_DAY} AS hour_of_day FROM (
        SELECT p.txn_id, p.card_id, p.amount, p.epoch_s, {HISTORY_AGGREGATES}
        FROM (SELECT *, coalesce(epoch_s - lag(epoch_s) OVER (PARTITION BY card_id ORDER BY epoch_s, txn_id), 0)
                  AS since_last_s FROM payments) p
        LEFT JOIN payments h ON {in_history(86400)}
        GROUP BY ALL))"""


def auprc(source: str, *group_keys: str) -> str:
    """Return a subquery that computes ``n_rows``, ``n_frauds`` and ``auprc`` (average precision) per group."""
    keys_sql = "".join(f"{key}, " for key in group_keys)
    partition_clause = f"PARTITION BY {', '.join(group_keys)}" if group_keys else ""
    return f"""(
        SELECT {keys_sql} count(*) AS n_rows, count(*) FILTER (label = 1) AS n_frauds,
               avg(precision) FILTER (label = 1) AS auprc
        FROM (SELECT {keys_sql} label, avg(label) OVER ({partition_clause} ORDER BY score DESC) AS precision
              FROM {source} WHERE isfinite(score) AND label IN (0, 1))
        GROUP BY ALL)"""


def expected_depth(n: str) -> str:
    return f"IF({n} <= 2, {n} - 1, 2 * (ln(greatest({n} - 1, 1)) + 0.5772156649) - 2 * ({n} - 1) / {n})"


def forest_score_ctes(
    source: str, id_column: str, features: Sequence[str], detector: str
) -> str:
    """Return the ``walk`` (tree nodes visited by each row) and ``scores`` CTEs. Requires ``WITH RECURSIVE``."""
    feature_value = f"CASE w.feature {' '.join(f"WHEN '{name}' THEN r.{name}::DOUBLE" for name in features)} END"
    return f"""walk AS (
        SELECT {id_column}, tree_no, node_no, is_leaf, feature, cut, n_rows, 0 AS depth
        FROM {source}, forest_nodes WHERE detector = '{detector}' AND node_no = 1
        UNION ALL
        SELECT w.{id_column}, n.tree_no, n.node_no, n.is_leaf, n.feature, n.cut, n.n_rows, w.depth + 1
        FROM (SELECT w.*, 2 * w.node_no + ({feature_value} > w.cut)::INT AS child
              FROM walk w JOIN {source} r USING ({id_column}) WHERE NOT w.is_leaf) w
        JOIN forest_nodes n ON n.detector = '{detector}' AND n.tree_no = w.tree_no AND n.node_no = w.child),
    scores AS (
        SELECT {id_column}, pow(2, -path / {expected_depth("sample_size")}) - score_offset AS score,
               IF(threshold IS NULL, score > 0, score >= threshold) AS is_fraud
        FROM (SELECT {id_column}, avg(depth + {expected_depth("n_rows")}) AS path FROM walk WHERE is_leaf GROUP BY ALL),
             saved_detectors
        WHERE detector = '{detector}')"""


def histogram(source: str, keys_sql: str) -> str:
    """Return a query that buckets ``value`` into 50 equal-width bins between ``lo`` and ``hi``."""
    return f"""
    SELECT {keys_sql}, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
           count(*) AS n_rows
    FROM (SELECT *, IF(hi = lo, 0, least(49, floor(50 * (value - lo) / (hi - lo))))::INT AS bin_no FROM {source})
    GROUP BY ALL"""
