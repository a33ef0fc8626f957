"""Online card features, computed from each card's most recent payments in arrival order.

Features for a late payment must exclude payments with a later event time, so each row's lookback window is
bounded by both arrival order and event time, which a SQL window frame cannot express. Instead, each card's
arrivals are numbered in Spark and split into chunks of the history depth. Each chunk is processed together
with the previous one, so even a hot card is distributed across many tasks.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.features.cards import RECENT_S
from tillguard.functions.clock import hour_of_day, seconds_between
from tillguard.operators.bloom import BloomFilter
from tillguard.operators.folds import Sum
from tillguard.operators.joins import join_lookup
from tillguard.operators.ordering import HotKeyBlocks
from tillguard.runtime import materialize
from tillguard.sources.card_history import ENTRY_COLUMNS, HISTORY_DEPTH
from tillguard.streaming.job import MicroBatch

# Tiles of target rows are split in half until at most this many (target, candidate) pairs remain to compare.
TESTS_PER_STEP = 40_000

CARD_STATS_SCHEMA = "txn_count bigint, amount_mean double, amount_std double, merchant_count bigint, previous_s bigint"


def recall(
    payments: DataFrame, batch: MicroBatch, id_column: str, depth: int = HISTORY_DEPTH
) -> DataFrame:
    """Add the live detector's features to a micro-batch of payments, using the stream's ``arrivals`` log as history.

    A Bloom filter drops other cards at scan time. For hot cards, only the batches within ``depth`` are shuffled.
    """
    columns = [id_column, *ENTRY_COLUMNS, "batch_id"]
    df = payments.select(columns)
    order = ["batch_id", "unix_micros(received_at)", id_column]
    if batch.number:
        is_active = BloomFilter.of(df, "card_id", df.count()).might_contain("card_id")
        history = (
            batch.store.log("arrivals")
            .filter("card_id IS NOT NULL")
            .filter(is_active)
            .select(columns)
        )
        if batch.number > 1:
            history = _evict_old_batches(history, id_column, depth)
        df = df.union(materialize(history))
    return arrival_features(df, order, f"batch_id = {batch.number}", depth)


def _evict_old_batches(history: DataFrame, id_column: str, depth: int) -> DataFrame:
    """For each card, drop the batches that fall entirely outside its latest ``depth`` arrivals."""
    running_count_expr = (
        "sum(count) OVER (PARTITION BY card_id ORDER BY batch_id DESC) AS n_since"
    )
    cutoff_candidates = (
        history.groupBy("card_id", "batch_id")
        .count()
        .selectExpr("*", running_count_expr)
        .filter(f"n_since >= {depth}")
    )
    cutoffs = cutoff_candidates.groupBy("card_id").agg(
        F.max("batch_id").alias("horizon")
    )
    joined_df = join_lookup(history, cutoffs, ["card_id"], id_column)
    return joined_df.filter("batch_id >= coalesce(horizon, 0)").drop("horizon")


def arrival_features(
    payments: DataFrame,
    order: Sequence[str],
    wanted: str = "true",
    depth: int = HISTORY_DEPTH,
) -> DataFrame:
    """Return the payments matching ``wanted``, with live detector features from the preceding ``depth`` arrivals."""
    columns = payments.columns

    def compute_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookback_buffer = []
        for batch in batches:
            rows = pa.concat_batches([*lookback_buffer, batch])
            target_idx = np.flatnonzero(rows["asked"].to_numpy(zero_copy_only=False))
            target_idx = target_idx[target_idx >= len(rows) - len(batch)]
            target_rows = rows.select(columns).take(target_idx)
            yield pa.record_batch(
                dict(zip(columns, target_rows.columns))
                | compute_recent_stats(rows, target_idx, depth)
            )
            lookback_buffer = [rows.slice(max(0, len(rows) - depth))]

    numbered_df = HotKeyBlocks.plan(payments, ["card_id"], order).scan(
        payments, before={"place": Sum("1")}, overall={"n_places": Sum("1")}
    )
    chunk_expr = f"place div {depth}"
    return (
        numbered_df.selectExpr(
            "*",
            f"explode(sequence({chunk_expr}, least({chunk_expr} + 1, (n_places - 1) div {depth}))) AS chunk",
        )
        .selectExpr("*", f"({wanted}) AND chunk = {chunk_expr} AS asked")
        .selectExpr("*", f"place = greatest(0, chunk - 1) * {depth} AS opens_group")
        .repartition("card_id", "chunk")
        .sortWithinPartitions("card_id", "chunk", "place")
        .mapInArrow(
            compute_partition_features,
            f"{payments.schema.toNullable().toDDL()}, {CARD_STATS_SCHEMA}",
        )
        .selectExpr(
            "*",
            f"{hour_of_day('epoch_s')} AS hour_of_day",
            f"coalesce({seconds_between('previous_s', 'epoch_s')}, 0) AS since_last_s",
        )
        .drop("previous_s")
    )


class _PaymentHistory(NamedTuple):
    """Payments in arrival order. Arrival numbers in different groups differ by more than the history depth."""

    arrival: np.ndarray
    time: np.ndarray
    earliest: np.ndarray
    amount: np.ndarray
    merchant: np.ndarray


def compute_recent_stats(
    rows: pa.RecordBatch, target_idx: np.ndarray, depth: int
) -> dict[str, pa.Array]:
    """Compute the ``CARD_STATS_SCHEMA`` columns at ``target_idx``. Rows must be sorted by group and arrival."""
    is_group_start = rows["opens_group"].to_numpy(zero_copy_only=False)
    event_times = rows["epoch_s"].to_numpy()
    history = _PaymentHistory(
        arrival=np.arange(len(rows)) + np.cumsum(is_group_start) * depth,
        time=event_times,
        earliest=np.maximum(event_times, np.iinfo(np.int64).min + RECENT_S) - RECENT_S,
        amount=rows["amount"].to_numpy(),
        merchant=rows["merchant"].dictionary_encode().indices.to_numpy(),
    )
    stats = np.zeros((4, len(rows)))
    for tile, common_idx, candidate_idx in _iter_tiles(history, target_idx, depth):
        stats[:, tile] = _compute_tile_stats(
            history, tile, common_idx, candidate_idx, depth
        )
    count, mean, std, merchant_count = stats[:, target_idx]
    return {
        "txn_count": pa.array(count.astype(np.int64)),
        "amount_mean": pa.array(mean),
        "amount_std": pa.array(std),
        "merchant_count": pa.array(merchant_count.astype(np.int64)),
        "previous_s": pa.array(
            event_times[target_idx - 1], mask=is_group_start[target_idx]
        ),
    }


def _iter_tiles(
    history: _PaymentHistory, target_idx: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split the target rows into tiles with similar lookback windows.

    Yields the indices of each tile's rows, the entries common to all of its windows, and the candidate entries
    that must be checked row by row.
    """
    stack = (
        [(target_idx, target_idx[:0], np.arange(len(history.time)))]
        if len(target_idx)
        else []
    )
    while stack:
        tile, common_idx, candidate_idx = stack.pop()
        tile_arrivals = history.arrival[tile]
        tile_times = history.time[tile]
        window_starts = history.earliest[tile]
        candidate_arrivals = history.arrival[candidate_idx]
        candidate_times = history.time[candidate_idx]
        in_bounds = (candidate_arrivals < tile_arrivals.max()) & (
            candidate_arrivals >= tile_arrivals.min() - depth
        )
        in_bounds &= (candidate_times <= tile_times.max()) & (
            candidate_times >= window_starts.min()
        )
        needs_arrival_check = in_bounds & (
            (candidate_arrivals >= tile_arrivals.min())
            | (candidate_arrivals < tile_arrivals.max() - depth)
        )
        needs_time_check = in_bounds & (
            (candidate_times > tile_times.min())
            | (candidate_times < window_starts.max())
        )
        common_idx = np.concatenate(
            [
                common_idx,
                candidate_idx[in_bounds & ~needs_arrival_check & ~needs_time_check],
            ]
        )
        candidate_idx = candidate_idx[needs_arrival_check | needs_time_check]
        if len(tile) * len(candidate_idx) <= TESTS_PER_STEP:
            yield tile, common_idx, candidate_idx
        else:
            sorted_tile = tile[
                np.argsort(
                    tile_times
                    if needs_time_check.sum() > needs_arrival_check.sum()
                    else tile_arrivals
                )
            ]
            stack += [
                (half, common_idx, candidate_idx)
                for half in np.array_split(sorted_tile, 2)
            ]


def _compute_tile_stats(
    history: _PaymentHistory,
    tile: np.ndarray,
    common_idx: np.ndarray,
    candidate_idx: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, ...]:
    lag = history.arrival[tile, None] - history.arrival[candidate_idx]
    candidate_times = history.time[candidate_idx]
    in_window = (
        (lag > 0)
        & (lag <= depth)
        & (candidate_times <= history.time[tile, None])
        & (candidate_times >= history.earliest[tile, None])
    )
    row_idx, col_idx = np.nonzero(in_window)
    amounts = history.amount[candidate_idx[col_idx]]
    merchants = history.merchant[candidate_idx[col_idx]]
    count = np.bincount(row_idx, minlength=len(tile)) + len(common_idx)

    # Center the sums on a value within each window's range so that identical amounts give exactly zero variance.
    center = np.zeros(len(tile))
    common_amounts = history.amount[common_idx]
    if len(common_idx):
        center[:] = common_amounts[0] + np.mean(common_amounts - common_amounts[0])
    else:
        center[row_idx] = amounts
    mean = center + np.bincount(
        row_idx, amounts - center[row_idx], len(tile)
    ) / np.maximum(count, 1)
    sum_squares = np.square(common_amounts - center[0]).sum() + len(
        common_idx
    ) * np.square(center - mean)
    sum_squares = sum_squares + np.bincount(
        row_idx, np.square(amounts - mean[row_idx]), len(tile)
    )

    is_common_merchant = np.zeros(len(history.merchant), bool)
    is_common_merchant[history.merchant[common_idx]] = True
    pair_keys = np.sort(
        (row_idx * len(is_common_merchant) + merchants)[~is_common_merchant[merchants]]
    )
    n_extra_merchants = np.bincount(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0] // len(is_common_merchant),
        minlength=len(tile),
    )
    return (
        count,
        mean,
        np.sqrt(sum_squares / np.maximum(count, 1)),
        np.count_nonzero(is_common_merchant) + n_extra_merchants,
    )
