"""Skew-tolerant running aggregates and lag/lead over ordered rows.

A window function processes all rows of a key in one task, or the whole table if there is no key. This
module splits hot keys into blocks of consecutive rows. The window runs within each block, and a table
with one summary row per block supplies the contribution of the other blocks.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.config import SEED
from tillguard.operators.folds import Aggregator, Sum
from tillguard.runtime import (
    create_local_df,
    materialize,
    parallelism,
    estimate_num_tasks,
)

MIN_BLOCK_ROWS = 2_000
BLOCKS_PER_TASK = 4

# These two limits bound the size of the collected sample and of the broadcast block summaries.
MAX_BLOCKS = 32_768
MAX_SAMPLES = 500_000
SAMPLES_PER_BLOCK = 64

Aggregators = Mapping[str, Aggregator]


@dataclass(frozen=True)
class HotKeyBlocks:
    """Block boundaries for a table's hot keys. A key is hot if it has more than one task's share of the rows.

    ``keys`` are non-null columns. ``order`` holds non-null numeric or string expressions, all
    ascending. A row's block depends only on its own values, so it is stable across task retries. The
    boundaries in ``cuts`` affect only load balancing, never the results. Even without hot keys,
    at least ``min_tasks`` tasks are used so that each task's sorts fit in memory.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple] = ()
    n_tasks: int = 1
    min_tasks: int = 1

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ) -> Self:
        """Choose block boundaries by sampling ``df``, which should be cheap to read. Pass ``n_rows`` to skip the count."""
        n_rows = df.count() if n_rows is None else n_rows
        base_plan = cls(
            keys, order, min_tasks=estimate_num_tasks(df.sparkSession, n_rows)
        )
        balanced_rows = n_rows / (
            BLOCKS_PER_TASK * max(parallelism(df.sparkSession), base_plan.min_tasks)
        )
        block_rows = max(balanced_rows, MIN_BLOCK_ROWS, n_rows / MAX_BLOCKS)
        if n_rows < BLOCKS_PER_TASK * block_rows:
            return base_plan
        stride = math.floor(
            min(SAMPLES_PER_BLOCK, block_rows, MAX_SAMPLES * block_rows / n_rows)
        )
        positions_df = df.selectExpr(f"{base_plan._position} AS position").select(
            "position.*"
        )
        sample = sorted(
            map(tuple, positions_df.sample(stride / block_rows, SEED).collect())
        )
        samples_by_key = (
            list(rows) for _, rows in groupby(sample, key=lambda position: position[0])
        )
        hot_key_samples = [
            rows for rows in samples_by_key if len(rows) > BLOCKS_PER_TASK * stride
        ]
        boundaries = [
            boundary for rows in hot_key_samples for boundary in rows[stride::stride]
        ]
        return cls(
            keys,
            order,
            boundaries,
            round(n_rows / (BLOCKS_PER_TASK * block_rows)),
            base_plan.min_tasks,
        )

    @classmethod
    def unplanned(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Return a plan without boundaries. Use instead of ``plan`` when ``df`` is known to have no hot keys."""
        return cls(keys, order)

    @property
    def is_hot(self) -> str:
        """SQL predicate that is true if a row's key is split into blocks."""
        hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary[0] for boundary in self.cuts})
        )
        return f"{self._key_hash} IN ({hashes})" if hashes else "false"

    @property
    def n_blocks(self) -> str:
        """SQL expression for the number of blocks that a row's key is split into."""
        counts = ", ".join(
            f"{key_hash}L, {n + 1}"
            for key_hash, n in Counter(boundary[0] for boundary in self.cuts).items()
        )
        return (
            f"IF({self.is_hot}, map({counts})[{self._key_hash}], 1)" if counts else "1"
        )

    def scan(
        self,
        df: DataFrame,
        before: Aggregators | None = None,
        through: Aggregators | None = None,
        after: Aggregators | None = None,
        overall: Mapping[str, Sum] | None = None,
    ) -> DataFrame:
        """Add one column per aggregator, computed over rows with the same key.

        The argument selects the window frame: preceding rows (``before``), preceding rows and the current
        row (``through``), following rows (``after``), or all rows (``overall``).
        """
        aggs_by_frame = {
            "before": before,
            "through": through,
            "after": after,
            "overall": overall,
        }
        agg_specs = [
            (name, agg, frame)
            for frame, aggs in aggs_by_frame.items()
            for name, agg in (aggs or {}).items()
        ]
        blocked_df = self._with_block(df)
        in_block_exprs = [
            f"{agg.of_rows(_over_clause(self._group, self.order, frame))} AS {name}"
            for name, agg, frame in agg_specs
        ]
        in_block_df = self._dealt(blocked_df).selectExpr("*", *in_block_exprs)
        if not self.cuts:
            return in_block_df.drop("_block")

        partial_aggs = []
        carry_exprs = []
        merged_exprs = []
        for name, agg, frame in agg_specs:
            partial_col = f"_part_{name}"
            carry_col = f"_carry_{name}"
            cross_block_window = _over_clause(
                self.keys, ["_block"], "before" if frame == "through" else frame
            )
            merged_expr = (
                f"coalesce({carry_col}, {name})"
                if frame == "overall"
                else agg.merge(carry_col, name)
            )
            partial_aggs.append(F.expr(f"{agg.of_rows()} AS {partial_col}"))
            carry_exprs.append(
                f"{agg.of_parts(partial_col, cross_block_window)} AS {carry_col}"
            )
            merged_exprs.append(f"{merged_expr} AS {name}")
        summary_df = (
            blocked_df.filter(self.is_hot)
            .groupBy(*self._group)
            .agg(*partial_aggs)
            .selectExpr(*self._group, *carry_exprs)
        )
        return in_block_df.join(
            F.broadcast(summary_df), self._group, "left"
        ).selectExpr(*df.columns, *merged_exprs)

    def shift(self, df: DataFrame, value: str, offsets: Mapping[str, int]) -> DataFrame:
        """Add lag/lead columns of the non-null ``value`` within each key: offset -1 is the previous row, 1 the next."""
        blocked_df = self._with_block(df)
        in_block_exprs = [
            f"lead({value}, {n}) {_over_clause(self._group, self.order)} AS {name}"
            for name, n in offsets.items()
        ]
        in_block_df = self._dealt(blocked_df).selectExpr("*", *in_block_exprs)
        if not self.cuts:
            return in_block_df.drop("_block")

        # Only rows at the edges of a block have neighbours in other blocks, and those neighbours are edge rows too.
        max_offset = max(map(abs, offsets.values()))
        hot_df = blocked_df.filter(self.is_hot).selectExpr(
            *self._group, f"{self._position} AS _at", f"{value} AS _value"
        )
        head_df, tail_df = (
            hot_df.selectExpr(
                "*", f"row_number() {_over_clause(self._group, [order])} AS _n"
            )
            .filter(f"_n <= {max_offset}")
            .drop("_n")
            for order in ("_at", "_at DESC")
        )
        cross_block_exprs = [
            f"lead(_value, {n}) {_over_clause(self.keys, ['_at'])} AS _far_{name}"
            for name, n in offsets.items()
        ]
        edges_df = (
            head_df.union(tail_df)
            .distinct()
            .selectExpr(*self.keys, "_at", *cross_block_exprs)
        )
        joined_df = in_block_df.selectExpr("*", f"{self._position} AS _at").join(
            F.broadcast(edges_df), [*self.keys, "_at"], "left"
        )
        return joined_df.selectExpr(
            *df.columns,
            *(f"coalesce({name}, _far_{name}) AS {name}" for name in offsets),
        )

    @property
    def _group(self) -> list[str]:
        return [*self.keys, "_block"]

    @property
    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})" if self.keys else "0L"

    @property
    def _position(self) -> str:
        fields = [
            f"'f{i}', {value}" for i, value in enumerate([self._key_hash, *self.order])
        ]
        return f"named_struct({', '.join(fields)})"

    def _with_block(self, df: DataFrame) -> DataFrame:
        if self.keys and not self.cuts:
            return df.selectExpr("*", "0 AS _block")
        return with_range_number(df, self._position, self.cuts, "_block")

    def _dealt(self, blocked_df: DataFrame) -> DataFrame:
        n_tasks = max(self.n_tasks if self.cuts else 1, self.min_tasks)
        # Spark drops a constant _block from the window's partition keys, so repartitioning by it would add a shuffle.
        partition_cols = self.keys if self.keys and not self.cuts else self._group
        return (
            blocked_df.repartition(n_tasks, *partition_cols)
            if n_tasks > 1
            else blocked_df
        )


BlockPlanner = Callable[[DataFrame, Sequence[str], Sequence[str]], HotKeyBlocks]


def scan_per_key(
    df: DataFrame, key: str, compute: Callable[[DataFrame, BlockPlanner], DataFrame]
) -> DataFrame:
    """Deduplicate ``df``, which should be cheap to read, and run a chain of scans partitioned by ``key``.

    Non-hot keys are shuffled once, and the deduplication and every scan reuse that partitioning.
    Only hot keys take the slower path, where each scan splits and shuffles their rows again.
    """
    blocks = HotKeyBlocks.plan(df, [key], [])
    non_hot_df = df.filter(f"NOT {blocks.is_hot}")
    partitioned_df = (
        non_hot_df.repartition(blocks.min_tasks, key)
        if blocks.min_tasks > 1
        else non_hot_df.repartition(key)
    )
    result_df = compute(partitioned_df.distinct(), HotKeyBlocks.unplanned)
    if not blocks.cuts:
        return result_df
    hot_df = aggregate_by_keys(
        df.filter(blocks.is_hot), df.columns, lambda subset_df: subset_df.distinct()
    )
    return result_df.unionByName(compute(materialize(hot_df), HotKeyBlocks.plan))


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate ``df``, which should be cheap to read, by ``keys`` with a bounded number of groups per task.

    By default, a fixed number of tasks would hold all groups in their hash tables. Instead, non-hot groups are
    repartitioned according to the row count. The few hot groups rely on map-side partial aggregation.
    """
    n_rows = df.count()
    if estimate_num_tasks(df.sparkSession, n_rows) == 1:
        return aggregate(df)
    blocks = HotKeyBlocks.plan(df, keys, [], n_rows)
    non_hot_df = aggregate(
        df.filter(f"NOT {blocks.is_hot}").repartition(blocks.min_tasks, *keys)
    )
    return (
        non_hot_df.unionByName(aggregate(df.filter(blocks.is_hot)))
        if blocks.cuts
        else non_hot_df
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggs_by_frame: Aggregators,
) -> DataFrame:
    """Materialize a DataFrame that is too expensive to recompute, then apply ``HotKeyBlocks.scan``."""
    materialized_df = materialize(df)
    return HotKeyBlocks.plan(materialized_df, keys, order).scan(
        materialized_df, **aggs_by_frame
    )


def assign_count_windows(
    df: DataFrame, time_column: str, id_column: str, size: int, has_copies: bool = True
) -> DataFrame:
    """Assign rows to tumbling windows of ``size`` rows, ordered by timestamp and id. Duplicate ids count once.

    Adds ``window_no`` and ``place`` (the row's index in its window), both zero-based, and ``is_open``,
    which is true for rows in an incomplete final window.
    """
    blocks = HotKeyBlocks.plan(df, [], [f"unix_micros({time_column})", id_column])
    deduped_df = df.dropDuplicates([id_column]) if has_copies else df
    counted_df = blocks.scan(
        deduped_df, before={"_earlier": Sum("1")}, overall={"_all": Sum("1")}
    )
    return counted_df.selectExpr(
        *df.columns,
        f"_earlier div {size} AS window_no",
        f"int(_earlier % {size}) AS place",
        f"_earlier div {size} = _all div {size} AS is_open",
    )


def split_in_half(
    df: DataFrame, time_column: str, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows for the first half (rounded down) of its distinct ids and the rest, by timestamp and id."""
    order = [f"unix_micros({time_column})", id_column]
    sort_keys_df = df.select(time_column, id_column)
    count_aggs = {"before": {"_earlier": Sum("1")}, "overall": {"_all": Sum("1")}}
    counted_df = HotKeyBlocks.plan(sort_keys_df, [], order).scan(
        sort_keys_df.distinct(), **count_aggs
    )
    midpoint = counted_df.filter("_earlier = _all div 2").selectExpr(*order).collect()
    in_first_half = (
        "{0} < {2}L OR {0} = {2}L AND {1} < {3}L".format(*order, *midpoint[0])
        if midpoint
        else "false"
    )
    return df.filter(in_first_half), df.filter(f"NOT ({in_first_half})")


def split_by_time(df: DataFrame, time_column: str, n: int) -> list[DataFrame]:
    """Split ``df`` into ``n`` consecutive time ranges with approximately equal row counts."""
    micros = f"unix_micros({time_column})"
    fractions = ", ".join(f"{i / n}D" for i in range(n))
    boundaries = (
        df.selectExpr(f"percentile_approx({micros}, array({fractions}))").first()[0]
        or [0] * n
    )[1:]
    start_filters = ["true", *(f"{micros} > {boundary}L" for boundary in boundaries)]
    end_filters = [*(f"{micros} <= {boundary}L" for boundary in boundaries), "true"]
    return [
        df.filter(f"{start} AND {end}")
        for start, end in zip(start_filters, end_filters)
    ]


def with_range_number(
    df: DataFrame, position: str, boundaries: Sequence[tuple], output_column: str
) -> DataFrame:
    """Add a column with the number of ``boundaries`` less than or equal to the struct ``position``.

    Uses a binary search unrolled into one projection per step, so that it runs in generated code.
    """
    position_type = df.selectExpr(position).schema[0].dataType.simpleString()
    result_df = df.selectExpr(
        "*", f"CAST({position} AS {position_type}) AS _sought", f"0 AS {output_column}"
    )
    boundary_array = create_local_df(
        df.sparkSession, [(sorted(boundaries),)], f"cuts array<{position_type}>"
    ).scalar()
    for step in (
        2**bit for bit in reversed(range(max(1, len(boundaries).bit_length())))
    ):
        should_advance = F.get(
            boundary_array, F.expr(f"{output_column} + {step - 1}")
        ) <= F.expr("_sought")
        result_df = result_df.withColumn(
            output_column,
            F.expr(output_column) + F.when(should_advance, step).otherwise(0),
        )
    return result_df.drop("_sought")


def _over_clause(
    partition_cols: Sequence[str], order: Sequence[str], frame: str | None = None
) -> str:
    """Build an OVER clause. Frames never shrink, so Spark evaluates them in a single pass over the rows."""
    frame_ends = {
        "before": "1 PRECEDING",
        "after": "1 PRECEDING",
        "through": "CURRENT ROW",
        "overall": "UNBOUNDED FOLLOWING",
    }
    direction = " DESC" if frame == "after" else ""
    clauses = [
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else "",
        f"ORDER BY {', '.join(column + direction for column in order)}",
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_ends[frame]}" if frame else "",
    ]
    return f"OVER ({' '.join(clauses)})"
