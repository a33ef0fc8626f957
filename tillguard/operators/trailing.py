"""Trailing time-window aggregates with a per-row cost that is independent of the window width.

Spark re-aggregates a sliding frame for every row, which is quadratic for a high-volume card. Here time
is split into buckets of the window width, so every window is a prefix of the row's own bucket plus a
suffix of the previous one. Each row is replicated into the next bucket at the same offset, flagged as
``_echo``. A forward pass over a bucket's own rows and a backward pass over its replicas give the two parts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tillguard.functions.numeric import floor_div, floor_double
from tillguard.operators.folds import Max, Sum
from tillguard.operators.ordering import HotKeyBlocks, Aggregators, BlockPlanner


@dataclass(frozen=True)
class TrailingWindow:
    """A window over the same-key rows that precede a row in (``time``, ``tiebreak``) order by at most ``width``.

    By default the window includes rows exactly ``width`` old and excludes the current row.
    ``closed_right`` reverses both. ``width`` is a number or one of the key columns.
    """

    keys: Sequence[str]
    time: str
    tiebreak: str
    width: int | str
    closed_right: bool = False
    plan: BlockPlanner = HotKeyBlocks.plan

    def aggregate(
        self, df: DataFrame, aggs: Aggregators, *, seen: str = "", distinct: str = ""
    ) -> DataFrame:
        """Add one column per aggregator. Planning reads ``df`` several times, so it should be cheap to read.

        ``seen`` names a column and adds ``seen_before``: whether the row's value occurs in the window.
        ``distinct`` names a column and adds ``n_distinct``: the number of distinct values in the window.
        """
        if self.closed_right and (seen or distinct):
            raise ValueError(
                "seen and distinct need a window that leaves out the row itself"
            )
        is_integral = isinstance(df.schema[self.time].dataType, IntegralType)
        forward_aggs = {name: agg.only("NOT _echo") for name, agg in aggs.items()}
        backward_aggs = {name: agg.only("_echo") for name, agg in aggs.items()}
        marked_df, extra_exprs = df, []
        if seen:
            marked_df = self._by_value(df, seen).scan(
                marked_df, before={"_seen_at": Max(self.time)}
            )
            extra_exprs.append(f"{self._within('_seen_at', self.time)} AS seen_before")
        if distinct:
            marked_df = self._with_distinct_marks(
                marked_df, self._by_value(df, distinct), is_integral
            )
            forward_aggs["n_distinct"] = Sum("int(IF(_echo, _bridges, _enters))")
            backward_aggs["n_distinct"] = Sum("int(_echo AND _ends_bucket)")

        boundary_tiebreak = "int(NOT _echo)" if self.closed_right else "int(_echo)"
        order = [
            "_phase",
            boundary_tiebreak,
            *([] if is_integral else [self.time]),
            self.tiebreak,
        ]
        blocks = self.plan(
            self._with_echoes(df, is_integral), ["_bucket", *self.keys], order
        )
        partials_df = blocks.scan(
            self._with_echoes(marked_df, is_integral),
            after={f"_echoed_{name}": agg for name, agg in backward_aggs.items()},
            **{"through" if self.closed_right else "before": forward_aggs},
        )
        merged_exprs = [
            f"{agg.merge(f'_echoed_{name}', name)} AS {name}"
            for name, agg in forward_aggs.items()
        ]
        return partials_df.filter("NOT _echo").selectExpr(
            *df.columns, *merged_exprs, *extra_exprs
        )

    def _by_value(self, df: DataFrame, column: str) -> HotKeyBlocks:
        return self.plan(df, [*self.keys, column], [self.time, self.tiebreak])

    def _with_distinct_marks(
        self, df: DataFrame, value_blocks: HotKeyBlocks, is_integral: bool
    ) -> DataFrame:
        """Flag representative rows so that each distinct value is counted once per window.

        ``_enters`` flags a row whose value is not yet in its window. ``_ends_bucket`` flags a value's last
        occurrence in a bucket, which represents it in the next bucket until it expires. ``_bridges`` flags
        such a row if the value recurs within ``width``, so that it is still counted after expiring.
        """
        ends_bucket = f"NOT ({self._bucket('_next', is_integral)} <=> {self._bucket(self.time, is_integral)})"
        return value_blocks.shift(df, self.time, {"_last": -1, "_next": 1}).selectExpr(
            *df.columns,
            f"NOT {self._within('_last', self.time)} AS _enters",
            f"{ends_bucket} AS _ends_bucket",
            f"{ends_bucket} AND {self._within(self.time, '_next')} AS _bridges",
        )

    def _with_echoes(self, df: DataFrame, is_integral: bool) -> DataFrame:
        bucket = self._bucket(self.time, is_integral)
        offset = (
            f"pmod({self.time}, {self.width})"
            if is_integral
            else f"{self.time} - {bucket} * {self.width}"
        )
        return df.selectExpr("*", "explode(array(false, true)) AS _echo").selectExpr(
            "*", f"{bucket} + int(_echo) AS _bucket", f"{offset} AS _phase"
        )

    def _bucket(self, time_column: str, is_integral: bool) -> str:
        return (
            floor_div(time_column, self.width)
            if is_integral
            else floor_double(f"{time_column} / {self.width}")
        )

    def _within(self, earlier: str, later: str) -> str:
        return f"coalesce(try_subtract({later}, {earlier}) <= {self.width}, false)"
