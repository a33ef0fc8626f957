"""Balance shards by byte size using minimax contiguous partitioning over groups of identical texts.

Groups are sorted by hash and assigned contiguous byte ranges. A binary search finds the minimum capacity at which
greedy packing fits all groups into the available shards.

Greedy packing only depends on offsets near the split points, so the search uses a sparse index of group
boundaries. Unresolved ranges may be split anywhere, which gives a lower bound on the capacity. Spark then
refines the ranges that contain a split point. Once every split falls on a group boundary, the lower bound is
feasible and therefore optimal.

A group larger than the average shard size would determine the capacity and leave shards empty. These oversized
groups are assigned first, one per shard, and the rest are partitioned across the remaining shards.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.llm.corpus import TEXT, TEXT_HASH, sql_literal, pack_rows
from tillguard.operators.folds import Sum
from tillguard.operators.ordering import HotKeyBlocks, with_range_number
from tillguard.runtime import materialize

# Bytes added to each row's text size to account for its id and framing.
ROW_OVERHEAD = 16
SIZE_SQL = f"bigint(octet_length({TEXT})) + {ROW_OVERHEAD} AS size"

# Each refinement pass collects about this many summaries and includes neighboring ranges on both sides of a split.
SUMMARIES_PER_LOOK = 16_384
MIN_PARTITIONS = 8
NEIGHBOURS = 4


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, and zero-based ``shard`` and ``slot`` within the shard.

    Identical texts share a shard and get consecutive slots ordered by id, nulls last. Null texts form one group with
    the size and checksum of an empty string. Duplicate rows each get a slot, and other columns are ignored. Shards
    are empty only if there are fewer groups than shards. A text larger than the average shard size is never split,
    and empty input returns no rows.
    """
    sizes_df = materialize(
        docs.selectExpr("doc_id", TEXT_HASH, SIZE_SQL, f"crc32({TEXT}) AS text_crc32")
    )
    sharded_df = _with_shard(sizes_df, sizes_df, n_shards)
    sort_keys = ["text_hash", f"coalesce(doc_id, {2**63 - 1})"]
    numbered_df = HotKeyBlocks.plan(sharded_df, ["shard"], sort_keys).scan(
        sharded_df, before={"slot": Sum("1")}
    )
    return numbered_df.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame, n_shards: int, path: str, partition_col: str = "shard"
) -> None:
    """Write the rows as Parquet to a new ``path``, with one partition per shard from ``assign_shards``.

    Reading a shard's files in name order yields rows in slot order. ``partition_col`` replaces any column of that name.
    """
    sharded_df = _with_shard(
        pack_rows(docs, "doc_id", TEXT_HASH),
        docs.selectExpr(TEXT_HASH, SIZE_SQL),
        n_shards,
    )
    sorted_df = sharded_df.orderBy("shard", "text_hash", F.asc_nulls_last("doc_id"))
    data_cols = [
        F.col("whole_row")[name].alias(name)
        for name in docs.columns
        if name.lower() != partition_col.lower()
    ]
    sorted_df.select(*data_cols, F.col("shard").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(path)


def _with_shard(df: DataFrame, sizes_df: DataFrame, n_shards: int) -> DataFrame:
    """Add a ``shard`` column by comparing ``text_hash`` with the boundary hashes, which avoids a join."""
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    groups_df = materialize(
        sizes_df.groupBy("text_hash").agg(F.expr("sum(size) AS size"))
    )
    total_size = groups_df.selectExpr("coalesce(sum(size), 0)").first()[0]
    oversized = []
    for text_hash, size in (
        groups_df.orderBy(F.desc("size"), "text_hash").limit(n_shards - 1).collect()
    ):
        if size * (n_shards - len(oversized)) < total_size:
            break
        total_size -= size
        oversized.append(text_hash)

    is_oversized = (
        f"text_hash IN ({', '.join(f'{value}L' for value in oversized)})"
        if oversized
        else "false"
    )
    regular_df = groups_df.filter(f"NOT {is_oversized}")
    offsets_df = materialize(
        HotKeyBlocks.plan(regular_df, [], ["text_hash"]).scan(
            regular_df, before={"start": Sum("size")}
        )
    )
    splits = minimax_boundaries(offsets_df, total_size, n_shards - len(oversized))
    boundary_hashes = (
        offsets_df.filter(F.col("start").isin(splits)).select("text_hash").collect()
    )
    sharded_df = with_range_number(
        df, "struct(text_hash)", list(map(tuple, boundary_hashes)), "shard"
    )
    dedicated_shard = (
        f"int(array_position({sql_literal(oversized, 'array<long>')}, text_hash)) - 1"
    )
    return sharded_df.withColumn(
        "shard",
        F.expr(f"IF({is_oversized}, {dedicated_shard}, shard + {len(oversized)})"),
    )


def minimax_boundaries(
    groups_df: DataFrame, total_size: int, n_shards: int
) -> list[int]:
    """Return the start offsets of all shards after the first, minimizing the largest shard size.

    The groups in ``groups_df`` must be contiguous from 0 to ``total_size``, each with a ``start`` and a positive
    ``size``. Among the optimal partitionings, one close to evenly spaced splits is chosen.
    """
    if not total_size or n_shards == 1:
        return []
    boundaries = _GroupBoundaries([0, total_size], frozenset())
    target_splits = [total_size * n // n_shards for n in range(1, n_shards)]
    while True:
        capacity = boundaries.smallest_capacity(n_shards)
        min_splits = [
            total_size - end
            for end in reversed(
                boundaries.mirrored().greedy_ends(capacity, n_shards - 1)
            )
        ]
        unresolved = boundaries.vague_stretches(
            [
                *boundaries.greedy_ends(capacity, n_shards - 1),
                *min_splits,
                *target_splits,
            ]
        )
        if not unresolved:
            return boundaries.cuts_near(target_splits, min_splits, capacity)
        boundaries = boundaries.detailed(groups_df, unresolved)


@dataclass(frozen=True)
class _GroupBoundaries:
    """Known group boundaries. The range between adjacent ``edges`` is a single group if its start is in ``solid``."""

    edges: Sequence[int]
    solid: frozenset[int]

    def greedy_ends(self, capacity: int, n_shards: int) -> list[int]:
        def find_shard_end(start: int, _) -> int:
            max_end = min(start + capacity, self.edges[-1])
            edge = self.edges[bisect_right(self.edges, max_end) - 1]
            return edge if edge in self.solid else max_end

        return list(accumulate(range(n_shards), find_shard_end, initial=0))[1:]

    def smallest_capacity(self, n_shards: int) -> int:
        total_size = self.edges[-1]
        return bisect_left(
            range(total_size),
            True,
            key=lambda capacity: self.greedy_ends(capacity, n_shards)[-1] == total_size,
        )

    def mirrored(self) -> Self:
        total_size = self.edges[-1]
        resolved_starts = frozenset(
            total_size - end
            for start, end in zip(self.edges, self.edges[1:])
            if start in self.solid
        )
        return type(self)(
            [total_size - edge for edge in reversed(self.edges)], resolved_starts
        )

    def vague_stretches(self, splits: Sequence[int]) -> list[tuple[int, int]]:
        """Return the unresolved ranges that contain a split point, along with their unresolved neighbors."""
        indexed_splits = (
            (bisect_right(self.edges, split) - 1, split) for split in splits
        )
        containing = {
            i
            for i, split in indexed_splits
            if self.edges[i] != split and self.edges[i] not in self.solid
        }
        neighbors = {
            i + offset
            for i in containing
            for offset in range(-NEIGHBOURS, NEIGHBOURS + 1)
        }
        ranges = (
            tuple(self.edges[i : i + 2])
            for i in sorted(neighbors)
            if 0 <= i < len(self.edges) - 1
        )
        return [bounds for bounds in ranges if bounds[0] not in self.solid]

    def detailed(self, groups_df: DataFrame, ranges: Sequence[tuple[int, int]]) -> Self:
        """Split each range into equal-width buckets and add the boundaries of the last group starting in each."""
        n_buckets = max(MIN_PARTITIONS, SUMMARIES_PER_LOOK // len(ranges))
        ranges_sql = sql_literal(
            [{"low": low, "high": high} for low, high in ranges],
            "array<struct<low long, high long>>",
        )
        summaries_df = (
            with_range_number(
                groups_df, "struct(start)", [(low,) for low, _ in ranges], "n_begun"
            )
            .selectExpr(
                "start", "size", f"inline(array(get({ranges_sql}, n_begun - 1)))"
            )
            .filter("start < high")
            .groupBy(
                "low", F.expr(f"floor((start - low) / (high - low) * {n_buckets})")
            )
            .agg(
                F.expr("max(start) AS last_start"),
                F.expr("max(start + size) AS last_end"),
            )
            .select("last_start", "last_end")
        )
        starts, ends = summaries_df.toArrow().to_pydict().values()
        return type(self)(
            sorted({*self.edges, *starts, *ends}), self.solid.union(starts)
        )

    def cuts_near(
        self, target_splits: Sequence[int], min_splits: Sequence[int], capacity: int
    ) -> list[int]:
        """Return the boundaries nearest the targets that fit the capacity, avoiding empty shards where possible."""
        selected, last_index = [0], len(self.edges) - 1
        for n_remaining, target, min_split in zip(
            range(len(target_splits), 0, -1), target_splits, min_splits
        ):
            low = max(bisect_left(self.edges, min_split), selected[-1] + 1)
            high = bisect_right(self.edges, self.edges[selected[-1]] + capacity) - 1
            next_index = bisect_right(self.edges, target)
            nearest = min(
                next_index - 1, next_index, key=lambda i: abs(self.edges[i] - target)
            )
            selected.append(min(high, max(low, min(nearest, last_index - n_remaining))))
        return sorted({self.edges[i] for i in selected if 0 < i < last_index})
