"""Repairing chat logs, so that user and assistant take turns after at most one system message.

A conversation is worked on in parts of bounded length, and nearly all are a single part. For a longer one the
checkpoints of ``turn_edits`` are laid across the cluster: every part reduces its turns to a matrix of costs between
states, a pass over those matrices gives the costs at the end of each part, and a second one the state in which each
part is entered. The parts then find their edits side by side, so no task ever holds a long conversation.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillguard.llm import turn_edits
from tillguard.llm.turn_edits import MUST_GO, OTHER_ROLE, START, STATES, EditCosts
from tillguard.operators.folds import Sum
from tillguard.operators.joins import join_lookup, null_safe_join
from tillguard.operators.ordering import HotKeyBlocks, with_running_aggregates
from tillguard.runtime import materialize

# A part has this many turns, or the square root of its conversation's number if that is more.
TURNS_PER_PART = 1_024

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal")

# Rows with the same turn number go by role and then by text, so that their order does not depend on the files.
TURN_ORDER = ("int(turn IS NOT NULL)", "coalesce(turn, 0)", "role", "text")

# The last character that is not ASCII white space, or the empty string.
LAST_CHARACTER = r"right(rtrim(' \u0009\u000A\u000B\u000C\u000D', text), 1)"

EDITS_TYPE = (
    "struct<audit: string, cost: bigint, kept: array<struct<place: int, role: string>>>"
)


def repair_conversations(
    turns: DataFrame, prices: EditCosts = EditCosts()
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``. Gives a row per ``part`` of each conversation.

    A turn's fault is the first of: blank, without any character but white space; duplicate, if its role and text
    came earlier; truncated, if its last such character is none of ``.!?``. Blank and duplicate turns are deleted.
    The others are kept, given another role or deleted, and empty turns are inserted, at the least total ``cost``.
    A role counts by its first letter. Of equally cheap repairs, that with the ASCII-least ``audit`` is taken, which
    lists the edits' initials. ``repaired`` holds the resulting turns; an inserted one has no number. The ``COUNTS``
    are of missing turn numbers, of each fault, and of turns whose role may not follow the one before.

    A null role or text counts as empty, turns without a number come first, and null ids form one conversation.
    Repeated rows are duplicates. Texts and conversations may have any length. Other columns are ignored, and an
    empty table gives no rows.
    """
    if min(prices.rerole, prices.delete, prices.insert) <= 0 or prices.truncated < 0:
        raise ValueError("every edit must cost something, and no cost may be negative")
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        *(f"coalesce({c}, '') AS {c}" for c in ("role", "text")),
    )
    long_ones = materialize(
        rows.groupBy("conv_id")
        .count()
        .where(f"count > {TURNS_PER_PART}")
        .select("conv_id")
    )
    if long_ones.isEmpty():
        return _apply_edits(_group_short_conversations(rows), prices)
    short, long = (
        join_lookup(rows, long_ones, ["conv_id"], "turn, text", how)
        for how in ("left_anti", "left_semi")
    )
    in_parts = materialize(
        _apply_edits(
            _with_boundary_states(_split_long_conversations(long), prices), prices
        )
    )
    return _apply_edits(_group_short_conversations(short), prices).unionByName(in_parts)


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """The result of ``repair_conversations`` as rows again, with ``turn`` counting from 0 and the ``given_turn``."""
    exploded = parts.selectExpr(
        "conv_id", "first_turn", "posexplode(repaired) AS (place, kept)"
    )
    columns = (
        "first_turn + place AS turn",
        "kept.role",
        "kept.text",
        "kept.turn AS given_turn",
    )
    return exploded.selectExpr("conv_id", *columns)


def summarise_repairs(parts: DataFrame) -> DataFrame:
    """Per conversation: its ``COUNTS``, ``cost`` and ``audit``, and the ``repaired_sha256`` of its ``role:text`` lines.

    A checksum cannot be split, so the parts of a long conversation stream through one task, a few at a time.
    A number of gaps beyond 64 bits is clamped.
    """
    lines = "array_join(transform(repaired, kept -> concat(kept.role, ':', kept.text)), '\\n')"
    figures = [
        f"bigint(least({name}, {2**63 - 1})) AS {name}"
        for name in (*COUNT_COLUMNS, "cost")
    ]
    checksum = f"sha2({lines}, 256) AS repaired_sha256"
    whole = parts.where("n_parts = 1").selectExpr(
        "conv_id", *figures, "audit", checksum
    )

    pieces = parts.where("n_parts > 1")
    totals = pieces.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "cost"))
    )
    in_order = pieces.selectExpr(
        "conv_id", "part", "audit", f"binary({lines}) AS lines"
    ).repartition("conv_id")
    schema = whole.select("conv_id", "audit", "repaired_sha256").schema.toNullable()
    digests = in_order.sortWithinPartitions("conv_id", "part").mapInArrow(
        _make_partition_hasher(to_arrow_schema(schema)), schema
    )
    return whole.unionByName(
        null_safe_join(
            totals.selectExpr("conv_id", *figures), digests, ["conv_id"], "inner"
        )
    )


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Short conversations as one part each. They are shuffled once, and all steps share that partitioning."""
    in_order = f"OVER (PARTITION BY conv_id ORDER BY {', '.join(TURN_ORDER)})"
    neighbours = (
        f"row_number() {in_order} - 1 AS place",
        f"lag(struct(turn, role)) {in_order} AS last",
    )
    n_copies = "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY place) - 1 AS n_earlier_copies"
    return _aggregate_turns(
        rows.selectExpr("*", *neighbours).selectExpr("*", n_copies), "conv_id"
    ).selectExpr(
        "*",
        "0L AS part",
        "1L AS n_parts",
        "0L AS first_turn",
        f"{START} AS state",
        "CAST(NULL AS ARRAY<DOUBLE>) AS ahead",
    )


def _split_long_conversations(rows: DataFrame) -> DataFrame:
    # Blocks need keys that are never null, and any beginning of the texts serves to place their cuts.
    stored = materialize(rows.selectExpr("*", "struct(conv_id) AS conversation"))
    key = ["conversation"]
    blocks = HotKeyBlocks.plan(
        stored.withColumn("text", F.expr("left(text, 64)")), key, TURN_ORDER
    )
    numbered = materialize(
        blocks.scan(stored, before={"place": Sum("1")}, overall={"n_turns": Sum("1")})
    )
    linked = HotKeyBlocks.plan(numbered, key, ["place"]).shift(
        numbered, "struct(turn, role)", {"last": -1}
    )
    hashed = linked.selectExpr(
        "*", "sha2(concat(sha2(role, 256), text), 256) AS content"
    )
    counted = with_running_aggregates(
        hashed, [*key, "content"], ["place"], before={"n_earlier_copies": Sum("1")}
    )
    size = f"greatest({TURNS_PER_PART}, bigint(sqrt(n_turns)))"
    dealt = counted.selectExpr(
        "*", f"place div {size} AS part", f"(n_turns - 1) div {size} + 1 AS n_parts"
    )
    return materialize(_aggregate_turns(dealt, "conv_id", "part", "n_parts"))


def _aggregate_turns(rows: DataFrame, *keys: str) -> DataFrame:
    """Per part: its ``COUNTS``, and its ``turns`` in order, each with the letter that ``turn_edits`` knows it by."""
    fault = """CASE WHEN ending = '' THEN 'blank' WHEN n_earlier_copies > 0 THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    initial = f"IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER_ROLE}')"
    letter = f"IF(fault IS NULL, {initial}, IF(fault = 'truncated', upper({initial}), '{MUST_GO}'))"
    aggregates = (
        "sum(greatest(CAST(turn AS DECIMAL(20)) - last.turn - 1, 0)) AS gaps",
        *(f"count_if(fault = '{name}') AS {name}" for name in FAULTS),
        "count_if(concat(left(last.role, 1), left(role, 1)) NOT IN ('su', 'ua', 'au')) AS illegal",
        f"sort_array(collect_list(struct(place, {letter} AS letter, turn, role, text))) AS turns",
    )
    return (
        rows.selectExpr("*", f"{LAST_CHARACTER} AS ending", fault)
        .groupBy(*keys)
        .agg(*map(F.expr, aggregates))
    )


def _with_boundary_states(parts: DataFrame, prices: EditCosts) -> DataFrame:
    """Add to stored parts the costs ``ahead`` of each, the ``state`` that it is entered in, and its ``first_turn``."""
    key = parts.select("conv_id", "part").schema.toNullable().toDDL()

    def going_back(own: pa.Table) -> pa.Table:
        own = own.sort_by("part")
        ahead = [turn_edits.final_costs(prices)]
        for transfer in own["transfer"].to_pylist()[:0:-1]:
            ahead.append(tuple((np.array(transfer).T + ahead[-1]).min(axis=1)))
        return own.drop_columns("transfer").append_column(
            "ahead", pa.array([*ahead[:0:-1], None])
        )

    def outcomes(letters: str, ahead: tuple | None) -> list[tuple[int, int]]:
        """By the state that a part is entered in: the one that it is left in, and the number of turns it gives."""
        walks = (
            list(turn_edits.min_cost_edits(letters, prices, state, ahead))
            for state in STATES
        )
        return [
            (edits[-1].state, sum(edit.letter != "D" for edit in edits))
            for edits in walks
        ]

    def going_on(own: pa.Table) -> pa.Table:
        own = own.sort_by("part")
        states = [START]
        starts = [0]
        for by_state in own["outcomes"].to_pylist()[:-1]:
            state, n_turns = by_state[states[-1]]
            states.append(state)
            starts.append(starts[-1] + n_turns)
        entered = own.drop_columns("outcomes").append_column(
            "state", pa.array(states, pa.int32())
        )
        return entered.append_column("first_turn", pa.array(starts, pa.int64()))

    def folded(
        rows: DataFrame,
        summary: Column,
        fold: Callable[[pa.Table], pa.Table],
        added: str,
    ) -> DataFrame:
        found = (
            rows.select("conv_id", "part", summary)
            .groupBy("conv_id")
            .applyInArrow(fold, f"{key}, {added}")
        )
        return materialize(null_safe_join(rows, found, ["conv_id", "part"], "inner"))

    light = parts.selectExpr(
        "conv_id", "part", "array_join(turns.letter, '') AS letters"
    )
    transfer = _memoized_udf(
        lambda letters: turn_edits.transfer_costs(letters, prices),
        "array<array<double>>",
        "letters",
    )
    checkpoints = folded(
        light, transfer.alias("transfer"), going_back, "ahead array<double>"
    )
    by_entry = _memoized_udf(outcomes, "array<array<int>>", "letters", "ahead").alias(
        "outcomes"
    )
    entries = folded(checkpoints, by_entry, going_on, "state int, first_turn bigint")
    return null_safe_join(parts, entries.drop("letters"), ["conv_id", "part"], "inner")


def _apply_edits(parts: DataFrame, prices: EditCosts) -> DataFrame:
    def plan(letters: str, state: int, ahead: tuple | None) -> tuple:
        edits = list(turn_edits.min_cost_edits(letters, prices, state, ahead))
        places = iter(range(len(letters)))
        placed = [
            (None if edit.letter == "I" else next(places), edit) for edit in edits
        ]
        kept = [(place, edit.role) for place, edit in placed if edit.letter != "D"]
        return (
            "".join(edit.letter for edit in edits),
            sum(edit.cost for edit in edits),
            kept,
        )

    edits = _memoized_udf(
        plan, EDITS_TYPE, F.expr("array_join(turns.letter, '')"), "state", "ahead"
    )
    fields = (
        "get(turns, kept.place).turn AS turn",
        "coalesce(kept.role, get(turns, kept.place).role) AS role",
        "coalesce(get(turns, kept.place).text, '') AS text",
    )
    repaired = f"transform(edits.kept, kept -> struct({', '.join(fields)})) AS repaired"
    place = ("conv_id", "part", "n_parts", "first_turn")
    return parts.withColumn("edits", edits).selectExpr(
        *place, *COUNT_COLUMNS, "edits.cost", "edits.audit", repaired
    )


def _memoized_udf(function: Callable, data_type: str, *columns: str | Column) -> Column:
    """A function of a few small columns. Most parts of a batch are alike, and those are worked out once."""
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply(arguments: pa.Array) -> pa.Array:
        once = cache(function)
        rows = zip(*(field.to_pylist() for field in arguments.flatten()))
        return pa.array(
            [
                once(*(tuple(a) if isinstance(a, list) else a for a in row))
                for row in rows
            ],
            arrow_type,
        )

    return F.arrow_udf(apply, data_type)(F.struct(*columns))


def _make_partition_hasher(
    schema: pa.Schema,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        )
        for conv_id, own in groupby(parts, lambda part: part["conv_id"]):
            audits = []
            digest = hashlib.sha256()
            separator = b""
            for part in own:
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update(separator + part["lines"])
                    separator = b"\n"
            yield pa.record_batch(
                [[conv_id], ["".join(audits)], [digest.hexdigest()]], schema=schema
            )

    return digest_partition
