"""Distributed benchmark index: deduplicated items and the locality-sensitive hash (LSH) keys of their windows."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.config import SEED
from tillguard.llm.edit_hashing import STEPS_PER_SYMBOL, RandomWalks
from tillguard.llm.kernels import apply_text_kernel
from tillguard.llm.passage_screen import (
    MAX_PIECE_LENGTH,
    N_TAGS,
    MULTIPLE_ITEMS_TAG,
    WINDOW_SIZES,
    PassagePrefilter,
    WindowShape,
    bloom_filter_bits,
    flatten_symbols,
    bigram_slots,
    symbols_of,
)
from tillguard.runtime import (
    collect_bounded,
    run_concurrently,
    repartition_and_group,
    materialize,
)

# The first walk finds all exact matches. Each later set of walks skips matches already found.
WALK_SETS = (slice(0, 1), slice(1, 16), slice(16, None))

# The bigram sketch and Bloom filter scale with the benchmark, capped at 96 MB and 64 MB respectively.
MAX_PAIR_SLOTS = 2**25
MAX_KEY_WORDS = 2**23
SLOTS_PER_PAIR = 32
KEYS_PER_WORD = 2


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds. A passage matches an n-word item within a word-level edit distance of ``edit_share * n``.

    ``recall`` is the target detection rate for passages with that many edits at random positions. Items shorter than
    ``min_words`` words require an exact match. Since they also occur in uncontaminated text, they count only when
    they make up more than half of the document.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    seed: int = SEED

    def __post_init__(self):
        if not (
            0 <= self.edit_share <= 0.3 and 0 < self.recall < 1 and self.min_words >= 2
        ):
            raise ValueError(
                "edit_share is from 0 to 0.3, recall between 0 and 1, and min_words at least 2"
            )


@dataclass(frozen=True)
class ItemIndex:
    """LSH index with one ``items`` row per distinct word sequence and one ``keys`` row per item chunk and walk.

    ``n_keys`` is the key count per walk set. Only ``screen``, a pickled ``PassagePrefilter``, is broadcast.
    """

    items: DataFrame
    keys: DataFrame
    n_keys: list[int]
    screen: Broadcast

    @classmethod
    def of(cls, benchmark: DataFrame, config: ContaminationConfig) -> Self:
        spark = benchmark.sparkSession
        items = materialize(_distinct_items(benchmark, config))
        windows = _item_windows(items)
        window_stats = collect_bounded(
            _calibrate_walks(windows, config), len(WINDOW_SIZES), "window sizes"
        ).to_pylist()
        shapes = [
            WindowShape(
                _deserialize_walks(row["size"], row["walks"]),
                row["n_edits"],
                row["reach"],
            )
            for row in window_stats
        ]
        n_keys = [
            sum(
                row["n_windows"] * len(shape.walks[walk_slice])
                for row, shape in zip(window_stats, shapes)
            )
            for walk_slice in WALK_SETS
        ]
        n_slots = _next_power_of_two(
            SLOTS_PER_PAIR * sum(row["n_words"] for row in window_stats), MAX_PAIR_SLOTS
        )
        (keys, bloom_filter), pair_sketch = run_concurrently(
            spark,
            lambda: _build_keys_and_filter(
                windows,
                shapes,
                _next_power_of_two(sum(n_keys) // KEYS_PER_WORD, MAX_KEY_WORDS),
            ),
            lambda: _build_pair_sketch(items, n_slots),
        )
        prefilter = PassagePrefilter(shapes, *pair_sketch, bloom_filter)
        return cls(
            items,
            keys,
            n_keys,
            spark.sparkContext.broadcast(cloudpickle.dumps(prefilter)),
        )


def _distinct_items(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    symbols = apply_text_kernel(lambda: symbols_of, "array<long>").alias("symbols")
    tokenized_df = benchmark.select(
        F.expr("bigint(item_id) AS item_id"), symbols
    ).where("size(symbols) > 0")
    is_short = f"size(symbols) < {config.min_words}"
    return (
        tokenized_df.groupBy("symbols")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .selectExpr(
            "xxhash64(symbols) AS item",
            f"smallint(1 + pmod(xxhash64(symbols), {N_TAGS})) AS tag",
            "IF(size(item_ids) > 0, item_ids, array(bigint(NULL))) AS item_ids",
            "symbols AS sought",
            f"IF({is_short}, 0, int(size(symbols) * {float(config.edit_share)}D + 1e-9)) AS max_edits",
            f"IF({is_short}, size(symbols), NULL) AS short_length",
        )
    )


def _item_windows(items: DataFrame) -> DataFrame:
    """Split each item into chunks and return the leading window of each chunk."""
    return (
        items.selectExpr(
            "*", f"int(ceil(size(sought) / {MAX_PIECE_LENGTH})) AS n_pieces"
        )
        .selectExpr("*", "int(size(sought) div n_pieces) AS piece")
        .selectExpr(
            "*",
            f"array_max(filter(array{WINDOW_SIZES}, size -> size <= piece)) AS size",
        )
        .selectExpr(
            "item",
            "size",
            "piece",
            "max_edits div n_pieces AS n_edits",
            "bigint(size(sought) + 2 * max_edits) AS reach",
            """inline(transform(sequence(0, n_pieces - 1),
                n -> struct(n * piece AS offset, slice(sought, n * piece + 1, size) AS symbols)))""",
        )
    )


def _calibrate_walks(windows: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Return one row per window size, with walks that meet the target recall at that size's maximum edit count."""

    def with_walks(row: pa.Table) -> pa.Table:
        walks = RandomWalks.reaching(
            config.recall,
            row["size"][0].as_py(),
            row["n_edits"][0].as_py(),
            config.seed,
        )
        return row.append_column(
            "walks", [[np.stack([walks.multipliers, walks.samplers]).tobytes()]]
        )

    agg_exprs = (
        "max(n_edits) AS n_edits",
        "max(reach) AS reach",
        "count(*) AS n_windows",
        "sum(piece) AS n_words",
    )
    window_stats_df = windows.groupBy("size").agg(*map(F.expr, agg_exprs))
    return repartition_and_group(window_stats_df, "size").applyInArrow(
        with_walks,
        "size int, n_edits long, reach long, n_windows long, n_words long, walks binary",
    )


def _deserialize_walks(size: int, data: bytes) -> RandomWalks:
    return RandomWalks(
        size, *np.frombuffer(data, np.uint64).reshape(2, STEPS_PER_SYMBOL * size, -1)
    )


def _build_keys_and_filter(
    windows: DataFrame, shapes: list[WindowShape], n_words: int
) -> tuple[DataFrame, np.ndarray]:
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shape in shapes:
                same_size = batch.filter(pc.equal(batch["size"], shape.walks.size))
                symbols = flatten_symbols(same_size["symbols"])[0]
                starts = np.arange(len(same_size)) * shape.walks.size
                for walk_set, walk_slice in enumerate(WALK_SETS):
                    for row_indices, keys in shape.keys(symbols, starts, walk_slice):
                        word, bits = bloom_filter_bits(keys, n_words)
                        columns = {
                            name: same_size[name].take(row_indices)
                            for name in ("item", "offset")
                        }
                        walk_sets = np.full(len(keys), walk_set, np.int32)
                        yield pa.record_batch(
                            columns
                            | {
                                "walk_set": walk_sets,
                                "key": keys,
                                "word": word,
                                "bits": bits,
                            }
                        )

    schema = "item long, offset int, walk_set int, key long, word long, bits long"
    keys = materialize(windows.mapInArrow(hash_windows, schema))
    sparse_filter = keys.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    return keys, _to_dense_array(sparse_filter, "word", "bits", n_words)


def _build_pair_sketch(items: DataFrame, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash slot's maximum bigram count in any item, and the item's tag if only one item uses the slot."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, lengths = flatten_symbols(batch["sought"])
            row_indices = np.repeat(np.arange(len(batch)), lengths)
            row_slots = (row_indices[:-1] * n_slots + bigram_slots(symbols, n_slots))[
                row_indices[:-1] == row_indices[1:]
            ]
            row_slots, counts = np.unique(row_slots, return_counts=True)
            slots = (row_slots % n_slots).astype(np.int32)
            repeats = np.minimum(counts, MAX_PIECE_LENGTH).astype(np.int8)
            yield pa.record_batch(
                {
                    "slot": slots,
                    "tag": batch["tag"].take(row_slots // n_slots),
                    "repeats": repeats,
                }
            )

    owner_expr = f"IF(min(tag) = max(tag), min(tag), {MULTIPLE_ITEMS_TAG}S) AS owner"
    counts_df = items.select("tag", "sought").mapInArrow(
        count_bigrams, "slot int, tag smallint, repeats tinyint"
    )
    sparse_sketch = (
        counts_df.groupBy("slot")
        .agg(F.max("repeats").alias("repeats"), F.expr(owner_expr))
        .toArrow()
    )
    return _to_dense_array(sparse_sketch, "slot", "repeats", n_slots), _to_dense_array(
        sparse_sketch, "slot", "owner", n_slots
    )


def _to_dense_array(
    table: pa.Table, index_col: str, value_col: str, size: int
) -> np.ndarray:
    dense = np.zeros(size, table[value_col].type.to_pandas_dtype())
    dense[table[index_col].to_numpy()] = table[value_col].to_numpy()
    return dense


def _next_power_of_two(value: int, limit: int) -> int:
    return min(2 ** value.bit_length(), limit)
