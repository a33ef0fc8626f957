"""Detect benchmark contamination, including matches with substituted, inserted or deleted words.

Item-sized sliding windows, one per word position, are hashed with CGK random walks. A window that shares
a key with an item is a candidate and is verified by exact edit distance. There are no false positives,
verbatim items are always found, and the number of walks is set by the target recall for edited items.

The corpus is scanned once, regardless of benchmark size. The scan keeps only the word spans whose windows
may match, and those spans are deduplicated. Their window keys are then equi-joined with the item key table,
one walk set at a time, so later rounds can skip matches that are already confirmed.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.llm.corpus import ROW_KEYS, TEXT_HASH, pack_rows, unpack_rows
from tillguard.llm.edit_hashing import closest_passage
from tillguard.llm.item_index import WALK_SETS, ContaminationConfig, ItemIndex
from tillguard.llm.kernels import iter_slices, apply_batch_kernel, apply_text_kernel
from tillguard.llm.passage_screen import SEGMENT_TYPE
from tillguard.operators.bloom import BloomFilter
from tillguard.operators.joins import join_lookup, null_safe_join
from tillguard.runtime import (
    create_local_df,
    materialize_lookup,
    materialize,
    materialize_and_check_size,
    parallelism,
)

SYMBOLS_PER_SLICE = 2**18

PASSAGE = pa.struct({"n_edits": pa.int32(), "end_word": pa.int64()})
PASSAGE_TYPE = "n_edits int, end_word long"
CONFIRMED_TYPE = f"stretch long, item long, tag smallint, item_ids array<long>, short_length int, {PASSAGE_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``matches`` against a benchmark of ``item_id`` and ``text``, sorted by item.

    Short items that occur in a text but do not qualify as matches go in ``short_matches``, which has the same schema.
    Each item is listed once, with the ``n_edits`` and exclusive ``end_word`` of the closest confirmed passage (the
    earliest on a tie). Words are case-insensitive runs of letters and digits, or single ideographs; punctuation is
    ignored. Items with identical words are all listed, but an item with a null id is listed only if no other item has
    the same words. Null and empty texts and items never match, and long ones are searched in full. Duplicate rows and
    null ids each produce an output row, other columns are ignored, and empty input returns no rows.
    """
    row_keys, matches = _search_documents(docs, benchmark, config)
    return null_safe_join(
        row_keys, materialize_lookup(matches), ROW_KEYS, "left"
    ).selectExpr(
        "doc_id",
        *(
            f"coalesce({name}, array()) AS {name}"
            for name in ("matches", "short_matches")
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no ``matches``. The input is reread but searched only once.

    If the contaminated keys are too large to broadcast, a Bloom filter lets most of the corpus bypass the shuffle.
    """
    _, matches = _search_documents(docs, benchmark, config)
    contaminated, is_small = materialize_and_check_size(
        matches.filter("size(matches) > 0").select(*ROW_KEYS)
    )
    packed = pack_rows(docs, "doc_id", TEXT_HASH)
    if is_small:
        return unpack_rows(
            null_safe_join(packed, F.broadcast(contaminated), ROW_KEYS, "left_anti")
        )
    might_match = BloomFilter.of(
        contaminated, "text_hash", contaminated.count()
    ).might_contain("text_hash")
    return unpack_rows(
        packed.filter(~might_match).union(
            null_safe_join(
                packed.filter(might_match), contaminated, ROW_KEYS, "left_anti"
            )
        )
    )


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of all rows, and the ``matches`` and ``short_matches`` of each distinct row that has any."""
    index = ItemIndex.of(benchmark, config)
    scanned = materialize(_with_candidate_spans(docs, index.screen))
    occurrences = scanned.selectExpr(*ROW_KEYS, "inline(stretches)")
    occurrences = occurrences.selectExpr(
        "*", "xxhash64(first_start, last_start, symbols) AS stretch"
    )
    spans = materialize(
        occurrences.select("stretch", "first_start", "last_start", "symbols").distinct()
    )

    confirmed = [create_local_df(docs.sparkSession, [], CONFIRMED_TYPE)]
    for walk_set, walk_slice in enumerate(WALK_SETS):
        keys = materialize(
            _window_keys(
                spans, reduce(DataFrame.union, confirmed), index.screen, walk_slice
            )
        )
        if not keys.isEmpty():
            confirmed.append(
                materialize(
                    _verify_candidates(
                        _find_candidate_pairs(keys, index, walk_set), spans, index.items
                    )
                )
            )
    matches = join_lookup(
        occurrences.drop("symbols"),
        reduce(DataFrame.union, confirmed),
        ["stretch"],
        "doc_id",
        "inner",
    )
    return scanned.select(*ROW_KEYS), _aggregate_matches(matches)


def _with_candidate_spans(docs: DataFrame, prefilter: Broadcast) -> DataFrame:
    spans = apply_text_kernel(
        lambda: cloudpickle.loads(prefilter.value).stretches, f"array<{SEGMENT_TYPE}>"
    )
    return docs.select("doc_id", F.expr(TEXT_HASH), spans.alias("stretches"))


def _window_keys(
    spans: DataFrame, confirmed: DataFrame, prefilter: Broadcast, walk_slice: slice
) -> DataFrame:
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_keys = cloudpickle.loads(prefilter.value).window_keys
        for batch in batches:
            for chunk in iter_slices(
                batch, batch["symbols"].value_lengths().to_numpy(), SYMBOLS_PER_SLICE
            ):
                yield from filter(len, window_keys(chunk, walk_slice))

    # Hashing is CPU-heavy relative to the data size, so these partitions must not be coalesced.
    partitioned = spans.repartition(parallelism(spans.sparkSession), "stretch")
    confirmed_tags = confirmed.groupBy("stretch").agg(
        F.collect_set("tag").alias("found")
    )
    with_tags = partitioned.join(confirmed_tags, "stretch", "left").withColumn(
        "found", F.expr("coalesce(found, array())")
    )
    return with_tags.mapInArrow(hash_windows, "stretch long, start long, key long")


def _find_candidate_pairs(
    keys: DataFrame, index: ItemIndex, walk_set: int
) -> DataFrame:
    """Return the (span, item) pairs that share a key, with the item's candidate start positions."""
    item_keys = index.keys.filter(f"walk_set = {walk_set}").select(
        "key", "item", "offset"
    )
    joined = join_lookup(
        keys, item_keys, ["key"], "stretch", "inner", index.n_keys[walk_set]
    )
    return materialize(
        joined.groupBy("stretch", "item").agg(
            F.expr("sort_array(collect_set(start - offset)) AS begins")
        )
    )


def _verify_candidates(
    candidates: DataFrame, spans: DataFrame, items: DataFrame
) -> DataFrame:
    pairs = join_lookup(candidates, items, ["item"], "stretch", "inner")
    with_spans = pairs.repartition(parallelism(items.sparkSession), "stretch").join(
        spans, "stretch"
    )
    closest = apply_batch_kernel(
        lambda: _closest_passages,
        PASSAGE_TYPE,
        "symbols",
        "sought",
        "max_edits",
        "begins",
    )
    verified = with_spans.withColumn("closest", closest).filter(
        "closest.n_edits <= max_edits"
    )
    return verified.select(
        "stretch", "item", "tag", "item_ids", "short_length", "closest.*"
    )


def _closest_passages(*columns: pa.Array) -> pa.Array:
    return pa.array(
        [
            _closest_passage_near(*(value.as_py() for value in row))
            for row in zip(*columns)
        ],
        PASSAGE,
    )


def _closest_passage_near(
    symbols: list[int], pattern: list[int], max_edits: int, starts: list[int]
) -> tuple[int, int]:
    """Return the edit distance and end position of the closest passage near any of the ascending ``starts``.

    Overlapping search ranges are merged, so no word is scanned twice.
    """
    ranges = []
    for start in starts:
        low, high = max(0, start - 2 * max_edits), max(
            0, start + len(pattern) + 2 * max_edits
        )
        ranges.append(
            (ranges.pop()[0] if ranges and low <= ranges[-1][1] else low, high)
        )
    alignments = (
        (closest_passage(pattern, symbols[low:high]), low) for low, high in ranges
    )
    return min((n_edits, low + end) for (n_edits, end), low in alignments)


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    is_short = "coalesce(2 * short_length <= n_words, false) AS is_short"
    closest = (
        matches.selectExpr("*", is_short, "explode(item_ids) AS item_id")
        .groupBy(*ROW_KEYS, "item", "item_id", "is_short")
        .agg(
            F.expr("min(struct(n_edits, first_word + end_word AS end_word)) AS closest")
        )
    )
    match = "struct(item_id, closest.n_edits, closest.end_word)"
    return closest.groupBy(*ROW_KEYS).agg(
        F.expr(
            f"sort_array(collect_list({match}) FILTER (WHERE NOT is_short)) AS matches"
        ),
        F.expr(
            f"sort_array(collect_list({match}) FILTER (WHERE is_short)) AS short_matches"
        ),
    )
