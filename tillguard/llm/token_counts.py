"""Exact token counts for texts of any length, using overlap resynchronisation.

Long texts are split into overlapping chunks, which are distributed across the cluster and encoded with
offsets. A chunk can start or end mid-word, so the tokens at its edges are unreliable and adjacent chunks
must be aligned at a position where both are correct.

A tokenizer first splits its input into pieces (pre-tokens) from left to right and never merges across them.
Suppose the left chunk is aligned with the full text and starts a piece well before its truncated end. If the
right chunk starts the same piece at the same offset, then it is aligned from that point on.

If a chunk boundary has no such sync point, its overlap is widened and only its two chunks are re-encoded.
An overlap that outgrows the next chunk is merged with it, so a piece of any length eventually fits in one chunk.
"""

import os
from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillguard.llm.corpus import ROW_KEYS, TEXT, TEXT_HASH, repeat_rows
from tillguard.llm.kernels import (
    SLICE_BYTES,
    bytes_to_texts,
    iter_slices,
    apply_batch_kernel,
    apply_text_kernel,
    texts_to_bytes,
)
from tillguard.operators.joins import join_lookup
from tillguard.runtime import materialize

OVERLAP_GROWTH_FACTOR = 8

# Number of pieces at a chunk's truncated end that may be split differently in the full text.
UNSTABLE_PIECES = 2

# An encoding uses roughly 100 times the memory of its input text.
BYTES_PER_CALL = 2**15
MAX_CACHE_BYTES = 8 * 2**20

BOUNDARY_FIELDS = ("head_marks", "head_before", "tail_marks", "tail_before")
ENCODED_CHUNK_ARROW_TYPE = pa.struct(
    {"n_tokens": pa.int64()} | dict.fromkeys(BOUNDARY_FIELDS, pa.list_(pa.int64()))
)
ENCODED_CHUNK_TYPE = "n_tokens long, " + ", ".join(
    f"{name} array<long>" for name in BOUNDARY_FIELDS
)

# A chunk spans strides ``first`` (inclusive) to ``until`` (exclusive), plus ``tail`` extra characters. Its first
# ``head`` characters are the previous chunk's tail.
SPAN_FIELDS = ("first", "until", "head", "tail")
TEXT_COLUMNS = (*ROW_KEYS, "n_bytes", "n_rows")
TEXT_WINDOW = f"OVER (PARTITION BY {', '.join(ROW_KEYS)})"
ORDERED_TEXT_WINDOW = f"OVER (PARTITION BY {', '.join(ROW_KEYS)} ORDER BY first)"


class Encoder:
    """A tokenizer wrapper that adds no special tokens and disables truncation and padding.

    With the standard byte-level split pattern, some positions start a piece regardless of context. The segments
    between these safe split points, mostly single words, are encoded once and their token counts are cached.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.margin = max((len(token.content) for token in added_tokens), default=0)
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self.has_sure_cuts = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or token.single_word or set(token.content) & set(" \n,.")
                for token in added_tokens
            )
        )
        self.known_parts = pa.array([], pa.large_string())
        self.known_counts = np.empty(0, np.int64)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each complete text."""
        data, bounds = texts_to_bytes(texts)
        is_split = self._sure_cuts(data)
        is_split[bounds] = True
        split_points = np.flatnonzero(is_split)
        segments = bytes_to_texts(data, split_points).dictionary_encode()
        cumulative_counts = np.r_[
            0,
            np.cumsum(
                self._count_distinct(segments.dictionary)[segments.indices.to_numpy()]
            ),
        ]
        return pa.array(
            np.diff(cumulative_counts[np.searchsorted(split_points, bounds)])
        )

    def encode_chunks(
        self, chunks: pa.Array, heads: pa.Array, strides: pa.Array, tails: pa.Array
    ) -> pa.Array:
        """Return each chunk's token count and the stable piece starts in its head and tail overlaps.

        The tail begins at the chunk's stride. Each start is identified by its offset in the overlap and its first
        token, and is paired with the number of preceding tokens. Offsets are needed only in the overlaps, so the
        middle of the chunk, delimited by two safe split points, is only counted.
        """
        batch = pa.record_batch(
            {"chunks": chunks, "heads": heads, "strides": strides, "tails": tails}
        )
        slices = iter_slices(batch, pc.binary_length(chunks).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays(
            [self._encode_slice(**batch_slice.to_pydict()) for batch_slice in slices]
        )

    def _encode_slice(
        self, chunks: list[str], heads: list[int], strides: list[int], tails: list[int]
    ) -> pa.Array:
        outers, middles = zip(*map(self._without_middle, chunks, strides, heads))
        middle_counts = self.count(pa.array(middles)).to_pylist()
        encoded = []
        for outer, middle, n_middle, head, stride, tail in zip(
            outers, middles, middle_counts, heads, strides, tails
        ):
            encoding = self.tokenizer.encode(outer, add_special_tokens=False)
            offsets = np.array([start for start, _ in encoding.offsets], np.int64)
            piece_starts = (
                np.flatnonzero(np.diff(np.array(encoding.word_ids, np.int64))) + 1
            )
            is_interior = (offsets[piece_starts] >= self.margin) & (
                offsets[piece_starts] <= len(outer) - self.margin
            )
            stable = piece_starts[is_interior][:-UNSTABLE_PIECES]
            token_ids = np.array(encoding.ids, np.int64)
            fields = [len(encoding) + n_middle]
            for overlap_start, overlap, n_skipped in (
                (0, head, 0),
                (stride - len(middle), tail, n_middle),
            ):
                in_overlap = stable[
                    (offsets[stable] >= overlap_start)
                    & (offsets[stable] < overlap_start + overlap)
                ]
                fields += [
                    (offsets[in_overlap] - overlap_start) << 32 | token_ids[in_overlap],
                    in_overlap + n_skipped,
                ]
            encoded.append(tuple(fields))
        return pa.array(encoded, ENCODED_CHUNK_ARROW_TYPE)

    def _sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points.

        These are a space or newline after a visible one- or two-byte character, and a comma or period after a
        lowercase ASCII letter.
        """
        is_split = np.zeros(len(data) + 1, bool)
        if self.has_sure_cuts:
            prev, curr = data[:-1], data[1:]
            is_visible = (prev >= ord("!")) & (prev <= ord("~"))
            is_visible[1:] |= (prev[:-1] >= 0xC3) & (prev[:-1] <= 0xDF)
            is_split[1:-1] = is_visible & ((curr == ord(" ")) | (curr == ord("\n")))
            is_split[1:-1] |= (
                (prev >= ord("a"))
                & (prev <= ord("z"))
                & ((curr == ord(",")) | (curr == ord(".")))
            )
        return is_split

    def _without_middle(self, chunk: str, stride: int, overlap: int) -> tuple[str, str]:
        inner = chunk[overlap:stride].encode()
        data = np.frombuffer(inner, np.uint8)

        # Split only at spaces, so that the two ends are rejoined at a safe split point.
        split_points = np.flatnonzero(self._sure_cuts(data)[:-1] & (data == ord(" ")))
        start, end = split_points[[0, -1]] if len(split_points) else (0, 0)
        return (
            chunk[:overlap] + (inner[:start] + inner[end:]).decode() + chunk[stride:],
            inner[start:end].decode(),
        )

    def _count_distinct(self, segments: pa.Array) -> np.ndarray:
        cache_idx = pc.index_in(segments, self.known_parts)
        is_miss = cache_idx.is_null().to_numpy(zero_copy_only=False)
        uncached = segments.filter(cache_idx.is_null())
        counts = np.empty(len(segments), np.int64)
        counts[~is_miss] = self.known_counts[cache_idx.drop_null().to_numpy()]
        counts[is_miss] = [
            len(encoding)
            for batch in iter_slices(
                uncached, pc.binary_length(uncached).to_numpy(), BYTES_PER_CALL
            )
            for encoding in self.tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
        ]
        if self.known_parts.nbytes < MAX_CACHE_BYTES:
            self.known_parts = pa.concat_arrays([self.known_parts, uncached])
            self.known_counts = np.r_[self.known_counts, counts[is_miss]]
        return counts


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 16_384, overlap: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and the ``n_chunks`` used to encode its ``text``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. Counts match encoding each text in one call,
    regardless of chunk and overlap size; special token strings in a text follow the library's default handling.
    Null and empty texts have no tokens. Memory use scales with a text's longest piece, not its total length.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def load_encoder() -> Encoder:
        # Each task has a single core, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(tokenizer_json.value)

    texts = docs.selectExpr(
        "doc_id", f"bigint(octet_length({TEXT})) AS n_bytes", "text"
    )
    is_short = f"n_bytes <= {chunk_chars + overlap}"
    unchunked_count = apply_text_kernel(lambda: load_encoder().count, "long").alias(
        "n_tokens"
    )
    results = [
        texts.filter(is_short).select(
            "doc_id", "n_bytes", unchunked_count, F.lit(1).alias("n_chunks")
        )
    ]

    pending = texts.filter(f"NOT {is_short}").selectExpr("*", TEXT_HASH)
    stride = max(chunk_chars, overlap)
    last_index_sql = (
        f"int(greatest(1, ceil((length(text) - {overlap}) / {stride}))) - 1"
    )
    span_sql = (
        f"struct(n AS first, n + 1 AS until, {overlap} AS head, {overlap} AS tail)"
    )
    initial_spans_sql = (
        f"transform(sequence(0, {last_index_sql}), n -> {span_sql}) AS spans"
    )
    encoded = _encode_chunks(
        pending.selectExpr("*", initial_spans_sql), load_encoder, stride
    )
    chunks = encoded.groupBy(*encoded.columns).agg(F.expr("count(*) AS n_rows"))
    while True:
        with_alignment = materialize(_align_chunks(chunks))
        totals = (
            F.expr("sum(advance) AS n_tokens"),
            F.expr("int(count(*)) AS n_chunks"),
        )
        aligned = (
            with_alignment.filter("is_aligned").groupBy(*TEXT_COLUMNS).agg(*totals)
        )
        results.append(repeat_rows(aligned.drop("text_hash"), "n_rows"))
        unaligned = with_alignment.filter("NOT is_aligned")
        if unaligned.isEmpty():
            return reduce(DataFrame.unionByName, results)

        new_overlap = (
            min(overlap * OVERLAP_GROWTH_FACTOR, stride)
            if overlap < stride
            else overlap * OVERLAP_GROWTH_FACTOR
        )
        chunks = materialize(_widen_overlaps(unaligned, stride, overlap, new_overlap))
        changed = chunks.filter("chunk IS NULL").groupBy(*ROW_KEYS, "n_rows")
        spans = changed.agg(F.collect_list(F.struct(*SPAN_FIELDS)).alias("spans"))
        to_retry = join_lookup(
            pending.select(*ROW_KEYS, "n_bytes", "text"),
            spans,
            ROW_KEYS,
            "doc_id",
            "inner",
        )
        pending = materialize(to_retry.dropDuplicates(list(ROW_KEYS)))
        overlap = new_overlap
        chunks = chunks.filter("chunk IS NOT NULL").unionByName(
            _encode_chunks(pending, load_encoder, stride)
        )


def _encode_chunks(
    texts: DataFrame, load_encoder: Callable[[], Encoder], stride: int
) -> DataFrame:
    """Explode each text's ``spans`` into one row per span, with its encoded ``chunk``."""
    split = texts.selectExpr(
        "* EXCEPT (text)",
        f"regexp_extract_all(text, '(?s).{{1,{stride}}}+', 0) AS strides",
    )
    with_text_sql = f"""span -> struct({", ".join(f"span.{name} AS {name}" for name in SPAN_FIELDS)},
        array_join(slice(strides, span.first + 1, span.until - span.first), '')
        || coalesce(left(get(strides, span.until), span.tail), '') AS text)"""
    chunks = split.selectExpr(
        "* EXCEPT (strides, spans)", f"inline(transform(spans, {with_text_sql}))"
    )
    arguments = (
        "make_valid_utf8(text) AS text",
        "head",
        f"(until - first) * {stride}L AS stride",
        "tail",
    )
    encoded = apply_batch_kernel(
        lambda: load_encoder().encode_chunks,
        ENCODED_CHUNK_TYPE,
        *map(F.expr, arguments),
    )
    return chunks.hint("rebalance").withColumn("chunk", encoded).drop("text")


def _align_chunks(chunks: DataFrame) -> DataFrame:
    """Add each chunk's contribution to the token count (``advance``) and a per-text ``is_aligned`` flag.

    ``advance`` is null if the chunk has no sync point with the next one.
    """
    with_next = chunks.selectExpr("*", f"lead(chunk) {ORDERED_TEXT_WINDOW} AS next")
    with_mark = with_next.selectExpr(
        "*", "array_min(array_intersect(chunk.tail_marks, next.head_marks)) AS mark"
    )
    advance_sql = """IF(next IS NULL, chunk.n_tokens,
        chunk.tail_before[int(array_position(chunk.tail_marks, mark)) - 1]
        - next.head_before[int(array_position(next.head_marks, mark)) - 1])"""
    with_advance = with_mark.selectExpr(*chunks.columns, f"{advance_sql} AS advance")
    return with_advance.selectExpr(
        "*", f"every(advance IS NOT NULL) {TEXT_WINDOW} AS is_aligned"
    )


def _widen_overlaps(
    chunks: DataFrame, stride: int, overlap: int, new_overlap: int
) -> DataFrame:
    """Return the spans with unaligned boundaries widened to ``new_overlap``. ``chunk`` is null for changed spans.

    If ``new_overlap`` exceeds the stride, each unaligned boundary is removed instead, along with any boundaries
    inside the ``overlap`` that failed to align.
    """
    flagged = chunks.selectExpr(
        "*",
        f"lag(advance IS NULL, 1, false) {ORDERED_TEXT_WINDOW} AS has_failed",
        f"max(struct(until, tail)) {TEXT_WINDOW} AS text_end",
    )
    if new_overlap <= stride:
        spans = flagged.selectExpr(
            "*", f"IF(has_failed, {new_overlap}, head) AS new_head"
        )
    else:
        with_distance = flagged.selectExpr(
            "*",
            f"first - max(IF(has_failed, first, NULL)) {ORDERED_TEXT_WINDOW} AS n_behind",
        )
        is_outside_overlap = f"n_behind IS NULL OR n_behind * {stride}L >= {overlap}"
        spans = with_distance.filter(is_outside_overlap).selectExpr(
            "*", "head AS new_head"
        )
    end_sql = f"coalesce(lead(struct(first AS until, new_head AS tail)) {ORDERED_TEXT_WINDOW}, text_end) AS new_end"
    return spans.selectExpr("*", end_sql).selectExpr(
        *TEXT_COLUMNS,
        "first",
        "new_head AS head",
        "new_end.*",
        "IF(new_head = head AND new_end = struct(until, tail), chunk, NULL) AS chunk",
    )
