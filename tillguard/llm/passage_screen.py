"""Prefilter text windows for possible benchmark matches using two bounded-size sketches.

Random-walk hashing is expensive, so windows that provably cannot match are skipped. Each edit changes at most
two of a window's bigrams, and the rest must occur in a benchmark item that has not been matched yet. Each
bigram's count is capped at its maximum frequency in any one item, which rejects spam that repeats a few common
words. A Bloom filter then drops nearly all remaining window keys that belong to no item.

Collisions in either sketch only cause false positives, so an oversized benchmark is slower but loses no matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

from tillguard.llm.edit_hashing import RandomWalks
from tillguard.llm.kernels import bytes_to_texts, split_words, texts_to_bytes

# Item lengths are rounded down to one of these sizes so that items of similar length share random walks. Longer
# items are split into pieces, at least one of which has no more than its proportional share of the edits.
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 14, 17, 20, 25, 30, 35, 40, 50, 60)
MAX_PIECE_LENGTH = 70

# Long runs of candidate windows are split after this many windows, or after the longest item's span if larger.
WINDOWS_PER_SEGMENT = 512
KEYS_PER_BATCH = 2**15

# Each key sets this many bits within a single 64-bit word of the Bloom filter.
BITS_PER_KEY = 6

# The bigram sketch records which item a bigram belongs to using compact, 1-based item tags.
N_TAGS = 2**15 - 1
MULTIPLE_ITEMS_TAG = 0

SEGMENT_TYPE = "struct<n_words long, first_word long, first_start long, last_start long, symbols array<long>>"
SEGMENT_FIELDS = ("n_words", "first_word", "first_start", "last_start", "symbols")


def symbols_of(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into lowercase alphanumeric runs or single ideographs and return positive token hashes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]|(\p{Han})", r" \1 "
    )
    data, offsets = texts_to_bytes(normalized)
    byte_map = np.array(
        [
            byte if byte > 127 or chr(byte).isalnum() else ord(" ")
            for byte in range(256)
        ],
        np.uint8,
    )
    words, rows = split_words(bytes_to_texts(byte_map[data], offsets))
    encoded = words.dictionary_encode()
    hashes = (
        hash_array(encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        >> 1
        | 1
    )
    return _group_by_row(
        hashes.view(np.int64)[encoded.indices.to_numpy()], rows, len(texts)
    )


def flatten_symbols(symbols: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all rows and the length of each row."""
    return symbols.flatten().to_numpy().view(
        np.uint64
    ), symbols.value_lengths().to_numpy().astype(np.int64)


def bigram_slots(symbols: np.ndarray, n_slots: int) -> np.ndarray:
    """Return the sketch slot of each bigram. ``n_slots`` must be a power of two."""
    return (((symbols[:-1] >> 32) ^ symbols[1:]) & (n_slots - 1)).view(np.int64)


def bloom_filter_bits(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter word index and bit mask. ``n_words`` must be a power of two."""
    masks = np.bitwise_or.reduce(
        [1 << (keys >> 6 * n & 63) for n in range(BITS_PER_KEY)]
    )
    return keys >> 6 * BITS_PER_KEY & (n_words - 1), masks


@dataclass(frozen=True)
class WindowShape:
    """Parameters for one window size: random walks, maximum edit count, and the words needed to verify a match."""

    walks: RandomWalks
    n_edits: int
    reach: int

    def dense_windows(
        self, positions: np.ndarray, excess_until: np.ndarray
    ) -> np.ndarray:
        """Return the starts of windows with enough benchmark bigrams, given the ``positions`` of those bigrams.

        A bigram is not counted in windows that start at or before its ``excess_until`` position.
        """
        span = self.walks.size - 2
        min_bigrams = max(1, span + 1 - 2 * self.n_edits)
        first = positions[: max(0, len(positions) - min_bigrams + 1)]
        last = positions[min_bigrams - 1 :]
        fits_window = last - first <= span + self.n_edits
        starts = first[fits_window, None] - np.arange(2 * self.n_edits + 1)
        starts = np.unique(
            starts[starts >= last[fits_window, None] - span - self.n_edits]
        )
        min_starts = np.sort(
            np.maximum(positions - span - self.n_edits, excess_until + 1)
        )
        return starts[
            np.searchsorted(min_starts, starts, side="right")
            - np.searchsorted(positions, starts)
            >= min_bigrams
        ]

    def contents(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a content hash over all words in each window."""
        multipliers = self.walks.multipliers[: self.walks.size, 0]
        return sum(
            symbols.take(starts + offset, mode="clip") * factor
            for offset, factor in enumerate(multipliers)
        )

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, walk_slice: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded-size batches of (indices into ``starts``, hash keys) for the selected walks."""
        walks = self.walks[walk_slice]
        if n_keys := len(starts) * len(walks):
            for batch in np.array_split(
                np.arange(len(starts)), -(-n_keys // KEYS_PER_BATCH)
            ):
                yield batch.repeat(len(walks)), hash_array(
                    walks.keys(symbols, starts[batch]).ravel()
                ).view(np.int64)


class _PackedRows(NamedTuple):
    """Symbol rows packed into one zero-padded array, with the positions of its benchmark bigrams."""

    symbols: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    pairs: np.ndarray
    slots: np.ndarray
    surplus_until: np.ndarray

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, positions, side="right") - 1


@dataclass(frozen=True)
class PassagePrefilter:
    """A bigram sketch (maximum per-item ``repeats`` and ``owners`` tag for each slot) and a Bloom filter of keys."""

    shapes: list[WindowShape]
    repeats: np.ndarray
    owners: np.ndarray
    key_words: np.ndarray

    def stretches(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's segments of candidate windows, with enough context to verify any item.

        A segment begins at offset ``first_word`` in the text. Its own windows start from ``first_start`` to ``last_start``.
        """
        packed = self._laid_out(symbols_of(texts))
        windows = [np.empty((4, 0), np.int64)]
        for shape, starts, rows in self._suspects(packed, slice(None)):
            if shape.reach == shape.walks.size:
                # These windows match a whole item exactly, so they can be deduplicated within each text.
                dedup_keys = np.c_[
                    rows, shape.contents(packed.symbols, starts).view(np.int64)
                ]
                first_indices = np.unique(dedup_keys, axis=0, return_index=True)[1]
                starts = starts[first_indices]
                rows = rows[first_indices]
            windows.append(
                [
                    starts,
                    rows,
                    starts + shape.walks.size - shape.reach,
                    starts + shape.reach,
                ]
            )
        windows = np.concatenate(windows, axis=1)
        starts, rows, context_starts, context_ends = windows[:, np.lexsort(windows[:2])]

        is_run_start = (np.diff(rows, prepend=-1) != 0) | (
            np.diff(starts, prepend=0) > MAX_PIECE_LENGTH
        )
        max_windows = max(
            [WINDOWS_PER_SEGMENT, *(shape.reach for shape in self.shapes)]
        )
        chunk_ids = (
            starts - starts[is_run_start][np.cumsum(is_run_start) - 1]
        ) // max_windows
        splits = np.flatnonzero(is_run_start | (np.diff(chunk_ids, prepend=0) != 0))
        row_offsets = packed.firsts[rows[splits]]
        lengths = packed.lengths[rows[splits]]
        low = np.maximum(np.minimum.reduceat(context_starts, splits), row_offsets)
        high = np.minimum(
            np.maximum.reduceat(context_ends, splits), row_offsets + lengths
        )
        segment_ids, positions = _expand_ranges(low, high - low)
        symbols = _group_by_row(
            packed.symbols[positions].view(np.int64), segment_ids, len(splits)
        )
        fields = [
            lengths,
            low - row_offsets,
            starts[splits] - low,
            np.maximum.reduceat(starts, splits) - low,
            symbols,
        ]
        return _group_by_row(
            pa.StructArray.from_arrays(fields, SEGMENT_FIELDS), rows[splits], len(texts)
        )

    def window_keys(
        self, segments: pa.RecordBatch, walk_slice: slice
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``stretch``, ``start`` and ``key`` for keys of the selected walks that pass the Bloom filter.

        Bigrams of items whose tags are in a segment's ``found`` list are ignored. Identical windows are hashed only
        once, since texts repeat lines and share passages.
        """
        packed = self._laid_out(segments["symbols"])
        found_tags = segments["found"]
        matched_ids = (
            pc.list_parent_indices(found_tags).to_numpy() * (N_TAGS + 1)
            + found_tags.flatten().to_numpy()
        )
        is_unmatched = ~np.isin(
            packed.rows_at(packed.pairs) * (N_TAGS + 1) + self.owners[packed.slots],
            matched_ids,
        )
        segment_ids, first, last = (
            segments[name].to_numpy()
            for name in ("stretch", "first_start", "last_start")
        )
        for shape, starts, rows in self._suspects(packed, is_unmatched):
            in_segment = (starts >= (packed.firsts + first)[rows]) & (
                starts <= (packed.firsts + last)[rows]
            )
            starts = starts[in_segment]
            rows = rows[in_segment]
            content_hashes = shape.contents(packed.symbols, starts)
            order = np.argsort(content_hashes)
            _, first_indices, counts = np.unique(
                content_hashes[order], return_index=True, return_counts=True
            )
            for unique_ids, keys in self._known_keys(
                shape, packed.symbols, starts[order[first_indices]], walk_slice
            ):
                key_indices, window_indices = _expand_ranges(
                    first_indices[unique_ids], counts[unique_ids]
                )
                start = starts[order[window_indices]]
                row = rows[order[window_indices]]
                yield pa.record_batch(
                    {
                        "stretch": segment_ids[row],
                        "start": start - packed.firsts[row],
                        "key": keys[key_indices],
                    }
                )

    def _laid_out(self, rows: pa.ListArray) -> _PackedRows:
        # Pad between rows so that no window can reach the bigram threshold by spanning two of them.
        padding = 3 * max((shape.n_edits for shape in self.shapes), default=0) + 1
        words, lengths = flatten_symbols(rows)
        row_offsets = np.cumsum(lengths + padding) - lengths
        symbols = np.zeros(len(words) + padding * (len(rows) + 1), np.uint64)
        symbols[_expand_ranges(row_offsets, lengths)[1]] = words
        slots = bigram_slots(symbols, len(self.repeats))
        positions = np.flatnonzero(
            (self.repeats[slots] > 0) & (symbols[:-1] != 0) & (symbols[1:] != 0)
        )
        return _PackedRows(
            symbols,
            row_offsets,
            lengths,
            positions,
            slots[positions],
            self._surplus_until(positions, slots[positions]),
        )

    def _surplus_until(self, positions: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """For each bigram, return the last window start for which earlier occurrences already reach its count cap."""
        order = np.argsort(slots, kind="stable")
        lag_indices = np.arange(len(positions)) - self.repeats[slots[order]]
        earlier = order[np.maximum(lag_indices, 0)]
        excess_until = np.empty(len(positions), np.int64)
        excess_until[order] = np.where(
            (lag_indices >= 0) & (slots[earlier] == slots[order]),
            positions[earlier],
            -MAX_PIECE_LENGTH,
        )
        return excess_until

    def _suspects(
        self, packed: _PackedRows, bigram_mask: np.ndarray | slice
    ) -> Iterator[tuple[WindowShape, np.ndarray, np.ndarray]]:
        """Yield each shape's candidate starts and rows. Single words have no bigrams, so they are filtered by key."""
        for shape in self.shapes:
            if shape.walks.size > 1:
                starts = shape.dense_windows(
                    packed.pairs[bigram_mask], packed.surplus_until[bigram_mask]
                )
            else:
                positions = np.flatnonzero(packed.symbols)
                hits = (
                    positions[batch]
                    for batch, _ in self._known_keys(
                        shape, packed.symbols, positions, slice(1)
                    )
                )
                starts = np.concatenate([positions[:0], *hits])
            yield shape, starts, packed.rows_at(starts + 2 * shape.n_edits)

    def _known_keys(
        self,
        shape: WindowShape,
        symbols: np.ndarray,
        starts: np.ndarray,
        walk_slice: slice,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for window_indices, keys in shape.keys(symbols, starts, walk_slice):
            word_indices, masks = bloom_filter_bits(keys, len(self.key_words))
            is_hit = (self.key_words[word_indices] & masks) == masks
            yield window_indices[is_hit], keys[is_hit]


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into flat, parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def _group_by_row(
    values: np.ndarray | pa.Array, rows: np.ndarray, n_rows: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )
