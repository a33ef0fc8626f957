"""Text features as 64-bit hashes, which avoids building or storing a vocabulary."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillguard.llm.kernels import bytes_to_texts, split_words, texts_to_bytes

# Character n-gram lengths. The two word boundary markers count as characters.
NGRAM_SIZES = (4, 5)

HASH_BASE = 0x9E3779B97F4A7C15

NON_ALNUM_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class WordFeatures:
    """Sparse mappings from row to word ID (``rows``, ``words``) and word ID to feature hash (``owners``, ``hashes``).

    A word is a case-insensitive sequence of letters, combining marks and digits.
    """

    rows: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, whole_words: Sequence[str]) -> Self:
        """Extract word and character n-gram features, skipping n-grams for the words in ``whole_words``."""
        data, offsets = texts_to_bytes(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
            )
        )
        words, rows = split_words(bytes_to_texts(NON_ALNUM_TO_SPACE[data], offsets))
        encoded = pc.dictionary_encode(words)
        data, offsets = texts_to_bytes(
            pc.binary_join_element_wise(
                "<", encoded.dictionary.cast(pa.string()), ">", ""
            )
        )
        use_ngrams = (
            pc.index_in(encoded.dictionary, pa.array(whole_words, pa.large_string()))
            .fill_null(-1)
            .to_numpy()
            < 0
        )
        word_ids, starts, ends = _feature_spans(data, offsets, use_ngrams)
        return cls(
            *_distinct_pairs(rows, encoded.indices.to_numpy()),
            word_ids,
            _span_hashes(data, starts, ends)
        )

    def among(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row index, feature index) pairs for the hashes found in ``features``."""
        indices = pc.index_in(self.hashes, features).fill_null(-1).to_numpy()
        word_ids, indices = _distinct_pairs(
            self.owners[indices >= 0], indices[indices >= 0]
        )
        features_per_word = np.bincount(
            word_ids, minlength=self.words.max(initial=0) + 1
        )
        counts = features_per_word[self.words]
        offsets = np.repeat(
            np.cumsum(features_per_word)[self.words] - np.cumsum(counts), counts
        )
        return _distinct_pairs(
            np.repeat(self.rows, counts), indices[np.arange(len(offsets)) + offsets]
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64, copy=False) << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _feature_spans(
    data: np.ndarray, offsets: np.ndarray, use_ngrams: np.ndarray
) -> list[np.ndarray]:
    """Return the word ID and start and end byte offsets of each word, and of its n-grams if ``use_ngrams`` is set."""
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_ids = np.arange(len(use_ngrams))
    char_to_word = np.repeat(word_ids, np.diff(offsets))[char_offsets[:-1]]
    spans = [(word_ids, offsets[:-1], offsets[1:])]
    for n in NGRAM_SIZES:
        starts = np.flatnonzero(
            (char_to_word[: 1 - n] == char_to_word[n - 1 :])
            & use_ngrams[char_to_word[n - 1 :]]
        )
        spans.append(
            (char_to_word[starts], char_offsets[starts], char_offsets[starts + n])
        )
    return [np.concatenate(column) for column in zip(*spans)]


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes from prefix sums. Inverse powers make each hash independent of the span's offset."""
    powers, inverses = (
        np.full(len(data), pow(HASH_BASE, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.insert(np.cumsum(data * powers), 0, 0)
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]).view(np.int64)
