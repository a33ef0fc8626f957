"""Bloom filters as SQL expressions, used to prune a large scan before a shuffle join.

Spark only injects runtime Bloom filters given a selective predicate, and only up to fixed sizes. Here each key sets a
few bits of one 64-bit word, so building takes one aggregation and probing takes one array lookup in generated code.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.operators.vectors import to_list_array

# These settings give a false positive rate of about 1 in 3,000.
KEYS_PER_WORD = 2
BITS_PER_KEY = 7

# Cap the filter at 64 MB. Above 16 million keys, the false positive rate rises instead.
MAX_WORDS = 2**23


@dataclass(frozen=True)
class BloomFilter:
    """A filter with no false negatives and few false positives. ``words`` holds the bit array in a single row."""

    words: DataFrame
    n_words: int
    key_type: str

    @classmethod
    def of(cls, df: DataFrame, key: str, n_keys: int) -> Self:
        """Build a filter on the ``key`` column, sized for ``n_keys`` distinct values. Duplicates use no capacity."""
        n_words = min(MAX_WORDS, 1 + n_keys // KEYS_PER_WORD)
        bits_df = df.groupBy(F.expr(f"{_word_index_sql(key, n_words)} AS word")).agg(
            F.expr(f"bit_or({_bitmask_sql(key)}) AS bits")
        )
        sparse_words = bits_df.toArrow()
        words = np.zeros((1, n_words), np.int64)
        words[0, sparse_words["word"].to_numpy()] = sparse_words["bits"].to_numpy()
        words_df = df.sparkSession.createDataFrame(
            pa.table({"words": to_list_array(words)})
        )
        return cls(words_df, n_words, df.schema[key].dataType.simpleString())

    def might_contain(self, key: str) -> Column:
        cast_key = f"CAST({key} AS {self.key_type})"
        word = F.get(
            self.words.scalar(), F.expr(_word_index_sql(cast_key, self.n_words))
        )
        return F.bitwise_not(word).bitwiseAND(F.expr(_bitmask_sql(cast_key))) == 0


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``keys_df``, plus a few false positives. ``keys_df`` should be cheap to scan."""
    return df.filter(BloomFilter.of(keys_df, key, keys_df.count()).might_contain(key))


def _word_index_sql(key: str, n_words: int) -> str:
    return f"pmod(hash({key}), {n_words})"


def _bitmask_sql(key: str) -> str:
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {6 * n}) & 63)" for n in range(BITS_PER_KEY)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
