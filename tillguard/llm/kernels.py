"""Helpers for running vectorised kernels over text columns in size-limited slices."""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20

Kernel = Callable[[pa.Array], pa.Array]
Rows = pa.Array | pa.RecordBatch


def apply_text_kernel(kernel_factory: Callable[[], Kernel], data_type: str) -> Column:
    """Apply a kernel to the ``text`` column. ``kernel_factory`` is called once per non-empty task.

    The kernel receives valid, non-null UTF-8 in slices of at most ``SLICE_BYTES`` plus one row.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_kernel = cache(kernel_factory)
        for texts in batches:
            sizes = pc.binary_length(texts).to_numpy()
            yield pa.concat_arrays(
                [
                    get_kernel()(text_slice)
                    for text_slice in iter_slices(texts, sizes, SLICE_BYTES)
                ]
            )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    kernel_udf = F.arrow_udf(apply, data_type).asNondeterministic()
    return kernel_udf(F.expr("coalesce(make_valid_utf8(text), '')"))


def apply_batch_kernel(
    kernel_factory: Callable[[], Callable[..., pa.Array]],
    data_type: str,
    *columns: str | Column
) -> Column:
    """Apply a kernel to multiple columns per Arrow batch. See ``apply_text_kernel`` for ``kernel_factory``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_kernel = cache(kernel_factory)
        for batch in batches:
            yield get_kernel()(*batch.flatten())

    return F.arrow_udf(apply, data_type).asNondeterministic()(F.struct(*columns))


def iter_slices(rows: Rows, sizes: np.ndarray, limit: int) -> Iterator[Rows]:
    """Yield consecutive slices whose total size, excluding the last row of each, is below ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(rows)]
    return (rows[start:end] for start, end in zip(bounds, bounds[1:]))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    large_strings = texts.cast(pa.large_string())
    _, offsets_buffer, data = large_strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return all words in order, with the row index of each."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode each distinct value as a zero-based integer code, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
