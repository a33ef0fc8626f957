"""Helpers for converting vector columns between Arrow batches and NumPy arrays inside tasks."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.runtime import collect_bounded

MAX_PARTIAL_SUMS = 32
PAIRS_PER_BATCH = 1_024


def assemble_vector(columns: Sequence[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(columns)}) AS ARRAY<DOUBLE>)")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_ragged_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def positions_within_groups(labels: np.ndarray) -> np.ndarray:
    """Return each element's index within its group. ``labels`` must be zero-based and sorted ascending."""
    counts = np.bincount(labels)
    return np.arange(len(labels)) - (np.cumsum(counts) - counts)[labels]


def clip_to_float32(matrix: np.ndarray) -> np.ndarray:
    """Clip and cast to float32 so that squares cannot overflow. Clipping never increases the distance between rows."""
    return np.clip(matrix, -1e15, 1e15).astype(np.float32)


def apply_in_chunks(
    function: Callable[[np.ndarray], np.ndarray], matrix: np.ndarray, chunk_size: int
) -> np.ndarray:
    """Apply a row-wise function to ``chunk_size`` rows at a time, so that its temporaries stay in cache."""
    starts = range(0, max(1, len(matrix)), chunk_size)
    return np.concatenate(
        [function(matrix[start : start + chunk_size]) for start in starts]
    )


def row_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` with identical results for identical rows, which BLAS does not guarantee."""
    return np.einsum("ij,kj->ik", left, np.ascontiguousarray(right))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows using a matrix product. Fast, but subject to rounding error."""
    sq_distances = left @ (-2 * right.T)
    sq_distances += np.square(left).sum(axis=1)[:, None]
    sq_distances += np.square(right).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def paired_squared_distances(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute squared distances for the given row pairs, without cancellation error and independent of pair order."""
    sq_distances = np.empty(len(left_idx), left.dtype)
    for start in range(0, len(left_idx), PAIRS_PER_BATCH):
        batch = slice(start, start + PAIRS_PER_BATCH)
        diffs = left.take(left_idx[batch], axis=0)
        diffs -= right.take(right_idx[batch], axis=0)
        np.einsum("ij,ij->i", diffs, diffs, out=sq_distances[batch])
    return sq_distances


def sum_over_rows(
    vectors_df: DataFrame,
    statistic: Callable[[np.ndarray], np.ndarray],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum a statistic of fixed ``shape`` over the batches of a DataFrame with one vector column.

    Each partition yields one partial sum. These are reduced to at most ``MAX_PARTIAL_SUMS`` before being collected.
    """

    def compute_partial_sums(
        df: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1, math.prod(shape)))
            for batch in batches:
                total += np.ravel(batch_fn(to_matrix(batch.column(0))))
            yield pa.record_batch({"total": to_list_array(total)})

        return df.toDF("vector").mapInArrow(sum_partition, "total array<double>")

    partials_df = compute_partial_sums(vectors_df, statistic)
    if vectors_df.rdd.getNumPartitions() > MAX_PARTIAL_SUMS:
        partials_df = compute_partial_sums(
            partials_df.repartition(MAX_PARTIAL_SUMS, "total"),
            lambda matrix: matrix.sum(axis=0),
        )
    partial_sums = partials_df.toArrow()["total"]
    return (
        to_matrix(partial_sums).sum(axis=0).reshape(shape)
        if len(partial_sums)
        else np.zeros(shape)
    )


def sample_vectors(
    df: DataFrame, random_expr: str, n_rows: int, size: int
) -> np.ndarray:
    """Collect the ``vector`` of the ``size`` rows with the lowest ``random_expr``, which must be uniform between 0 and 1."""
    oversample_size = 2 * size + 32
    candidates_df = df.selectExpr("vector", f"{random_expr} AS draw").filter(
        f"draw < {oversample_size} / {max(1, n_rows)}"
    )
    return to_matrix(
        collect_bounded(candidates_df, 4 * oversample_size, "sampled rows").sort_by(
            "draw"
        )["vector"]
    )[:size]
