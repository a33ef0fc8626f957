"""K-means with many restarts and only a few passes over the table.

MLlib's k-means runs once and does not accept initial centres, and a single run often converges to a poor
local optimum on heavy-tailed amounts. Here the restarts run on a fixed-size weighted sample (the
lightweight coreset of Bachem, Lucic and Krause), and the best result is refined on all rows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.config import SEED
from tillguard.functions.numeric import double, random_uniform
from tillguard.operators.vectors import (
    apply_in_chunks,
    squared_distances,
    sum_over_rows,
    to_list_array,
    to_matrix,
)
from tillguard.runtime import collect_bounded

CORESET_ROWS = 2_048
RESTARTS = 16
MAX_ITERATIONS = 100

# The fit has converged when every centre is within this distance of its cluster mean, in the units of the vectors.
TOLERANCE = 0.02


def fit_centres(
    df: DataFrame, id_column: str, dimensions: int, k: int, seed: int = SEED
) -> np.ndarray:
    """Return the centres of ``k`` non-empty clusters of ``vector``, or fewer if there are too few distinct rows."""
    vectors_df = df.select("vector")
    sample, weights = _sample_coreset(df, id_column, dimensions, seed)
    if not len(sample):
        return np.empty((0, dimensions))
    rng = np.random.default_rng(seed)
    candidates = [
        refine_on_sample(sample, weights, _kmeans_plus_plus(sample, weights, k, rng))
        for _ in range(RESTARTS)
    ]
    centres = min(
        candidates,
        key=lambda candidate: weights
        @ squared_distances(sample, candidate).min(axis=1),
    )

    reseeded = False
    for _ in range(MAX_ITERATIONS):
        totals = sum_over_rows(
            vectors_df,
            partial(_cluster_totals, centres),
            (len(centres), dimensions + 1),
        )
        non_empty = totals[:, 0] > 0
        centres = centres[non_empty]
        means = totals[non_empty, 1:] / totals[non_empty, :1]
        new_centre = _farthest_row(df, id_column, means) if len(means) < k else None
        if (
            new_centre is None
            and not reseeded
            and np.linalg.norm(means - centres, axis=1).max() <= TOLERANCE
        ):
            return centres
        reseeded = new_centre is not None
        centres = np.vstack([means, new_centre]) if reseeded else means
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def distances_to(centres: np.ndarray, vector_column: str = "vector") -> Column:
    """Return an array column with the row's Euclidean distance to each centre."""
    if not len(centres):
        return F.expr("CAST(array() AS ARRAY<DOUBLE>)")

    @F.arrow_udf("array<double>")
    def centre_distances(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            np.linalg.norm(to_matrix(vectors)[:, None, :] - centres, axis=2)
        )

    return centre_distances(vector_column)


def refine_on_sample(
    sample: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    max_iterations: int = MAX_ITERATIONS,
) -> np.ndarray:
    """Run Lloyd's algorithm on a weighted sample. Centres of empty clusters are left unchanged."""
    for _ in range(max_iterations):
        totals = _cluster_totals(centres, sample, weights)
        new_centres = np.divide(
            totals[:, 1:], totals[:, :1], out=centres.copy(), where=totals[:, :1] > 0
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def nearest_centre(centres: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the argmin of ``squared_distances`` for each row, computed in chunks that fit in the CPU cache."""
    scaled_centres = -2 * centres.T
    squared_norms = np.square(centres).sum(axis=1)

    def assign_clusters(chunk: np.ndarray) -> np.ndarray:
        sq_distances = chunk @ scaled_centres
        sq_distances += np.square(chunk).sum(axis=1)[:, None]
        sq_distances += squared_norms
        return np.maximum(sq_distances, 0, out=sq_distances).argmin(axis=1)

    return apply_in_chunks(assign_clusters, matrix, max(32, 2**16 // len(centres)))


def _cluster_totals(
    centres: np.ndarray, matrix: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return each cluster's total weight, followed by the weighted sum of its rows."""
    assignments = nearest_centre(centres, matrix)
    columns = [np.ones(len(matrix)), *matrix.T]
    return np.column_stack(
        [np.bincount(assignments, column * weights, len(centres)) for column in columns]
    )


def _sample_coreset(
    df: DataFrame, id_column: str, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample rows half uniformly and half by squared distance from the mean, with inverse probability weights."""

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [[len(matrix), np.square(matrix).sum()], matrix.sum(axis=0)]
        )

    n_rows, sum_squares, *sums = sum_over_rows(
        df.select("vector"), compute_moments, (dimensions + 2,)
    )
    if not n_rows:
        return np.empty((0, dimensions)), np.empty(0)
    mean = np.array(sums) / n_rows
    total_sq_distance = max(
        sum_squares - n_rows * mean @ mean, 1e-9 * sum_squares, np.finfo(float).tiny
    )
    probability = f"({double(1 / n_rows)} + pow(distances[0], 2) / {double(total_sq_distance)}) / 2"
    sampled_df = (
        df.select(id_column, "vector", distances_to(mean[None, :]).alias("distances"))
        .selectExpr(
            id_column, "vector", f"least(1D, {CORESET_ROWS} * {probability}) AS chance"
        )
        .filter(f"{random_uniform('coreset', seed, id_column)} < chance")
    )
    coreset = collect_bounded(sampled_df, 2 * CORESET_ROWS, "sampled rows").sort_by(
        id_column
    )
    return to_matrix(coreset["vector"]), 1 / coreset["chance"].to_numpy()


def _kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with k-means++, sampling each by weighted squared distance to the nearest one so far."""
    centres = []
    min_sq_distances = np.full(len(sample), np.inf)
    sampling_weights = weights
    while len(centres) < k and sampling_weights.sum() > 0:
        centres.append(
            sample[rng.choice(len(sample), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(sample - centres[-1]).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    return np.array(centres)


def _farthest_row(
    df: DataFrame, id_column: str, centres: np.ndarray
) -> list[float] | None:
    """Return the vector farthest from its nearest centre, or None if every row coincides with a centre."""
    distances_df = df.select(
        id_column, "vector", F.array_min(distances_to(centres)).alias("gap")
    )
    farthest = distances_df.orderBy(F.desc("gap"), id_column).first()
    return (
        farthest.vector
        if farthest.gap > 1e-9 * (1 + np.linalg.norm(farthest.vector))
        else None
    )
