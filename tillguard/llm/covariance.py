"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the half of a group with the smallest covariance determinant,
which makes it robust to outliers. It is computed by concentration steps (Rousseeuw and Van Driessen, 1999):
select the half closest to the current estimate and refit. Two initial estimates are used, a spherical one
at the coordinate-wise median and the classical one, and the result with the smaller determinant is kept.

Each step is one aggregation that sums the points' moments in narrow distance bins (shells). The closest half
is the inner shells plus a fraction of the next, so no group is sorted or collected, regardless of its size.

Coordinates must be scaled by their robust spread. The only regularisation is a small ridge term that keeps the
covariance invertible, and a variance floor for each axis on which most of a group has the same value.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.operators.joins import join_lookup
from tillguard.operators.vectors import to_list_array, to_matrix
from tillguard.runtime import materialize

# Distance bins per doubling of the squared distance, and the grid resolution for the initial medians.
SHELLS_PER_DOUBLING = 8
MEDIAN_STEPS_PER_UNIT = 8

# Convergence tolerance: stop when no determinant decreases by more than this fraction.
TOLERANCE = 0.01

# Ridge term added to the diagonal of every covariance matrix.
RIDGE = 1e-3

# Group size at which a group has the same weight as the parent group it is shrunk towards.
BALANCE_POINTS = 24

# A step's partial aggregates are small, so one task can merge them for this many groups and points.
GROUPS_PER_TASK = 2_000
POINTS_PER_TASK = 20_000_000

ESTIMATE_TYPE = "log_det double, center array<double>, whitener array<double>"


def squared_distance(point: str, estimate: str, n_dims: int) -> str:
    """Return SQL for the squared Mahalanobis distance of the array ``point`` from ``estimate``."""
    offsets = [
        f"({point}[{axis}] - {estimate}.center[{axis}])" for axis in range(n_dims)
    ]
    whitened = (
        " + ".join(
            f"{estimate}.whitener[{row * n_dims + axis}] * {offsets[axis]}"
            for axis in range(row + 1)
        )
        for row in range(n_dims)
    )
    return " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened)


def robust_estimates(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Return ``n_points`` and the MCD ``estimate`` of the ``point`` column for each ``cohort``.

    ``points`` is scanned repeatedly, so it should be cheap to read. ``min_stddevs`` gives the minimum standard
    deviation per axis; a value of 1 marks an axis that is constant for most points. Each estimate contains
    ``log_det``, ``center`` and ``whitener`` (the inverse Cholesky factor in row-major order).
    """
    n_dims = len(min_stddevs)
    quantized = (
        f"rint(point[{axis}] * {MEDIAN_STEPS_PER_UNIT}) / {MEDIAN_STEPS_PER_UNIT}"
        for axis in range(n_dims)
    )
    medians = f"array({', '.join(f'median({value})' for value in quantized)}) AS center"

    # A zero whitening matrix makes all points equidistant, so the first step yields the classical estimate.
    whiteners = (
        ", ".join(f"{value}D" for value in (scale * np.eye(n_dims)).flat)
        for scale in (1, 0)
    )
    initial_estimates = (
        f"struct(double('inf') AS log_det, center, array({values}) AS whitener)"
        for values in whiteners
    )
    cohort_stats = points.groupBy("cohort").agg(
        F.expr("count(*) AS n_points"), F.expr(medians)
    )
    current = materialize(
        cohort_stats.selectExpr(
            "cohort", "n_points", f"array({', '.join(initial_estimates)}) AS estimates"
        )
    )
    n_groups, n_points = current.selectExpr(
        "count(*)", "coalesce(sum(n_points), 0)"
    ).first()
    n_tasks = 1 + n_groups // GROUPS_PER_TASK + n_points // POINTS_PER_TASK
    while True:
        current = materialize(
            _concentration_step(
                points, current.drop("gain"), np.array(min_stddevs), n_tasks
            )
        )
        if current.filter(f"gain > {TOLERANCE}").isEmpty():
            return current.selectExpr(
                "cohort", "n_points", "array_min(estimates) AS estimate"
            )


def shrinkage_estimate(hierarchy_column: str) -> Column:
    """Apply hierarchical shrinkage to an array of cohorts, broadest first, and return the last cohort's estimate.

    Each cohort is shrunk towards its parent, and the first towards zero mean and identity covariance. The weight ratio
    of cohort to parent is ``n_points / BALANCE_POINTS``, raised to a power that grows with the distance between them.
    A distant cohort is either truly different or mostly outliers. A blend fits neither case, so its size decides.
    """

    def unpack_moments(estimates: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        center = to_matrix(pc.struct_field(estimates, "center"))
        whitener = to_matrix(pc.struct_field(estimates, "whitener")).reshape(
            *center.shape, -1
        )
        return center, np.linalg.inv(whitener.mT @ whitener)

    @F.arrow_udf(ESTIMATE_TYPE)
    def apply_shrinkage(hierarchies: pa.Array) -> pa.Array:
        cohorts = [
            pc.list_element(hierarchies, level) for level in range(len(hierarchies[0]))
        ]
        cohort_moments = [
            unpack_moments(pc.struct_field(cohort, "estimate")) for cohort in cohorts
        ]
        center = 0
        covariance = np.eye(cohort_moments[0][0].shape[1])
        for cohort, (cohort_center, cohort_covariance) in zip(cohorts, cohort_moments):
            offset = (cohort_center - center)[:, :, None]
            n_points = pc.struct_field(cohort, "n_points").to_numpy()
            power = 1 + np.log1p(offset.mT @ np.linalg.solve(covariance, offset))
            weight = 1 / (1 + (BALANCE_POINTS / n_points[:, None, None]) ** power)
            center = center + (weight * offset)[:, :, 0]
            # Square the weight because estimating a covariance takes more points than estimating a center.
            within_covariance = (
                weight**2 * cohort_covariance + (1 - weight**2) * covariance
            )
            covariance = within_covariance + weight * (1 - weight) * offset * offset.mT
        return _as_estimates(center, covariance)

    return apply_shrinkage(hierarchy_column)


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 500.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _as_estimates(center: np.ndarray, covariance: np.ndarray) -> pa.Array:
    whitener = np.linalg.inv(np.linalg.cholesky(covariance)).reshape(len(center), -1)
    fields = [
        pa.array(np.linalg.slogdet(covariance).logabsdet),
        to_list_array(center),
        to_list_array(whitener),
    ]
    return pa.StructArray.from_arrays(fields, ["log_det", "center", "whitener"])


def _concentration_step(
    points: DataFrame, current: DataFrame, min_stddevs: np.ndarray, n_tasks: int
) -> DataFrame:
    """Run one concentration step per estimate. ``gain`` is each cohort's largest decrease in log-determinant."""
    n_dims = len(min_stddevs)
    n_varying = max(1, np.count_nonzero(min_stddevs < 1))
    factors = ["1D", *(f"point[{axis}]" for axis in range(n_dims))]
    products = [
        f"{left} * {right}" for left, right in combinations_with_replacement(factors, 2)
    ]
    distance = squared_distance("point", "estimate", n_dims)
    distance_bins = (
        join_lookup(points, current, ["cohort"], "point", "inner")
        .selectExpr("cohort", "point", "posexplode(estimates) AS (start, estimate)")
        .groupBy(
            "cohort",
            "start",
            F.expr(f"floor(log2({distance} + 1e-3D) * {SHELLS_PER_DOUBLING}) AS shell"),
        )
        .agg(
            F.expr("count(*) AS size"),
            F.expr(
                f"array({', '.join(f'sum({term})' for term in products)}) AS moments"
            ),
        )
        .coalesce(n_tasks)
    )
    support_size = "(sum(size) OVER (PARTITION BY cohort, start) + 1) div 2"
    n_closer = "sum(size) OVER (PARTITION BY cohort, start ORDER BY shell) - size"
    totals = ", ".join(f"sum(taken * moments[{n}])" for n in range(len(products)))
    support_moments = (
        distance_bins.selectExpr(
            "*",
            f"greatest(0, least(1, ({support_size} - ({n_closer})) / size)) AS taken",
        )
        .groupBy("cohort", "start")
        .agg(F.expr(f"array({totals}) AS moments"))
    )

    # Consistency correction: the closest half of a normal sample underestimates the covariance by this factor.
    consistency_factor = 2 * chi_square_cdf(
        chi_square_quantile(0.5, n_varying), n_varying + 2
    )

    def estimate_from_moments(moments: pa.Array) -> pa.Array:
        sums = to_matrix(moments)
        means = np.zeros((len(moments), n_dims + 1, n_dims + 1))
        rows, columns = np.triu_indices(n_dims + 1)
        means[:, rows, columns] = means[:, columns, rows] = sums / sums[:, :1]
        center = means[:, 0, 1:]
        scatter = (
            means[:, 1:, 1:] - center[:, :, None] * center[:, None, :]
        ) / consistency_factor
        diagonal_loading = np.maximum(
            RIDGE, np.square(min_stddevs) - scatter.diagonal(axis1=1, axis2=2)
        )
        return _as_estimates(
            center, scatter + diagonal_loading[:, :, None] * np.eye(n_dims)
        )

    estimate_column = F.arrow_udf(estimate_from_moments, ESTIMATE_TYPE)("moments")
    proposals = (
        support_moments.coalesce(n_tasks)
        .withColumn("estimate", estimate_column)
        .groupBy("cohort")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, estimate))).estimate AS proposals"
            )
        )
    )
    return proposals.join(current.coalesce(n_tasks), "cohort").selectExpr(
        "cohort",
        "n_points",
        "zip_with(estimates, proposals, (old, new) -> least(old, new)) AS estimates",
        "array_max(zip_with(estimates, proposals, (old, new) -> old.log_det - new.log_det)) AS gain",
    )
