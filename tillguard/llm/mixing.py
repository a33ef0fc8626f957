"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

The sampling rates meet every source's target word count while minimising the relative entropy, over words,
to the original corpus. They are an exponential tilt: a document's rate is the exponential of the summed
Lagrange multipliers of its constraints, capped at the maximum number of copies. The multipliers minimise
a convex dual, whose gradient and Hessian Spark aggregates for each Newton step.

Reweighting sources would also shift correlated attributes, such as language. The marginal distributions
of the ``held`` columns are therefore constraints too. They are soft, as they may conflict with the targets.

The integer part of a rate is the base copy count. To round the fractional part, a source's documents are ordered
by a weighted random draw (Rosen, 1997) and get one extra copy each while they fit the target. A document that would
overshoot is skipped, and the shortfall is filled from later, smaller ones. The error never exceeds half a document.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.config import SEED
from tillguard.functions.numeric import random_uniform
from tillguard.llm.corpus import (
    ROW_KEYS,
    TEXT,
    TEXT_HASH,
    sql_literal,
    pack_rows,
    repeat_rows,
    unpack_rows,
    extract_words,
)
from tillguard.operators.folds import Sum
from tillguard.operators.joins import join_lookup
from tillguard.operators.ordering import with_running_aggregates
from tillguard.runtime import collect_bounded, create_local_df, materialize

# Limits on the number of multipliers per column and of Hessian entries. Exceeding either raises an error.
MAX_CONSTRAINTS = 500_000
MAX_HESSIAN_ENTRIES = 4_000_000

TOLERANCE = 1e-7
MAX_NEWTON_STEPS = 200

# A soft constraint is relaxed by this fraction of its target per unit of its multiplier.
SOFTNESS = 0.1

# Finite substitute for the infinite multiplier of a source that is excluded or sampled at the maximum rate.
SATURATED = 1e6

# Maximum number of candidates, in priority order, for filling a target's shortfall (less than one document).
MAX_FILL_CANDIDATES = 1_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weigh`` receives the sources in code point order, null last, and returns their weights. The total word budget
    is ``volume`` times the corpus word count. No document is sampled more than ``max_copies`` times, and any
    budget a source cannot meet because of this cap is redistributed to the others by weight.
    """

    weigh: Callable[[list[str | None]], Sequence[float]]
    volume: float = 1.0
    max_copies: int = 3
    held: Sequence[str] = ("lang",)
    seed: int = SEED

    @property
    def margins(self) -> dict[str, str]:
        """Select expressions for the constrained columns, keyed by aliases that avoid name collisions."""
        return {
            f"margin_{n}": f"string(`{name}`) AS margin_{n}"
            for n, name in enumerate(["source", *self.held])
        }


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the sampling rate and copy count for each row.

    Returns ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, ``rate`` and ``copies``.

    Null is treated as its own source, a null text has size 0, and a source without words has target 0. Random draws
    are hashes of id and text, so results are deterministic and rows with the same id and text are rounded together.
    Other columns are ignored, texts are never truncated, and empty input returns no rows.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    plan = _with_copy_counts(doc_sizes, _round_rates(doc_sizes, config), config)
    return plan.select("doc_id", "size", "source_size", "target", "rate", "copies")


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row according to its ``plan_mix`` copy count. Copies keep their id."""
    packed = pack_rows(docs, "doc_id", TEXT_HASH, *config.margins.values())
    return unpack_rows(
        repeat_rows(
            _with_copy_counts(
                packed, _round_rates(_compute_doc_sizes(docs, config), config), config
            ),
            "copies",
        )
    )


def capped_targets(weights: np.ndarray, caps: np.ndarray, total: float) -> np.ndarray:
    """Allocate ``total`` by weight, clipping each target to its cap and redistributing the excess."""
    if len(weights) != len(caps) or not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("every source needs one finite weight that is not negative")
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        targets = np.where(
            is_capped,
            caps,
            weights * (total - caps[is_capped].sum()) / (uncapped_weight or 1),
        )
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size_expr = f"bigint(size({extract_words(TEXT)})) AS size"
    return materialize(
        docs.selectExpr("doc_id", TEXT_HASH, *config.margins.values(), size_expr)
    )


def _round_up_priority(config: MixConfig) -> str:
    """Return SQL for a row's extra-copy priority. Larger fractional parts tend to sort first; integer rates give null."""
    draw = random_uniform("mix", config.seed, *ROW_KEYS)
    return f"try_divide({draw} * (1 - rate % 1), (1 - {draw}) * (rate % 1))"


def _with_copy_counts(df: DataFrame, rates: DataFrame, config: MixConfig) -> DataFrame:
    with_rates = join_lookup(df, rates, list(config.margins), ", ".join(ROW_KEYS))
    is_rounded_up = "priority <= last_priority OR array_contains(fillers, priority)"
    return with_rates.selectExpr(
        "*",
        f"{_round_up_priority(config)} AS priority",
        f"int(rate) + IF({is_rounded_up}, 1, 0) AS copies",
    )


def _round_rates(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the tilted rates with the priorities to round up per source: all up to ``last_priority``, plus ``fillers``."""
    rates = _tilted_rates(doc_sizes, config)
    candidates = (
        join_lookup(doc_sizes, rates, list(config.margins), ", ".join(ROW_KEYS))
        .selectExpr(
            "constraint_0",
            "size",
            "size * (rate % 1) AS owed",
            f"{_round_up_priority(config)} AS priority",
        )
        .filter("priority IS NOT NULL")
    )
    by_priority = candidates.groupBy("constraint_0", "priority").agg(
        F.sum("size").alias("size"), F.sum("owed").alias("owed")
    )
    aggregates = {
        "through": {"reached": Sum("size")},
        "overall": {"budget": Sum("owed")},
    }
    running_totals = with_running_aggregates(
        by_priority, ["constraint_0"], ["priority"], **aggregates
    )
    ranked = materialize(running_totals.withColumn("budget", F.round("budget", 2)))
    cutoffs = ranked.groupBy("constraint_0").agg(
        F.expr("max(priority) FILTER (WHERE reached <= budget) AS last_priority"),
        F.expr(
            "max(budget) - coalesce(max(reached) FILTER (WHERE reached <= budget), 0) AS missing"
        ),
    )
    fillers = (
        join_lookup(
            ranked.filter("reached > budget"), cutoffs, ["constraint_0"], "priority"
        )
        .filter("size > 0 AND size < 2 * missing")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY constraint_0 ORDER BY priority) AS place",
        )
        .filter(f"place <= {MAX_FILL_CANDIDATES}")
        .groupBy("constraint_0")
        .applyInArrow(_select_fill_rows, "constraint_0 int, fillers array<double>")
    )
    return join_lookup(
        rates,
        cutoffs.join(fillers, "constraint_0", "left"),
        ["constraint_0"],
        ", ".join(config.margins),
    )


def _select_fill_rows(line: pa.Table) -> pa.Table:
    """Greedily select the candidates that fit the shortfall, in priority order.

    One skipped candidate is added to the selection, or replaces it, if that reduces the error.
    """
    line = line.sort_by("priority")
    sizes = line["size"].to_pylist()
    shortfall = line["missing"][0].as_py()
    selected, skipped, remaining = [], [], shortfall
    for index, size in enumerate(sizes):
        if size <= remaining:
            selected.append(index)
            remaining -= size
        else:
            skipped.append(index)
    options = [(remaining, selected)]
    for base, gap in ((selected, remaining), ([], shortfall)) if skipped else ():
        closest = min(skipped, key=lambda index: abs(sizes[index] - gap))
        options.append((abs(sizes[closest] - gap), [*base, closest]))
    priorities = (
        line["priority"].take(pa.array(min(options)[1], pa.int64())).to_pylist()
    )
    return pa.table(
        {
            "constraint_0": line["constraint_0"][:1],
            "fillers": pa.array([priorities], pa.list_(pa.float64())),
        }
    )


def _tilted_rates(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the sampling ``rate`` for each combination of constrained values, shared by all of its documents."""
    cells = materialize(
        doc_sizes.groupBy(*config.margins).agg(F.expr("sum(size) AS words"))
    )
    source_counts, *held_counts = totals = [
        _word_counts_by(cells, margin) for margin in config.margins
    ]
    for n, (margin, word_counts) in enumerate(zip(config.margins, totals)):
        indexed_values = enumerate(word_counts, start=sum(map(len, totals[:n])))
        constraint_ids = create_local_df(
            cells.sparkSession, indexed_values, f"constraint_{n} int, {margin} string"
        )
        cells = join_lookup(
            cells, constraint_ids.coalesce(1), [margin], ", ".join(config.margins)
        )

    sizes = np.array(list(source_counts.values()), float)
    weights = np.array(config.weigh(list(source_counts)), float)
    targets = capped_targets(
        weights, config.max_copies * sizes, config.volume * sizes.sum()
    )
    held_sizes = np.array(
        [size for word_counts in held_counts for size in word_counts.values()], float
    )
    dual = _DualProblem(
        materialize(cells),
        np.r_[targets, held_sizes * targets.sum() / max(1, sizes.sum())],
        len(targets),
        config,
    )

    # Round to single precision so that the rates do not depend on Spark's summation order.
    return dual.cells.selectExpr(
        *config.margins,
        "constraint_0",
        f"{sql_literal(list(source_counts.values()), 'array<long>')}[constraint_0] AS source_size",
        f"{sql_literal(targets.tolist(), 'array<double>')}[constraint_0] AS target",
        f"double(float(least(exp({dual.tilt(dual.minimum(np.r_[sizes, held_sizes]))}), {config.max_copies}))) AS rate",
    )


def _word_counts_by(cells: DataFrame, margin: str) -> dict[str | None, int]:
    totals = collect_bounded(
        cells.groupBy(margin).sum("words"), MAX_CONSTRAINTS, "values to balance"
    )
    return dict(zip(*totals.sort_by(margin).to_pydict().values()))


class _SparseHessian(NamedTuple):
    """A sparse positive definite matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    entries: np.ndarray

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the linear system by conjugate gradients, scaling the matrix to a unit diagonal first."""
        scale = (
            np.bincount(self.rows, self.entries * (self.rows == self.columns)) ** -0.5
        )
        entries = self.entries * scale[self.rows] * scale[self.columns]
        residual = rhs * scale
        solution = np.zeros(len(rhs))
        direction = residual
        tolerance = 1e-20 * (residual @ residual)
        for _ in range(2 * len(rhs)):
            if (error := residual @ residual) <= tolerance:
                break
            matvec = np.bincount(self.rows, entries * direction[self.columns])
            step_size = error / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            direction = residual + (residual @ residual) / error * direction
        return solution * scale


@dataclass(frozen=True)
class _DualProblem:
    """The dual of the balancing problem. The first ``n_sources`` constraints are hard and the others soft."""

    cells: DataFrame
    targets: np.ndarray
    n_sources: int
    config: MixConfig

    def tilt(self, multipliers: np.ndarray) -> str:
        multipliers_sql = sql_literal(multipliers.tolist(), "array<double>")
        return " + ".join(
            f"{multipliers_sql}[constraint_{n}]"
            for n in range(len(self.config.margins))
        )

    def minimum(self, sizes: np.ndarray) -> np.ndarray:
        """Find the optimal multipliers by damped Newton steps, starting from the solution without soft constraints."""
        is_hard = np.arange(len(sizes)) < self.n_sources
        is_excluded = self.targets == 0
        is_capped = is_hard & (self.targets >= self.config.max_copies * sizes)
        is_free = ~(is_excluded | is_capped)
        ratios = np.divide(self.targets, sizes, out=np.ones(len(sizes)), where=is_free)
        point = np.select(
            [~is_hard, is_excluded, is_capped],
            [0, -SATURATED, SATURATED],
            np.log(ratios),
        )
        best_point, best_value = point, math.inf
        for _ in range(MAX_NEWTON_STEPS):
            value, gradient, hessian = self._at(
                point, is_free, np.where(is_hard, 0, SOFTNESS * self.targets)
            )
            if (np.abs(gradient) <= TOLERANCE * self.targets).all():
                return point
            if value > best_value + 1e-12 * self.targets.sum():
                point = (point + best_point) / 2
                continue
            step = hessian.solve(-gradient)
            best_point = point
            best_value = value
            point = point + step / max(1, np.abs(step).max())
        raise RuntimeError(
            f"the mix did not balance in {MAX_NEWTON_STEPS} Newton steps"
        )

    def _at(
        self, point: np.ndarray, is_free: np.ndarray, ridge: np.ndarray
    ) -> tuple[float, np.ndarray, _SparseHessian]:
        """Evaluate the objective (up to a constant) and its gradient and Hessian in the free multipliers."""
        cap = self.config.max_copies
        free_point = np.where(is_free, point, 0)
        constraint_ids = f"array({', '.join(f'constraint_{n}' for n in range(len(self.config.margins)))})"

        # Above the cap the exponential is extended linearly. A small curvature is kept so that steps stay finite.
        is_capped = f"({self.tilt(point)}) > ln({cap})"
        terms = self.cells.selectExpr(
            f"{constraint_ids} AS members",
            f"words * least(exp({self.tilt(point)}), {cap}) AS taken",
            f"IF({is_capped}, 1 + {self.tilt(free_point)} - ln({cap}), 1) AS height",
            f"IF({is_capped}, 1e-9D, 1) AS bend",
        )
        pair_sums = (
            terms.selectExpr("*", "explode(members) AS first")
            .selectExpr("*", "explode(members) AS second")
            .groupBy("first", "second")
            .agg(
                F.expr("sum(taken)"),
                F.expr("sum(taken * height)"),
                F.expr("sum(taken * bend)"),
            )
        )
        entries = collect_bounded(
            pair_sums, MAX_HESSIAN_ENTRIES, "pairs of balanced values"
        )
        sorted_entries = entries.sort_by(
            [("first", "ascending"), ("second", "ascending")]
        )
        rows, cols, sampled_words, objective_terms, hessian_terms = (
            column.to_numpy() for column in sorted_entries.columns
        )

        is_diagonal = rows == cols
        is_free_pair = is_free[rows] & is_free[cols]
        indices = np.arange(len(point))
        value = objective_terms[is_diagonal][: self.n_sources].sum() + free_point @ (
            ridge * free_point / 2 - self.targets
        )
        gradient = np.where(
            is_free, sampled_words[is_diagonal] + ridge * point - self.targets, 0
        )
        curvature = np.r_[hessian_terms[is_free_pair], np.where(is_free, ridge, 1)]
        return (
            value,
            gradient,
            _SparseHessian(
                np.r_[rows[is_free_pair], indices],
                np.r_[cols[is_free_pair], indices],
                curvature,
            ),
        )
