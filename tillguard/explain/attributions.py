"""Exact Shapley contributions to an isolation forest's mean path length, and per-tree decision paths.

At a split on an unknown feature, a row follows both branches, weighted by their training row counts
(path-dependent TreeSHAP, Lundberg et al.). A leaf's weight is then a product with one factor per feature, and
its Shapley values are integrals of a polynomial, which Gauss-Legendre quadrature evaluates exactly.
Contributions are negated, so that positive means more anomalous.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions.numeric import double, text
from tillguard.models.isolation_forest import IsolationForest
from tillguard.models.trees import Trees
from tillguard.operators.vectors import (
    apply_in_chunks,
    to_list_array,
    to_matrix,
    assemble_vector,
)
from tillguard.runtime import create_local_df, materialize_lookup


class _LeafPaths(NamedTuple):
    """The leaves of one tree, with a slot for each distinct feature on the root-to-leaf path.

    A row passes a slot if its value is in (``low``, ``high``]; ``share`` is the fraction of training rows that did.
    Padding slots accept every row.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def contributions(forest: IsolationForest) -> Column:
    """Return an array column with each feature's Shapley contribution. Inputs must be finite."""
    leaves_by_tree = [
        _build_leaf_paths(forest.trees, root) for root in forest.trees.roots
    ]

    @F.arrow_udf("array<double>")
    def shapley_values(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        return to_list_array(
            sum(
                (_tree_contributions(leaves, matrix) for leaves in leaves_by_tree),
                np.zeros(matrix.shape),
            )
        )

    return shapley_values(assemble_vector(forest.features))


def base_value(forest: IsolationForest) -> float:
    """Return the negated expected path length. Adding a row's contributions gives its negated mean path length."""
    trees = forest.trees
    root_row_counts = np.repeat(
        trees.n_rows[trees.roots], np.diff(trees.roots, append=len(trees.n_rows))
    )
    return -(trees.path_length * trees.n_rows / root_row_counts)[
        trees.is_leaf
    ].sum() / len(trees.roots)


def feature_attributions(
    df: DataFrame, forest: IsolationForest, id_column: str = "row_id"
) -> DataFrame:
    """Return one row per input row and feature, with its ``contribution`` and the forest's ``base_value``."""
    return df.select(
        id_column, F.posexplode(contributions(forest)).alias("place", "contribution")
    ).selectExpr(
        id_column,
        f"array({', '.join(map(text, forest.features))})[place] AS feature",
        "contribution",
        f"{double(base_value(forest))} AS base_value",
    )


def attribution_summary(attributions: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution."""
    feature_means = attributions.groupBy("feature").agg(
        F.expr("avg(contribution) AS mean_contribution"),
        F.expr("avg(abs(contribution)) AS mean_abs_contribution"),
    )
    rank_expr = "row_number() OVER (ORDER BY mean_abs_contribution DESC, feature) AS feature_rank"
    return feature_means.selectExpr(
        "feature", rank_expr, "mean_contribution", "mean_abs_contribution"
    )


def decision_paths(
    df: DataFrame, forest: IsolationForest, id_column: str = "row_id"
) -> DataFrame:
    """Return one row per input row and tree, with the visited nodes, their split features and the leaf size."""
    trees = forest.trees
    nodes = forest.nodes.to_pydict()

    @F.arrow_udf("array<bigint>")
    def predict_leaves(vectors: pa.Array) -> pa.Array:
        return to_list_array(apply_in_chunks(trees.leaves, to_matrix(vectors), 128))

    path_records = [
        (
            path[-1],
            nodes["tree_no"][root],
            [nodes["node_no"][node] for node in path],
            [nodes["feature"][node] for node in path[:-1]],
            nodes["n_rows"][path[-1]],
        )
        for root in trees.roots
        for path in trees.paths(root)
    ]
    schema = "leaf bigint, tree_no int, node_path array<int>, split_features array<string>, leaf_rows int"
    leaf_lookup = materialize_lookup(
        create_local_df(df.sparkSession, path_records, schema)
    )
    leaf_assignments = df.select(
        id_column,
        F.explode(predict_leaves(assemble_vector(forest.features))).alias("leaf"),
    )
    return leaf_assignments.join(leaf_lookup, "leaf").drop("leaf")


def _build_leaf_paths(trees: Trees, root: int) -> _LeafPaths:
    paths = trees.paths(root)
    shape = (
        len(paths),
        max(1, *(len(set(trees.feature[path[:-1]])) for path in paths)),
    )
    feature = np.zeros(shape, int)
    share = np.ones(shape)
    low = np.full(shape, -np.inf)
    high = np.full(shape, np.inf)
    for leaf, path in enumerate(paths):
        slot_by_feature = {}
        for parent, child in zip(path, path[1:]):
            slot = leaf, slot_by_feature.setdefault(
                trees.feature[parent], len(slot_by_feature)
            )
            feature[slot] = trees.feature[parent]
            share[slot] *= trees.n_rows[child] / trees.n_rows[parent]
            if child == trees.left_child[parent]:
                high[slot] = min(high[slot], trees.cut[parent])
            else:
                low[slot] = max(low[slot], trees.cut[parent])
    value = -trees.path_length[[path[-1] for path in paths]] / len(trees.roots)
    return _LeafPaths(value, feature, low, high, share)


def _tree_contributions(leaves: _LeafPaths, matrix: np.ndarray) -> np.ndarray:
    # A feature is known with probability t. Its factor is then share * (1 - t), plus t if the row passes the slot.
    points, weights = np.polynomial.legendre.leggauss((leaves.share.shape[1] + 1) // 2)
    p_known, weights = (points + 1) / 2, weights / 2
    fail_factor = leaves.share[:, :, None] * (1 - p_known)
    pass_factor = fail_factor + p_known
    all_fail_value = (
        leaves.value[:, None, None] * weights * fail_factor.prod(axis=1, keepdims=True)
    )
    log_factor_ratio = np.ascontiguousarray(
        np.log(pass_factor / fail_factor).transpose(0, 2, 1)
    )
    pass_coeffs = all_fail_value * (1 - leaves.share[:, :, None]) / pass_factor
    fail_coeffs = all_fail_value / (p_known - 1)
    slot_to_feature = np.eye(matrix.shape[1])[leaves.feature.ravel()]

    def compute_slot_contributions(pass_mask: np.ndarray) -> np.ndarray:
        factor_ratio = np.exp(log_factor_ratio @ pass_mask.astype(float))
        return np.where(
            pass_mask, pass_coeffs @ factor_ratio, fail_coeffs @ factor_ratio
        ).transpose(2, 0, 1)

    # A leaf's contributions depend only on which slots a row passes. For large batches, precompute every bitmask.
    n_leaves, n_slots = leaves.share.shape
    slot_bits = np.left_shift(1, np.arange(n_slots), dtype=np.uint8, casting="unsafe")[
        :, None
    ]
    lookup_table = None
    if n_slots <= 8 and len(matrix) > 2**n_slots:
        lookup_table = np.ascontiguousarray(
            compute_slot_contributions(np.arange(2**n_slots) & slot_bits > 0)
        ).reshape(-1, n_slots)

    def explain_chunk(chunk: np.ndarray) -> np.ndarray:
        values = np.ascontiguousarray(chunk.T)[leaves.feature]
        pass_mask = (values > leaves.low[:, :, None]) & (
            values <= leaves.high[:, :, None]
        )
        if lookup_table is None:
            slot_contributions = compute_slot_contributions(pass_mask)
        else:
            bitmask = (pass_mask.view(np.uint8) * slot_bits).sum(axis=1, dtype=np.uint8)
            slot_contributions = lookup_table.take(
                bitmask.T.astype(int) * n_leaves + np.arange(n_leaves), axis=0
            )
        return (
            slot_contributions.reshape(len(chunk), n_leaves * n_slots) @ slot_to_feature
        )

    return apply_in_chunks(explain_chunk, matrix, 128)
