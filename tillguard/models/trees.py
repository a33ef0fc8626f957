"""Executor-side construction and traversal of isolation trees, stored as flat arrays (Liu, Ting and Zhou)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillguard.models.leaf_sieve import WORD_BITS, LeafBitmaskIndex
from tillguard.operators.vectors import apply_in_chunks

EULER_GAMMA = 0.5772156649

# The root is node 1, and node n has the children 2n (value <= cut) and 2n + 1.
NODE_COLUMNS = ("tree_no", "node_no", "is_leaf", "feature", "cut", "n_rows")

# Bitmask lookup takes one step per feature, traversal one per level. Index size is quadratic in the number of trees.
MAX_BITMASK_FEATURES = 12
TREES_PER_BITMASK_INDEX = 128
MAX_BITMASK_WORDS = 2**23


def expected_depth(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the average number of splits needed to isolate one of ``n_rows`` rows."""
    n = np.asarray(n_rows, dtype=float)
    n_clipped = np.maximum(n, 3)
    return np.where(
        n > 2,
        2 * (np.log(n_clipped - 1) + EULER_GAMMA) - 2 * (n_clipped - 1) / n_clipped,
        n - 1,
    )


def anomaly_score(mean_path: np.ndarray, sample_size: int) -> np.ndarray:
    """Return a score between 0 and 1: 0.5 for the expected path length, and higher for shorter paths."""
    if sample_size < 2:
        return np.where(np.isnan(mean_path), np.nan, 0.5)
    return 2.0 ** (-mean_path / expected_depth(sample_size))


def grow_tree(
    sample: np.ndarray, features: Sequence[str], rng: np.random.Generator
) -> pa.Table:
    """Build one tree's node table level by level, splitting a random non-constant feature at a random threshold."""
    max_depth = math.ceil(math.log2(len(sample)))
    row_to_node = np.ones(len(sample), dtype=np.int32)
    names = np.asarray(features)
    levels = []
    while len(sample):
        order = np.argsort(row_to_node, kind="stable")
        sample = sample[order]
        row_to_node = row_to_node[order]
        nodes, starts, node_idx, counts = np.unique_all(row_to_node)
        low = np.minimum.reduceat(sample, starts)
        high = np.maximum.reduceat(sample, starts)
        can_split = (high > low).any(axis=1) & (len(levels) < max_depth)

        split_feature = np.where(high > low, rng.random(low.shape), -1).argmax(axis=1)
        low = low[np.arange(len(nodes)), split_feature]
        high = high[np.arange(len(nodes)), split_feature]
        fraction = rng.random(len(nodes))
        threshold = np.clip(
            low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
        )
        level = {
            "node_no": nodes,
            "is_leaf": ~can_split,
            "feature": np.where(can_split, names[split_feature], ""),
            "cut": np.where(can_split, threshold, 0.0),
            "n_rows": counts.astype(np.int32),
        }
        levels.append(level)

        goes_right = (
            sample[np.arange(len(sample)), split_feature[node_idx]]
            > threshold[node_idx]
        )
        sample = sample[can_split[node_idx]]
        row_to_node = (2 * row_to_node + goes_right)[can_split[node_idx]]
    return pa.table(
        {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    )


@dataclass(frozen=True)
class Trees:
    """Flat node arrays, sorted by tree and node number. Siblings are adjacent, and a leaf is its own child."""

    roots: np.ndarray
    left_child: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    n_rows: np.ndarray
    depth: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table, features: Sequence[str]) -> Self:
        """Build the arrays from a node table sorted by ``tree_no`` and ``node_no``."""
        node_no = nodes["node_no"].to_numpy().astype(np.int64)
        is_leaf = nodes["is_leaf"].to_numpy()
        node_key = (nodes["tree_no"].to_numpy().astype(np.int64) << 33) + node_no
        feature = (
            pc.index_in(nodes["feature"], pa.array(features, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        has_children = np.isin(node_key + node_no, node_key) & np.isin(
            node_key + node_no + 1, node_key
        )
        if not (is_leaf | (has_children & (feature >= 0))).all():
            raise ValueError(
                "an inner node lacks a child or splits on an unknown feature"
            )
        return cls(
            roots=np.flatnonzero(node_no == 1),
            left_child=np.where(
                is_leaf,
                np.arange(len(nodes)),
                np.searchsorted(node_key, node_key + node_no),
            ),
            feature=np.where(is_leaf, 0, feature).astype(np.int64),
            cut=np.where(is_leaf, np.inf, nodes["cut"].to_numpy()),
            n_rows=nodes["n_rows"].to_numpy(),
            depth=np.frexp(node_no)[1] - 1,
        )

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left_child == np.arange(len(self.left_child))

    @cached_property
    def path_length(self) -> np.ndarray:
        """Each leaf's depth plus the expected number of further splits needed to isolate one of its rows."""
        return self.depth + expected_depth(self.n_rows)

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the node index of each row's leaf in each tree."""
        if len(matrix) and self._sieves:
            return np.hstack(
                [bitmask_index.leaves(matrix) for bitmask_index in self._sieves]
            )
        return self.descend(
            matrix,
            np.arange(len(matrix)),
            np.repeat(self.roots[:, None], len(matrix), axis=1),
        ).T

    def descend(
        self, matrix: np.ndarray, row_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Traverse the trees from ``nodes`` for the given matrix rows and return the leaves reached."""
        values = matrix.ravel()
        row_start = row_idx * matrix.shape[1]
        # The indices are valid by construction, and "wrap" skips the bounds check, which takes half the runtime.
        take = partial(np.take, mode="wrap")
        for _ in range(self.depth.max(initial=0)):
            goes_right = take(values, take(self.feature, nodes) + row_start) > take(
                self.cut, nodes
            )
            nodes = take(self.left_child, nodes)
            nodes += goes_right
        return nodes

    def tested_above(self, n_features: int) -> np.ndarray:
        """Return a (feature, node) mask that is true where an ancestor of the node splits on the feature."""
        tested = np.zeros((n_features, len(self.depth)), bool)
        for depth in range(self.depth.max(initial=0)):
            parents = np.flatnonzero((self.depth == depth) & ~self.is_leaf)
            for children in (self.left_child[parents], self.left_child[parents] + 1):
                tested[:, children] = tested[:, parents]
                tested[self.feature[parents], children] = True
        return tested

    def mean_path(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's path length averaged over the trees, or NaN if an input is not finite."""
        if not len(self.roots):
            return np.full(len(matrix), np.nan)
        lengths = self.path_length
        chunk_size = max(1, 12_800 // len(self.roots))
        means = apply_in_chunks(
            lambda chunk: lengths.take(self.leaves(chunk)).mean(axis=1),
            matrix,
            chunk_size,
        )
        return np.where(np.isfinite(matrix).all(axis=1), means, np.nan)

    def paths(self, root: int) -> list[list[int]]:
        """Return every root-to-leaf path of one tree as a list of node indices."""
        leaf_paths, stack = [], [[int(root)]]
        while stack:
            path = stack.pop()
            left = int(self.left_child[path[-1]])
            if left == path[-1]:
                leaf_paths.append(path)
            else:
                stack += [[*path, left + 1], [*path, left]]
        return leaf_paths

    def __getstate__(self) -> dict:
        """Exclude the bitmask indexes from pickling. They are much larger than the trees, so tasks rebuild them."""
        return {name: value for name, value in vars(self).items() if name != "_sieves"}

    @cached_property
    def _sieves(self) -> list[LeafBitmaskIndex]:
        """One bitmask index per group of consecutive trees, or an empty list if traversal is cheaper."""
        n_trees = len(self.roots)
        n_features = 1 + self.feature.max(initial=0)
        n_leaves = self.is_leaf.sum()
        n_words = (
            n_leaves
            * min(n_trees, TREES_PER_BITMASK_INDEX)
            * (1 + n_leaves / max(1, n_trees) / WORD_BITS)
        )
        if n_features > MAX_BITMASK_FEATURES or n_words > MAX_BITMASK_WORDS:
            return []
        groups = (
            self.roots[start : start + TREES_PER_BITMASK_INDEX]
            for start in range(0, n_trees, TREES_PER_BITMASK_INDEX)
        )
        return [self._sieve(roots, n_features) for roots in groups]

    def _sieve(self, roots: np.ndarray, n_features: int) -> LeafBitmaskIndex:
        """Build a bitmask index by propagating feature bounds from ``roots`` down to every leaf."""
        tree_idx = np.arange(len(roots))
        nodes = roots
        is_leaf = self.is_leaf
        low, high = (
            np.full((len(roots), n_features), bound) for bound in (np.nan, np.inf)
        )
        for _ in range(self.depth.max(initial=0)):
            left = np.flatnonzero(~is_leaf[nodes])
            feature = self.feature[nodes[left]]
            threshold = np.fmin(self.cut[nodes[left]], np.inf)
            parent = np.concatenate([np.arange(len(nodes)), left])
            right = len(nodes) + np.arange(len(left))
            tree_idx = tree_idx[parent]
            nodes = self.left_child[nodes[parent]]
            low = low[parent]
            high = high[parent]
            nodes[right] += 1
            high[left, feature] = np.fmin(high[left, feature], threshold)
            low[right, feature] = np.fmax(low[right, feature], threshold)
        order = np.argsort(tree_idx, kind="stable")
        return LeafBitmaskIndex.of(
            tree_idx[order], nodes[order], low[order], high[order]
        )
