"""Brute-force reference implementations used to compute expected results in tests."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd


def filter_finite_rows(df: pd.DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    return df[np.isfinite(df[list(columns)]).all(axis=1)]


def standardise(
    values: np.ndarray, train_rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    has_variance = np.ptp(values[train_rows], axis=0) > 0
    return (values - values[train_rows].mean(axis=0)) / np.where(
        has_variance, values[train_rows].std(axis=0), 1
    )


def principal_axes(scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, axes = np.linalg.svd(scaled, full_matrices=False)
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    n_components = np.argmax(np.cumsum(variance_ratios) > 0.95) + 1
    return (
        np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:n_components]]),
        variance_ratios[:n_components],
    )


def nearest_neighbours(
    points: np.ndarray, train_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of and distances to each point's k nearest training points, excluding itself."""
    indices, distances = [], []
    for i, point in enumerate(points):
        all_distances = np.where(
            train_mask, np.linalg.norm(points - point, axis=1), np.inf
        )
        all_distances[i] = np.inf
        indices.append(np.argsort(all_distances, kind="stable")[:k])
        distances.append(all_distances[indices[-1]])
    return np.array(indices), np.array(distances)


def local_outlier_factors(
    indices: np.ndarray, distances: np.ndarray, include_self: bool = False
) -> np.ndarray:
    k_distance = distances[:, -1]
    fitted_density = 1 / (
        np.maximum(distances, k_distance[indices]).mean(axis=1) + 1e-10
    )
    if include_self:
        indices = np.column_stack([np.arange(len(indices)), indices[:, :-1]])
        distances = np.column_stack([np.zeros(len(indices)), distances[:, :-1]])
    return fitted_density[indices].mean(axis=1) * (
        np.maximum(distances, k_distance[indices]).mean(axis=1) + 1e-10
    )


def min_kmeans_cost(points: np.ndarray, k: int, n_init: int = 10) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            min_sq_dists = (
                np.square(points[:, None] - centroids).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
                    ],
                ]
            )
        for _ in range(60):
            sq_dists = np.square(points[:, None] - centroids).sum(axis=2)
            assignments = sq_dists.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(sq_dists.min(axis=1).sum())
    return min(costs)


def group_nodes_by_tree(nodes: Sequence[Mapping]) -> list[dict[int, Mapping]]:
    trees = {}
    for node in nodes:
        trees.setdefault(node["tree_no"], {})[node["node_no"]] = node
    return list(trees.values())


def average_path_length(n: int) -> float:
    return n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def path_length(
    tree: Mapping[int, Mapping], features: Mapping[str, float], node_no: int = 1
) -> float:
    """Return the expected path length in an isolation tree, marginalising over any missing features."""
    node = tree[node_no]
    if node["is_leaf"]:
        return node_no.bit_length() - 1 + average_path_length(node["n_rows"])
    if node["feature"] in features:
        return path_length(
            tree, features, 2 * node_no + int(features[node["feature"]] > node["cut"])
        )
    children = (2 * node_no, 2 * node_no + 1)
    return (
        sum(
            tree[child]["n_rows"] * path_length(tree, features, child)
            for child in children
        )
        / node["n_rows"]
    )


def mean_path(trees: Sequence[Mapping], features: Mapping[str, float]) -> float:
    return sum(path_length(tree, features) for tree in trees) / len(trees)


def shapley_values(
    trees: Sequence[Mapping], row: Mapping[str, float]
) -> dict[str, float]:
    """Return each feature's negated Shapley value, computed by enumerating all feature subsets."""
    subsets = [
        frozenset(subset)
        for size in range(len(row) + 1)
        for subset in combinations(row, size)
    ]
    mean_paths = {
        subset: mean_path(trees, {name: row[name] for name in subset})
        for subset in subsets
    }
    return {
        name: sum(
            (mean_paths[subset] - mean_paths[subset | {name}])
            / (len(row) * math.comb(len(row) - 1, len(subset)))
            for subset in subsets
            if name not in subset
        )
        for name in row
    }


def gini(labels: np.ndarray) -> float:
    return 2 * labels.sum() * (1 - labels.mean())


def greedy_tree_impurity(values: np.ndarray, labels: np.ndarray, depth: int) -> float:
    """Return the total size-weighted Gini impurity of the leaves of a greedily split decision tree."""
    if depth == 0 or gini(labels) == 0:
        return gini(labels)
    order = np.argsort(values, axis=0)
    sorted_values = np.take_along_axis(values, order, axis=0)
    n_pos_left = np.cumsum(labels[order], axis=0)[:-1]
    n_left = np.arange(1, len(labels))[:, None]
    n_pos_right = labels.sum() - n_pos_left
    impurity = n_pos_left * (1 - n_pos_left / n_left) + n_pos_right * (
        1 - n_pos_right / (len(labels) - n_left)
    )
    split_idx, feature = np.unravel_index(
        np.where(sorted_values[1:] > sorted_values[:-1], impurity, np.inf).argmin(),
        n_pos_left.shape,
    )
    left_mask = values[:, feature] <= sorted_values[split_idx, feature]
    return sum(
        greedy_tree_impurity(values[mask], labels[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )


def solve_svm_dual(kernel: np.ndarray, nu: float) -> np.ndarray:
    """Solve the one-class SVM dual: minimise alpha^T K alpha with 0 <= alpha <= 1 / (nu * n) and sum(alpha) = 1."""
    max_alpha = 1 / (nu * len(kernel))
    alpha = np.clip(1 - max_alpha * np.arange(len(kernel)), 0, max_alpha)
    gradient = kernel @ alpha
    while True:
        i = np.where(alpha < max_alpha, gradient, np.inf).argmin()
        j = np.where(alpha > 0, gradient, -np.inf).argmax()
        if (gap := gradient[j] - gradient[i]) <= 1e-3 * gradient[j]:
            return alpha
        step = min(gap / (2 - 2 * kernel[i, j]), max_alpha - alpha[i], alpha[j])
        alpha[[i, j]] += step, -step
        gradient += step * (kernel[i] - kernel[j])
