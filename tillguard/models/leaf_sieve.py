"""Traversal-free leaf lookup for many trees over few features, based on QuickScorer (Lucchese et al.).

Each leaf is assigned a bit. A value's rank among its feature's split thresholds selects a bitmask of reachable leaves.
The bitwise AND of a row's masks identifies its leaf in each tree.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from tillguard.operators.vectors import positions_within_groups

WORD_BITS = 64


@dataclass(frozen=True)
class LeafBitmaskIndex:
    """Per-feature sorted split thresholds (``cuts``) and bitmasks (``masks``), with one row of 64-bit words per rank.

    Words are laid out in tiers: the first word of every tree, then the second word of each tree that needs one, and so
    on. ``owners`` lists the trees in each tier. ``entries`` maps each bit of a word to its leaf's node index, with a
    trailing 0 for a word with no bits set.
    """

    cuts: Sequence[np.ndarray]
    masks: Sequence[np.ndarray]
    entries: np.ndarray
    owners: Sequence[np.ndarray]

    @classmethod
    def of(
        cls,
        tree_idx: np.ndarray,
        node_idx: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> Self:
        """Index leaves sorted by ``tree_idx``. Each covers the range ``(low, high]``; a NaN ``low`` is unbounded."""
        n_trees, (tier, bit_idx) = tree_idx[-1] + 1, np.divmod(
            positions_within_groups(tree_idx), WORD_BITS
        )
        words, word_idx = np.unique(tier * n_trees + tree_idx, return_inverse=True)
        leaf_bits = np.uint64(1) << bit_idx.astype(np.uint64)
        thresholds = []
        masks = []
        for lower, upper in zip(low.T, high.T, strict=True):
            bounds = np.union1d(upper, lower[~np.isnan(lower)])
            start_rank = np.where(np.isnan(lower), 0, bounds.searchsorted(lower) + 1)
            toggles = np.zeros((len(bounds) + 1, len(words)), np.uint64)
            for rank in (
                start_rank,
                np.maximum(start_rank, bounds.searchsorted(upper) + 1),
            ):
                np.bitwise_xor.at(toggles, (rank, word_idx), leaf_bits)
            thresholds.append(bounds)
            masks.append(np.bitwise_xor.accumulate(toggles))
        entries = np.zeros((len(words), WORD_BITS + 1), np.intp)
        entries[word_idx, bit_idx] = node_idx
        return cls(
            thresholds,
            masks,
            entries,
            np.split(words % n_trees, 1 + np.flatnonzero(np.diff(words // n_trees))),
        )

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the node index of each row's leaf in each tree. NaN is treated as negative infinity."""
        columns = np.fmax(matrix.T, -np.inf)
        words = self.masks[0].take(self.cuts[0].searchsorted(columns[0]), axis=0)
        for thresholds, masks, values in zip(
            self.cuts[1:], self.masks[1:], columns[1:]
        ):
            words &= masks.take(thresholds.searchsorted(values), axis=0)
        words -= np.uint64(1)
        nodes = self.entries.take(
            np.bitwise_count(words) + np.arange(0, self.entries.size, WORD_BITS + 1),
            mode="wrap",
        )
        start = n_trees = len(self.owners[0])
        for trees in self.owners[1:]:
            nodes[:, trees] += nodes[:, start : start + len(trees)]
            start += len(trees)
        return nodes[:, :n_trees]
