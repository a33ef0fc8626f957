"""Locality-sensitive hashing for edit distance, with exact edit distance to verify candidate matches.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step emits
the current symbol, and a random bit derived from the step and symbol decides whether to advance. Two walks
misaligned by an edit tend to resynchronize, so a small edit distance maps to a small Hamming distance.
Sampling a few positions of the embedding then gives a hash key on which similar sequences often collide.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

SAMPLED_POSITIONS = 4

# A walk advances with probability 1/2, so this is the expected number of steps per symbol.
STEPS_PER_SYMBOL = 2

# Recall is estimated on TRIALS randomly edited windows. Walks are added in batches until it meets the target.
TRIALS = 400
WALKS_PER_ATTEMPT = 32


@dataclass(frozen=True)
class RandomWalks:
    """Random walks over windows of ``size`` symbols. Both arrays have shape (steps, walks).

    The random bit is the top bit of a symbol times the step's multiplier. ``samplers`` is 0 at unsampled steps.
    """

    size: int
    multipliers: np.ndarray
    samplers: np.ndarray

    @classmethod
    def draw(cls, size: int, n_walks: int, rng: np.random.Generator) -> Self:
        multipliers, samplers = (
            rng.integers(
                2**64, size=(2, STEPS_PER_SYMBOL * size, n_walks), dtype=np.uint64
            )
            | 1
        )
        return cls(
            size,
            multipliers,
            samplers * (rng.random(samplers.shape).argsort(axis=0) < SAMPLED_POSITIONS),
        )

    @classmethod
    def reaching(cls, recall: float, size: int, n_edits: int, seed: int) -> Self:
        """Draw enough walks that a window still shares a key after ``n_edits`` random edits, at the target ``recall``."""
        rng = np.random.default_rng([seed, size, n_edits])
        passages = rng.integers(1, 2**63, (TRIALS, size + n_edits), np.uint64)
        original = passages[:, :size].ravel()
        edited = np.array(
            [_apply_random_edits(row, size, n_edits, rng) for row in passages.tolist()],
            np.uint64,
        ).ravel()
        walk_batches = []
        missed = np.arange(TRIALS) * size
        while len(missed) > (1 - recall) * TRIALS:
            walks = cls.draw(size, WALKS_PER_ATTEMPT if n_edits else 1, rng)
            walk_batches.append([walks.multipliers, walks.samplers])
            missed = missed[
                (walks.keys(original, missed) != walks.keys(edited, missed)).all(axis=1)
            ]
        return cls(size, *np.concatenate(walk_batches, axis=2))

    def __len__(self) -> int:
        return self.multipliers.shape[1]

    def __getitem__(self, walk_slice: slice) -> Self:
        return type(self)(
            self.size, self.multipliers[:, walk_slice], self.samplers[:, walk_slice]
        )

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a hash key per window start and walk. A walk that runs past its window repeats the last symbol."""
        positions = np.repeat(starts[:, None], len(self), axis=1)
        last_positions = starts[:, None] + self.size - 1
        keys = np.zeros(positions.shape, np.uint64)
        for multipliers, samplers in zip(self.multipliers, self.samplers):
            emitted = (
                symbols.take(np.minimum(positions, last_positions), mode="clip") + 1
            )
            keys += emitted * samplers
            positions += (emitted * multipliers >> 63).view(np.int64)
        return keys


def closest_passage(pattern: list[int], symbols: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``symbols`` that best matches ``pattern``.

    Uses the bit-parallel algorithm of Myers (1999), which stores each distance matrix column as +1/-1 delta bit vectors.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(symbols, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _apply_random_edits(
    symbols: list[int], size: int, n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Substitute, insert or delete at distinct random positions below ``size``, then truncate to ``size`` symbols."""
    for position in sorted(rng.choice(size, n_edits, replace=False), reverse=True):
        n_removed, n_added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        symbols[position : position + n_removed] = [0] * n_added
    return symbols[:size]
