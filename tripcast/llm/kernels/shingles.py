"""Shingle sets and a blockwise similarity join with prefix filtering under several global orders.

Each shingle is encoded as a 64-bit token whose numeric order is the first global order. From the
most significant bit, its fields are the shingle's corpus frequency level, the mean log frequency of
its words, and a hash of its words. The other orders keep the first field and rehash the rest.
Counts only affect performance: any order shared by all tasks produces the same matching pairs.
"""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from tripcast.llm.kernels.arrays import (
    sizes_to_bounds,
    change_mask,
    distinct,
    concat_ranges,
    bounds_to_row_indices,
)
from tripcast.llm.kernels.hashing import GOLDEN_RATIO_64, TokenizedTexts, mix64

_LEVEL_BITS, _COMMONNESS_BITS = 7, 7
_HASH_BITS = 64 - _LEVEL_BITS - _COMMONNESS_BITS
_MAX_BLOCK_COLUMNS = 2048


class TokenSets(NamedTuple):
    """A block of token sets, each sorted in ascending order."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, bounds: np.ndarray) -> Self:
        """Sort each row of ``tokens`` in place and return the deduplicated sets."""
        for start, end in pairwise(bounds.tolist()):
            tokens[start:end].sort()
        unique_indices = np.flatnonzero(
            change_mask(tokens, bounds_to_row_indices(bounds))
        )
        return cls(tokens[unique_indices], np.searchsorted(unique_indices, bounds))

    @classmethod
    def joined(cls, blocks: list[Self]) -> Self:
        """Concatenate several blocks of sets, preserving their order."""
        sizes = np.concatenate([block.sizes for block in blocks])
        return cls(
            np.concatenate([block.tokens for block in blocks]), sizes_to_bounds(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each set."""
        return np.diff(self.bounds)

    def heads(self, sizes: np.ndarray) -> Self:
        """Return the first ``sizes[i]`` tokens of each set ``i``."""
        return type(self)(
            self.tokens[concat_ranges(self.bounds[:-1], sizes)], sizes_to_bounds(sizes)
        )

    def prefixes(self, threshold: Fraction) -> Self:
        """Return prefixes guaranteed to overlap for any two sets meeting the Jaccard threshold."""
        max_unmatched = (
            self.sizes * (1 - threshold).numerator // (1 - threshold).denominator
        )
        return self.heads(np.minimum(max_unmatched + 1, self.sizes))

    def reordered(self, order: int) -> Self:
        """Return the same sets re-encoded and sorted under another global order."""
        level = (
            self.tokens >> np.uint64(64 - _LEVEL_BITS) << np.uint64(64 - _LEVEL_BITS)
        )
        rehashed = mix64(self.tokens + np.uint64(order)) >> np.uint64(_LEVEL_BITS)
        return self.of(level | rehashed, self.bounds)


class TokenOrder(NamedTuple):
    """The first global order, derived from hashed word and shingle counts over the corpus."""

    commonness: np.ndarray
    level: np.ndarray

    @classmethod
    def from_counts(cls, word_counts: np.ndarray, shingle_counts: np.ndarray) -> Self:
        """Build the order from hashed word and shingle counts.

        A shingle's level is 0 unless its count clearly exceeds the noise from hash collisions.
        """
        median_count = np.median(shingle_counts)
        excess = np.maximum(shingle_counts - median_count, 1)
        level = np.where(excess > 1 + 6 * np.sqrt(median_count), 3 * np.log2(excess), 0)
        level = np.minimum(level, 2**_LEVEL_BITS - 1)
        return cls(
            (3 * np.log2(word_counts + 1)).astype(np.uint8), level.astype(np.uint8)
        )

    def sets(self, words: TokenizedTexts, n: int) -> TokenSets:
        """Return the set of ``n``-word shingles for each text."""
        hashes, bounds = shingle_hashes(words, n)
        word_log_freqs = self.commonness[
            counter_index(words.hashes, len(self.commonness))
        ]
        log_freq_sums, _ = _fold_windows(word_log_freqs, words.bounds, n, factor=1)
        tokens = self.level[counter_index(hashes, len(self.level))].astype(np.uint64)
        tokens <<= np.uint64(_COMMONNESS_BITS)
        tokens |= np.minimum(log_freq_sums // np.uint64(n), 2**_COMMONNESS_BITS - 1)
        tokens <<= np.uint64(_HASH_BITS)
        return TokenSets.of(tokens | hashes >> np.uint64(64 - _HASH_BITS), bounds)


def shingle_hashes(words: TokenizedTexts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``n``-word shingle, along with the per-text bounds.

    A non-empty text with fewer than ``n`` words produces a single shingle.
    """
    window_hashes, bounds = _fold_windows(
        words.hashes, words.bounds, n, factor=GOLDEN_RATIO_64
    )
    return mix64(window_hashes), bounds


def counter_index(hashes: np.ndarray, n_counters: int) -> np.ndarray:
    """Map each hash to a counter index in ``[0, n_counters)``."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_counters) >> np.uint64(32)).view(
        np.int64
    )


def similar_pairs(
    left: TokenSets,
    right: TokenSets,
    candidates: np.ndarray,
    threshold: Fraction,
    n_orders: int,
) -> np.ndarray:
    """Return a mask of the pairs in ``candidates`` that meet the Jaccard threshold.

    A pair is verified only if it passes the length filter and the prefix filter for every order.
    After each filter, sets with no remaining candidate pairs are emptied.
    """
    sizes = left.sizes[:, None], right.sizes[None, :]
    candidates = candidates & meets_jaccard_threshold(
        np.minimum(*sizes), *sizes, threshold
    )
    for order in range(n_orders + 1):
        if not candidates.any():
            return candidates
        left = left.heads(left.sizes * candidates.any(axis=1))
        right = right.heads(right.sizes * candidates.any(axis=0))
        if order < n_orders:
            ordered = (
                sets.reordered(order) if order else sets for sets in (left, right)
            )
            candidates &= (
                _intersection_sizes(*(sets.prefixes(threshold) for sets in ordered)) > 0
            )
    return candidates & meets_jaccard_threshold(
        _intersection_sizes(left, right), *sizes, threshold
    )


def meets_jaccard_threshold(overlap, left_size, right_size, threshold: Fraction):
    """Check whether Jaccard similarity is at least ``threshold``. Accepts arrays or columns."""
    return overlap * (threshold.numerator + threshold.denominator) >= (
        (left_size + right_size) * threshold.numerator
    )


def _intersection_sizes(left: TokenSets, right: TokenSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    all_tokens = np.sort(
        np.concatenate([distinct(left.tokens), distinct(right.tokens)])
    )
    shared = all_tokens[~change_mask(all_tokens)]
    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for left_matrix, right_matrix in zip(
        _incidence_matrices(left, shared), _incidence_matrices(right, shared)
    ):
        overlaps += (left_matrix @ right_matrix.T).astype(np.int32)
    return overlaps


def _incidence_matrices(sets: TokenSets, tokens: np.ndarray):
    """Yield the 0/1 set-by-token matrix in chunks of bounded width. ``tokens`` must be sorted."""
    if not len(tokens):
        return
    columns = np.searchsorted(tokens, sets.tokens)
    found = tokens.take(columns, mode="clip") == sets.tokens
    rows = bounds_to_row_indices(sets.bounds)[found]
    columns = columns[found]
    for start in range(0, len(tokens), _MAX_BLOCK_COLUMNS):
        matrix = np.zeros(
            (len(sets.sizes), min(_MAX_BLOCK_COLUMNS, len(tokens) - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _MAX_BLOCK_COLUMNS)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        yield matrix


def _fold_windows(
    values: np.ndarray, bounds: np.ndarray, n: int, factor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply Horner's rule to each sliding window of ``n`` values, zero-padding shorter rows."""
    sizes = np.diff(bounds)
    starts = bounds[:-1] + np.arange(len(sizes)) * n
    padded = np.zeros(len(values) + (len(sizes) + 1) * n, np.uint64)
    padded[concat_ranges(starts, sizes)] = values
    acc = padded[:-n].copy()
    for shift in range(1, n):
        acc *= np.uint64(factor)
        acc += padded[shift : shift - n]
    n_windows = np.maximum(sizes - n + 1, sizes > 0)
    return acc[concat_ranges(starts, n_windows)], sizes_to_bounds(n_windows)
