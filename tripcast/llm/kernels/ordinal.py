"""Cumulative-link ordinal regression (McCullagh, 1980) on hashed text features.

All grades share one weight vector. Given ascending thresholds ``t``, a text with score ``s``
exceeds the ``k``-th grade with probability ``sigmoid(s - t[k])``.
"""

from collections import deque
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tripcast.llm.kernels.arrays import bounds_to_row_indices, run_bounds
from tripcast.llm.kernels.hashing import mix64, split_words

FEATURE_BITS = 18

# Lowercase letters, uppercase letters, digits and non-ASCII bytes each form one character class.
# Every other byte, such as punctuation, is its own class.
_BYTE_SHAPES = np.minimum(np.arange(256), 128).astype(np.uint64)
for _alike in (ascii_lowercase, ascii_uppercase, digits):
    _BYTE_SHAPES[list(_alike.encode())] = ord(_alike[0])

# Smoothing term added to the word count when computing frequencies, to reduce noise in short texts.
_UNSEEN_WORDS = 4


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    n_rows: int
    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Extract square-root relative frequencies of words, word shapes and shape bigrams.

        A shape encodes the classes of a word's first and last characters, and whether it repeats
        the previous word. Text length is one additional feature.
        """
        data, starts, ends, hashes, bounds = split_words(texts)
        row = bounds_to_row_indices(bounds)
        n_words = np.diff(bounds)
        has_previous = np.arange(len(row)) > bounds[row]
        is_repeat = has_previous & (hashes == np.roll(hashes, 1))
        shape = (
            _BYTE_SHAPES[data[starts]] << 9
            | _BYTE_SHAPES[data[ends - 1]] << 1
            | is_repeat
        )
        bigram = (np.roll(shape, 1) * has_previous + 1) << 20 | shape
        length_bin = (np.log2(n_words + 1).astype(np.uint64) + 1) << 40

        slots = mix64(np.concatenate([hashes, shape, bigram, length_bin])) >> (
            64 - FEATURE_BITS
        )
        rows = np.concatenate([row, row, row, np.arange(len(texts))])
        keys = np.sort(rows << FEATURE_BITS | slots.view(np.int64))
        runs = run_bounds(keys)
        row, slot = np.divmod(keys[runs[:-1]], 1 << FEATURE_BITS)
        value = np.sqrt(
            np.diff(runs) / (n_words + _UNSEEN_WORDS)[row], dtype=np.float32
        )
        return cls(len(texts), row.astype(np.int32), slot.astype(np.int32), value)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, the score of each row."""
        return np.bincount(self.row, weights.take(self.slot) * self.value, self.n_rows)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ row_weights``, the weighted sum of the rows."""
        return np.bincount(
            self.slot, row_weights.take(self.row) * self.value, 1 << FEATURE_BITS
        )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` for each score and grade ``k``, plus a trailing column of zeros."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 + 0.5 * np.tanh((scores[:, None] - cutpoints) / 2)


def fit_ordinal(
    blocks: list[SparseFeatures], labels: np.ndarray, l2: float, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by L2-penalised maximum likelihood, for zero-based ordinal labels.

    Thresholds are parameterised as a first value plus positive gaps, which keeps them ordered.
    """
    n_weights = 1 << FEATURE_BITS
    rows = np.arange(len(labels))
    block_ends = np.cumsum([block.n_rows for block in blocks])[:-1]

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights, (first, *log_gaps) = params[:n_weights], params[n_weights:]
        return weights, np.cumsum([first, *np.exp(log_gaps)]), np.exp([0, *log_gaps])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gap_derivatives = unpack(params)
        scores = np.hstack([block.times(weights) for block in blocks])
        tails = tail_probabilities(scores, thresholds)
        p_at_least = tails[rows, labels]
        p_above = tails[rows, labels + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        cutpoint_grad = np.bincount(
            labels, p_at_least * (1 - p_at_least) / likelihood, tails.shape[1]
        )
        cutpoint_grad -= np.bincount(
            labels + 1, p_above * (1 - p_above) / likelihood, tails.shape[1]
        )
        gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * gap_derivatives
        score_grads = np.split(p_at_least + p_above - 1, block_ends)
        weight_grad = sum(
            map(SparseFeatures.transposed_times, blocks, score_grads), l2 * weights
        )
        return l2 / 2 * weights @ weights - np.log(likelihood).sum(), np.hstack(
            [weight_grad, gap_grad]
        )

    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    prior_logits = np.log(label_cdf / (1 - label_cdf))
    init_params = np.hstack(
        [np.zeros(n_weights), prior_logits[0], np.log(np.diff(prior_logits))]
    )
    return unpack(_minimise(loss_and_gradient, init_params, max_steps))[:2]


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=6)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= scale
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        for step in (direction / 2**halvings for halvings in range(30)):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
        if not loss - new_loss > 1e-5 * loss:
            break
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
            scale = step @ grad_diff / (grad_diff @ grad_diff)
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params
