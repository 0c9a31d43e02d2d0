"""Input features for the toxicity network: sliding word windows and per-word feature vectors.

Half of each vector represents the whole word and half its character n-grams, so unseen variants of
a known insult are still recognised. Each half consists of a learnt embedding and a scalar evidence
weight: the feature's log odds ratio for toxicity in the training data (Wang and Manning, 2012).
Evidence weights let the network learn from only a few dozen toxic examples.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripcast.llm.kernels.arrays import (
    sizes_to_bounds,
    distinct,
    concat_ranges,
    bounds_to_row_indices,
)
from tripcast.llm.kernels.hashing import GOLDEN_RATIO_64, NOT_ALPHANUMERIC, split_words

EMBEDDING_SIZE = 5
N_INPUTS = 2 * (EMBEDDING_SIZE + 1)
EMBEDDING_BITS = 13
EVIDENCE_BITS = 22

# Character n-gram sizes in UTF-8 bytes. Words are padded with a space on each side.
_GRAM_SIZES = (3, 5, 6, 8)
_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_STANDARD_ERRORS = 3.0


class WordFeatureBlock(NamedTuple):
    """A batch of texts as dictionary-encoded words, with hashed features for each distinct word.

    Each word has one entry in ``word_slots`` and one ``gram_slots`` column per byte.
    """

    words: np.ndarray
    bounds: np.ndarray
    word_slots: np.ndarray
    gram_slots: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Extract features from texts, lowercased and split on ASCII whitespace and punctuation."""
        data, starts, ends, hashes, bounds = split_words(
            pc.utf8_lower(texts), NOT_ALPHANUMERIC
        )
        encoded = pa.array(hashes).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), int)
        unique_idx[word_ids] = np.arange(len(word_ids))

        sizes = (ends - starts)[unique_idx]
        padded_bounds = sizes_to_bounds(sizes + 1)
        padded = np.full(padded_bounds[-1] + 8, ord(" "), np.uint8)
        positions = concat_ranges(padded_bounds[:-1], sizes)
        padded[positions + 1] = data[concat_ranges(starts[unique_idx], sizes)]
        packed = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[positions]
        packed &= _MASKS.take(
            padded_bounds[1:].repeat(sizes) + 1 - positions, mode="clip"
        )
        grams = [
            _hashes_to_slots((packed & _MASKS[size]) * np.uint64(GOLDEN_RATIO_64))
            for size in _GRAM_SIZES
        ]
        return cls(
            word_ids,
            bounds,
            _hashes_to_slots(hashes[unique_idx]),
            np.stack(grams),
            sizes_to_bounds(sizes),
        )

    def features_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature slot) pairs as two parallel arrays."""
        pairs = distinct(bounds_to_row_indices(self.bounds) << 32 | self.words)
        text_keys = pairs >> 32 << EVIDENCE_BITS
        word_ids = pairs & 0xFFFFFFFF
        columns, sizes = self.columns_of(word_ids)
        gram_keys = text_keys.repeat(sizes) | self.gram_slots[:, columns]
        keys = distinct(
            np.concatenate([text_keys | self.word_slots[word_ids], *gram_keys])
        )
        return np.divmod(keys, 1 << EVIDENCE_BITS)

    def columns_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``gram_slots`` column indices of the given words and the count per word."""
        sizes = np.diff(self.gram_bounds)[word_ids]
        return concat_ranges(self.gram_bounds[word_ids], sizes), sizes

    def vocabulary(self, evidence: np.ndarray) -> "Vocabulary":
        """Build a vocabulary with each word's own evidence weight and its maximum n-gram weight."""
        gram_evidence = evidence.take(self.gram_slots).astype(np.float32).max(axis=0)
        max_gram_evidence = np.maximum.reduceat(gram_evidence, self.gram_bounds[:-1])
        shift = EVIDENCE_BITS - EMBEDDING_BITS
        word_rows = self.word_slots >> shift
        gram_rows = self.gram_slots[0] >> shift
        word_evidence = np.stack([evidence[self.word_slots], max_gram_evidence], axis=1)
        return Vocabulary(
            word_evidence, word_rows, gram_rows.astype(np.int16), self.gram_bounds
        )


class Vocabulary(NamedTuple):
    """Per-word evidence weights and indices into the word and trigram embedding tables."""

    evidence: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def joined(cls, vocabularies: list[Self]) -> Self:
        """Concatenate vocabularies in order."""
        *columns, bounds = zip(*vocabularies)
        return cls(
            *map(np.concatenate, columns),
            sizes_to_bounds(np.hstack(list(map(np.diff, bounds))))
        )

    def take(self, word_ids: np.ndarray) -> Self:
        """Select words by index, in the given order."""
        starts = self.gram_bounds[word_ids]
        sizes = self.gram_bounds[word_ids + 1] - starts
        grams = self.gram_rows[concat_ranges(starts, sizes)]
        return type(self)(
            self.evidence[word_ids],
            self.word_rows[word_ids],
            grams,
            sizes_to_bounds(sizes),
        )

    def vectors(self, embeddings: dict[str, np.ndarray]) -> np.ndarray:
        """Concatenate each word's embedding, mean trigram embedding and evidence weights."""
        grams = embeddings["grams"].take(self.gram_rows, axis=1)
        gram_means = np.add.reduceat(grams, self.gram_bounds[:-1], axis=1) / np.diff(
            self.gram_bounds
        )
        word_embeddings = embeddings["words"].take(self.word_rows, axis=1)
        return np.hstack(
            [word_embeddings.T, gram_means.T, self.evidence], dtype=np.float32
        )

    def gradients(self, vector_grads: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagate gradients from the output of ``vectors`` to the embedding tables."""

        def scatter_add(rows: np.ndarray, grads: np.ndarray) -> np.ndarray:
            return np.stack(
                [np.bincount(rows, grad, 1 << EMBEDDING_BITS) for grad in grads]
            )

        word_grads, mean_grads, _ = np.split(
            vector_grads.T, [EMBEDDING_SIZE, 2 * EMBEDDING_SIZE]
        )
        sizes = np.diff(self.gram_bounds)
        gram_grads = scatter_add(
            self.gram_rows, (mean_grads / sizes).repeat(sizes, axis=1)
        )
        return {"words": scatter_add(self.word_rows, word_grads), "grams": gram_grads}


def compute_evidence_weights(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Compute a conservative, non-negative log odds ratio per feature from document counts.

    With millions of features, many correlate with toxicity by chance, so the proportion of toxic
    texts is estimated by the lower bound of the Wilson score interval.
    """
    evidence = np.zeros(len(toxic_counts), np.float16)
    observed = np.flatnonzero(toxic_counts > 0)
    n_toxic = toxic_counts[observed].astype(float)
    total = toxic_counts[observed] + clean_counts[observed]
    margin = _STANDARD_ERRORS * np.sqrt(
        n_toxic * (1 - n_toxic / total) + _STANDARD_ERRORS**2 / 4
    )
    lower_bound = (n_toxic + _STANDARD_ERRORS**2 / 2 - margin) / (
        total + _STANDARD_ERRORS**2
    )
    odds_ratio = lower_bound / (1 - lower_bound) * (1 - toxic_rate) / toxic_rate
    evidence[observed] = np.log(np.maximum(odds_ratio, 1))
    return evidence


class Windows(NamedTuple):
    """Overlapping word windows that cover each text, grouped by text through ``bounds``."""

    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def over(cls, word_bounds: np.ndarray, size: int, stride: int) -> Self:
        """Create a window every ``stride`` words, aligning the last with the end of the text.

        Texts without words produce no windows.
        """
        n_words = np.diff(word_bounds)
        last_start = np.maximum(n_words - size, 0)
        counts = (n_words > 0) - (-last_start // stride)
        text_idx = np.arange(len(counts)).repeat(counts)
        offsets = np.minimum(
            concat_ranges(0 * counts, counts) * stride, last_start[text_idx]
        )
        return cls(
            word_bounds[text_idx] + offsets,
            np.minimum(n_words, size)[text_idx],
            sizes_to_bounds(counts),
        )

    def positions(
        self, window_idx: np.ndarray | slice, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word positions and a validity mask, both shaped (step, selected window)."""
        steps = np.arange(size)[:, None]
        is_word = steps < self.sizes[window_idx]
        return self.starts[window_idx] + steps * is_word, is_word


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - EVIDENCE_BITS)).astype(np.int32)
