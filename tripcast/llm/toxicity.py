"""Scoring documents for toxicity with a small recurrent network.

A bidirectional GRU with attention pooling scores every overlapping window of a text from its word
and character inputs. A text is as toxic as its worst window, so an insult cannot hide in a long
document. Labels belong to whole texts; training therefore alternates between finding each text's
worst window and fitting the network to those windows.

The model is fitted on a bounded sample, has a fixed size, and is broadcast. Scoring needs no
shuffle.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripcast.llm.batches import broadcast, slice_by_size, with_text_metrics
from tripcast.llm.kernels import word_inputs
from tripcast.llm.kernels.arrays import sizes_to_bounds, bounds_to_row_indices
from tripcast.llm.kernels.recurrent import (
    Adam,
    ForwardPass,
    Weights,
    initial_weights,
    sigmoid,
)
from tripcast.llm.kernels.word_inputs import (
    WordFeatureBlock,
    Vocabulary,
    Windows,
    compute_evidence_weights,
)
from tripcast.llm.labelled import SampleLimits, sample_labelled_texts

_SLICE_BYTES = 1 << 20
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class NetworkSettings:
    """The network's shape and training.

    Worst windows are chosen anew for each of ``sweeps``. Embeddings learn slowly, or they would
    memorise a small sample; with many more labels, raise their rate and the steps.
    """

    window_words: int = 32
    stride: int = 24
    hidden_units: int = 8
    sweeps: int = 2
    steps_per_sweep: int = 120
    batch_windows: int = 64
    learning_rate: float = 0.02
    embedding_rate: float = 1e-4
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.stride <= self.window_words:
            raise ValueError("windows must advance, and by no more than their length")


@dataclass(frozen=True)
class ToxicityModel:
    """The evidence per hashed feature, the embeddings and the network's weights."""

    evidence: np.ndarray
    embeddings: Weights
    weights: Weights
    settings: NetworkSettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        bound: SampleLimits = SampleLimits(max_rows=6_000, max_bytes=24 << 20),
        settings: NetworkSettings = NetworkSettings(),
    ) -> Self:
        """Learn the 0/1 column ``label`` of ``labels``, by ``doc_id``, from texts alone.

        Null labels and texts without words teach nothing. Without both kinds of example, every
        text with words scores near 1 if all examples are toxic, and near 0 otherwise.
        """
        texts, values = sample_labelled_texts(docs, labels, label, bound)
        return cls.from_examples(texts, values > 0.5, settings)

    @classmethod
    def from_examples(
        cls,
        texts: pa.Array,
        is_toxic: np.ndarray,
        settings: NetworkSettings = NetworkSettings(),
    ) -> Self:
        """Train on texts at hand. The same examples and seed give the same model."""
        chance = np.random.default_rng(settings.seed)
        weights = initial_weights(word_inputs.N_INPUTS, settings.hidden_units, chance)
        shape = word_inputs.EMBEDDING_SIZE, 1 << word_inputs.EMBEDDING_BITS
        embeddings = {name: np.zeros(shape, np.float32) for name in ("words", "grams")}

        classes = texts.filter(is_toxic), texts.filter(~is_toxic)
        toxic, clean = map(_count_texts_per_feature, classes)
        if not (toxic.any() and clean.any()):
            weights["output"][:], weights["output_bias"][:] = 0, (
                10 if toxic.any() else -10
            )
            return cls(np.zeros_like(toxic), embeddings, weights, settings)

        share = float(toxic.sum() / (toxic.sum() + clean.sum()))
        model = cls(
            compute_evidence_weights(toxic, clean, share), embeddings, weights, settings
        )
        # A training text must not vouch for itself, or it would look unlike any later text.
        without_own = (
            compute_evidence_weights(np.maximum(toxic - 1, 0), clean, share),
            compute_evidence_weights(toxic, np.maximum(clean - 1, 0), share),
        )
        vocabulary, words, bounds = _read_examples(classes, without_own)
        targets = np.arange(len(texts)) < is_toxic.sum()
        model._train(vocabulary, words, bounds, targets, chance)
        return model

    def score(
        self, docs: DataFrame, threshold: float = 0.7, column: str = "text"
    ) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``: 1 from ``threshold`` on, else 0.

        Null texts and texts without words score 0. Every window of a long text is scored, and
        equal texts score alike up to rounding. An empty table stays empty. Other columns pass
        through and have no effect, except that those named like the new ones are replaced.
        """
        model = broadcast(docs.sparkSession, self)

        def judge(texts: pa.Array) -> list:
            scores = model.value.score_texts(texts)
            return [scores, (scores >= threshold).astype(np.int32)]

        return with_text_metrics(
            docs, column, judge, "score double, predicted int", _SLICE_BYTES
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """The probability of toxicity that each text's worst window has."""
        block = WordFeatureBlock.of(texts)
        windows = Windows.over(
            block.bounds, self.settings.window_words, self.settings.stride
        )
        vectors = block.vocabulary(self.evidence).vectors(self.embeddings)
        logits = self._logits(
            windows, lambda positions: vectors.take(block.words[positions], 0)
        )
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, bounds_to_row_indices(windows.bounds), logits)
        return sigmoid(worst)

    def _logits(self, windows: Windows, vectors_at) -> np.ndarray:
        logits = np.empty(len(windows.starts))
        for first in range(0, len(logits), _WINDOW_BATCH_SIZE):
            chosen = slice(first, first + _WINDOW_BATCH_SIZE)
            positions, is_word = windows.positions(chosen, self.settings.window_words)
            logits[chosen] = self._run(vectors_at(positions.ravel()), is_word).logits
        return logits

    def _run(self, vectors: np.ndarray, is_word: np.ndarray) -> ForwardPass:
        inputs = np.ascontiguousarray(vectors.reshape(*is_word.shape, -1).mT)
        inputs *= is_word[:, None]
        return ForwardPass(self.weights, inputs, is_word)

    def _train(
        self,
        vocabulary: Vocabulary,
        words: np.ndarray,
        bounds: np.ndarray,
        is_toxic: np.ndarray,
        chance: np.random.Generator,
    ) -> None:
        settings = self.settings
        windows = Windows.over(bounds, settings.window_words, settings.stride)
        has_words = np.diff(windows.bounds) > 0
        targets = is_toxic[has_words].astype(np.float32)
        network = Adam(self.weights, settings.learning_rate, decay=0.01)
        embeddings = Adam(self.embeddings, settings.embedding_rate, decay=1.0)

        # Both classes fill half of each batch, and are weighed back to their true shares.
        class_share = np.where(targets, targets.mean(), 1 - targets.mean())
        odds = 1 / class_share.astype(float)

        def vectors_at(positions: np.ndarray) -> np.ndarray:
            return vocabulary.take(words[positions]).vectors(self.embeddings)

        running = np.append(
            0, np.cumsum(vocabulary.evidence.max(axis=1)[words] ** 4, dtype=float)
        )
        suspicion = running[windows.starts + windows.sizes] - running[windows.starts]
        for sweep in range(settings.sweeps):
            suspicion = self._logits(windows, vectors_at) if sweep else suspicion
            ranked = np.lexsort((suspicion, bounds_to_row_indices(windows.bounds)))
            worst = ranked[windows.bounds[1:][has_words] - 1]
            for _ in range(settings.steps_per_sweep):
                batch = chance.choice(
                    len(worst), settings.batch_windows, p=odds / odds.sum()
                )
                positions, is_word = windows.positions(
                    worst[batch], settings.window_words
                )
                read = vocabulary.take(words[positions.ravel()])
                run = self._run(read.vectors(self.embeddings), is_word)
                errors = (
                    (sigmoid(run.logits) - targets[batch])
                    * class_share[batch]
                    / len(batch)
                )
                by_weight, by_input = run.gradients(errors)
                by_vector = (by_input * is_word[:, None]).mT.reshape(is_word.size, -1)
                network.step(by_weight)
                embeddings.step(read.gradients(by_vector))


def _count_texts_per_feature(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(1 << word_inputs.EVIDENCE_BITS, np.float32)
    for part in slice_by_size(texts):
        np.add.at(
            counts,
            WordFeatureBlock.of(texts[part]).features_per_text()[1],
            np.float32(1),
        )
    return counts


def _read_examples(classes, evidences) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The texts of one class after the other: a vocabulary, their words in it, and bounds."""
    parts, words, sizes, n_known = [], [], [], 0
    for texts, evidence in zip(classes, evidences):
        for block in (
            WordFeatureBlock.of(texts[part])
            for part in slice_by_size(texts, _SLICE_BYTES)
        ):
            parts.append(block.vocabulary(evidence))
            words.append(block.words + n_known)
            sizes.append(np.diff(block.bounds))
            n_known += len(block.word_slots)
    return Vocabulary.joined(parts), np.hstack(words), sizes_to_bounds(np.hstack(sizes))
