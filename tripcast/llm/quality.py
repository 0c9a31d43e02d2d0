"""Document quality scoring and filtering using ordinal regression on rated examples.

The model is fitted on a bounded sample of the ratings. It has a fixed size, so it is broadcast and
each document is scored in full in the stage that reads it.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripcast.llm.batches import broadcast, slice_by_size, with_text_metrics
from tripcast.llm.kernels.ordinal import (
    FEATURE_BITS,
    SparseFeatures,
    fit_ordinal,
    tail_probabilities,
)
from tripcast.llm.labelled import SampleLimits, sample_labelled_texts

_TRAINING_SLICE_SIZE = 1 << 21


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights, the training grades in ascending order, and their thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        ratings_df: DataFrame,
        grade_col: str = "quality",
        limits: SampleLimits = SampleLimits(),
        l2: float = 0.1,
        max_steps: int = 40,
    ) -> Self:
        """Fit a model to the numeric ``grade_col`` of ``ratings_df``, joined on ``doc_id``.

        Grades may use any scale. Null ratings are ignored, and a document with several ratings
        contributes one example for each. With fewer than two distinct grades, the model is constant
        and rejects no documents by default.
        """
        texts, labels = sample_labelled_texts(docs_df, ratings_df, grade_col, limits)
        grades, ranks = np.unique(labels, return_inverse=True)
        if len(grades) < 2:
            return cls(np.zeros(1 << FEATURE_BITS), np.zeros(0), grades)
        blocks = [
            SparseFeatures.of(texts[part])
            for part in slice_by_size(texts, _TRAINING_SLICE_SIZE)
        ]
        return cls(*fit_ordinal(blocks, ranks, l2, max_steps), grades)

    def score(
        self,
        docs_df: DataFrame,
        min_grade: float | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Score ``text``, adding ``expected_grade``, ``tail_probability`` and ``selected``.

        ``tail_probability`` is P(grade >= ``min_grade``), where ``min_grade`` defaults to the
        midpoint of the scale. A document is selected if this is at least ``min_probability``. Null
        text is scored as empty, long texts are not truncated, and identical texts get identical
        scores. ``expected_grade`` is null if the model has no grades. Empty input produces empty
        output. Other columns are preserved unless an added column has the same name.
        """
        grades = self.grades if len(self.grades) else np.array([np.nan])
        min_grade = (grades[0] + grades[-1]) / 2 if min_grade is None else min_grade
        min_grade_idx = np.count_nonzero(grades < min_grade)
        weights_bc = broadcast(docs_df.sparkSession, self.weights)
        thresholds = self.thresholds

        def score_batch(texts: pa.Array) -> list:
            tail_probs = tail_probabilities(
                SparseFeatures.of(texts).times(weights_bc.value), thresholds
            )
            expected = -np.diff(tail_probs) @ grades
            tail_prob = tail_probs[:, min_grade_idx]
            return [
                pa.array(expected, from_pandas=True),
                tail_prob,
                tail_prob >= min_probability,
            ]

        metrics_schema = (
            "expected_grade double, tail_probability double, selected boolean"
        )
        return with_text_metrics(docs_df, "text", score_batch, metrics_schema)

    def select(
        self,
        docs_df: DataFrame,
        min_grade: float | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Filter to the rows selected by ``score``, preserving the input schema."""
        nested_df = docs_df.selectExpr("struct(*) AS row", "text")
        return (
            self.score(nested_df, min_grade, min_probability)
            .where("selected")
            .select("row.*")
        )
