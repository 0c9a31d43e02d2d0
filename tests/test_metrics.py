"""Tests for accuracy metrics computed from confusion counts, using known reference scores."""

import pytest

from tests.support import create_df
from tripcast.operators.metrics import confusion_counts, with_accuracies

# Three holdout sets: (users per class, correct predictions per class, adjusted balanced accuracy).
HOLDOUTS = [
    (
        [49, 127, 109, 235, 510, 247, 269, 12434, 83, 20, 6236, 1027],
        [0, 3, 1, 8, 75, 5, 15, 10276, 0, 1, 1338, 0],
        0.03462790643281556,
    ),
    (
        [12, 44, 29, 74, 134, 83, 83, 4400, 34, 11, 1998, 358],
        [0, 2, 0, 7, 11, 3, 2, 3795, 0, 1, 516, 0],
        0.044913364119156064,
    ),
    (
        [12, 44, 29, 74, 134, 83, 83, 4400, 34, 11, 1998, 358],
        [0, 0, 0, 2, 9, 1, 0, 3053, 0, 0, 42, 214],
        0.03808085631052162,
    ),
]


def compute_accuracies(spark, pairs):
    predictions_df = create_df(spark, pairs, "label int, prediction int")
    return with_accuracies(confusion_counts(predictions_df)).first()


@pytest.mark.parametrize("sizes, hits, adjusted", HOLDOUTS)
def test_adjusted_balanced_accuracy(spark, sizes, hits, adjusted):
    pairs = [
        (label, label if i < hits[label] else (label + 1) % 12)
        for label, size in enumerate(sizes)
        for i in range(size)
    ]
    result = compute_accuracies(spark, pairs)
    assert result.adjusted == pytest.approx(adjusted, abs=1e-14)
    assert result.accuracy == pytest.approx(sum(hits) / sum(sizes))


def test_balanced_accuracy_ignores_classes_absent_from_labels(spark):
    result = compute_accuracies(spark, [(3, 3), (3, 5)])
    assert (result.n_classes, result.balanced, result.adjusted) == (1, 0.5, None)
