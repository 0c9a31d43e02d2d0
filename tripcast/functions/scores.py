"""Expressions over class scores: arrays with one number per class, in class-index order.

Predictions break ties by lowest index, while rankings break ties by highest index.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    forall,
    get,
    isnan,
    lit,
    log2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tripcast.domain import CLASSES
from tripcast.functions.constants import lookup_index, lookup_name


def class_index(destination: Column) -> Column:
    """Return the class index of a destination."""
    return lookup_index(CLASSES, destination)


def class_name(index: Column) -> Column:
    """Return the destination for a class index."""
    return lookup_name(CLASSES, index)


def are_valid_scores(scores: Column) -> Column:
    """Check that there is exactly one score per class and none is null or NaN."""
    all_numeric = forall(scores, lambda score: score.isNotNull() & ~isnan(score))
    return (size(scores) == len(CLASSES)) & all_numeric


def top_class(scores: Column) -> Column:
    """Return the index of the highest score (argmax)."""
    return array_position(scores, array_max(scores)).cast("int") - 1


def top_classes(scores: Column, k: int | Column) -> Column:
    """Return the top ``k`` classes as an array of (score, index) in descending order."""
    pairs = transform(
        scores, lambda score, i: struct(score.alias("score"), i.alias("index"))
    )
    return F.slice(sort_array(pairs, asc=False), 1, k)


def class_rank(scores: Column, index: Column) -> Column:
    """Return the one-based rank of a class, counting higher-ranked classes to avoid a sort."""
    target = get(scores, index)
    higher_ranked = F.filter(
        scores, lambda score, i: (score > target) | ((score == target) & (i > index))
    )
    return size(higher_ranked) + 1


def ndcg_at_k(rank: Column, k: int | Column) -> Column:
    """Compute NDCG@k for one relevant class at ``rank``. Equals DCG, as the ideal DCG is 1."""
    return when(rank <= k, 1 / log2(rank + 1)).otherwise(0.0)


def dcg_at_k(relevance: Column, scores: Column, k: int | Column = 4) -> Column:
    """Compute DCG@k from an array with one relevance grade per class."""
    gains = transform(
        top_classes(scores, k),
        lambda entry, i: (F.pow(2.0, get(relevance, entry["index"])) - 1) / log2(i + 2),
    )
    return aggregate(gains, lit(0.0), lambda acc, gain: acc + gain)


def blend_scores(base: Column, other: Column, weight: float | Column = 0.5) -> Column:
    """Return ``(1 - weight) * base + weight * other`` per class; ``base`` if ``other`` is null."""
    blended = zip_with(base, other, lambda x, y: (1 - weight) * x + weight * y)
    return coalesce(blended, base)
