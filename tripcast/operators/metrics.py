"""Blend the two models' scores and evaluate predictions.

Rows are first counted by true and predicted class. Every accuracy metric is derived from those
144 counts, so evaluation takes a single pass with a small shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from math import log2
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    map_from_entries,
    pmod,
    posexplode,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from tripcast.domain import ALL_USERS_MODEL, CLASSES, SESSION_MODEL
from tripcast.functions.constants import array_literal
from tripcast.functions.scores import (
    are_valid_scores,
    blend_scores,
    class_name,
    dcg_at_k,
    ndcg_at_k,
    class_rank,
    top_class,
    top_classes,
)

_N_CLASSES = len(CLASSES)


class RankingQuality(NamedTuple):
    """The number of users evaluated and their mean NDCG (None if there are no users)."""

    n_users: int = 0
    ndcg: float | None = None


def validate_depths(depths: Sequence[int]) -> list[int]:
    """Check that the ranking cutoffs are positive integers and return them deduplicated."""
    if not all(isinstance(k, int) and k > 0 for k in depths):
        raise ValueError(f"depths must be positive integers, not {list(depths)}")
    return list(dict.fromkeys(depths))


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep rows that have one numeric score for every class."""
    return scored.filter(are_valid_scores(col("scores")))


def graded(scored: DataFrame) -> DataFrame:
    """Keep rows with a known ``label`` and add ``prediction`` and ``true_rank``.

    Scores are assumed to be valid.
    """
    scores, label = col("scores"), col("label")
    labeled_df = scored.filter(label.between(0, _N_CLASSES - 1))
    return labeled_df.withColumns(
        {"prediction": top_class(scores), "true_rank": class_rank(scores, label)}
    )


def join_model_scores(class_scores: DataFrame) -> DataFrame:
    """Return one row per id scored by the all-users model. Supports streaming input.

    Each row has that model's ``label`` and ``base_scores``, plus ``session_scores`` if available.
    """

    def model_value(model_name: str, column: str) -> Column:
        return F.max(when(col("model_name") == model_name, col(column)))

    pairs = (
        filter_valid_scores(class_scores)
        .groupBy("id")
        .agg(
            model_value(ALL_USERS_MODEL, "label").alias("label"),
            model_value(ALL_USERS_MODEL, "scores").alias("base_scores"),
            model_value(SESSION_MODEL, "scores").alias("session_scores"),
        )
    )
    return pairs.filter("base_scores IS NOT NULL")


def with_blend(pairs: DataFrame, session_weight: float | Column = 0.5) -> DataFrame:
    """Add the blended ``scores`` and a ``blended`` flag, true when both models scored the row."""
    scores = blend_scores(col("base_scores"), col("session_scores"), session_weight)
    return pairs.withColumns({"scores": scores, "blended": isnotnull("session_scores")})


def with_best_country(scored: DataFrame) -> DataFrame:
    """Add the most probable ``country`` and its ``probability``."""
    country = class_name(top_class(col("scores")))
    return scored.withColumns({"country": country, "probability": array_max("scores")})


def country_probabilities(scored: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``id`` and class, with ``country``, ``probability`` and ``columns``."""
    exploded_df = scored.select(
        "*", posexplode_outer("scores").alias("index", "probability")
    )
    country = class_name(col("index")).alias("country")
    return exploded_df.select("id", country, "probability", *columns)


def top_countries(scored: DataFrame, k: int, *columns: str) -> DataFrame:
    """Return each id's top ``k`` classes: ``place``, ``country``, ``probability``, ``columns``."""
    top_k_df = scored.select("id", *columns, posexplode(top_classes(col("scores"), k)))
    return top_k_df.select(
        "id",
        expr("pos + 1 AS place"),
        class_name(col("col.index")).alias("country"),
        col("col.score").alias("probability"),
        *columns,
    )


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return a flattened ``confusion`` matrix per group, indexed by 12 * label + prediction.

    Without keys the result always has one row, which is all zeros for empty input.
    """
    pair_index = expr(f"{_N_CLASSES} * label + prediction AS pair")
    dense_expr = f"transform(sequence(0, {_N_CLASSES * _N_CLASSES - 1}), pair -> nvl(try_element_at(counts, pair), 0))"
    return (
        predictions.groupBy(*keys, pair_index)
        .count()
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(struct("pair", "count"))).alias("counts"))
        .selectExpr(*keys, f"{dense_expr} AS confusion")
    )


def with_accuracies(df: DataFrame) -> DataFrame:
    """Add the user count, true class count and three accuracy metrics from ``confusion``.

    ``balanced`` is the mean recall over the classes present in the labels, and ``adjusted``
    rescales it so that random guessing scores 0. Each metric is null where it is undefined.
    """

    def array_sum(array: str) -> str:
        return f"aggregate({array}, 0D, (total, item) -> total + item)"

    class_size = array_sum(f"slice(confusion, {_N_CLASSES} * k + 1, {_N_CLASSES})")
    expressions = {
        "_hits": f"transform(sequence(0, {_N_CLASSES - 1}), k -> confusion[{_N_CLASSES + 1} * k])",
        "_recalls": f"array_compact(transform(_hits, (hits, k) -> try_divide(hits, {class_size})))",
        "n_users": f"bigint({array_sum('confusion')})",
        "n_classes": "size(_recalls)",
        "accuracy": f"try_divide({array_sum('_hits')}, n_users)",
        "balanced": f"try_divide({array_sum('_recalls')}, n_classes)",
        "adjusted": "try_divide(balanced * n_classes - 1, n_classes - 1)",
    }
    metrics = (f"{expression} AS {name}" for name, expression in expressions.items())
    return df.selectExpr("*", *metrics).drop("_hits", "_recalls")


def explode_confusion_matrix(df: DataFrame) -> DataFrame:
    """Explode each ``confusion`` array into rows of ``actual``, ``predicted`` and ``n_users``."""
    other_cols = df.drop("confusion").columns
    return df.select(
        *other_cols, posexplode("confusion").alias("pair", "n_users")
    ).select(
        *other_cols,
        class_name(expr(f"int(pair DIV {_N_CLASSES})")).alias("actual"),
        class_name(pmod("pair", _N_CLASSES)).alias("predicted"),
        "n_users",
    )


def class_quality(graded_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute user and correct prediction counts, recall and NDCG@5 per true ``country``.

    Expects the output of ``graded``. Supports streaming input.
    """
    return (
        graded_df.groupBy(*keys, class_name(col("label")).alias("country"))
        .agg(
            count("*").alias("n_users"),
            expr("count_if(prediction = label) AS n_correct"),
            avg(ndcg_at_k(col("true_rank"), 5)).alias("ndcg_5"),
        )
        .withColumn("recall", expr("n_correct / n_users"))
        .select(*keys, "country", "n_users", "n_correct", "recall", "ndcg_5")
    )


def with_graded_dcg(
    df: DataFrame, relevance_col: str, scores_col: str, depths: Sequence[int] = (4,)
) -> DataFrame:
    """Repeat each row per cutoff ``k``, adding ``dcg``, ``ideal_dcg`` and their ratio ``ndcg``.

    ``relevance_col`` and ``scores_col`` name arrays of equal length. ``ndcg`` is null when
    ``ideal_dcg`` is 0.
    """
    grades, k = col(relevance_col), col("k")
    gains = {
        "dcg": dcg_at_k(grades, col(scores_col), k),
        "ideal_dcg": dcg_at_k(grades, grades, k),
    }
    return (
        df.withColumn("k", explode(array_literal(validate_depths(depths), "int")))
        .withColumns(gains)
        .withColumn("ndcg", try_divide("dcg", "ideal_dcg"))
    )


def ranking_quality(
    scored: DataFrame, variant_col: str, k: int = 5
) -> dict[Any, RankingQuality]:
    """Compute NDCG@k from ``label`` and ``scores`` per value of a low-cardinality ``variant_col``.

    Users are counted by rank first, so identical rankings give exactly the same result.
    """
    rank_counts = defaultdict(Counter)
    for name, rank, n_users in (
        graded(scored).groupBy(variant_col, "true_rank").count().collect()
    ):
        rank_counts[name][rank] = n_users
    quality = defaultdict(RankingQuality)
    for name, counts in rank_counts.items():
        total_gain = sum(counts[rank] / log2(rank + 1) for rank in range(1, k + 1))
        quality[name] = RankingQuality(counts.total(), total_gain / counts.total())
    return quality
