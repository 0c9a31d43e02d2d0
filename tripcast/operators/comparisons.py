"""Category-outcome association statistics and two-sample distribution comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    expr,
    greatest,
    lead,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tripcast.operators.quantiles import VALUE_BUCKET_EXPR
from tripcast.sources.storage import materialize

# Absolute and relative tolerance for floating-point rounding in upstream aggregates.
TOLERANCE = 1e-9


def association(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square, Cramer's V and the dimensions of each contingency table.

    ``counts`` has ``n`` observations per ``keys``, ``category`` and ``cohort``. Chi-square is
    n * (sum(count^2 / (row total * column total)) - 1). Empty cells contribute nothing, so the
    table stays sparse. Both statistics are null with fewer than two categories or two cohorts.
    """
    category_window = Window.partitionBy(*keys, "category")
    cohort_stats = (
        counts.withColumn("category_total", F.sum("n").over(category_window))
        .withColumn(
            "is_first", F.col("cohort") == F.min("cohort").over(category_window)
        )
        .groupBy(*keys, "cohort")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n / category_total * n) / sum(n) AS fit"),
            count_if("is_first").alias("n_values"),
            F.max("category_total").alias("top"),
        )
    )
    table_stats = cohort_stats.groupBy(*keys).agg(
        F.sum("n").alias("n_observations"),
        F.sum("n_values").alias("n_values"),
        expr("int(count(*)) AS n_groups"),
        expr("max(top) / sum(n) AS top_share"),
        expr("greatest(sum(fit) - 1, 0) AS phi_square"),
    )
    min_dof = least("n_values", "n_groups") - 1
    phi_square = when(min_dof > 0, F.round("phi_square", 15))
    association_cols = {
        "chi_square": phi_square * F.col("n_observations"),
        "cramers_v": sqrt(try_divide(phi_square, min_dof)),
    }
    return table_stats.withColumns(association_cols).drop("phi_square")


def compare_samples(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare training and test samples by size, mean and exact Kolmogorov-Smirnov ``distance``.

    ``counts`` has ``n_train`` and ``n_test`` per ``keys`` and distinct ``value``. ``n_outside``
    counts test values outside the training range. Cumulative sums are computed within narrow value
    buckets, so no task sorts a whole sample. Constant training samples are excluded.
    """
    keys = list(keys)
    count_cols = ("n_train", "n_test")
    # Bucket totals and cumulative sums share one shuffle, which requires an integer key.
    bucket = expr(f"int(greatest(least({VALUE_BUCKET_EXPR}, 1e9), -1e9))")
    counts = materialize(counts.withColumn("band", zeroifnull(bucket))).repartition(
        *keys, "band"
    )
    sample_window = Window.partitionBy(*keys)
    ordered_window = sample_window.orderBy("band")
    train_value = when(F.col("n_train") > 0, F.col("value"))
    bucket_stats = (
        counts.groupBy(*keys, "band")
        .agg(
            *(F.sum(col).alias(col) for col in count_cols),
            F.min("value").alias("first"),
            F.min(train_value).alias("low"),
            F.max(train_value).alias("high"),
        )
        .select(
            *keys,
            "band",
            *(
                (F.sum(col).over(ordered_window) - F.col(col)).alias(f"{col}_before")
                for col in count_cols
            ),
            *(
                F.sum(col).over(sample_window).alias(f"{col}_total")
                for col in count_cols
            ),
            lead("first").over(ordered_window).alias("after_band"),
            F.min("low").over(sample_window).alias("low"),
            F.max("high").over(sample_window).alias("high"),
        )
        .filter("low < high")
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    value = F.col("value")
    train_cdf, test_cdf = (
        try_divide(
            F.col(f"{col}_before") + F.sum(col).over(bucket_window),
            F.col(f"{col}_total"),
        )
        for col in count_cols
    )
    next_value = coalesce(lead("value").over(bucket_window), "after_band")
    is_last_in_tie = next_value.isNull() | _exceeds(next_value, value)
    is_out_of_range = _exceeds(F.col("low"), value) | _exceeds(value, F.col("high"))
    return (
        counts.join(bucket_stats, [*keys, "band"])
        .withColumn("gap", when(is_last_in_tie, F.abs(train_cdf - test_cdf)))
        .groupBy(*keys)
        .agg(
            *(F.sum(col).alias(col) for col in count_cols),
            expr("try_divide(sum(value * n_train), sum(n_train)) AS train_mean"),
            expr("try_divide(sum(value * n_test), sum(n_test)) AS test_mean"),
            F.max("gap").alias("distance"),
            F.sum(when(is_out_of_range, F.col("n_test")).otherwise(0)).alias(
                "n_outside"
            ),
        )
    )


def _exceeds(left: Column, right: Column) -> Column:
    return left - right > TOLERANCE * greatest(lit(1.0), F.abs(left), F.abs(right))
