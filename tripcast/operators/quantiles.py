"""Compute exact quantiles without collecting all of a group's values in one task.

Spark's built-in exact percentile buffers every distinct value of a group. This module first counts
values in narrow buckets (the ``band`` column), then sorts only the buckets holding a target rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    expr,
    floor,
    lit,
    struct,
    when,
)

from tripcast.sources.storage import materialize

# Order-preserving buckets about 1% wide. The offset makes the log term positive for any double.
VALUE_BUCKET_EXPR = "coalesce(signum(value) * rint((log2(abs(value)) + 1100) * 64), 0)"


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with ``n_values`` and a quantile column for each named fraction.

    ``df`` must have the ``keys``, a non-null ``value`` and its frequency ``weight``. Quantile q is
    interpolated at the zero-based position q * (n - 1) of the sorted values.
    """
    # Use decimal arithmetic so that whole-number positions have no floating-point error.
    positions = {name: expr(f"{q}BD * (n_values - 1)") for name, q in fractions.items()}
    return values_at_positions(df, keys, positions)


def values_at_positions(
    df: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Like ``exact_quantiles``, with positions computed from ``n_values`` and a ``key`` struct."""
    counts_df = materialize(
        df.groupBy(*keys, "value")
        .agg(F.sum("weight").alias("weight"))
        .select(
            struct(*keys).alias("key"),
            expr(VALUE_BUCKET_EXPR).alias("band"),
            "value",
            "weight",
        )
    )
    buckets_df = _find_buckets_for_positions(counts_df, list(positions.values()))
    bucket_window = Window.partitionBy("key", "band").orderBy("value")
    ranked_df = counts_df.join(buckets_df, ["key", "band"]).withColumn(
        "through", col("before") + F.sum("weight").over(bucket_window)
    )
    return (
        ranked_df.groupBy("key", "n_values")
        .agg(
            *(
                _interpolate(position).alias(name)
                for name, position in positions.items()
            )
        )
        .select("key.*", "n_values", *positions)
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with ``n_rows`` and the exact median of each measure.

    ``measures`` maps each output column name to its source column, which must be non-null.
    """
    double_cols = (
        col(column).cast("double").alias(name) for name, column in measures.items()
    )
    long_df = df.select(*keys, *double_cols).unpivot(
        list(keys), list(measures), "measure", "value"
    )
    medians_df = exact_quantiles(
        long_df.withColumn("weight", lit(1)), [*keys, "measure"], {"median": 0.5}
    )
    return medians_df.groupBy(*keys).agg(
        F.max("n_values").alias("n_rows"),
        *(
            expr(f"max(IF(measure = '{name}', median, NULL))").alias(name)
            for name in measures
        ),
    )


def _find_buckets_for_positions(
    counts_df: DataFrame, positions: Sequence[Column]
) -> DataFrame:
    """Return the buckets needed for ``positions``, with the number of values ``before`` each."""
    key_window = Window.partitionBy("key")
    before, weight = col("before"), col("weight")
    is_needed = exists(
        array(*positions), lambda pos: (pos > before - 1) & (pos < before + weight)
    )
    return (
        counts_df.groupBy("key", "band")
        .agg(F.sum(weight).alias("weight"))
        .withColumn("before", F.sum(weight).over(key_window.orderBy("band")) - weight)
        .withColumn("n_values", F.sum(weight).over(key_window))
        .filter(is_needed)
        .drop("weight")
    )


def _interpolate(position: Column) -> Column:
    def value_at(rank: Column) -> Column:
        return F.min(when(col("through") > rank, col("value")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    interpolated = lower + (upper - lower) * (position - floor(position))
    return when(lower == upper, lower).otherwise(interpolated)
