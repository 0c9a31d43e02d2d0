"""Per-feature statistics of a feature table, and the scalers built on them.

Only stored entries are aggregated; the implicit zeros of sparse vectors are accounted for
arithmetically. Results have one row per slot, so the layout size bounds what the driver collects.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    concat,
    count,
    expr,
    get,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    var_pop,
)

from tripcast.functions.constants import array_literal
from tripcast.functions.vectors import sparse_entry, unzip_vector
from tripcast.operators import slices
from tripcast.operators.features import explode_features
from tripcast.operators.quantiles import exact_quantiles, values_at_positions
from tripcast.sources.storage import materialize


def feature_statistics(df: DataFrame) -> DataFrame:
    """Return ``low``, ``high`` and the population ``variance`` for each populated slot."""
    n_users = df.count()
    stats_df = (
        explode_features(df)
        .groupBy("slot")
        .agg(
            expr(f"count(*) / {n_users} AS share"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
    )
    return stats_df.selectExpr(
        "slot",
        "IF(share < 1, least(low, 0), low) AS low",
        "IF(share < 1, greatest(high, 0), high) AS high",
        "share * (variance + (1 - share) * mean * mean) AS variance",
    ).withColumn("variance", expr("IF(low < high, variance, 0)"))


def feature_quantiles(df: DataFrame, fractions: Mapping[str, float]) -> DataFrame:
    """Return the exact quantile at each named fraction for every populated slot."""
    n_users = df.count()
    counts_df = (
        explode_features(df).groupBy("slot", "value").agg(count("*").alias("weight"))
    )
    zeros_df = counts_df.groupBy("slot").agg(
        lit(0.0).alias("value"), expr(f"{n_users} - sum(weight) AS weight")
    )
    return exact_quantiles(
        counts_df.unionByName(zeros_df.filter("weight > 0")), ["slot"], fractions
    )


def approx_feature_quantiles(
    df: DataFrame, fractions: Sequence[float], rank_error: float = 0.001
) -> DataFrame:
    """Return a quantile ``estimate`` per populated slot and fraction, within ``rank_error``.

    Each feature is summarised by a mergeable sketch, which uses half of the error budget. The
    target rank falls among the negative values, the zeros or the positive values. Unless it is a
    zero, its value is looked up on a fine quantile grid of the non-zero values.
    """
    n_users = df.count()
    grid_size = round(2 / rank_error)
    sketches_df = materialize(_sketch_slices(df, grid_size))
    negatives_df = sketches_df.groupBy("slot").agg(
        F.sum("n_negative").alias("n_negative")
    )
    non_zero_df = (
        sketches_df.drop("n_negative")
        .join(broadcast(negatives_df), "slot")
        .select("slot", "n_negative", inline(arrays_zip("value", "weight")))
    )
    n_zero = f"({n_users} - nvl(n_values, 0))"

    def grid_position(rank: int) -> Column:
        non_zero_rank = f"{rank} - IF({rank} <= key.n_negative, 0, {n_zero})"
        fraction = f"round(({non_zero_rank}) / n_values * {grid_size}) / {grid_size}"
        return expr(f"greatest(ceil({fraction} * n_values), 1) - 1")

    def estimate_quantile(name: str, fraction: float) -> Column:
        estimate_expr = f"""
            CASE WHEN {ranks[name]} <= n_negative THEN least({name}, 0)
                 WHEN {ranks[name]} <= n_negative + {n_zero} THEN 0
                 ELSE greatest({name}, 0) END AS estimate
        """
        return struct(lit(float(fraction)).alias("fraction"), expr(estimate_expr))

    ranks = {
        f"at_{n}": max(ceil(fraction * n_users), 1)
        for n, fraction in enumerate(fractions)
    }
    positions = {name: grid_position(rank) for name, rank in ranks.items()}
    return (
        negatives_df.join(
            values_at_positions(non_zero_df, negatives_df.columns, positions),
            negatives_df.columns,
            "left",
        )
        .select("slot", inline(array(*map(estimate_quantile, ranks, fractions))))
        .selectExpr("slot", "fraction", f"bigint({n_users}) AS n_users", "estimate")
    )


@dataclass(frozen=True)
class FeatureRanges:
    """The min and max of each populated slot, for min-max scaling and dropping constant features."""

    low: dict[int, float]
    high: dict[int, float]

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Compute each slot's min and max over all users in ``df``."""
        rows = feature_statistics(df).select("slot", "low", "high").collect()
        return cls(
            {row.slot: row.low for row in rows}, {row.slot: row.high for row in rows}
        )

    @property
    def varying_slots(self) -> list[int]:
        """The slots of non-constant features."""
        return sorted(slot for slot in self.low if self.low[slot] < self.high[slot])

    def picked(self, slots: Sequence[int]) -> Self:
        """Return the ranges reindexed to match the output of ``select_slots``."""
        low, high = (
            dict(enumerate(map(bounds.get, slots))) for bounds in (self.low, self.high)
        )
        return type(self)(low, high)

    def scale(self, df: DataFrame) -> DataFrame:
        """Add the feature's min, max and ``scaled`` (0 to 1) to rows with a slot and a value."""
        low = _look_up(self.low, F.col("slot"))
        high = _look_up(self.high, F.col("slot"))
        scaled = coalesce(try_divide(F.col("value") - low, high - low), lit(0.0))
        return df.withColumns(
            {"feature_min": low, "feature_max": high, "scaled": scaled}
        )

    def as_point(self, vector: Column) -> Column:
        """Rescale a vector so that distances match those between min-max scaled vectors.

        Subtracting the minimum does not affect distances, so it is skipped to preserve sparsity.
        """
        spans = {slot: self.high[slot] - self.low[slot] for slot in self.varying_slots}
        scaled = transform(
            vector,
            lambda entry: sparse_entry(
                entry["slot"], entry["value"] / _look_up(spans, entry["slot"])
            ),
        )
        return F.filter(scaled, lambda entry: entry["value"] != 0)


def robust_scale(df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Centre features on their medians and divide them by each named quantile range.

    Returns one row per ``id`` and ``slot`` whose value differs from the median. A range of 0 is
    treated as 1 to preserve rare indicator features.
    """
    fractions = {"median": 0.5}
    for name, (lower, upper) in ranges.items():
        fractions |= {f"{name}_lower": lower, f"{name}_upper": upper}
    quantiles = feature_quantiles(df, fractions).collect()
    medians = {row.slot: row.median for row in quantiles}

    non_zero_median_slots = array_literal(
        (slot for slot, median in medians.items() if median), "int"
    )
    missing_slots = array_except(non_zero_median_slots, "features.slot")
    zero_filled = concat(
        "features", transform(missing_slots, lambda slot: sparse_entry(slot, lit(0.0)))
    )
    centred = F.col("value") - _look_up(medians, F.col("slot"))

    def scale_by_range(name: str) -> Column:
        spans = {
            row.slot: row[f"{name}_upper"] - row[f"{name}_lower"] or 1.0
            for row in quantiles
        }
        return (centred / _look_up(spans, F.col("slot"))).alias(name)

    entries_df = df.select("id", inline(zero_filled)).filter(centred != 0)
    return entries_df.select("id", "slot", *map(scale_by_range, ranges))


def _sketch_slices(df: DataFrame, grid_size: int) -> DataFrame:
    """Build a quantile sketch of the non-zero values per populated slot and bounded slice of users.

    Each element of the sorted ``value`` array represents ``weight`` values at or just below it.
    The rank error is at most 1 / ``grid_size`` of the users. With more than 128 features, Spark's
    built-in sketch would sort all of a task's entries on disk.
    """
    slice_bytes = slices.SLICE_BYTES

    def sketch_slot(slot: int, values: np.ndarray, stride: int) -> dict:
        values = np.sort(values[values != 0])
        samples = np.unique(values[::-stride])
        weights = np.diff(values.searchsorted(samples, "right"), prepend=0)
        return {
            "slot": slot,
            "n_negative": np.sum(values < 0),
            "value": samples,
            "weight": weights,
        }

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users in slices.iter_slices(batches, slice_bytes):
            slots, values = (
                col.combine_chunks().flatten().to_numpy() for col in users.columns
            )
            order, stride = np.argsort(slots, stable=True), len(users) // grid_size + 1
            unique_slots, offsets = np.unique(slots[order], return_index=True)
            slot_groups = zip(unique_slots, np.split(values[order], offsets[1:]))
            if rows := [
                sketch_slot(slot, group, stride) for slot, group in slot_groups
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    output_schema = (
        "slot int, n_negative bigint, value array<double>, weight array<bigint>"
    )
    vectors_df = df.select(unzip_vector(F.col("features")).alias("vector"))
    return vectors_df.select("vector.*").mapInArrow(sketch_partition, output_schema)


def _look_up(value_by_slot: Mapping[int, float], slot: Column) -> Column:
    values = map(value_by_slot.get, range(max(value_by_slot, default=0) + 1))
    return get(array_literal(values, "double"), slot)
