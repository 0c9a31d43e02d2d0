"""Aggregate the event log into per-user activity statistics.

A *cell* is an (action type, device class) pair. The log is scanned once, with partial aggregation
before each shuffle. A hot key, such as a shared account with a large fraction of all events, is
spread across the cluster and reduced to its distinct values before its rows reach a single task.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lag,
    lit,
    size,
    sort_array,
    spark_partition_id,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tripcast.domain import EVENT_PLACEHOLDERS
from tripcast.functions.cleaning import nullify_placeholders_in_columns
from tripcast.functions.constants import is_in
from tripcast.functions.recoding import cell_name, device_class
from tripcast.operators.skew import HOT_KEY_SHARE, salt_count
from tripcast.operators.slices import aggregate_slices
from tripcast.sources.storage import resolve_output_folder, write_table

# Maps each per-user distinct count to its source event column.
DISTINCT_COUNT_COLUMNS = {
    "n_actions": "action",
    "n_action_types": "action_type",
    "n_details": "action_detail",
    "n_devices": "device_class",
}
CELL_DISTINCT_COUNT_COLUMNS = {
    name: DISTINCT_COUNT_COLUMNS[name] for name in ("n_actions", "n_details")
}

USER_STATISTICS = ("n_events", "total_secs", *DISTINCT_COUNT_COLUMNS)
TIMING_STATISTICS = ("n_events", "total_secs", "mean_secs", "std_secs")

_SHARE_COLUMNS = {"event_share": "n_events", "secs_share": "total_secs"}
_CELL_KEYS = ["user_id", "cell"]
# A user with at least this many events in one cell and log slice is treated as a hot key.
_HOT_USER_EVENT_THRESHOLD = 128


def clean_events(sessions: DataFrame) -> DataFrame:
    """Drop events without a duration, nullify placeholders, and add ``device_class`` and ``cell``.

    Devices are classified from the raw value, because an unknown device maps to the class "other".
    """
    string_cols = ("user_id", "action", "action_type", "action_detail")
    return (
        sessions.filter("secs_elapsed IS NOT NULL")
        .withColumns(nullify_placeholders_in_columns(string_cols, EVENT_PLACEHOLDERS))
        .withColumn("device_class", device_class(F.col("device_type")))
        .withColumn("cell", cell_name(F.col("action_type"), F.col("device_class")))
        .drop("device_type")
    )


def usable_events(sessions: DataFrame) -> DataFrame:
    """Return cleaned events with a valid ``user_id``, the input to all activity features."""
    return clean_events(sessions.filter(~F.col("user_id").isin(*EVENT_PLACEHOLDERS)))


def cell_timings(events: DataFrame) -> DataFrame:
    """Compute duration count, sum, mean and sample stddev per user and cell. Supports streaming."""
    return events.groupBy("user_id", "cell").agg(*_timing_aggregates())


def cell_statistics(events: DataFrame) -> DataFrame:
    """Compute ``cell_timings`` plus exact distinct counts of actions and details.

    Events are pre-aggregated by (action, detail), and each value is counted on first occurrence.
    """
    pair_stats = (
        with_hashed_values(events)
        .groupBy(*_CELL_KEYS, *CELL_DISTINCT_COUNT_COLUMNS.values())
        .agg(
            count("*").alias("n"),
            F.sum("secs_elapsed").alias("secs"),
            var_pop("secs_elapsed").alias("variance"),
        )
    )
    cell_window = Window.partitionBy(*_CELL_KEYS)
    first_flags = {
        name: isnotnull(col)
        & ~lag(col).over(cell_window.orderBy(col)).eqNullSafe(F.col(col))
        for name, col in CELL_DISTINCT_COUNT_COLUMNS.items()
    }
    flagged = pair_stats.withColumns(
        first_flags
        | {"mean": F.sum("secs").over(cell_window) / F.sum("n").over(cell_window)}
    )
    sum_squares_expr = "sum(n * (variance + pow(secs / n - mean, 2)))"
    return flagged.groupBy(*_CELL_KEYS).agg(
        F.sum("n").alias("n_events"),
        F.sum("secs").alias("total_secs"),
        expr("sum(secs) / sum(n) AS mean_secs"),
        expr(f"sqrt(try_divide({sum_squares_expr}, sum(n) - 1)) AS std_secs"),
        *(count_if(name).alias(name) for name in CELL_DISTINCT_COUNT_COLUMNS),
    )


def with_cell_shares(cells: DataFrame) -> DataFrame:
    """Add each cell's share of its user's events and duration (null if total duration is 0)."""
    user_window = Window.partitionBy("user_id")
    shares = {
        name: try_divide(col, F.sum(col).over(user_window))
        for name, col in _SHARE_COLUMNS.items()
    }
    return cells.withColumns(shares)


def user_totals(events: DataFrame) -> DataFrame:
    """Compute ``USER_STATISTICS`` for every user with at least one event."""
    return totals_from_summaries(
        summarise_events(with_hashed_values(events), ["user_id"])
    )


def user_profiles(events: DataFrame) -> DataFrame:
    """Compute ``user_totals`` plus ``cells``, an array of ``cell_statistics`` sorted by cell.

    The array has one element per cell, regardless of the number of events.
    """
    cell_struct = struct(
        "cell",
        "n_events",
        "total_secs",
        expr("total_secs / n_events AS mean_secs"),
        expr("sqrt(try_divide(variance * n_events, n_events - 1)) AS std_secs"),
        *_distinct_counts(CELL_DISTINCT_COUNT_COLUMNS).values(),
    )
    profiles = (
        _cell_summaries(with_hashed_values(events))
        .groupBy("user_id")
        .agg(
            *_merge_aggregates(DISTINCT_COUNT_COLUMNS),
            sort_array(collect_list(cell_struct)).alias("cells"),
        )
    )
    return profiles.withColumns(_distinct_counts(DISTINCT_COUNT_COLUMNS)).select(
        "user_id", *USER_STATISTICS, "cells"
    )


def summarise_events(
    events: DataFrame,
    keys: Sequence[str],
    distinct_cols: Mapping[str, str] = DISTINCT_COUNT_COLUMNS,
    previous_summaries: DataFrame | None = None,
) -> DataFrame:
    """Aggregate events into one mergeable row per ``keys``, including any ``previous_summaries``.

    ``keys`` must include ``user_id``. Each row has ``n_events``, ``total_secs``, the duration
    ``variance`` and an array of distinct values under each name in ``distinct_cols``. Partial
    summaries are merged with a salt first, so the final task for a hot key scales with its
    cardinality rather than its event count.
    """
    partials = _merge_salted_summaries(
        _partial_summaries(events, keys, distinct_cols), keys, distinct_cols
    )
    partials = (
        partials
        if previous_summaries is None
        else partials.unionByName(previous_summaries)
    )
    return _merge_summaries(partials.repartition("user_id"), keys, distinct_cols)


def with_hashed_values(events: DataFrame) -> DataFrame:
    """Hash count-only columns to 64 bits, since a detail can be thousands of characters long."""
    columns = DISTINCT_COUNT_COLUMNS.values()
    return events.withColumns(
        {col: when(isnotnull(col), xxhash64(col)) for col in columns}
    )


def totals_from_summaries(summaries: DataFrame) -> DataFrame:
    """Derive ``USER_STATISTICS`` from the per-user output of ``summarise_events``."""
    return summaries.withColumns(_distinct_counts(DISTINCT_COUNT_COLUMNS)).select(
        "user_id", *USER_STATISTICS
    )


def cell_shares(cell: Column) -> dict[str, Column]:
    """Return the ``with_cell_shares`` columns for one element of a profile's ``cells`` array."""
    return {
        name: try_divide(cell[col], col).alias(name)
        for name, col in _SHARE_COLUMNS.items()
    }


def distinct_values(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct actions and details per ``keys`` as (``variety``, ``value``) rows.

    ``variety`` names the distinct count that the value contributes to. Values are shuffled as
    arrays, one per log slice, and only exploded afterwards.
    """
    aggregates = {
        name: (col, "distinct") for name, col in CELL_DISTINCT_COUNT_COLUMNS.items()
    }
    partials = aggregate_slices(events, keys, aggregates).repartition(*keys)
    structs = (
        struct(lit(name), F.col(name).alias("values"))
        for name in CELL_DISTINCT_COUNT_COLUMNS
    )
    unpivoted = partials.select(
        *keys, inline(array(*structs)).alias("variety", "values")
    )
    return unpivoted.select(
        *keys, "variety", explode("values").alias("value")
    ).distinct()


def merge_cell_statistics(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each row of ``updates`` with the ``existing`` statistics for the same user and cell.

    Distinct counts in ``updates`` must cover only previously unseen values. Standard deviations
    are pooled from squared differences (Chan, Golub and LeVeque) to avoid loss of precision.
    """
    old_stats = existing.select(
        "user_id",
        "cell",
        struct(*TIMING_STATISTICS, *CELL_DISTINCT_COUNT_COLUMNS).alias("old"),
    )
    sum_squares_expr = """
        nvl(pow(old.std_secs, 2), 0) * (old.n_events - 1)
        + nvl(pow(std_secs, 2), 0) * (n_events - 1)
        + pow(mean_secs - old.mean_secs, 2) * old.n_events * n_events / (old.n_events + n_events)
    """
    std_secs_expr = f"IF(old IS NULL, std_secs, sqrt(({sum_squares_expr}) / (old.n_events + n_events - 1)))"
    additive_cols = ("n_events", "total_secs", *CELL_DISTINCT_COUNT_COLUMNS)
    return (
        updates.join(old_stats, ["user_id", "cell"], "left")
        .withColumn("std_secs", expr(std_secs_expr))
        .withColumns(
            {name: expr(f"{name} + nvl(old.{name}, 0)") for name in additive_cols}
        )
        .withColumn("mean_secs", expr("total_secs / n_events"))
        .select("user_id", "cell", *TIMING_STATISTICS, *CELL_DISTINCT_COUNT_COLUMNS)
    )


def _timing_aggregates() -> list[Column]:
    agg_funcs = (count, F.sum, avg, stddev_samp)
    return [
        func("secs_elapsed").alias(name)
        for func, name in zip(agg_funcs, TIMING_STATISTICS)
    ]


def _cell_summaries(events: DataFrame) -> DataFrame:
    """Aggregate by user and cell like ``summarise_events``, but salt only the hot keys.

    Partial summaries are materialized to detect hot keys; writing Parquet is cheaper than a shuffle.
    """
    summaries = _partial_summaries(events, _CELL_KEYS, DISTINCT_COUNT_COLUMNS)
    partials = write_table(summaries, resolve_output_folder(events.sparkSession))
    is_frequent = is_in(
        partials.freqItems(["user_id"], HOT_KEY_SHARE).first()[0], F.col("user_id")
    )
    is_hot = is_frequent.eqNullSafe(True) | (
        F.col("n_events") >= _HOT_USER_EVENT_THRESHOLD
    )
    hot_partials = _merge_salted_summaries(
        partials.filter(is_hot), _CELL_KEYS, DISTINCT_COUNT_COLUMNS
    )
    combined = partials.filter(~is_hot).unionByName(hot_partials)
    return _merge_summaries(
        combined.repartition("user_id"), _CELL_KEYS, DISTINCT_COUNT_COLUMNS
    )


def _partial_summaries(
    events: DataFrame, keys: Sequence[str], distinct_cols: Mapping[str, str]
) -> DataFrame:
    timing_funcs = {"n_events": "count", "total_secs": "sum", "variance": "variance"}
    aggregates = {name: ("secs_elapsed", func) for name, func in timing_funcs.items()}
    aggregates |= {name: (col, "distinct") for name, col in distinct_cols.items()}
    return aggregate_slices(events, keys, aggregates)


def _merge_salted_summaries(
    partials: DataFrame, keys: Sequence[str], distinct_cols: Mapping[str, str]
) -> DataFrame:
    salted = partials.withColumn("_salt", spark_partition_id() % salt_count(partials))
    merged = _merge_summaries(
        salted.repartition("user_id", "_salt"), [*keys, "_salt"], distinct_cols
    )
    return merged.drop("_salt")


def _merge_summaries(
    partials: DataFrame, keys: Sequence[str], distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Merge partial summaries by ``keys``, pooling variances around the combined mean."""
    sum_squares_expr = """
        aggregate(parts, 0D, (so_far, part) -> so_far + part.n_events * (
            part.variance + pow(part.total_secs / part.n_events - total_secs / n_events, 2)))
    """
    merged = partials.groupBy(*keys).agg(
        *_merge_aggregates(distinct_cols),
        collect_list(struct("n_events", "total_secs", "variance")).alias("parts"),
    )
    return merged.withColumn("variance", expr(f"{sum_squares_expr} / n_events")).drop(
        "parts"
    )


def _merge_aggregates(distinct_cols: Iterable[str]) -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("n_events", "total_secs")]
    return sums + [
        array_distinct(flatten(collect_list(col))).alias(col) for col in distinct_cols
    ]


def _distinct_counts(distinct_cols: Iterable[str]) -> dict[str, Column]:
    return {name: size(name).cast("bigint").alias(name) for name in distinct_cols}
