"""Compare cohorts of labelled users by their site activity.

Unlike feature engineering, this analysis uses the raw log, including events without a duration and
placeholder values. Events are aggregated per user before joining the user table, so high-volume
accounts do not skew the join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, try_divide

from tripcast.domain import CLASSES, NULL_LABEL
from tripcast.functions.cleaning import booked_flag, fill_null_label, to_minutes
from tripcast.functions.constants import array_literal
from tripcast.functions.recoding import device_class
from tripcast.operators.quantiles import exact_medians
from tripcast.operators.skew import skew_join
from tripcast.sources.storage import materialize

DIMENSIONS = ("action_type", "device_type")


def user_outcomes(users: DataFrame) -> DataFrame:
    """Return the ``user_id``, destination and ``booked`` flag of each labelled user."""
    booked = booked_flag(col("country_destination")).alias("booked")
    return users.select(col("id").alias("user_id"), "country_destination", booked)


def select_cohort(
    users: DataFrame, include: Mapping[str, object], exclude: Mapping[str, object]
) -> DataFrame:
    """Return users matching all ``include`` values and no ``exclude`` values.

    A null column is treated as different from any non-null value.
    """
    for column, value in include.items():
        users = users.filter(col(column) == value)
    for column, value in exclude.items():
        users = users.filter(~col(column).eqNullSafe(value))
    return users


def filter_events_by_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the events that belong to ``users``, unchanged."""
    user_ids = users.select(col("id").alias("user_id"))
    return skew_join(sessions, user_ids, "user_id", "left_semi")


def label_events(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Join events to the outcomes of labelled users and convert durations to minutes."""
    events = skew_join(sessions, user_outcomes(users), "user_id")
    events_in_minutes = events.withColumn(
        "secs_elapsed", to_minutes(col("secs_elapsed"))
    )
    return events_in_minutes.withColumnRenamed("secs_elapsed", "min_elapsed")


def usage_per_user(events: DataFrame, users: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate event counts and total duration per labelled user and ``by``, with outcomes."""
    usage = events.groupBy("user_id", *by).agg(
        F.count("*").alias("n_events"),
        F.count("secs_elapsed").alias("n_timed"),
        expr("nvl(sum(secs_elapsed), 0) AS total_secs"),
    )
    return usage.join(user_outcomes(users), "user_id")


def category_usage(
    sessions: DataFrame,
    users: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    class_devices: bool = True,
) -> DataFrame:
    """Compute ``usage_per_user`` by ``dimension`` and ``category`` in a single scan.

    Any event column can be a dimension. Its categories are its values as strings, including null.
    """
    if class_devices:
        sessions = sessions.withColumn("device_type", device_class(col("device_type")))
    string_cols = _cast_to_strings(sessions, dimensions)
    events = sessions.unpivot(
        ["user_id", "secs_elapsed"], string_cols, "dimension", "category"
    )
    return usage_per_user(events, users, ["dimension", "category"])


def usage_medians(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_users`` and the exact median minutes and event count per ``keys``."""
    medians = exact_medians(
        usage, keys, {"median_secs": "total_secs", "median_events": "n_events"}
    )
    minutes = to_minutes(col("median_secs")).alias("median_minutes")
    return medians.select(
        *keys, col("n_rows").alias("n_users"), minutes, "median_events"
    )


def medians_by_booked(usage: DataFrame) -> DataFrame:
    """Compute ``usage_medians`` of ``category_usage`` by ``booked`` flag and non-null category."""
    return usage_medians(
        usage.filter("category IS NOT NULL"), ["dimension", "booked", "category"]
    )


def medians_by_destination(usage: DataFrame) -> DataFrame:
    """Compute ``usage_medians`` of ``category_usage`` for every destination-category combination.

    The null category appears in the grid, but with zero users.
    """
    medians = materialize(
        usage_medians(usage, ["dimension", "country_destination", "category"])
    )
    grid_source = medians.withColumn("category", fill_null_label(col("category")))
    return fill_destination_grid(medians, "category", ["dimension"], grid_source)


def count_distinct_categories(usage: DataFrame, cohort: str) -> DataFrame:
    """Count distinct categories, including null, per user and dimension as ``n_distinct``."""
    # Usage has one row per category, but null and the string "nan" count as a single category.
    is_known_expr = f"nvl(category, '{NULL_LABEL}') != '{NULL_LABEL}'"
    n_distinct = expr(
        f"int(count_if({is_known_expr})) + int(bool_or(NOT {is_known_expr})) AS n_distinct"
    )
    return usage.groupBy("user_id", "dimension", cohort).agg(n_distinct)


def heterogeneity(usage: DataFrame, cohort: str) -> DataFrame:
    """Compute each cohort's distribution of users by distinct category count."""
    return (
        count_distinct_categories(usage, cohort)
        .groupBy("dimension", cohort, "n_distinct")
        .agg(F.count("*").alias("n_users"))
        .transform(with_share, "n_users", ["dimension", cohort])
    )


def count_attribute_values(
    users: DataFrame,
    attributes: Sequence[str],
    exclude: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count users per attribute, destination and raw ``category``, including null.

    ``exclude`` maps an attribute to a value to omit; those users still count in other attributes.
    """
    string_cols = _cast_to_strings(users, attributes)
    unpivoted = users.unpivot(
        "country_destination", string_cols, "attribute", "category"
    )
    for attribute, value in (exclude or {}).items():
        is_excluded = (col("attribute") == attribute) & col("category").eqNullSafe(
            value
        )
        unpivoted = unpivoted.filter(~is_excluded)
    return unpivoted.groupBy("attribute", "country_destination", "category").agg(
        F.count("*").alias("n_users")
    )


def fill_destination_grid(
    measures: DataFrame,
    axis: str,
    within: Sequence[str] = (),
    grid_source: DataFrame | None = None,
) -> DataFrame:
    """Expand ``measures`` to every destination and ``axis`` value, filling missing measures with 0.

    Destinations and values come from ``grid_source``, which defaults to ``measures``. Each
    ``within`` group has its own grid. A value fans out to at most the twelve classes.
    """
    keys = [*within, "country_destination", axis]
    grid_source = measures if grid_source is None else grid_source
    grid = (
        grid_source.select(*within, axis)
        .distinct()
        .withColumn("country_destination", explode(array_literal(CLASSES, "string")))
        .join(grid_source.select(*keys[:-1]).distinct(), keys[:-1], "left_semi")
    )
    return grid.join(measures, keys, "left").fillna(0)


def with_share(
    counts: DataFrame, count: str, within: Sequence[str], name: str = "share"
) -> DataFrame:
    """Add each aggregated row's share of its group's total ``count``; null if that total is 0."""
    total = F.sum(count).over(Window.partitionBy(*within))
    return counts.withColumn(name, try_divide(count, total))


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the columns in ``names``."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"unknown columns {missing}; the known ones are {df.columns}")


def _cast_to_strings(df: DataFrame, names: Sequence[str]) -> list[Column]:
    require_columns(df, names)
    return [col(name).cast("string").alias(name) for name in dict.fromkeys(names)]
