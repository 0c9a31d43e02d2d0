"""Aggregate the event log into per-user activity, overall and by action type and device class."""

import re
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, get, isnotnull, lit

from tripcast.functions.constants import array_literal, lookup_index, lookup_name
from tripcast.functions.vectors import VECTOR_TYPE, sparse_entry, to_dense
from tripcast.operators import activity
from tripcast.operators.encoding import CellVocabulary, count_cells
from tripcast.operators.features import explode_features
from tripcast.sources.storage import (
    materialize,
    resolve_output_folder,
    write_json,
    write_table,
)
from tripcast.sources.tables import read_all_users, read_table


def read_usable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the events in ``data_dir`` that have a user id and a duration."""
    return activity.usable_events(read_table(spark, data_dir, "sessions"))


def clean_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that have a duration, nulling placeholders and adding device class and cell."""
    return activity.clean_events(read_table(spark, data_dir, "sessions")).select(
        "user_id",
        "action",
        "action_type",
        "action_detail",
        "device_class",
        "cell",
        "secs_elapsed",
    )


def user_cell_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each visitor's events and time across cells."""
    return activity.with_cell_shares(
        activity.cell_statistics(read_usable_events(spark, data_dir))
    )


def user_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's overall statistics and the flag that routes them to the session model."""
    totals = activity.user_totals(read_usable_events(spark, data_dir))
    users = read_all_users(spark, data_dir)
    return users.join(
        totals.withColumnRenamed("user_id", "id"), "id", "left"
    ).selectExpr(
        "cohort",
        "id",
        "int(n_events IS NOT NULL) AS sessions",
        *activity.USER_STATISTICS,
    )


def fit_cell_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the cell vocabulary, and return each cell with its slot and column count."""
    folder = resolve_output_folder(spark, output_dir)
    timings = activity.cell_timings(read_usable_events(spark, data_dir))
    counts_df = write_table(count_cells(timings), f"{folder}/cell_counts")
    cells = CellVocabulary.from_counts(counts_df)
    write_json(spark, f"{folder}/cells.json", asdict(cells))
    slot = lookup_index(cells.widths, col("cell"))
    n_columns = get(array_literal(cells.widths.values(), "int"), slot)
    return counts_df.select(
        "cell",
        slot.alias("slot"),
        "n_events",
        "n_users",
        "has_std",
        n_columns.alias("n_columns"),
    )


def activity_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each known user's activity profile: totals, plus eight statistics per active cell.

    Writes a wide table and its column mapping, with nulls for cells where a user has no events.
    Returns the same values in long format, one row per user and non-null feature.
    """
    profiles = materialize(activity.user_profiles(read_usable_events(spark, data_dir)))
    cells = CellVocabulary.from_profiles(profiles)
    names = ["sessions", *cells.names]

    # Profiles are smaller than their vectors, so build the vectors after the shuffle.
    active_df = profiles.withColumnRenamed("user_id", "id")
    sessions_flag = array(sparse_entry(lit(0), isnotnull("cells")))
    vector = concat(sessions_flag, coalesce(cells.vector(1), array().cast(VECTOR_TYPE)))
    ids_df = read_all_users(spark, data_dir).select("id").distinct()
    joined_df = ids_df.join(active_df.hint("merge"), "id", "left")
    features_df = write_table(
        joined_df.select("id", vector.alias("features")), resolve_output_folder(spark)
    )

    _write_wide_table(features_df, names, resolve_output_folder(spark, output_dir))
    return explode_features(features_df, "id").select(
        "id",
        lookup_name(names, col("slot")).alias("feature"),
        col("value").alias("feature_value"),
    )


def _write_wide_table(df: DataFrame, names: list[str], folder: str) -> None:
    # Cell names may differ only in case or special characters, but column names cannot. Sanitize
    # each name and append its slot; the saved column mapping recovers the original.
    safe_names = (
        re.sub("[^A-Za-z0-9]", "_", f"{name}_{slot}") for slot, name in enumerate(names)
    )
    columns = dict(zip(safe_names, names))
    dense_df = df.select(
        "id", to_dense(col("features"), len(names), absent=None).alias("row")
    )
    wide_df = dense_df.selectExpr(
        "id", *(f"row[{slot}] AS {name}" for slot, name in enumerate(columns))
    )
    wide_df.write.parquet(f"{folder}/activity_profile", mode="overwrite")
    write_json(df.sparkSession, f"{folder}/activity_profile_columns.json", columns)
