"""Jobs that screen candidate columns for feature selection and detect feature drift."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr

from tripcast.domain import MODEL_NAMES, USER_ATTRIBUTES
from tripcast.functions.cleaning import booked_flag
from tripcast.functions.constants import array_literal
from tripcast.operators import cohorts
from tripcast.operators.comparisons import association, compare_samples
from tripcast.operators.features import explode_features, select_model_inputs
from tripcast.operators.skew import apply_bloom_filter
from tripcast.plans.builder import FeatureBuilder
from tripcast.session import run_concurrently
from tripcast.sources.storage import materialize, resolve_output_folder, write_table
from tripcast.sources.tables import read_table

EVENT_ATTRIBUTES = ("action", "action_type", "action_detail", "device_type")


def screen_chosen_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_columns: Sequence[str] = USER_ATTRIBUTES,
    event_columns: Sequence[str] = EVENT_ATTRIBUTES,
) -> DataFrame:
    """Measure the association of the given user and event columns with booking and destination.

    Each raw, non-null value is counted once per labelled user. Also writes the standard analyses
    for these columns: medians and heterogeneity for event columns, and shares by destination for
    user columns. The event log is scanned once.
    """
    users, sessions = (
        read_table(spark, data_dir, name) for name in ("train_users", "sessions")
    )
    cohorts.require_columns(users, user_columns)
    cohorts.require_columns(sessions, event_columns)
    if not (user_columns or event_columns):
        raise ValueError("name at least one user or event column to screen")

    count_dfs, analyses = [], {}
    if user_columns:
        values = cohorts.count_attribute_values(users, user_columns)
        count_dfs.append(materialize(values.filter("category IS NOT NULL")))
        analyses["shares_by_destination"] = partial(
            _shares_by_destination, count_dfs[0]
        )
    if event_columns:
        events = apply_bloom_filter(sessions, cohorts.user_outcomes(users), "user_id")
        usage = cohorts.category_usage(
            events, users, event_columns, class_devices=False
        )
        usage = write_table(usage, f"{resolve_output_folder(spark)}/category_usage")
        values = usage.filter("category IS NOT NULL")
        count_dfs.append(
            values.groupBy("dimension", "country_destination", "category").count()
        )
        compute_heterogeneity = partial(cohorts.heterogeneity, usage)
        analyses |= {
            "medians_by_booked": partial(cohorts.medians_by_booked, usage),
            "medians_by_destination": partial(cohorts.medians_by_destination, usage),
            "heterogeneity_by_booked": partial(compute_heterogeneity, "booked"),
            "heterogeneity_by_destination": partial(
                compute_heterogeneity, "country_destination"
            ),
        }
    counts = reduce(DataFrame.union, count_dfs).toDF(
        "column_name", "destination", "category", "n"
    )
    analyses["associations"] = partial(
        _associations, counts, [*user_columns, *event_columns]
    )

    folder = resolve_output_folder(spark, output_dir)
    return run_concurrently(
        spark, lambda name: write_table(analyses[name](), f"{folder}/{name}"), analyses
    )[-1]


def model_input_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure drift in date, numeric and activity features between training and new users.

    Returns one row per model and input feature. A large ``distance``, or many users outside the
    training range, indicates that the model would have to extrapolate.
    """
    builder = FeatureBuilder(spark, data_dir, output_dir)
    layout, train_features = builder.training_table()
    test_features = builder.write("test", builder.users("test"), layout)
    inputs = reduce(
        DataFrame.union,
        (
            select_model_inputs(features, layout, model).selectExpr(
                f"'{model}' AS model_name",
                f"{features is test_features} AS is_new",
                "features",
            )
            for features in (train_features, test_features)
            for model in MODEL_NAMES
        ),
    )
    keys = ["model_name", "slot"]
    one_hot_slots = layout.block_slots["one_hot"]
    count_exprs = [
        expr("count_if(NOT is_new) AS n_train"),
        expr("count_if(is_new) AS n_test"),
    ]
    nonzero_counts = (
        explode_features(inputs, "model_name", "is_new")
        .filter(
            f"value != 0 AND NOT (slot >= {one_hot_slots.start} AND slot < {one_hot_slots.stop})"
        )
        .groupBy(*keys, "value")
        .agg(*count_exprs)
    )
    # Sparse vectors omit zeros, so derive their counts from the user totals. The totals have only
    # one row per model and are safe to broadcast.
    zero_counts = (
        nonzero_counts.groupBy(*keys)
        .agg(
            F.sum("n_train").alias("train_filled"), F.sum("n_test").alias("test_filled")
        )
        .join(broadcast(inputs.groupBy("model_name").agg(*count_exprs)), "model_name")
        .selectExpr(*keys, "0D", "n_train - train_filled", "n_test - test_filled")
    )
    drift = compare_samples(nonzero_counts.union(zero_counts), keys)
    report = drift.select(
        "model_name", layout.feature_name(), *drift.drop(*keys).columns
    )
    return write_table(report, f"{builder.folder}/input_drift")


def _shares_by_destination(counts: DataFrame) -> DataFrame:
    """Compute each category's share of users per attribute and destination.

    Totals are joined rather than computed over a window because columns may have high cardinality.
    """
    keys = ["attribute", "country_destination"]
    totals = counts.groupBy(*keys).agg(F.sum("n_users").alias("total"))
    grid = cohorts.fill_destination_grid(counts, "category", ["attribute"])
    return grid.join(totals, keys).selectExpr(*grid.columns, "n_users / total AS share")


def _associations(counts: DataFrame, columns: list[str]) -> DataFrame:
    keys = ["column_name", "outcome"]
    outcomes = ["destination", "booked"]
    cohort_counts = (
        counts.withColumn("booked", booked_flag(col("destination")).cast("string"))
        .unpivot(["column_name", "category", "n"], outcomes, "outcome", "cohort")
        .groupBy(*keys, "category", "cohort")
        .agg(F.sum("n").alias("n"))
    )
    requested_keys = counts.sparkSession.tvf.explode(
        array_literal(dict.fromkeys(columns), "string")
    )
    requested_keys = requested_keys.select(
        "col", explode(array_literal(outcomes, "string"))
    ).toDF(*keys)
    metrics = requested_keys.join(association(cohort_counts, keys), keys, "left")
    return metrics.fillna(0, ["n_observations", "n_values", "n_groups"])
