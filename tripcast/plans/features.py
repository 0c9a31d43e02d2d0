"""Jobs that build, inspect and scale the feature tables for labelled and new users."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sort_array

from tripcast.domain import MODEL_NAMES, SESSION_MODEL
from tripcast.functions.vectors import select_slots, to_dense
from tripcast.operators import scaling
from tripcast.operators.activity import cell_timings
from tripcast.operators.encoding import CellVocabulary, count_cells
from tripcast.operators.features import (
    FeatureLayout,
    activity_fill_counts,
    explode_features,
    is_served_by,
    select_model_inputs,
    with_missing_counts,
)
from tripcast.operators.users import clean_user_records
from tripcast.plans.activity import read_usable_events
from tripcast.plans.builder import FeatureBuilder
from tripcast.sources import storage
from tripcast.sources.tables import read_table

COHORTS = ("train", "test")

# Quantile ranges for robust scaling. The default is narrow; the wide range is more conventional.
ROBUST_RANGES = {"scaled": (0.001, 0.009), "scaled_wide": (0.1, 0.9)}
SCALING_FRACTIONS = (0.001, 0.009, 0.1, 0.5, 0.9)


def user_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing attribute and activity values per labelled user; the total is a feature."""
    events = read_usable_events(spark, data_dir)
    timings = storage.materialize(cell_timings(events).drop("mean_secs", "std_secs"))
    vocabulary = CellVocabulary.from_counts(count_cells(timings))
    users = clean_user_records(read_table(spark, data_dir, "train_users"))
    return with_missing_counts(
        users, activity_fill_counts(timings), vocabulary
    ).selectExpr(
        "id", "user_nulls", "activity_nulls", "user_nulls + activity_nulls AS nans"
    )


def build_train_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the layout, write the training feature table, and return it in long format."""
    layout, features = FeatureBuilder(spark, data_dir, output_dir).training_table()
    return _explode_named_features(
        features, layout, "id", "country_destination", "sessions"
    )


def build_scoring_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write new users' features using the layout in ``output_dir``; return them in long format."""
    builder = FeatureBuilder(spark, data_dir, output_dir)
    # Fitting a missing layout requires all users' activity cells, but not their activity profiles.
    layout = FeatureBuilder(
        spark, data_dir, builder.folder, with_activity=False
    ).saved_layout()
    features = builder.write("test", builder.users("test"), layout)
    return _explode_named_features(features, layout, "id", "sessions")


def complete_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cohorts: Sequence[str] = COHORTS,
) -> tuple[FeatureLayout, dict[str, DataFrame]]:
    """Rebuild missing or partially written feature tables and reuse the complete ones."""
    builder = FeatureBuilder(spark, data_dir, output_dir)
    layout = builder.saved_layout()
    return layout, {
        cohort: builder.reuse_or_write(cohort, layout) for cohort in cohorts
    }


def resume_feature_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Checkpoint the training table, resume the build, and sum features per cohort and model."""
    folder = storage.resolve_output_folder(spark, output_dir)
    complete_feature_tables(spark, data_dir, folder, cohorts=["train"])
    layout, tables = complete_feature_tables(spark, data_dir, folder)
    inputs = _union(
        select_model_inputs(features, layout, model).selectExpr(
            f"'{cohort}' AS cohort", f"'{model}' AS model_name", "features"
        )
        for cohort, features in tables.items()
        for model in MODEL_NAMES
    )
    keys = ["cohort", "model_name"]
    user_counts = inputs.groupBy(*keys).agg(count("*").alias("n_users"))
    totals = (
        explode_features(inputs, *keys)
        .groupBy(*keys, "slot")
        .agg(F.sum("value").alias("total"))
    )
    return totals.join(user_counts, keys).select(
        *keys, layout.feature_name(), "n_users", "total"
    )


def variance_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute feature variances over each model's users and save the non-constant feature names."""
    builder = FeatureBuilder(spark, data_dir, output_dir)
    layout, features = builder.training_table()
    observed_slots = explode_features(features).select("slot").distinct()

    def compute_variances(model: str) -> DataFrame:
        slots = layout.model_slots(model)
        inputs = select_model_inputs(features, layout, model)
        return (
            observed_slots.filter(
                f"slot BETWEEN {slots[0]} AND {slots[-1]} AND {not inputs.isEmpty()}"
            )
            .join(scaling.feature_statistics(inputs), "slot", "left")
            .selectExpr(
                f"'{model}' AS model_name",
                "slot",
                "nvl(variance, 0) AS feature_variance",
                "(low < high) IS TRUE AS kept",
            )
        )

    report = storage.write_table(
        _union(map(compute_variances, MODEL_NAMES)), f"{builder.folder}/variances"
    )
    selected_rows = report.filter("kept").collect()
    for model in MODEL_NAMES:
        names = layout.names_by_block(
            [row.slot for row in selected_rows if row.model_name == model]
        )
        storage.write_json(spark, f"{builder.folder}/{model}_features.json", names)
    return report.select(
        "model_name", layout.feature_name(), "feature_variance", "kept"
    )


def assemble_scoring_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a dense vector per new user and model, excluding features constant in training."""
    builder = FeatureBuilder(spark, data_dir, output_dir)
    layout, train_features = builder.training_table()
    test_features = builder.write("test", builder.users("test"), layout)

    def assemble_vectors(model: str) -> DataFrame:
        varying_slots = scaling.FeatureRanges.fit(
            select_model_inputs(train_features, layout, model)
        ).varying_slots
        names = layout.names_by_block(varying_slots)
        storage.write_json(spark, f"{builder.folder}/{model}_features.json", names)
        selected_features = sort_array(
            select_slots(col("features"), layout.slots_of(names))
        )
        return (
            test_features.filter(is_served_by(model))
            .select(
                "id",
                lit(model).alias("model_name"),
                selected_features.alias("features"),
            )
            .withColumn("features", to_dense(col("features"), len(names)))
        )

    return _union(map(assemble_vectors, MODEL_NAMES))


def robust_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre the non-activity features on their medians and scale them by two quantile ranges."""
    layout, features = FeatureBuilder(
        spark, data_dir, with_activity=False
    ).training_table()
    scaled = scaling.robust_scale(features, ROBUST_RANGES)
    return scaled.select("id", layout.feature_name(), *ROBUST_RANGES)


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the session model's features to [0, 1] using ranges fitted on active users."""
    layout, features = FeatureBuilder(spark, data_dir).training_table()
    inputs = select_model_inputs(features, layout, SESSION_MODEL)
    scaled = scaling.FeatureRanges.fit(inputs).scale(explode_features(inputs, "id"))
    return scaled.select(
        "id", layout.feature_name(), "feature_min", "feature_max", "scaled"
    )


def approx_scaling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for robust scaling of each session model feature."""
    layout, features = FeatureBuilder(spark, data_dir).training_table()
    inputs = select_model_inputs(features, layout, SESSION_MODEL)
    estimates = scaling.approx_feature_quantiles(inputs, SCALING_FRACTIONS)
    return estimates.select(layout.feature_name(), "fraction", "n_users", "estimate")


def _explode_named_features(
    df: DataFrame, layout: FeatureLayout, *columns: str
) -> DataFrame:
    return explode_features(df, *columns).select(
        *columns,
        layout.block_name(),
        layout.feature_name(),
        col("value").alias("feature_value"),
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
