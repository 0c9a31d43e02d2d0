"""Exploratory analysis of which features discriminate between destinations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    percentile_approx,
    row_number,
    weekofyear,
    xxhash64,
    year,
)

from tripcast.domain import SIGNUP_YEARS, USER_ATTRIBUTES
from tripcast.functions.cleaning import (
    booked_flag,
    is_plausible_age,
    fill_null_label,
    to_minutes,
)
from tripcast.functions.dates import first_active_date, signup_gap_days
from tripcast.functions.recoding import age_bucket
from tripcast.operators import cohorts
from tripcast.operators.activity import cell_timings, with_cell_shares
from tripcast.operators.numbering import number_rows
from tripcast.operators.quantiles import exact_medians
from tripcast.plans.activity import read_usable_events
from tripcast.session import run_concurrently
from tripcast.sources.storage import materialize, resolve_output_folder, write_table
from tripcast.sources.tables import read_table

# Nearly everybody uses English, which would hide all differences among the other languages.
EXCLUDED_VALUES = {"language": "en"}
BOOKERS_FILTER = {"booked": 1}


def population_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the population by gender for each destination and age bucket."""
    bucket_window = Window.partitionBy("age_bucket").orderBy("country_destination")
    return (
        read_table(spark, data_dir, "age_gender_bkts")
        .groupBy("age_bucket", "country_destination")
        .pivot("gender", ["male", "female"])
        .sum("population_in_thousands")
        .select(
            "age_bucket",
            "country_destination",
            row_number().over(bucket_window).alias("country_no"),
            col("male").alias("male_thousands"),
            col("female").alias("female_thousands"),
        )
    )


def bookers_per_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bookers per million destination residents of the same age bucket and gender."""
    keys = ["age_bucket", "country_destination", "gender"]
    bookers = (
        read_table(spark, data_dir, "train_users")
        .filter(is_plausible_age(col("age")) & col("gender").isin("MALE", "FEMALE"))
        .withColumns({"age_bucket": age_bucket(col("age")), "gender": lower("gender")})
        .groupBy(*keys)
        .agg(count("*").alias("n_bookers"))
    )
    return (
        read_table(spark, data_dir, "age_gender_bkts")
        .join(bookers, keys, "left")
        .fillna(0, "n_bookers")
        .withColumn(
            "per_million", expr("try_divide(1000 * n_bookers, population_in_thousands)")
        )
        .transform(
            cohorts.with_share,
            "n_bookers",
            ["age_bucket", "gender"],
            "destination_share",
        )
        .drop("population_in_thousands")
    )


def filter_cohort(
    spark: SparkSession,
    data_dir: str,
    having: Mapping[str, object] = BOOKERS_FILTER,
    lacking: Mapping[str, object] = EXCLUDED_VALUES,
) -> DataFrame:
    """Filter labelled users by column value (default: bookers whose language is not English)."""
    users = read_table(spark, data_dir, "train_users")
    flagged_users = users.withColumn("booked", booked_flag(col("country_destination")))
    return cohorts.select_cohort(flagged_users, having, lacking)


def semi_join_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the event log to labelled users."""
    return cohorts.filter_events_by_users(*_read_sessions_and_users(spark, data_dir))


def label_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labelled user's events with that user's outcome."""
    return cohorts.label_events(*_read_sessions_and_users(spark, data_dir))


def user_category_totals(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = cohorts.DIMENSIONS
) -> DataFrame:
    """Aggregate each labelled user's events and minutes per action type and per device class."""
    usage = _category_usage(spark, data_dir, dimensions).filter("category IS NOT NULL")
    keys = ["user_id", "dimension", "category"]
    minutes = to_minutes(col("total_secs")).alias("total_minutes")
    return usage.select(*keys, "country_destination", "n_events", minutes)


def category_domain(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = cohorts.DIMENSIONS
) -> DataFrame:
    """List labelled users' distinct action types and device classes, sorted for a chart axis."""
    category = fill_null_label(col("category")).alias("category")
    values = (
        _category_usage(spark, data_dir, dimensions)
        .select("dimension", category)
        .distinct()
    )
    return values.orderBy("dimension", "category")


def user_heterogeneity(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = cohorts.DIMENSIONS
) -> DataFrame:
    """Count distinct action types and device classes per labelled user."""
    usage = _category_usage(spark, data_dir, dimensions)
    return cohorts.count_distinct_categories(usage, "country_destination")


def activity_medians_by_booked(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = cohorts.DIMENSIONS
) -> DataFrame:
    """Compute median time and event count per action type and device class, by booking status."""
    return cohorts.medians_by_booked(_category_usage(spark, data_dir, dimensions))


def activity_medians_by_destination(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = cohorts.DIMENSIONS
) -> DataFrame:
    """Compute activity medians per category and destination, zero-filling missing combinations."""
    return cohorts.medians_by_destination(_category_usage(spark, data_dir, dimensions))


def heterogeneity_by_booked(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = cohorts.DIMENSIONS
) -> DataFrame:
    """Summarize users' distinct action type and device class counts by booking status."""
    return cohorts.heterogeneity(_category_usage(spark, data_dir, dimensions), "booked")


def heterogeneity_by_destination(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = cohorts.DIMENSIONS
) -> DataFrame:
    """Summarize users' distinct action type and device class counts by destination."""
    usage = _category_usage(spark, data_dir, dimensions)
    return cohorts.heterogeneity(usage, "country_destination")


def action_usage_by_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and median usage per action and detail, to find predictors of booking."""
    sessions, users = _read_sessions_and_users(spark, data_dir)
    keys = ["action", "action_detail"]
    events = sessions.filter("action IS NOT NULL AND action_detail IS NOT NULL")
    visitor_counts = (
        cohorts.user_outcomes(users)
        .join(sessions.select("user_id").distinct(), "user_id", "left_semi")
        .groupBy("booked")
        .agg(count("*").alias("n_visitors"))
    )
    return (
        cohorts.usage_medians(
            cohorts.usage_per_user(events, users, keys), ["booked", *keys]
        )
        .join(visitor_counts, "booked")
        .withColumn("reach", expr("n_users / n_visitors"))
        .select("booked", *keys, "n_users", "reach", "median_events", "median_minutes")
    )


def approx_activity_medians(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate median events and seconds per destination and action (rank error 1 / accuracy)."""
    sessions, users = _read_sessions_and_users(spark, data_dir)
    usage = cohorts.usage_per_user(
        sessions.filter("action IS NOT NULL"), users, ["action"]
    )
    return usage.groupBy("country_destination", "action").agg(
        count("*").alias("n_users"),
        percentile_approx("n_events", 0.5, accuracy)
        .cast("double")
        .alias("median_events"),
        percentile_approx("total_secs", 0.5, accuracy).alias("median_secs"),
    )


def approx_action_reach(
    spark: SparkSession, data_dir: str, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct users per action and device class, with a rollup over "all" devices.

    The rollup merges the per-device HyperLogLog sketches, so events are read once.
    """
    events = read_usable_events(spark, data_dir)
    keys = [
        fill_null_label(col(name)).alias(name) for name in ("action", "device_class")
    ]
    per_device = events.groupBy(*keys).agg(
        count("*").alias("n_events"),
        hll_sketch_agg(xxhash64("user_id"), sketch_bits).alias("visitors"),
    )
    return (
        per_device.withColumn(
            "device_class", expr("explode(array(device_class, 'all'))")
        )
        .groupBy("action", "device_class")
        .agg(
            F.sum("n_events").alias("n_events"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_users"),
        )
    )


def cell_profile_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each destination's mean activity profile, weighting all users equally."""
    shares = with_cell_shares(cell_timings(read_usable_events(spark, data_dir)))
    is_first_cell = (
        row_number().over(Window.partitionBy("user_id").orderBy("cell")) == 1
    )
    sums = (
        shares.withColumn("first_cell", is_first_cell)
        .join(
            cohorts.user_outcomes(read_table(spark, data_dir, "train_users")), "user_id"
        )
        .groupBy("country_destination", "cell")
        .agg(
            count("*").alias("n_users"),
            count_if("first_cell").alias("n_first"),
            F.sum("event_share").alias("event_share"),
            F.sum("secs_share").alias("secs_share"),
        )
    )
    n_destination_users = F.sum("n_first").over(
        Window.partitionBy("country_destination")
    )
    means = sums.select(
        "country_destination",
        "cell",
        "n_users",
        (col("event_share") / n_destination_users).alias("mean_event_share"),
        (col("secs_share") / n_destination_users).alias("mean_secs_share"),
    )
    return cohorts.fill_destination_grid(materialize(means), "cell")


def attribute_shares_by_destination(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = USER_ATTRIBUTES,
    hidden: Mapping[str, str] = EXCLUDED_VALUES,
) -> DataFrame:
    """Compute each attribute's value distribution per destination, with stacked bar bounds."""
    users = read_table(spark, data_dir, "train_users")
    counts = cohorts.count_attribute_values(users, attributes, hidden)
    counts = materialize(counts.filter("category IS NOT NULL"))
    keys = ["attribute", "country_destination"]
    flow_number = expr("IF(attribute = 'signup_flow', try_cast(category AS int), NULL)")
    cumsum = F.sum("n_users").over(
        Window.partitionBy(*keys).orderBy(flow_number, "category")
    )
    return (
        cohorts.fill_destination_grid(counts, "category", ["attribute"])
        .withColumns(
            {
                "stacked": cumsum,
                "total": F.sum("n_users").over(Window.partitionBy(*keys)),
            }
        )
        .selectExpr(
            *keys,
            "category",
            "n_users",
            "n_users / total AS share",
            "(stacked - n_users) / total AS lower_bound",
            "stacked / total AS upper_bound",
        )
    )


def destination_shares_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each destination's weekly share of new users, and the lift over its overall share."""
    counts = (
        read_table(spark, data_dir, "train_users")
        .withColumn("week_first_active", weekofyear(first_active_date()))
        .filter("week_first_active IS NOT NULL")
        .groupBy("week_first_active", "country_destination")
        .agg(count("*").alias("n_users"))
    )
    # The unpartitioned window is safe: the grid has at most 53 weeks by 12 destinations.
    overall_share = (
        "sum(n_users) OVER (PARTITION BY country_destination) / sum(n_users) OVER ()"
    )
    return (
        cohorts.fill_destination_grid(materialize(counts), "week_first_active")
        .transform(cohorts.with_share, "n_users", ["week_first_active"])
        .withColumn("lift", expr(f"share / ({overall_share})"))
        .select("week_first_active", "country_destination", "n_users", "share", "lift")
    )


def signup_gap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days from account creation to first activity, as one series per year ordered by id."""
    gaps = _signup_gaps(spark, data_dir).select("id", "active_year", "gap_days")
    numbered_gaps = number_rows(gaps, ["id"], within=["active_year"])
    return numbered_gaps.selectExpr(
        "id", "active_year", "position AS point_no", "gap_days"
    )


def signup_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and how long users browse before signup, by year and booking status."""
    keys = ["active_year", "booked"]
    gaps = _signup_gaps(spark, data_dir).filter("gap_days IS NOT NULL")
    gap_stats = gaps.groupBy(*keys).agg(
        count("*").alias("n_users"),
        expr("count_if(gap_days = 0) AS n_zero"),
        expr("count_if(gap_days < 0) AS n_negative"),
        expr("count_if(gap_days > 0) AS n_positive"),
        F.min("gap_days").alias("min_gap"),
    )
    medians = exact_medians(
        gaps.filter("gap_days < 0"), keys, {"median_negative_gap": "gap_days"}
    )
    return gap_stats.join(medians.drop("n_rows"), keys, "left")


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one table per analysis, overwriting existing ones, and return a summary.

    The event analyses share one pass over the log. The summary gives each table's row count and
    the sum of one column as a control total.
    """
    folder = resolve_output_folder(spark, output_dir)
    usage = materialize(_category_usage(spark, data_dir, cohorts.DIMENSIONS))
    analyses = {
        "population_by_age_and_gender": (
            lambda: population_by_age_and_gender(spark, data_dir),
            "male_thousands",
        ),
        "activity_medians_by_booked": (
            lambda: cohorts.medians_by_booked(usage),
            "median_minutes",
        ),
        "activity_medians_by_destination": (
            lambda: cohorts.medians_by_destination(usage),
            "median_minutes",
        ),
        "heterogeneity_by_booked": (
            lambda: cohorts.heterogeneity(usage, "booked"),
            "n_users",
        ),
        "heterogeneity_by_destination": (
            lambda: cohorts.heterogeneity(usage, "country_destination"),
            "n_users",
        ),
        "attribute_shares_by_destination": (
            lambda: attribute_shares_by_destination(spark, data_dir),
            "n_users",
        ),
        "signup_gap_by_year": (lambda: signup_gap_by_year(spark, data_dir), "gap_days"),
    }

    def write_analysis(name: str) -> DataFrame:
        run_analysis, control_col = analyses[name]
        total_sql = f"double(nvl(sum({control_col}), 0)) AS total"
        output_df = write_table(run_analysis(), f"{folder}/{name}")
        return output_df.selectExpr(
            f"'{name}' AS analysis", "count(*) AS n_rows", total_sql
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, write_analysis, analyses)
    )


def _read_sessions_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sessions"), read_table(
        spark, data_dir, "train_users"
    )


def _category_usage(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str]
) -> DataFrame:
    return cohorts.category_usage(
        *_read_sessions_and_users(spark, data_dir), dimensions
    )


def _signup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_table(spark, data_dir, "train_users").select(
        "id",
        year(first_active_date()).alias("active_year"),
        signup_gap_days().alias("gap_days"),
        booked_flag(col("country_destination")).alias("booked"),
    )
    return users.filter(col("active_year").between(*SIGNUP_YEARS))
