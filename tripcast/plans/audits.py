"""Data quality audits that check the inputs against feature and model assumptions."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    substring,
    when,
)

from tripcast.domain import EVENT_PLACEHOLDERS, SCORING_START, UNKNOWN
from tripcast.functions.cleaning import booked_flag, is_plausible_age, fill_null_label
from tripcast.functions.dates import first_active_date
from tripcast.functions.recoding import browser_group, device_class, provider_group
from tripcast.operators.cohorts import with_share
from tripcast.operators.encoding import count_categories
from tripcast.operators.slices import aggregate_slices
from tripcast.sources.storage import materialize
from tripcast.sources.tables import read_all_users, read_table

ROWS_PER_TASK = 1_000_000


def audit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and failed check. Checks that evaluate to null are not reported."""
    is_labelled = col("cohort") == "train"
    has_booked = booked_flag(col("country_destination")) == 1
    checks = {
        "age_out_of_range": ~is_plausible_age(col("age")),
        "created_missing": isnull("date_account_created"),
        "first_active_unreadable": isnull("first_active"),
        "active_after_created": expr("first_active > date_account_created"),
        "booked_before_active": expr("date_first_booking < first_active"),
        "wrong_side_of_split": (col("first_active") >= lit(SCORING_START))
        == is_labelled,
        "label_booking_mismatch": is_labelled
        & (has_booked == isnull("date_first_booking")),
        "id_in_both": expr("n_cohorts > 1"),
    }
    findings = array(*(when(failed, name) for name, failed in checks.items()))
    return (
        read_all_users(spark, data_dir)
        .withColumn("first_active", first_active_date())
        .withColumn("n_cohorts", expr("count(*) OVER (PARTITION BY id)"))
        .select("cohort", "id", explode(array_compact(findings)).alias("finding"))
    )


def audit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, unmatched and duplicate events, and the user ids affected.

    Identical rows are grouped and then aggregated per user id before the join with users.
    Nearly all rows are distinct, so the partition count scales with the input to bound task size.
    """
    sessions = read_table(spark, data_dir, "sessions")
    has_user = coalesce(~col("user_id").isin(*EVENT_PLACEHOLDERS), lit(False))
    action_fields = array("action", "action_type", "action_detail")
    device = col("device_type")
    copies = col("copies")
    conditions = {
        "all_rows": lit(True),
        "no_user": ~has_user,
        "no_duration": isnull("secs_elapsed"),
        "unlisted_device": isnotnull(device) & isnull(device_class(device)),
        "placeholder": arrays_overlap(action_fields, lit(list(EVENT_PLACEHOLDERS))),
        "usable": has_user & isnotnull("secs_elapsed"),
    }
    partial_counts = aggregate_slices(
        sessions.withColumn("row", lit(True)),
        sessions.columns,
        {"copies": ("row", "count")},
    )
    n_tasks = max(
        ceil(sessions.count() / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    per_user = (
        partial_counts.repartition(n_tasks, *sessions.columns)
        .groupBy(*sessions.columns)
        .agg(F.sum(copies).alias("copies"))
        .groupBy("user_id")
        .agg(
            *(
                F.sum(when(cond, copies)).alias(name)
                for name, cond in conditions.items()
            ),
            F.sum(copies - 1).alias("repeated"),
        )
    )
    users = (
        read_all_users(spark, data_dir)
        .selectExpr("id AS user_id", "true AS known")
        .distinct()
    )
    per_user = per_user.join(users, "user_id", "left").withColumn(
        "unknown_user", when(has_user & isnull("known"), col("all_rows"))
    )
    totals_sql = ", ".join(
        f"""struct('{name}' AS finding, nvl(sum({name}), 0) AS n_rows,
                   count_if({name} > 0 AND user_id IS NOT NULL) AS n_user_ids,
                   try_divide(nvl(sum({name}), 0), sum(all_rows)) AS share)"""
        for name in (*conditions, "repeated", "unknown_user")
    )
    return per_user.selectExpr(f"array({totals_sql}) AS findings").select(
        inline("findings")
    )


def unlisted_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the devices, browsers and providers that the static mappings recode to null."""

    def unpivot_unmapped(df: DataFrame, **recodings) -> DataFrame:
        columns = (
            when(isnull(recode(col(name))), nullif(name, lit(UNKNOWN))).alias(name)
            for name, recode in recodings.items()
        )
        return df.select(*columns).unpivot(
            [], list(recodings), "attribute", "raw_value"
        )

    users = read_all_users(spark, data_dir)
    sessions = read_table(spark, data_dir, "sessions")
    values = unpivot_unmapped(sessions, device_type=device_class).unionByName(
        unpivot_unmapped(
            users, first_browser=browser_group, affiliate_provider=provider_group
        )
    )
    # Unmapped values have unbounded cardinality, so join the totals instead of using a window.
    counts = materialize(
        values.groupBy("attribute", "raw_value").agg(count("*").alias("n_rows"))
    )
    totals = counts.groupBy("attribute").agg(F.sum("n_rows").alias("n_read"))
    return (
        counts.filter("raw_value IS NOT NULL")
        .join(totals, "attribute")
        .selectExpr("attribute", "raw_value", "n_rows", "n_rows / n_read AS share")
    )


def category_shift_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's train and test shares, and flag those unseen in training."""
    return (
        count_categories(read_all_users(spark, data_dir), by=("cohort",))
        .groupBy("attribute", "category")
        .agg(
            expr("sum(IF(cohort = 'train', n_users, 0)) AS n_train"),
            expr("sum(IF(cohort = 'test', n_users, 0)) AS n_test"),
        )
        .transform(with_share, "n_train", ["attribute"], "train_share")
        .transform(with_share, "n_test", ["attribute"], "test_share")
        .withColumn("unseen", expr("n_train = 0"))
    )


def activity_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session model coverage and booking counts per cohort and first-active month."""
    session_users = (
        read_table(spark, data_dir, "sessions")
        .groupBy(col("user_id").alias("id"))
        .agg(expr("count(secs_elapsed) > 0 AS active"))
    )
    month = fill_null_label(substring(first_active_date().cast("string"), 1, 7))
    booked = when(col("cohort") == "train", booked_flag(col("country_destination")))
    return (
        read_all_users(spark, data_dir)
        .select("cohort", "id", month.alias("active_month"), booked.alias("booked"))
        .join(session_users, "id", "left")
        .groupBy("cohort", "active_month")
        .agg(
            count("*").alias("n_users"),
            count("active").alias("n_logged"),
            count_if("active").alias("n_active"),
            expr("count_if(active) / count(*) AS active_share"),
            F.sum("booked").alias("n_booked"),
            expr("sum(booked * int(active IS TRUE)) AS n_active_booked"),
        )
    )
