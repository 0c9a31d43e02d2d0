"""Clean and deduplicate user records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, weekofyear

from tripcast.domain import (
    AGE_FILL_VALUE,
    TEXT_ATTRIBUTES,
    USER_ATTRIBUTES,
    USER_PLACEHOLDERS,
)
from tripcast.functions.cleaning import (
    count_nulls,
    filled_age,
    nullify_placeholders_in_columns,
    clean_age,
)
from tripcast.functions.dates import first_active_date, signup_gap_days
from tripcast.operators.quantiles import exact_medians

DATE_FEATURES = ("time_gap_after_creation", "week_created", "week_first_active")


def clean_user_records(users: DataFrame, age_fill: float = AGE_FILL_VALUE) -> DataFrame:
    """Convert placeholders to null, impute ages, and replace the raw dates with date features.

    New users come from months outside the training data, so only the week of the year and the
    sign-up gap are kept. The booking date is dropped because it leaks the label.
    """
    column_exprs = nullify_placeholders_in_columns(
        TEXT_ATTRIBUTES, USER_PLACEHOLDERS
    ) | {
        "age": filled_age(col("age"), age_fill),
        "time_gap_after_creation": signup_gap_days(),
        "week_created": weekofyear("date_account_created"),
        "week_first_active": weekofyear(first_active_date()),
    }
    raw_date_cols = (
        "date_account_created",
        "timestamp_first_active",
        "date_first_booking",
    )
    return users.withColumns(column_exprs).drop(*raw_date_cols)


def missing_attribute_count() -> Column:
    """Count the null attributes and date features of a cleaned user record."""
    return count_nulls([*USER_ATTRIBUTES, *DATE_FEATURES])


def fit_age_fill(users: DataFrame) -> float:
    """Return the exact median of the valid ages, or ``AGE_FILL_VALUE`` if there are none."""
    ages_df = users.select(lit(0).alias("everyone"), clean_age(col("age")).alias("age"))
    median_row = exact_medians(ages_df.dropna(), ["everyone"], {"fill": "age"}).first()
    return median_row["fill"] if median_row else AGE_FILL_VALUE


def get_latest_records(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest record for each id, ordered by ``order_cols``.

    Partial aggregation drops superseded records before the shuffle.
    """
    value_cols = [name for name in df.columns if name != "id"]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("latest")
    return df.groupBy("id").agg(latest).select("id", "latest.*")
