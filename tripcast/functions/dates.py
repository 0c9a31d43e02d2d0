"""Column expressions for user sign-up dates. Invalid dates are parsed as null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    lit,
    substring,
    when,
)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def parse_compact_date(stamp: Column) -> Column:
    """Parse the yyyyMMdd prefix of a numeric timestamp such as 20140131235959."""
    digits = stamp.cast("string")
    iso_date = concat_ws(
        "-", *(substring(digits, *part) for part in ((1, 4), (5, 2), (7, 2)))
    )
    return when(stamp >= 10_000_000, iso_date.try_cast("date"))


def first_active_date() -> Column:
    """Return the date of the user's first activity."""
    return parse_compact_date(col("timestamp_first_active"))


def signup_gap_days() -> Column:
    """Return days from account creation to first activity, negative if activity came first."""
    return datediff(first_active_date(), "date_account_created")


def first_active_since(start_date: date) -> Column:
    """Check whether first activity is on or after ``start_date``; false for invalid dates."""
    return coalesce(first_active_date() >= lit(start_date), lit(False))
