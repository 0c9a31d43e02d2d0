"""Column expressions for cleaning missing or implausible values and deriving simple fields."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, least, lit, when

from tripcast.domain import AGE_CAP, AGE_FILL_VALUE, AGE_LIMITS, NO_BOOKING, NULL_LABEL
from tripcast.functions.constants import to_sql_literals


def nullify_placeholders(column: Column, placeholders: Iterable[str]) -> Column:
    """Replace values that exactly match a placeholder with null."""
    return when(~column.isin(*placeholders), column)


def nullify_placeholders_in_columns(
    columns: Iterable[str], placeholders: Sequence[str]
) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that replaces placeholders with null in each column."""
    placeholders_sql = to_sql_literals(placeholders)
    return {
        name: expr(f"IF({name} IN ({placeholders_sql}), NULL, {name})")
        for name in columns
    }


def fill_null_label(column: Column) -> Column:
    """Replace null with ``NULL_LABEL`` so it can be used as a category or part of one."""
    return coalesce(column, lit(NULL_LABEL))


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int({name} IS NULL)" for name in columns))


def is_plausible_age(age: Column) -> Column:
    """Check that the age is strictly within ``AGE_LIMITS``, returning null for null input.

    This also rejects birth years entered as ages.
    """
    low, high = AGE_LIMITS
    return (age > low) & (age < high)


def clean_age(age: Column) -> Column:
    """Cap plausible ages at ``AGE_CAP`` and replace all others with null."""
    return when(is_plausible_age(age), least(age, lit(AGE_CAP)))


def filled_age(age: Column, fill: float = AGE_FILL_VALUE) -> Column:
    """Return the cleaned age, imputing missing or implausible values with ``fill``."""
    return coalesce(clean_age(age), lit(float(fill)))


def booked_flag(destination: Column) -> Column:
    """Return 0 if the destination is ``NO_BOOKING``, otherwise 1 (including for null)."""
    return (~destination.eqNullSafe(NO_BOOKING)).cast("int")


def to_minutes(seconds: Column) -> Column:
    """Convert seconds to fractional minutes. Sum before converting to keep totals exact."""
    return seconds / 60
