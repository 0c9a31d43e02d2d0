"""Strict parsing of individual CSV lines.

Fields are comma-delimited and may be double-quoted, with "" escaping an embedded quote.
Backslashes are treated literally. Spark's built-in reader silently repairs malformed quoting
and numbers, whereas ingestion has to account for every input line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StringType

from tripcast.functions.dates import parse_iso_date

# Strings that represent missing values in source exports.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# Possessive quantifiers keep matching linear, even on very long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left after splitting CRLF-terminated lines on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, returning null if the quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted = when(line.rlike(_LINE_PATTERN), transform(raw_fields, _unquote))
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is invalid for that type."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_iso_date(text)
    if isinstance(data_type, NumericType):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _DECIMAL_PATTERN
        )
        return when(text.rlike(pattern), text.try_cast(data_type))
    raise TypeError(f"a CSV field cannot hold {data_type.simpleString()}")


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
