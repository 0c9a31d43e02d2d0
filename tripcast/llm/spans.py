"""Column expressions for spans: sorted, disjoint, zero-based ranges ``[start, end)``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    lit,
    struct,
    substring,
    transform,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct from its start and end offsets."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda x: func(x))[0]


def total_span_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def between(spans: Column, length: Column) -> Column:
    """Return the complement of ``spans`` within ``[0, length)``. It may include empty spans."""
    starts = concat(array(lit(0)), spans["end"])
    return zip_with(starts, concat(spans["start"], array(length)), span)


def extract_spans(data: Column, spans: Column) -> Column:
    """Extract the unmodified bytes of each span from ``data`` as an array of strings."""

    def slice_bytes(raw_bytes: Column) -> Column:
        return transform(
            spans, lambda x: substring(raw_bytes, x["start"] + 1, x["end"] - x["start"])
        )

    return bind_once(data.cast("binary"), slice_bytes).cast("array<string>")
