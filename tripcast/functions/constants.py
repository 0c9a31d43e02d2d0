"""Helpers for embedding small lists in a query plan as literals."""

import json
from collections.abc import Iterable
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, from_json, get, lit, try_element_at

_NAMES_PER_BUCKET = 8


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def to_sql_literals(values: Iterable[str]) -> str:
    """Format hard-coded strings as comma-separated SQL literals, without escaping them."""
    return ", ".join(f"'{value}'" for value in values)


def is_in(names: Iterable[str], name: Column) -> Column:
    """Check whether ``name`` is in ``names``, returning null for null input."""
    return array_contains(array_literal(names, "string"), name)


def lookup_index(names: Iterable[str], name: Column) -> Column:
    """Return the zero-based index of ``name`` in ``names``, or null if it is not found.

    Spark scans a literal linearly, so the names are split into small hash buckets.
    """
    names = list(names)
    buckets = [{} for _ in range(1 + len(names) // _NAMES_PER_BUCKET)]
    for index, key in enumerate(names):
        buckets[crc32(key.encode()) % len(buckets)].setdefault(key, index)
    bucket_index = (F.crc32(name) % len(buckets)).cast("int")
    return try_element_at(
        get(array_literal(buckets, "map<string, int>"), bucket_index), name
    )


def lookup_name(names: Iterable[str], index: Column) -> Column:
    """Return the name at a zero-based index, or null if the index is out of bounds."""
    return get(array_literal(names, "string"), index)
