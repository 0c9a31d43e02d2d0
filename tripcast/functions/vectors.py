"""Sparse feature vectors, stored as ``array<struct<slot int, value double>>``.

A slot is a feature's index in a layout, and omitted slots are implicitly 0. Each user populates
only a fraction of the several hundred slots, so this format reduces storage and shuffle size.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    struct,
    transform,
)

from tripcast.functions.constants import array_literal

VECTOR_TYPE = "array<struct<slot: int, value: double>>"


def sparse_entry(slot: Column, value: Column) -> Column:
    """Build one (slot, value) entry of a sparse vector."""
    return struct(slot.alias("slot"), value.cast("double").alias("value"))


def to_sparse(values: Column, first_slot: int | Column = 0) -> Column:
    """Convert an array to a sparse vector indexed from ``first_slot``, dropping nulls."""
    entries = transform(values, lambda value, i: sparse_entry(i + first_slot, value))
    return F.filter(entries, lambda entry: entry["value"].isNotNull())


def to_dense(vector: Column, size: int, absent: float | None = 0.0) -> Column:
    """Convert a vector to a dense array of length ``size``. Entries must be sorted by slot."""
    fill_value = lit(absent).cast("double")

    def build_padding(position: Column, end_slot: Column) -> Column:
        previous_slot = coalesce(get(vector, position - 1)["slot"], lit(-1))
        return array_repeat(fill_value, end_slot - previous_slot - 1)

    segments = transform(
        vector,
        lambda entry, i: concat(build_padding(i, entry["slot"]), array(entry["value"])),
    )
    return concat(flatten(segments), build_padding(F.size(vector), lit(size)))


def unzip_vector(vector: Column) -> Column:
    """Split a vector into ``slot`` and ``value`` arrays, using 12 bytes per entry instead of 32."""
    return struct(vector["slot"].alias("slot"), vector["value"].alias("value"))


def zip_vector(arrays: Column) -> Column:
    """Rebuild a sparse vector from the output of ``unzip_vector``."""
    return arrays_zip(arrays["slot"], arrays["value"]).cast(VECTOR_TYPE)


def filter_slot_range(vector: Column, slots: range) -> Column:
    """Filter a vector to a range of slots without reindexing."""
    return F.filter(
        vector, lambda entry: entry["slot"].between(slots.start, slots.stop - 1)
    )


def select_slots(vector: Column, slots: Sequence[int]) -> Column:
    """Select the given features and reindex them so that ``slots[i]`` becomes slot ``i``."""
    index_by_slot = {slot: i for i, slot in enumerate(slots)}
    slot_lookup = array_literal(
        map(index_by_slot.get, range(max(slots, default=0) + 1)), "int"
    )
    reindexed = transform(
        vector,
        lambda entry: sparse_entry(get(slot_lookup, entry["slot"]), entry["value"]),
    )
    return F.filter(reindexed, lambda entry: entry["slot"].isNotNull())
