"""Pre-aggregate rows before a shuffle, with memory use independent of partition size.

Spark's built-in partial aggregation holds every group of a task in memory. An input split of a
highly compressed log has millions of groups, which are spilled and then rewritten for the shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

SLICE_BYTES = 32 << 20


def aggregate_slices(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate each partition in bounded slices, returning one row per group and slice.

    ``aggregates`` maps each output column to its source column and one of the functions "count",
    "sum", "variance" (population) or "distinct" (returns a list). All of them ignore nulls.
    """
    keys, agg_specs, slice_bytes = list(keys), list(aggregates.values()), SLICE_BYTES
    input_df = df.select(*dict.fromkeys([*keys, *(column for column, _ in agg_specs)]))
    output_schema = StructType([input_df.schema[key] for key in keys])
    for name, (column, function) in aggregates.items():
        dtype = input_df.schema[column].dataType
        types = {
            "count": LongType(),
            "variance": DoubleType(),
            "distinct": ArrayType(dtype),
        }
        output_schema.add(name, types.get(function, dtype))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_slices(batches, slice_bytes):
            aggregated = table.group_by(keys, use_threads=False).aggregate(agg_specs)
            reordered = aggregated.select([*keys, *map("_".join, agg_specs)])
            yield from reordered.rename_columns(output_schema.names).to_batches()

    return input_df.mapInArrow(aggregate_partition, output_schema)


def iter_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``slice_bytes`` each."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= slice_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
