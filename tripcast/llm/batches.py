"""Utilities for running kernels over Arrow batches in small slices to bound task memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripcast.llm.kernels.arrays import change_mask, run_bounds

SLICE_SIZE = 1 << 18
_OUTPUT_ROWS = 4096


class _Pickled(bytes):
    """A pre-serialized payload that unpickles directly to the original object."""

    def __reduce__(self):
        return pickle.loads, (bytes(self),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value using cloudpickle, since executors may lack its classes."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


def sanitize_utf8(column: str) -> Column:
    """Cast a column to a string Python can decode, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def slice_by_size(values: pa.Array, size: int = SLICE_SIZE) -> list[slice]:
    """Return one or more row slices, each of about ``size`` string bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 32, dtype=np.int64)
    return [slice(*pair) for pair in pairwise(run_bounds(ends // size))] or [
        slice(0, 0)
    ]


def with_text_metrics(
    df: DataFrame,
    column: str,
    metrics_fn: Callable[[pa.Array], Sequence],
    metrics_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add small metric columns computed by ``metrics_fn``, sending only the text to Python.

    ``metrics_ddl`` is the schema of the new columns, which overwrite any with the same names.
    """
    schema = StructType.fromDDL(metrics_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def measure_texts(texts: pa.Array) -> pa.Array:
        parts = (
            list(metrics_fn(texts[part])) for part in slice_by_size(texts, slice_size)
        )
        batches = [pa.record_batch(part, schema=arrow_schema) for part in parts]
        return pa.concat_batches(batches).to_struct_array()

    # Wrap the UDF in a generator so a downstream filter on its output cannot evaluate it twice.
    metrics = inline(array(measure_texts(sanitize_utf8(column))))
    return df.drop(*schema.names).select("*", metrics)


def convert_columns(
    df: DataFrame,
    columns: Sequence[str],
    convert_fn: Callable[..., Sequence],
    output_ddl: str,
) -> DataFrame:
    """Replace ``columns`` with the large columns ``convert_fn`` returns, one slice at a time.

    Slices are sized by the first of ``columns``. ``output_ddl`` is the schema of the new columns,
    which also overwrite any others with the same names.
    """
    schema = StructType.fromDDL(output_ddl)
    input_df = df.drop(*(name for name in schema.names if name not in columns))
    input_idx = [input_df.columns.index(name) for name in columns]
    passthrough_idx = [i for i in range(len(input_df.columns)) if i not in input_idx]
    arrow_schema = to_arrow_schema(schema)
    # Use positional column names because ``mapInArrow`` parses dots as nested field access.
    renamed_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    result_schema = StructType(
        [renamed_df.schema[i] for i in passthrough_idx] + schema.fields
    )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(batch[input_idx[0]])
        ):
            output = pa.record_batch(
                list(convert_fn(*chunk.select(input_idx).columns)), schema=arrow_schema
            )
            yield pa.record_batch(
                chunk.select(passthrough_idx).columns + output.columns,
                names=result_schema.names,
            )

    converted_df = renamed_df.mapInArrow(convert_batches, result_schema)
    return converted_df.toDF(
        *(input_df.columns[i] for i in passthrough_idx), *schema.names
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    group_fn: Callable[[pa.RecordBatch], Sequence | None],
    output_ddl: str,
    batch_size: int = 1,
) -> DataFrame:
    """Repartition by numeric ``keys`` and map each group to ``output_ddl`` with ``group_fn``.

    Group size must be bounded. Partitions can be any size, since Spark sorts them and they are
    streamed. Small groups are passed together in batches of about ``batch_size`` rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(
            None, map(group_fn, _iter_complete_groups(batches, keys, batch_size))
        )
        return _coalesce_batches(
            pa.record_batch(list(columns), schema=schema) for columns in results
        )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, output_ddl)
    )


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch]) if carryover else batch
        starts = np.flatnonzero(change_mask(*(batch[key].to_numpy() for key in keys)))
        bounds = np.union1d(starts[change_mask(starts // batch_size)], starts[-1:])
        yield from (batch[start:end] for start, end in pairwise(bounds))
        carryover = [batch[bounds[-1] :]]
    yield from carryover


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _OUTPUT_ROWS:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
