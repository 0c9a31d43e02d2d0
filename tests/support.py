"""Helpers for building small tables and for comparing results with DuckDB."""

import os
from contextlib import redirect_stdout
from datetime import date, datetime
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripcast.sources.schemas import TABLE_SCHEMAS


def get_shared_data_dir(scale: str) -> str:
    """Return the generated test data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_user(id: str, **overrides) -> dict:
    """Build a user record with default values and optional overrides."""
    return {
        "id": id,
        "date_account_created": date(2014, 3, 3),
        "timestamp_first_active": 20140303120000,
        "date_first_booking": None,
        "gender": "FEMALE",
        "age": 30.0,
        "signup_method": "basic",
        "signup_flow": 0,
        "language": "en",
        "affiliate_channel": "direct",
        "affiliate_provider": "direct",
        "first_affiliate_tracked": "untracked",
        "signup_app": "Web",
        "first_device_type": "Mac Desktop",
        "first_browser": "Chrome",
        "country_destination": "NDF",
    } | overrides


def make_event(
    user_id: str | None, secs_elapsed: float | None = 10.0, **overrides
) -> dict:
    """Build a session event record with default values and optional overrides."""
    return {
        "user_id": user_id,
        "action": "show",
        "action_type": "view",
        "action_detail": "listing",
        "device_type": "Mac Desktop",
        "secs_elapsed": secs_elapsed,
    } | overrides


def make_delivery(file_name: str, csv_text: str | None, day: int = 1) -> dict:
    """Build a record for a CSV file delivered on the given day of July 2014."""
    return {
        "file_name": file_name,
        "delivered_at": datetime(2014, 7, day),
        "csv_text": csv_text,
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_data(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table as dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as conn:
        for table_name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(conn.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    assert_same_rows(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def create_df(spark: SparkSession, rows: list, schema: str | StructType) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, using a local relation for speed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def sparse(values) -> list[dict]:
    """Convert dense values to a sparse vector."""
    return [
        {"slot": slot, "value": float(value)}
        for slot, value in enumerate(values)
        if value
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the number of rows output by the Parquet scans of an already collected DataFrame."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(collected_df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect a DataFrame and return the number of shuffle records written."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def count_shuffled_bytes(df: DataFrame) -> int:
    """Collect a DataFrame and return its uncompressed shuffle size in bytes."""
    return _sum_shuffle_metric(df, "dataSize")


def _sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        child_total = sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )
        if node.nodeName() == "Exchange":
            return child_total + node.metrics().apply(metric).value()
        return child_total

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect a small DataFrame into a key-to-row dictionary, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key
