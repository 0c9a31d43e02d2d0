"""Read input tables from a data folder and write prediction files."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamReader

from tripcast.domain import NO_BOOKING
from tripcast.functions.cleaning import nullify_placeholders
from tripcast.functions.csv_fields import NULL_VALUES, parse_field
from tripcast.sources.schemas import TABLE_SCHEMAS, conform_to_schema
from tripcast.sources.storage import exists

# Standard CSV: include a header, escape quotes by doubling them, and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``, with the table's declared schema."""
    schema = TABLE_SCHEMAS[name]
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if exists(spark, parquet_path):
        return conform_to_schema(spark.read.parquet(parquet_path), schema, name)
    if exists(spark, csv_path):
        return read_csv_table(spark, csv_path, schema)
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled users (cohort "train") and new users (cohort "test", placeholder label)."""
    train_df = read_table(spark, data_dir, "train_users").selectExpr(
        "'train' AS cohort", "*"
    )
    test_df = read_table(spark, data_dir, "test_users").selectExpr(
        "'test' AS cohort", "*"
    )
    return train_df.unionByName(
        test_df.withColumn("country_destination", lit(NO_BOOKING))
    )


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that limits files per micro-batch and does not skip old files."""
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream directly from the same source as ``read_table``, including part files added later."""
    schema = TABLE_SCHEMAS[name]
    reader = file_stream_reader(spark, files_per_batch)
    # A glob pattern lets the streaming source be either a single file or a folder.
    if exists(spark, f"{data_dir}/{name}.parquet"):
        parquet_schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
        return conform_to_schema(
            reader.schema(parquet_schema).parquet(f"{data_dir}/{name}[.]parquet"),
            schema,
            name,
        )
    if exists(spark, f"{data_dir}/{name}.csv"):
        csv_schema = spark.read.csv(f"{data_dir}/{name}.csv", **CSV_OPTIONS).schema
        return _read_csv(reader.schema(csv_schema), f"{data_dir}/{name}[.]csv", schema)
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export of any size, matching columns by header name.

    Exports are assumed valid, so a value that cannot be parsed as its type fails the job.
    Use ``tripcast.sources.deliveries`` for files that may contain malformed records.
    """
    return _read_csv(spark.read, path, schema)


def write_predictions(
    predictions_df: DataFrame, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Write ``id,country`` as CSV under ``output_dir`` and read the rows back.

    Each task writes its own part file with a header; use ``single_file`` for small exports.
    """
    path = f"{output_dir}/predictions"
    df = predictions_df.select("id", "country")
    (df.repartition(1) if single_file else df).write.csv(
        path, mode="overwrite", **CSV_OPTIONS
    )
    written_df = df.sparkSession.read.csv(
        path, schema=df.schema, multiLine=True, **CSV_OPTIONS
    )
    return written_df.fillna("", "id")


def _read_csv(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    raw_df = reader.csv(path, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS)
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    return conform_to_schema(raw_df, string_schema, path).select(
        *map(_parse_or_fail, schema)
    )


def _parse_or_fail(field: StructField) -> Column:
    text = nullify_placeholders(col(field.name), NULL_VALUES)
    error_prefix = lit(
        f"{field.name} should be {field.dataType.simpleString()}, but holds "
    )
    value = coalesce(
        parse_field(text, field.dataType), raise_error(concat(error_prefix, text))
    )
    return when(text.isNotNull(), value).alias(field.name)
