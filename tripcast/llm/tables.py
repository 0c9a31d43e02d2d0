"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, selecting and casting the columns declared in ``SCHEMAS``."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return df.select(*(df[field.name].cast(field.dataType) for field in schema))
