"""Staging of intermediate tables in shared cluster storage, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tripcast.sources.storage import materialize, resolve_output_folder, write_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StagingDirectory:
    """Temporary directory for an operator's intermediate results, deleted on context exit.

    A step's shuffle files are no longer needed once its output is written, so Spark is configured
    to delete them immediately. An operator therefore needs disk space for its largest step rather
    than for all steps combined.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = resolve_output_folder(spark)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a temporary Parquet table that is deleted with the staging directory."""
        with self._dropping_shuffle_files():
            return write_table(df, f"{self._folder}/step-{next(self._numbers)}")

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a reliable checkpoint that outlives the staging directory."""
        with self._dropping_shuffle_files():
            return materialize(df.select("*"))

    @contextmanager
    def _dropping_shuffle_files(self) -> Iterator[None]:
        previous_value = self._spark.conf.get(_SHUFFLE_CLEANUP)
        self._spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            yield
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
