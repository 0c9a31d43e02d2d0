"""Shared storage helpers for run folders, output tables and small JSON files.

Paths use the Hadoop FileSystem API, so they can point to any storage the cluster can access.
"""

import json
import tempfile
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class StoredFile(NamedTuple):
    """File metadata; ``modified`` is in milliseconds since the Unix epoch."""

    name: str
    n_bytes: int
    modified: int


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, also used for Spark checkpoints.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local sessions fall back to
    a temporary folder when it is unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tripcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class RollingCheckpoint:
    """Checkpoints each iteration's state, keeping only the latest checkpoint on disk."""

    def __init__(self):
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``. The DataFrame returned by the previous call becomes unreadable."""
        checkpointed_df = materialize(df)
        if self._folder:
            fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, self._folder)
            fs.delete(hadoop_path, True)
        self._folder = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect fitted state to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"found more than {limit:,} {description}; fold rare values into groups first"
        )
    return rows


def write_table(df: DataFrame, path: str, **parquet_options: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.options(**parquet_options).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def write_json(spark: SparkSession, path: str, data: Any) -> None:
    """Write a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(data, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_json``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"nothing is saved at {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def is_json_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and contains complete, valid JSON."""
    try:
        read_json(spark, path)
    except (FileNotFoundError, json.JSONDecodeError):
        return False
    return True


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, path: str) -> list[StoredFile]:
    """List a folder's files non-recursively, including hidden files that Spark readers skip."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return [
        StoredFile(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    ]


def copy_file(spark: SparkSession, source: str, folder: str, name: str) -> None:
    """Copy a file to a temporary path, preserving its mtime, then rename it once complete."""
    source_fs, source_path = _get_filesystem_and_path(spark, source)
    target_fs, temp_path = _get_filesystem_and_path(
        spark, f"{folder}/_{uuid.uuid4().hex}"
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs, source_path, target_fs, temp_path, False, hadoop_conf
    )
    target_fs.setTimes(
        temp_path, source_fs.getFileStatus(source_path).getModificationTime(), -1
    )
    rename(spark, temp_path.toString(), f"{folder}/{name}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_filesystem_and_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
