"""Helpers for creating a Spark session and running independent jobs concurrently in it."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries retain state for every user seen, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Training and streaming rerun the same plans; a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than many small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Python workers reuse memory for temporary NumPy arrays, avoiding repeated mmap calls.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 << 20),
}

# Thread-local property, inherited by child threads: the number of jobs sharing the cores equally.
_CONCURRENT_JOBS_PROPERTY = "tripcast.coreSharers"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Jobs also work with externally created sessions."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tripcast").config(map=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 4,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, overlapping stages to use idle cores."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_with_equal_cores(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run similar jobs concurrently, with ``cores_per_job`` reporting an equal share to each."""
    n_concurrent_jobs = _concurrent_job_count(spark) * len(items)

    def run_job(item: Item) -> Result:
        spark.sparkContext.setLocalProperty(
            _CONCURRENT_JOBS_PROPERTY, str(n_concurrent_jobs)
        )
        return job(item)

    return run_concurrently(spark, run_job, items, max(len(items), 1))


def cores_per_job(spark: SparkSession) -> int:
    """Return the calling job's core budget, or all cores outside ``run_with_equal_cores``."""
    return max(spark.sparkContext.defaultParallelism // _concurrent_job_count(spark), 1)


def _concurrent_job_count(spark: SparkSession) -> int:
    return int(spark.sparkContext.getLocalProperty(_CONCURRENT_JOBS_PROPERTY) or 1)
