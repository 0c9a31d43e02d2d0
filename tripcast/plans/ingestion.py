"""Jobs that ingest delivered CSV files and merge them into the user and activity stores."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, struct, xxhash64

from tripcast.operators.skew import with_group_min
from tripcast.operators.stores import ActivityStore, UserStore
from tripcast.sources.deliveries import (
    BAD_SHAPE,
    BAD_VALUE,
    EVENT_FEED,
    USER_FEED,
    Feed,
    file_digests,
    judge_lines,
    load_deliveries,
    read_deliveries,
)
from tripcast.sources.storage import resolve_output_folder
from tripcast.sources.tables import read_table


def load_user_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered user files, labelled or not, into a typed table; quarantine invalid lines."""
    return _load_feed(spark, data_dir, USER_FEED, output_dir)


def load_session_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered event files into a typed table; quarantine invalid lines."""
    return _load_feed(spark, data_dir, EVENT_FEED, output_dir)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per file and map duplicate files to their originals."""
    users = _build_feed_report(
        read_deliveries(spark, data_dir, USER_FEED), USER_FEED, "users"
    )
    events = _build_feed_report(
        read_deliveries(spark, data_dir, EVENT_FEED), EVENT_FEED, "events"
    )
    return users.union(events)


def merge_user_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Upsert delivered users into the labelled user store, committing in ``runs`` batches.

    A new store is initialized from the labelled user table, so the result includes unchanged
    users as well as late-arriving bookings and corrections.
    """
    store = UserStore(spark, resolve_output_folder(spark, output_dir))
    if not store.exists():
        store.create(read_table(spark, data_dir, "train_users"))
    for batch in _split_into_batches(read_deliveries(spark, data_dir, USER_FEED), runs):
        store.apply(batch)
    return store.read()


def merge_activity_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Merge delivered events into the stored cell statistics, committing in ``runs`` batches.

    The event log is read only to initialize a new store.
    """
    store = ActivityStore(spark, resolve_output_folder(spark, output_dir))
    if not store.exists():
        store.create(read_table(spark, data_dir, "sessions"))
    for batch in _split_into_batches(
        read_deliveries(spark, data_dir, EVENT_FEED), runs
    ):
        store.apply(batch)
    return store.read()


def _load_feed(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None
) -> DataFrame:
    chunks = read_deliveries(spark, data_dir, feed)
    accepted = load_deliveries(chunks, feed, resolve_output_folder(spark, output_dir))
    return accepted.select("file_name", *feed.schema.names)


def _split_into_batches(chunks: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Hash-partition files into batches by name so a failure affects only part of the backlog."""
    batch_id = pmod(xxhash64("file_name"), n_batches)
    return (chunks.filter(batch_id == i) for i in range(n_batches))


def _build_feed_report(chunks: DataFrame, feed: Feed, feed_name: str) -> DataFrame:
    predicates = {
        "n_lines": "true",
        "n_accepted": "problem IS NULL",
        "n_bad_shape": f"problem = '{BAD_SHAPE}'",
        "n_bad_value": f"problem = '{BAD_VALUE}'",
    }
    counts = (
        judge_lines(chunks, feed)
        .groupBy("file_name")
        .agg(
            *(
                expr(f"count_if({predicate}) AS {name}")
                for name, predicate in predicates.items()
            )
        )
    )
    digests = file_digests(chunks).withColumn(
        "arrival", struct("delivered_at", "file_name")
    )
    copy_of_expr = (
        "IF(n_lines > 0, nullif(leader.file_name, file_name), NULL) AS copy_of"
    )
    return (
        with_group_min(digests, ["digest"], "arrival")
        .join(counts, "file_name", "left")
        .fillna(0)
        .selectExpr(f"'{feed_name}' AS feed", "file_name", *predicates, copy_of_expr)
    )
