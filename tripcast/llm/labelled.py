"""Sampling and train/test splitting of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from tripcast.llm.batches import sanitize_utf8
from tripcast.llm.staging import StagingDirectory


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the row count and total text bytes of a classifier's training sample."""

    max_rows: int = 10_000
    max_bytes: int = 40 << 20


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the test split, about one third of all documents."""
    return (crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample untruncated texts and their labels by ``doc_id`` hash, up to ``limits``.

    Rows with a null ID or label are dropped, null text is treated as empty, and rows are
    deduplicated. The sample is independent of input ordering and partitioning.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", col(label_col).cast("double").alias("label"))
        .dropna()
        .join(docs_df.select("doc_id"), "doc_id", "semi")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id", "label")
        .limit(limits.max_rows)
    )
    texts_df = docs_df.select(
        "doc_id", coalesce(sanitize_utf8("text"), lit("")).alias("text")
    )
    candidates_df = texts_df.join(broadcast(sampled_labels_df), "doc_id").select(
        xxhash64("doc_id", "label", "text").alias("draw"), "label", "text"
    )
    with StagingDirectory(docs_df.sparkSession) as staging:
        candidates_df = staging.stage(
            candidates_df.withColumn("size", octet_length("text"))
        )
        sizes_df = (
            candidates_df.select("draw", "size")
            .distinct()
            .orderBy("draw")
            .limit(limits.max_rows)
        )
        selected_keys, remaining_bytes = [], limits.max_bytes
        for key, size in sizes_df.collect():
            if size <= remaining_bytes:
                selected_keys.append(key)
                remaining_bytes -= size
        keys_df = docs_df.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_keys, pa.int64())})
        )
        sample = (
            candidates_df.join(broadcast(keys_df), "draw")
            .distinct()
            .toArrow()
            .sort_by("draw")
        )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
