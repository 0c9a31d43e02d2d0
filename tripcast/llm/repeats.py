"""Exact substring deduplication using suffix arrays built in bounded blocks across the cluster.

A byte is repeated if it lies in a window of ``min_bytes`` bytes that also occurs elsewhere.

1. Texts are split into overlapping segments whose windows share an anchor (minimizer). Identical
   windows have identical anchors, so a segment whose anchor occurs only once in the corpus contains
   no repeats and is pruned.
2. The remaining segments are shuffled by anchor. Each block is suffix-sorted, and interval
   expansion on its Burrows-Wheeler transform, up to depth ``min_bytes``, finds identical windows.
3. A skewed anchor with too many segments is salted across blocks. Each of those blocks emits one
   copy of every distinct window, and these residual chunks are searched again with longer anchors.
   Each pass reduces the copies of a frequent window and separates distinct windows that share a
   frequent phrase, until no residual chunks remain.

Hashes are used only for partitioning. Windows are compared by their bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tripcast.llm.batches import map_groups, slice_by_size
from tripcast.llm.identity import DOCUMENT_KEY_COLUMNS, document_key, join_findings
from tripcast.llm.kernels.arrays import as_bytes, concat_ranges, find_true_runs
from tripcast.llm.kernels.burrows_wheeler import (
    MAX_SYMBOLS,
    encode_with_terminators,
    window_classes,
)
from tripcast.llm.kernels.minimizers import split_into_segments
from tripcast.llm.spans import SPANS_TYPE, between, bind_once, extract_spans, span
from tripcast.llm.staging import StagingDirectory

MIN_BYTES = 400
MIN_BYTES_UPPER_BOUND = 16_384

# Number of windows per chunk. Long texts are searched in overlapping chunks.
_PIECE_WINDOWS = 1 << 17
_CHUNK_KEY_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "offset"]
_KEY_SCHEMA = "id_key long, text_key long"


def with_repeated_spans(docs_df: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add ``repeated_spans``: the sorted, maximal ranges of repeated UTF-8 bytes in ``text``.

    All occurrences are marked, including the first, those within one document and overlapping ones.
    Null, empty and short texts have no spans, and long texts are not truncated. Each row is a
    separate document regardless of ``doc_id``, so duplicate rows match each other. Empty input
    produces empty output. Other columns are preserved; an existing ``repeated_spans`` is replaced.
    """
    if not 1 <= min_bytes <= MIN_BYTES_UPPER_BOUND:
        raise ValueError(f"min_bytes must lie between 1 and {MIN_BYTES_UPPER_BOUND:,}")
    with StagingDirectory(docs_df.sparkSession) as staging:
        chunks_df, repeat_dfs = _split_into_chunks(docs_df, min_bytes), []
        for pass_idx in count():
            results_df = _run_search_pass(chunks_df, min_bytes, pass_idx, staging)
            repeat_dfs.append(results_df.filter("bytes IS NULL"))
            chunks_df = results_df.filter("bytes IS NOT NULL").select(
                *_CHUNK_KEY_COLUMNS, "bytes"
            )
            if chunks_df.isEmpty():
                break
        spans_df = staging.keep(_merge_spans(reduce(DataFrame.union, repeat_dfs)))
    spans_or_empty = coalesce("repeated_spans", array().cast(SPANS_TYPE))
    return join_findings(docs_df, spans_df).withColumn("repeated_spans", spans_or_empty)


def remove_repeats(docs_df: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Apply ``with_repeated_spans`` and remove those spans from ``text``.

    Partially repeated characters are kept intact, so the text remains valid UTF-8. All rows are
    returned, even if their text becomes empty. Null text stays null.
    """

    def remove_spans(data: Column) -> Column:
        def align_to_characters(repeat: Column) -> Column:
            start = repeat["start"] + _count_continuation_bytes(
                data, repeat["start"], step=1
            )
            end = repeat["end"] - _count_continuation_bytes(
                data, repeat["end"], step=-1
            )
            return span(start, greatest(start, end))

        retained_spans = between(
            transform("repeated_spans", align_to_characters), length(data)
        )
        return array_join(extract_spans(data, retained_spans), "")

    annotated_df = with_repeated_spans(docs_df, min_bytes)
    return annotated_df.withColumn(
        "text", when(isnotnull("text"), bind_once(_text_as_utf8(), remove_spans))
    )


def _text_as_utf8() -> Column:
    return col("text").cast("string").cast("binary")


def _count_continuation_bytes(data: Column, position: Column, step: int) -> Column:
    """Count consecutive UTF-8 continuation bytes from ``position`` in the direction of ``step``."""
    n_bytes = lit(0)
    for distance in (2, 1, 0):
        byte = substring(data, position + step * distance + 1, 1)
        n_bytes = when(byte.between(b"\x80", b"\xbf"), n_bytes + 1).otherwise(0)
    return n_bytes


def _split_into_chunks(docs_df: DataFrame, window: int) -> DataFrame:
    texts_df = docs_df.select(*document_key(), _text_as_utf8().alias("bytes")).filter(
        length("bytes") >= window
    )
    offsets = sequence(lit(0), length("bytes") - window, lit(_PIECE_WINDOWS))
    chunk = substring("bytes", col("offset") + 1, _PIECE_WINDOWS + window - 1)
    return texts_df.withColumn("offset", explode(offsets)).select(
        *_CHUNK_KEY_COLUMNS, chunk.alias("bytes")
    )


def _run_search_pass(
    chunks_df: DataFrame, window: int, pass_idx: int, output_staging: StagingDirectory
) -> DataFrame:
    """Run one pass, returning repeated spans (null ``bytes``) and residual chunks (non-null)."""
    block_rows = MAX_SYMBOLS // (6 * window)
    anchor_margin = {0: window * 2 // 3, 1: window // 24}.get(pass_idx, 0)
    with StagingDirectory(chunks_df.sparkSession) as staging:
        locations_df = staging.stage(
            _locate_segments(chunks_df, window, window - anchor_margin, seed=pass_idx)
        )
        segments_df = _fetch_shared_segments(
            chunks_df, locations_df, part_rows=max(4, block_rows // 4)
        )
        output_schema = f"{_KEY_SCHEMA}, offset int, size int, bytes binary"
        search_block = partial(_search_block, window=window)
        return output_staging.stage(
            map_groups(segments_df, ["shard"], search_block, output_schema, block_rows)
        )


def _locate_segments(
    chunks_df: DataFrame, window: int, anchor_size: int, seed: int
) -> DataFrame:
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in (
            batch[part] for batch in batches for part in slice_by_size(batch["bytes"])
        ):
            row_idx, anchors, *int_columns = split_into_segments(
                chunks["bytes"], window, anchor_size, seed
            )
            columns = [anchors, *(values.astype(np.int32) for values in int_columns)]
            names = [*_CHUNK_KEY_COLUMNS, "anchor", "start", "size", "occurrences"]
            yield pa.record_batch(
                chunks.select(_CHUNK_KEY_COLUMNS).take(row_idx).columns + columns,
                names=names,
            )

    output_schema = (
        f"{_KEY_SCHEMA}, offset int, anchor long, start int, size int, occurrences int"
    )
    return chunks_df.mapInArrow(locate, output_schema)


def _fetch_shared_segments(
    chunks_df: DataFrame, locations_df: DataFrame, part_rows: int
) -> DataFrame:
    """Fetch the bytes of segments with a recurring anchor, in shards of up to about ``part_rows``."""
    shared_anchors_df = (
        locations_df.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("total"),
            ceil(F.count("*") / part_rows).alias("parts"),
        )
        .filter("total > 1")
    )
    salt = pmod(xxhash64(*_CHUNK_KEY_COLUMNS, "start"), col("parts"))
    shard = xxhash64("anchor", salt).alias("shard")
    is_split = expr("parts > 1 AS is_split")
    candidates_df = (
        locations_df.join(shared_anchors_df, "anchor")
        .groupBy(*_CHUNK_KEY_COLUMNS)
        .agg(collect_set(struct(shard, is_split, "start", "size")).alias("segments"))
    )
    segments_df = chunks_df.join(candidates_df, _CHUNK_KEY_COLUMNS).select(
        *_CHUNK_KEY_COLUMNS, "bytes", inline("segments")
    )
    segment_exprs = [
        "offset + start AS offset",
        "substring(bytes, start + 1, size) AS bytes",
    ]
    return segments_df.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "shard", "is_split", *segment_exprs
    )


def _search_block(segments: pa.RecordBatch, window: int) -> list:
    """Find repeats in a block by indexing its distinct segments, weighted by occurrence count."""
    encoded = segments["bytes"].dictionary_encode()
    string_ids = encoded.indices.to_numpy()
    data, bounds = as_bytes(encoded.dictionary)
    class_ids = window_classes(encode_with_terminators(data, bounds), window)

    sizes = np.diff(bounds)
    string_starts = bounds + np.arange(len(bounds))
    is_window = np.zeros(len(class_ids), bool)
    is_window[concat_ranges(string_starts[:-1], sizes - window + 1)] = True
    weights = np.bincount(string_ids).repeat(sizes + 1)
    is_repeated = np.bincount(class_ids, weights)[class_ids] > 1
    is_first = class_ids == np.arange(len(class_ids))

    def mask_to_spans(mask: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the row, start and byte size of each run of flagged windows in the given rows."""
        starts, ends = find_true_runs(mask & is_window)
        run_bounds = np.searchsorted(starts, string_starts)
        selected_ids = string_ids[rows]
        n_runs = np.diff(run_bounds)[selected_ids]
        run_idx = concat_ranges(run_bounds[selected_ids], n_runs)
        row_idx = rows.repeat(n_runs)
        span_sizes = ends[run_idx] - starts[run_idx] + window - 1
        return np.stack(
            [row_idx, starts[run_idx] - string_starts[string_ids[row_idx]], span_sizes]
        )

    unique_rows = np.unique(string_ids, return_index=True)[1]
    is_split = segments["is_split"].to_numpy(zero_copy_only=False)
    repeated_spans = mask_to_spans(is_repeated, np.arange(len(segments)))
    residual_spans = mask_to_spans(is_first, unique_rows[is_split[unique_rows]])
    residual_bytes = [None] * repeated_spans.shape[1] + [
        segments["bytes"][row_idx].as_py()[start : start + size]
        for row_idx, start, size in residual_spans.T
    ]
    row_idx, start, size = np.hstack([repeated_spans, residual_spans])
    offset = segments["offset"].to_numpy()[row_idx] + start
    return [
        *segments.select(DOCUMENT_KEY_COLUMNS).take(row_idx).columns,
        offset,
        size,
        residual_bytes,
    ]


def _merge_spans(repeats_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats_df.selectExpr(
            *DOCUMENT_KEY_COLUMNS, "offset AS start", "offset + size AS end"
        )
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_list("span")).alias("repeated_spans"))
    )
