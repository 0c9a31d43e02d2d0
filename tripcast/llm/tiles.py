"""Skew-safe pairing of two sides of a group, using bounded-size tiles regardless of group size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, when

from tripcast.llm.batches import map_groups


def assign_tiles(
    df: DataFrame, group_col: str, hash_col: str, limit: int, weight: Column | int = 1
) -> DataFrame:
    """Add ``tile``, replicating rows so each visitor-resident pair in a group shares one tile.

    The boolean ``is_visitor`` column identifies a row's side. Each side of a group is bucketed by
    a hash of ``hash_col``, with a total weight of at most roughly ``limit`` per bucket. A tile
    pairs one bucket from each side. Groups missing either side are dropped.
    """
    is_visitor = col("is_visitor")
    bucket_counts = (
        df.groupBy(group_col)
        .agg(
            ceil(F.sum(when(is_visitor, weight)) / limit).alias("visitor_parts"),
            ceil(F.sum(when(~is_visitor, weight)) / limit).alias("resident_parts"),
        )
        .dropna()
    )
    own_bucket_expr = (
        f"pmod(xxhash64({hash_col}), if(is_visitor, visitor_parts, resident_parts))"
    )
    other_buckets_expr = (
        "explode(sequence(0, if(is_visitor, resident_parts, visitor_parts) - 1))"
    )
    tile_expr = (
        "if(is_visitor, own * resident_parts + other, other * resident_parts + own)"
    )
    return (
        df.join(bucket_counts, group_col)
        .selectExpr("*", f"{own_bucket_expr} AS own", f"{other_buckets_expr} AS other")
        .selectExpr(*df.columns, f"{tile_expr} AS tile")
    )


def map_tiles(
    tiled_df: DataFrame,
    group_col: str,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile's visitor and resident rows to produce the ``schema`` columns."""

    def process_tile(tile: pa.RecordBatch) -> Sequence | None:
        is_visitor = tile["is_visitor"]
        if not 0 < is_visitor.true_count < len(tile):
            return None
        return func(tile.filter(is_visitor), tile.filter(pc.invert(is_visitor)))

    return map_groups(tiled_df, [group_col, "tile"], process_tile, schema)
