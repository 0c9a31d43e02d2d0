"""Distributed connected components using alternating star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tripcast.llm.kernels.graphs import contract_edges
from tripcast.llm.staging import StagingDirectory

EDGE_SCHEMA = "node long, root long"
EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, staging_dir: StagingDirectory, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` is a materialized, undirected edge list with the same two columns. Tasks contract
    ``block_links`` edges at a time, which also prunes high-degree nodes' edges before the shuffle.
    """
    n_blocks = max(1, ceil(edges.count() / block_links))
    edges = staging_dir.stage(_contract_blocks(edges.coalesce(n_blocks), block_links))
    while not _is_star_forest(edges):
        contracted_df = _contract_blocks(_large_star(edges), block_links)
        partitioned_df = contracted_df.repartition("node").sortWithinPartitions("node")
        edges = staging_dir.stage(_contract_blocks(partitioned_df, block_links))
    return edges


def _contract_blocks(edges: DataFrame, block_links: int) -> DataFrame:
    def contract_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            np.asarray(column) for column in pa.concat_batches(batches).columns
        )
        return pa.record_batch(contract_edges(*endpoints), names=["node", "root"])

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_links:
                yield contract_block(block)
                block = []
        if block:
            yield contract_block(block)

    return edges.select("node", "root").mapInArrow(contract_partition, EDGE_SCHEMA)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest root, if it has one."""
    min_roots = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined_df = edges.withColumnRenamed("root", "via").join(min_roots, "via", "left")
    return joined_df.select("node", coalesce("least", "via").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(has_root) AND count(*) > 1 AS is_inner")
    )
    return degrees.filter("is_inner").count() == 0
