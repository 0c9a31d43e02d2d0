"""Approximate nearest neighbour search by Euclidean distance, with calibrated recall.

A k-means tree is fitted on a bounded sample and broadcast, and every vector is assigned to a leaf.
Queries probe leaves in best-bin-first order. To calibrate the probe count, a bounded query sample
is searched by brute force over all vectors, and the count is increased until it reaches the target
recall. Queries are then compared with the vectors of their leaves in tiles, so a skewed leaf cannot
overload a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tripcast.llm.batches import broadcast
from tripcast.llm.kernels.kmeans_tree import KMeansTree, nearest_in_block
from tripcast.llm.tiles import assign_tiles, map_tiles
from tripcast.sources.storage import materialize

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, leaf long"
_MIN_SAMPLED_PER_LEAF = 8


@dataclass(frozen=True)
class IndexSettings:
    """Tree parameters and limits on the data collected to the driver or held by a task.

    The tree is fitted on at most ``sample_values`` vector components, which also bounds its size.
    Recall is calibrated on at most ``calibration_queries`` queries. Each tile has about
    ``tile_rows`` queries and the same number of vectors.
    """

    branching: int = 16
    leaf_rows: int = 512
    sample_values: int = 1 << 22
    calibration_queries: int = 256
    tile_rows: int = 1024
    seed: int = 42


class Calibration(NamedTuple):
    """The number of leaves to probe per query and the recall measured against brute force."""

    n_visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A broadcast k-means tree, its vector count per node, and all vectors with their ``leaf``."""

    tree: Broadcast
    leaf_sizes: np.ndarray
    vectors: DataFrame
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors_df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> Self:
        """Build an index from ``vec_id`` and ``embedding``; no other columns are read.

        Rows are dropped if the ID is null, or if the vector is null, empty or all zeros, has a null
        or non-finite component, or differs from the most common length. Rows are deduplicated.
        """
        valid_df = _filter_valid_vectors(vectors_df)
        length_counts_df = valid_df.groupBy(size("embedding").alias("length")).count()
        n_dims, n_rows = length_counts_df.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        valid_df = valid_df.filter(size("embedding") == n_dims)

        sample_size = max(1, settings.sample_values // n_dims)
        points = _to_matrix(
            _sample_by_hash(valid_df, sample_size, n_rows)["embedding"], n_dims
        )
        leaf_points = max(
            settings.leaf_rows * len(points) / max(n_rows, 1), _MIN_SAMPLED_PER_LEAF
        )
        tree = KMeansTree.fit(points, settings.branching, leaf_points, settings.seed)
        tree_bc = broadcast(vectors_df.sparkSession, tree)

        @arrow_udf("long")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree_bc.value.leaves_of(_to_matrix(embeddings, n_dims)))

        indexed_df = materialize(
            valid_df.distinct().withColumn("leaf", assign_leaf("embedding"))
        )
        leaf_counts = indexed_df.groupBy("leaf").count().toArrow()
        leaf_sizes = np.bincount(
            leaf_counts["leaf"], leaf_counts["count"], len(tree.centres)
        )
        return cls(tree_bc, leaf_sizes, indexed_df, settings)

    def search(
        self, queries_df: DataFrame, k: int = 10, target_recall: float = 0.95
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, or all if there are fewer.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact
        distance in double precision. Ties are broken by ascending ``vec_id``. Queries use the same
        schema and validation rules as the indexed rows, and self-matches are excluded by ID. IDs
        should be unique: results for queries that share an ID are ranked together. The result is
        empty if either the index or the query set is empty.
        """
        queries_df = self._fitting(queries_df).distinct()
        n_probes = self.calibrate(queries_df, k, target_recall).n_visits
        tree_bc = self.tree
        leaf_sizes = self.leaf_sizes
        n_dims = self._n_dims

        def select_leaves(query: np.ndarray) -> Iterator[int]:
            n_candidates = 0
            for n_probed, leaf in enumerate(tree_bc.value.best_bin_first(query), 1):
                yield leaf
                n_candidates += leaf_sizes[leaf]
                if n_probed >= n_probes and n_candidates > k:
                    return

        def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, max(1, (1 << 20) // n_probes)):
                leaves = [
                    list(select_leaves(query))
                    for query in _to_matrix(batch["embedding"], n_dims)
                ]
                yield batch.append_column(
                    "leaves", pa.array(leaves, pa.list_(pa.int64()))
                )

        plans_df = queries_df.mapInArrow(
            plan_probes, f"{queries_df.schema.toDDL()}, leaves array<long>"
        )
        probes_df = materialize(plans_df).selectExpr(
            "vec_id", "embedding", "explode(leaves)", "true"
        )
        combined_df = self.vectors.withColumn("is_visitor", lit(False)).union(probes_df)
        tiled_df = assign_tiles(combined_df, "leaf", "vec_id", self.settings.tile_rows)
        candidates_df = map_tiles(
            tiled_df,
            "leaf",
            lambda *sides: _search_block(*sides, n_dims, k),
            _NEIGHBOURS_SCHEMA,
        )
        return _top_k_per_query(candidates_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def calibrate(
        self, queries_df: DataFrame, k: int, target_recall: float
    ) -> Calibration:
        """Increase the probe count until mean recall minus its standard error meets the target."""
        if k < 1 or not 0 < target_recall <= 1:
            raise ValueError(
                f"cannot look for {k} neighbours with a recall of {target_recall}"
            )
        queries_df = self._fitting(queries_df)
        sample = _sample_by_hash(
            queries_df, self.settings.calibration_queries, queries_df.count()
        )
        n_dims = self._n_dims
        tile_rows = self.settings.tile_rows

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, 4 * tile_rows):
                columns = _search_block(sample, batch, n_dims, k)
                yield pa.record_batch(
                    columns, names=["query_id", "vec_id", "score", "leaf"]
                )

        true_leaves = _top_k_per_query(
            self.vectors.mapInArrow(search_exact, _NEIGHBOURS_SCHEMA), k
        )
        true_leaves = dict(
            true_leaves.groupBy("query_id").agg(collect_list("leaf")).collect()
        )
        true_leaf_ranks = []
        for query_id, query in zip(
            sample["vec_id"].to_pylist(), _to_matrix(sample["embedding"], n_dims)
        ):
            if query_id in true_leaves:
                leaf_rank = {
                    leaf: n
                    for n, leaf in enumerate(self.tree.value.best_bin_first(query), 1)
                }
                true_leaf_ranks.append(
                    np.array([leaf_rank[leaf] for leaf in true_leaves[query_id]])
                )

        n_probes = 1
        while true_leaf_ranks:
            recalls = np.array(
                [(ranks <= n_probes).mean() for ranks in true_leaf_ranks]
            )
            if recalls.mean() - recalls.std() / len(recalls) ** 0.5 >= target_recall:
                return Calibration(n_probes, float(recalls.mean()))
            n_probes = ceil(1.1 * n_probes)
        return Calibration(n_probes, 1.0)

    @property
    def _n_dims(self) -> int:
        return self.tree.value.centres.shape[1]

    def _fitting(self, queries_df: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries_df).filter(
            size("embedding") == self._n_dims
        )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    df = vectors_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda v: v != 0)
    )


def _sample_by_hash(df: DataFrame, sample_size: int, n_rows: int) -> pa.RecordBatch:
    """Sample up to ``sample_size`` rows by hash, prefiltering to keep the sort small."""
    row_hash = pmod(xxhash64("vec_id", "embedding"), lit(1 << 60))
    candidates_df = df.filter(
        row_hash < (1 << 60) * (2 * sample_size + 20) / max(n_rows, 1)
    )
    table = candidates_df.orderBy(row_hash).limit(sample_size).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table], names=table.column_names
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(i, max_rows)
        for batch in batches
        for i in range(0, len(batch), max_rows)
    )


def _to_matrix(embeddings: pa.Array, n_dims: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, n_dims)


def _search_block(
    queries: pa.RecordBatch, vectors: pa.RecordBatch, n_dims: int, k: int
) -> list:
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    matrices = (_to_matrix(batch["embedding"], n_dims) for batch in (queries, vectors))
    query_idx, vec_idx, distances = nearest_in_block(
        next(matrices), query_ids, next(matrices), vec_ids, k
    )
    return [
        query_ids[query_idx],
        vec_ids[vec_idx],
        distances,
        vectors["leaf"].take(vec_idx),
    ]


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per query. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.withColumn("rank", rank).filter(col("rank") <= k)
