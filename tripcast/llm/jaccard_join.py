"""Cluster documents by the exact Jaccard similarity of their word shingles.

Similar sets share a prefix token under any global token ordering. Following Rong et al. (2013),
the first ordering partitions candidates across the cluster, and a candidate must also pass the
prefix filter of every additional ordering before its overlap is computed.

1. Count words and shingles in a fixed number of hashed counters, so that rare tokens sort first.
2. Deduplicate identical texts into one node and bucket the nodes by prefix token. Set sizes, token
   positions and shared token counts give an upper bound on overlap, which prunes false candidates.
3. Compare each member with its bucket's pivot, which merges a group of near-duplicates in linear
   time. Then compare all pairs that are still in different components, so no match is missed.

Candidate pairs are never materialised as rows. Each node is a resident of one home group, its
largest bucket, and its candidates are replicated to that group as visitors. Groups are processed
in tiles of bounded size, each returning only a spanning forest of its edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    exp,
    expr,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from tripcast.llm.batches import broadcast, convert_columns, slice_by_size
from tripcast.llm.components import EDGE_SCHEMA, connected_components
from tripcast.llm.kernels.arrays import run_bounds
from tripcast.llm.kernels.graphs import contract_edges
from tripcast.llm.kernels.hashing import split_words
from tripcast.llm.kernels.shingles import (
    TokenSets,
    TokenOrder,
    counter_index,
    meets_jaccard_threshold,
    shingle_hashes,
    similar_pairs,
)
from tripcast.llm.staging import StagingDirectory
from tripcast.llm.tiles import assign_tiles, map_tiles

_COUNTERS_PER_ROW = 1 << 13
_SMALL_BUCKET_SIZE = 64
_MEMBER_COLUMNS = ("node", "size", "rest", "reach")
_ASSIGNMENT_SCHEMA = (
    "home long, node long, size long, component long, is_visitor boolean"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and tuning parameters for the similarity join.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. The other settings only affect performance: ``n_orders`` prefix
    filters are intersected, ``n_counters`` hashed counters (one byte each, broadcast) rank the
    tokens, and each side of a tile holds about ``tile_nodes`` short texts, or fewer long ones.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    n_counters: int = 1 << 20
    tile_nodes: int = 1024

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(f"threshold cannot be {self.threshold}")
        if min(self.shingle_words, self.n_orders, self.n_counters, self.tile_nodes) < 1:
            raise ValueError(f"sizes and counts must be positive: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(str(self.threshold)).limit_denominator(10**9)


def similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the
    shingle length has one shingle. Components are the connected components of the match graph,
    identified by their minimum ``doc_id``. Null and blank texts have no shingles and are
    singletons. Long texts are not truncated. Duplicate rows are each counted and returned. A row
    with a null id matches like any other but is ignored when choosing the component id. Empty
    input gives empty output. Only ``doc_id`` and ``text`` are read.
    """
    with StagingDirectory(docs.sparkSession) as staging:
        rows, components = _compute_components(docs, config, staging)
        return staging.keep(
            rows.join(components, "digest", "left").selectExpr(
                "doc_id",
                "size AS n_shingles",
                "if(size > 0, component_id, doc_id) AS component_id",
                "if(size > 0, component_size, 1) AS component_size",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``similarity_components``.

    The row with the minimum ``doc_id`` is kept (nulls last). Rows without words are always kept.
    """
    with StagingDirectory(docs.sparkSession) as staging:
        rows, components = _compute_components(docs, config, staging)
        key_counts = rows.groupBy("digest", "doc_id").agg(count("*").alias("n_alike"))
        duplicate_keys = staging.keep(
            key_counts.join(components.filter("component_size > 1"), "digest")
            .withColumn("leads", expr("leads AND doc_id <=> component_id"))
            .filter("NOT leads OR n_alike > 1")
            .select(struct("digest", "doc_id").alias("key"), "leads")
        )
    key = struct(_text_digest(), col("doc_id").cast("long").alias("doc_id"))
    keyed = docs.select(struct("*").alias("row"), key.alias("key"))
    deduped = keyed.join(duplicate_keys, "key", "anti")
    # The anti join also drops canonical rows that have exact duplicates, so add one copy back.
    if not (canonical_keys := duplicate_keys.filter("leads")).isEmpty():
        deduped = deduped.union(
            keyed.join(canonical_keys, "key", "semi").dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _compute_components(
    docs: DataFrame, config: SimilarityConfig, staging: StagingDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id, digest and set size, and the component of each digest with shingles."""
    docs = docs.select(
        col("doc_id").cast("long"), _text_digest(), col("text").cast("string")
    )
    token_order = broadcast(docs.sparkSession, _fit_token_order(docs, config))
    rows = staging.stage(_with_prefixes(docs, token_order, config))
    agg_exprs = ["min(node) AS node", "min(doc_id) AS doc_id", "count(*) AS n_rows"]
    nodes = staging.stage(
        rows.filter("size > 0")
        .groupBy("digest", "size")
        .agg(*map(expr, agg_exprs), first("prefix").alias("prefix"))
    )
    postings = staging.stage(_shared_postings(nodes))
    pruned = staging.stage(_prune_postings(postings, config))
    members = staging.stage(_with_pivots_and_home_groups(pruned))
    texts = staging.stage(
        _get_node_texts(docs, nodes.join(pruned.select("node"), "node", "semi"))
    )

    def find_edges(assignments: DataFrame) -> DataFrame:
        assignments = staging.stage(assignments.distinct())
        return staging.stage(
            _verify_candidates(assignments, texts, token_order, config)
        )

    roots = connected_components(find_edges(_assign_pivots(members, config)), staging)
    remaining_edges = find_edges(
        _assign_remaining_pairs(members, roots, config, staging)
    )
    roots = connected_components(roots.union(remaining_edges), staging)

    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = node_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"),
        F.sum("n_rows").alias("component_size"),
        min_by("digest", struct(isnull("doc_id"), "doc_id", "digest")).alias("leader"),
    )
    digest_components = node_roots.join(components, "root").selectExpr(
        "digest", "component_id", "component_size", "digest = leader AS leads"
    )
    return rows.select("doc_id", "digest", "size"), digest_components


def _text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 of ``text``, treating null as an empty string."""
    sha256_hex = sha2(coalesce(col("text").cast("string"), lit("")), 256)
    return unhex(substring(sha256_hex, 1, 32)).alias("digest")


def _fit_token_order(docs: DataFrame, config: SimilarityConfig) -> TokenOrder:
    """Order tokens by word and shingle counts, merged by counter row on the executors."""
    shingle_words = config.shingle_words
    n_counters = config.n_counters
    n_rows = -(-2 * n_counters // _COUNTERS_PER_ROW)
    schema = "row long, columns binary, counts binary"

    def encode_sparse(rows) -> Iterator[pa.RecordBatch]:
        indexed = (
            (row, counts, np.flatnonzero(counts).astype(np.uint16))
            for row, counts in rows
        )
        packed = [
            {
                "row": row,
                "columns": columns.tobytes(),
                "counts": counts[columns].tobytes(),
            }
            for row, counts, columns in indexed
            if len(columns)
        ]
        if packed:
            yield pa.RecordBatch.from_pylist(packed)

    def sum_counts(packed_rows) -> dict[int, np.ndarray]:
        totals = {}
        for packed in packed_rows:
            total = totals.setdefault(
                packed["row"], np.zeros(_COUNTERS_PER_ROW, np.float32)
            )
            columns = np.frombuffer(packed["columns"], np.uint16)
            total[columns] += np.frombuffer(packed["counts"], np.float32)
        return totals

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_rows * _COUNTERS_PER_ROW, np.float32)
        for texts in (
            batch["text"][part]
            for batch in batches
            for part in slice_by_size(batch["text"])
        ):
            words = split_words(texts)
            np.add.at(counts, counter_index(words.hashes, n_counters), np.float32(1))
            shingle_indices = counter_index(
                shingle_hashes(words, shingle_words)[0], n_counters
            )
            np.add.at(counts, n_counters + shingle_indices, np.float32(1))
        return encode_sparse(enumerate(counts.reshape(n_rows, -1)))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_sparse(
            sum_counts(row for batch in batches for row in batch.to_pylist()).items()
        )

    partial_counts = (
        docs.select("text").mapInArrow(count_tokens, schema).repartition("row")
    )
    counts = np.zeros((n_rows, _COUNTERS_PER_ROW), np.float32)
    for row, total in sum_counts(
        partial_counts.mapInArrow(merge_counts, schema).collect()
    ).items():
        counts[row] = total
    return TokenOrder.from_counts(*counts.ravel()[: 2 * n_counters].reshape(2, -1))


def _with_prefixes(
    docs: DataFrame, token_order: Broadcast, config: SimilarityConfig
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size`` and ``prefix``, and add a ``node`` id."""

    def compute_prefixes(texts: pa.Array) -> list:
        token_sets = token_order.value.sets(split_words(texts), config.shingle_words)
        tokens, bounds = token_sets.prefixes(config.ratio)
        return [
            token_sets.sizes,
            pa.ListArray.from_arrays(bounds, tokens.view(np.int64)),
        ]

    rows = convert_columns(
        docs, ["text"], compute_prefixes, "size long, prefix array<long>"
    )
    return rows.withColumn("node", monotonically_increasing_id())


def _shared_postings(nodes: DataFrame) -> DataFrame:
    """Return postings, with position and bucket size, for tokens in more than one prefix."""
    postings = nodes.selectExpr(
        "node",
        "size",
        "size - size(prefix) AS suffix",
        "posexplode(prefix) AS (position, token)",
    )
    buckets = postings.groupBy("token").agg(count("*").alias("n_members"))
    return postings.join(buckets.filter("n_members > 1"), "token")


def _prune_postings(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add two upper bounds on overlap, and drop members of small buckets that have no candidate.

    ``rest`` counts the tokens from the bucket's token onwards, and bounds an overlap that starts
    at that token. ``reach`` counts all tokens except prefix tokens found in no other prefix. It
    bounds the overlap for whichever of two sets has the prefix that ends first in token order.
    """
    overlap_bounds = postings.groupBy("node").agg(
        expr("max(suffix) + count(*) AS reach")
    )
    member_struct = expr("struct(node, size, size - position AS rest, reach)")
    is_large = col("n_members") > _SMALL_BUCKET_SIZE

    def may_have_match(member: Column) -> Column:
        return is_large | exists(
            "members", lambda other: _is_candidate_pair(member, other, config)
        )

    return (
        postings.join(overlap_bounds, "node")
        .groupBy("token", "n_members", when(is_large, col("node")))
        .agg(collect_list(member_struct).alias("members"))
        .select("token", "n_members", inline(F.filter("members", may_have_match)))
    )


def _is_candidate_pair(left: Column, right: Column, config: SimilarityConfig) -> Column:
    max_overlap = least(
        left["rest"], right["rest"], greatest(left["reach"], right["reach"])
    )
    may_match = meets_jaccard_threshold(
        max_overlap, left["size"], right["size"], config.ratio
    )
    return may_match & (left["node"] != right["node"])


def _with_pivots_and_home_groups(members: DataFrame) -> DataFrame:
    """Add each node's ``home`` group and each bucket's ``pivot``.

    The pivot is close to the bucket's geometric mean set size and has few tokens rarer than the
    bucket's, as is typical of the original in a group of near-duplicates.
    """
    mean_sizes = members.groupBy("token").agg(exp(avg(log("size"))).alias("usual_size"))
    largest_bucket = max_by("token", struct("n_members", "token"))
    home_groups = members.groupBy("node").agg(largest_bucket.alias("home"))
    # Joining on node between the token joins means no task has to hold a whole bucket.
    enriched = members.join(mean_sizes, "token").join(home_groups, "node")
    sort_key = struct(expr("size - rest + abs(size - usual_size)"), "node")
    pivots = enriched.groupBy("token").agg(
        min_by(struct(*_MEMBER_COLUMNS), sort_key).alias("pivot")
    )
    return enriched.join(pivots, "token").select(
        "token", *_MEMBER_COLUMNS, "home", "pivot"
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    distinct_texts = docs.select("digest", "text").dropDuplicates(["digest"])
    return distinct_texts.join(nodes, "digest").select("node", "text")


def _assign_pivots(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each candidate member-pivot pair to the member's home group."""
    is_candidate = _is_candidate_pair(struct(*_MEMBER_COLUMNS), col("pivot"), config)
    stack_expr = "stack(2, node, size, false, pivot.node, pivot.size, true) AS (node, size, is_visitor)"
    assignments = members.filter(is_candidate).selectExpr("home", stack_expr)
    return assignments.withColumn("component", col("node"))


def _assign_remaining_pairs(
    members: DataFrame,
    roots: DataFrame,
    config: SimilarityConfig,
    staging: StagingDirectory,
) -> DataFrame:
    """Assign each bucket's remaining cross-component candidate pairs to home groups.

    Only nodes outside the bucket's largest component are replicated as visitors.
    """
    non_pivots = (
        members.filter("node != pivot.node")
        .join(roots, "node", "left")
        .selectExpr("token", *_MEMBER_COLUMNS, "home", "nvl(root, node) AS component")
    )
    largest_component = max_by("component", struct("count", "component"))
    unresolved_buckets = (
        non_pivots.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(largest_component.alias("largest"), count("*").alias("n_components"))
        .filter("n_components > 1")
        .select("token", "largest")
    )
    join_sides = staging.stage(
        non_pivots.join(unresolved_buckets, "token")
        .withColumn("is_visitor", expr("explode(array(false, true))"))
        .filter("NOT is_visitor OR component != largest")
    )
    tiled = assign_tiles(join_sides, "token", "node", config.tile_nodes)
    return map_tiles(
        tiled,
        "token",
        partial(_assign_candidates, ratio=config.ratio),
        _ASSIGNMENT_SCHEMA,
    )


def _assign_candidates(
    visitors: pa.RecordBatch, residents: pa.RecordBatch, ratio: Fraction
) -> list:
    """Assign residents with a candidate to their home group, and their visitors once per group."""
    residents = residents.sort_by("home")
    left = {
        name: visitors[name].to_numpy()[:, None]
        for name in (*_MEMBER_COLUMNS, "component")
    }
    right = {name: residents[name].to_numpy() for name in (*left, "largest", "home")}
    is_eligible = (left["component"] < right["component"]) | (
        right["component"] == right["largest"]
    )
    max_reach = np.maximum(left["reach"], right["reach"])
    max_overlap = np.minimum(np.minimum(left["rest"], right["rest"]), max_reach)
    candidates = is_eligible & meets_jaccard_threshold(
        max_overlap, left["size"], right["size"], ratio
    )

    group_starts = run_bounds(right["home"])[:-1]
    visitor_idx, group_idx = np.nonzero(
        np.logical_or.reduceat(candidates, group_starts, axis=1)
    )
    resident_idx = np.flatnonzero(candidates.any(axis=0))
    assigned = pa.concat_batches(
        [visitors.take(visitor_idx), residents.take(resident_idx)]
    )
    home_groups = right["home"][np.concatenate([group_starts[group_idx], resident_idx])]
    is_visitor = np.arange(len(assigned)) < len(visitor_idx)
    return [
        home_groups,
        assigned["node"],
        assigned["size"],
        assigned["component"],
        is_visitor,
    ]


def _verify_candidates(
    assignments: DataFrame,
    texts: DataFrame,
    token_order: Broadcast,
    config: SimilarityConfig,
) -> DataFrame:
    """Compare visitors with residents per home group; return edges between matching components."""

    def build_token_sets(batch: pa.RecordBatch) -> TokenSets:
        blocks = (
            split_words(batch["text"][part]) for part in slice_by_size(batch["text"])
        )
        return TokenSets.joined(
            [token_order.value.sets(words, config.shingle_words) for words in blocks]
        )

    def join_tile(visitors: pa.RecordBatch, residents: pa.RecordBatch) -> list:
        left_ids = visitors["component"].to_numpy()
        right_ids = residents["component"].to_numpy()
        token_sets = map(build_token_sets, (visitors, residents))
        pair_mask = left_ids[:, None] != right_ids
        left, right = similar_pairs(
            *token_sets, pair_mask, config.ratio, config.n_orders
        ).nonzero()
        return contract_edges(left_ids[left], right_ids[right])

    weight = 1 + col("size") / 512
    tiled = assign_tiles(assignments, "home", "node", config.tile_nodes, weight)
    return map_tiles(tiled.join(texts, "node"), "home", join_tile, EDGE_SCHEMA)
