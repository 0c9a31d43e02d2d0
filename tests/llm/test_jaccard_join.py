"""Tests for similarity components against a brute-force all-pairs reference."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_df, get_shared_data_dir
from tripcast.llm import jobs, jobs_sql
from tripcast.llm.components import EDGE_SCHEMA, connected_components
from tripcast.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_components,
)
from tripcast.llm.kernels.hashing import split_words
from tripcast.llm.kernels.shingles import TokenOrder, similar_pairs
from tripcast.llm.staging import StagingDirectory
from tripcast.llm.tiles import assign_tiles


def shingles(text, n):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def are_similar(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def reference_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components = [
                merged if node in merged else component
                for node, component in enumerate(components)
            ]
    return components


def assert_matches_reference(spark, rows, config):
    shingle_sets = [shingles(text, config.shingle_words) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if are_similar(shingle_sets[a], shingle_sets[b], config.threshold)
    ]
    expected = [
        (
            doc_id,
            len(shingle_set),
            min({rows[node][0] for node in component} - {None}, default=None),
            len(component),
        )
        for (doc_id, _), shingle_set, component in zip(
            rows, shingle_sets, reference_components(len(rows), edges)
        )
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "digest", "size", "node", "component_id"
    )
    assert Counter(similarity_components(docs, config).collect()) == Counter(expected)


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return edited


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aAbÉ \n", max_size=25), min_size=1, max_size=6),
    st.integers(1, 3),
    st.sampled_from([0.25, 0.5, 0.9, 1]),
)
def test_token_order_filtering_has_no_false_negatives(texts, n, threshold):
    order = TokenOrder.from_counts(np.arange(7.0) ** 3, np.arange(7.0) ** 5)
    shingle_sets = order.sets(split_words(pa.array(texts)), n)
    reference_sets = [shingles(text, n) for text in texts]
    matches = similar_pairs(
        shingle_sets, shingle_sets, np.True_, Fraction(str(threshold)), n_orders=4
    )
    assert shingle_sets.sizes.tolist() == list(map(len, reference_sets))
    assert matches.tolist() == [
        [are_similar(a, b, threshold) for b in reference_sets] for a in reference_sets
    ]


def test_edge_case_components_match_reference(spark):
    rng = Random(1)
    short_doc = words(rng, 12)
    long_doc = words(rng, 40_000)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \n\t")],
        *[(5, "One two"), (6, "one\vTWO "), (7, "one"), (8, "É"), (9, "é")],
        *[
            (10, " ".join(short_doc)),
            (11, " ".join(short_doc[:11])),
            (12, " ".join(short_doc[2:])),
        ],
        *[
            (13, " ".join(long_doc)),
            (-14, " ".join(apply_random_edits(rng, long_doc, 200))),
        ],
        (15, " ".join(long_doc[:30_000] + words(rng, 10_000))),
        *[(16, "the same row twice")] * 2,
        *[(16, generate_text(rng, 9)), (None, "one"), (None, generate_text(rng, 9))],
    ]
    assert_matches_reference(spark, rows, SimilarityConfig(3, 0.9))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9, tile_nodes=16),
        SimilarityConfig(5, 0.8, n_counters=1, tile_nodes=8),
    ],
    ids=["informed order", "blind order"],
)
def test_large_components_and_chains_near_threshold_match_reference(spark, similarity):
    rng = Random(2)
    base_doc = words(rng, 90)
    passage = words(rng, 40)
    chain = [words(rng, 70)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = chain + [
        apply_random_edits(rng, base_doc, rng.randint(1, 3)) for _ in range(150)
    ]
    texts += [passage + words(rng, rng.randint(1, 9)) for _ in range(80)]
    rng.shuffle(texts)
    assert_matches_reference(spark, list(enumerate(map(" ".join, texts))), similarity)


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], SimilarityConfig())


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(Random(3), 60)
    rows = [
        (5, text),
        (None, text),
        *[(2, f"{text} more")] * 2,
        (7, "alone"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + [(None, "twins")] * 2),
        "digest",
        "row",
        "leads",
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, 7, 8, 9, None]
    )


def test_components_are_found_across_blocks(spark):
    rng = Random(4)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((99, node) for node in range(50, 99)), (45, 45)]
    rng.shuffle(edges)
    with StagingDirectory(spark) as staging:
        edges_df = staging.stage(create_df(spark, edges, EDGE_SCHEMA))
        roots = dict(connected_components(edges_df, staging, block_links=10).collect())
    expected_roots = map(min, reference_components(100, edges))
    assert roots == {
        node: root for node, root in enumerate(expected_roots) if node != root
    }


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    df = spark.range(300).selectExpr(
        "int(id = 0) AS team", "id", "id % 3 = 0 AS is_visitor"
    )
    tiles = {}
    for row in assign_tiles(df, "team", "id", limit=20).collect():
        tiles.setdefault(row.tile, ([], []))[row.is_visitor].append(row.id)
    pairs = [pair for tile in tiles.values() for pair in product(*tile)]
    assert len(pairs) == len(set(pairs)) == 99 * 200
    assert max(len(side) for tile in tiles.values() for side in tile) < 40


def test_report_matches_reference_sql(spark):
    data_dir = get_shared_data_dir("sf0.01")
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    expected = run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, documents=docs)
    assert_same_rows(jobs.near_duplicate_groups(spark, data_dir).toArrow(), expected)
