"""Tests for benchmark overlap detection against hand-computed cases and the reference SQL."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, transform

from tests.llm.support import (
    create_documents_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    get_shared_data_dir,
)
from tripcast.llm import decontamination, jobs, jobs_sql

BENCHMARK_ITEMS = [
    (10, "One two three four five"),
    (9, "two, THREE! four"),
    (8, "Été"),
    (7, None),
    (6, "?!"),
]
BENCHMARK_ITEMS += [(None, "no id"), BENCHMARK_ITEMS[0]]
DOCUMENT_ROWS = [
    (1, "Say: one-two\nthree; four. Done"),
    (2, "été ÉTÉ one two four"),
    *[(3, "Été")] * 2,
    (3, "three four"),
    (None, "there is no id"),
    (5, None),
    (6, f"{generate_text(Random(1), 50_000)} three four five"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(
        create_df(spark, BENCHMARK_ITEMS, "item_id long, text string"), "words", "hash"
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        create_documents_df(spark, DOCUMENT_ROWS),
        "words",
        "position",
        "hit_spans",
        "text_key",
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 400], ids=["one part", "several parts"])
def test_ngrams_and_short_items_match_whole_words(docs, benchmark, max_bytes):
    report_rows = decontamination.find_contamination(
        docs, benchmark, 3, max_bytes
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in report_rows
    ) == {
        (1, 6, 4, 9, 10): 1,
        (2, 5, 0): 1,
        (3, 1, 1, 8): 2,
        (3, 2, 0): 1,
        (None, 4, 2): 1,
        (5, 0, 0): 1,
        (6, 50_003, 3, 10): 1,
    }


def test_hash_collision_is_not_a_match(spark, benchmark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_word_hashes", lambda words: transform(words, length)
    )
    docs = create_documents_df(spark, ["six ten eight", "one two three"])
    report_df = decontamination.find_contamination(docs, benchmark, 3)
    assert dict(report_df.select("doc_id", "n_hit").collect()) == {0: 0, 1: 3}


def test_drops_contaminated_documents_and_preserves_clean_ones(docs, benchmark):
    clean_df = decontamination.drop_contaminated(docs, benchmark, 3)
    assert clean_df.columns == docs.columns
    assert {row[:2] for row in clean_df.collect()} == {
        DOCUMENT_ROWS[1],
        DOCUMENT_ROWS[4],
        DOCUMENT_ROWS[6],
    }


def test_removes_contaminated_spans_from_original_text(docs, benchmark):
    cleaned_rows = decontamination.remove_contaminated_spans(
        docs, benchmark, 3
    ).collect()
    long_text = DOCUMENT_ROWS[-1][1].removesuffix("three four five")
    expected = [
        "Say: Done",
        DOCUMENT_ROWS[1][1],
        "",
        "",
        "three four",
        "there is ",
        None,
        long_text,
    ]
    assert Counter(row.text for row in cleaned_rows) == Counter(expected)


def test_empty_inputs_produce_no_matches(docs, benchmark):
    report_rows = decontamination.find_contamination(docs, benchmark.limit(0)).collect()
    assert [row.n_hit for row in report_rows] == [0] * len(DOCUMENT_ROWS)
    assert not decontamination.find_contamination(docs.limit(0), benchmark).collect()


def test_report_matches_reference_sql_without_python_udfs(spark):
    data_dir = get_shared_data_dir("sf0.001")
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    report_df = jobs.benchmark_overlap(spark, data_dir)
    plan = get_physical_plan(report_df)
    assert (plan.count("FileScan"), plan.count("BroadcastHashJoin")) == (1, 1)
    assert "Python" not in plan and "Arrow" not in plan
    assert_same_rows(report_df.toArrow(), run_sql(jobs_sql.BENCHMARK_OVERLAP, **tables))
