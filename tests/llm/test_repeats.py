"""Tests for repeated passage detection against a brute-force sliding-window count."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, get_shared_data_dir
from tripcast.llm import jobs, repeats
from tripcast.llm.kernels import burrows_wheeler
from tripcast.llm.kernels.arrays import as_bytes
from tripcast.llm.kernels.minimizers import split_into_segments

PROPERTY_TEST_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def repeated_spans(texts, size):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + size] for data in encoded for i in range(len(data) - size + 1)
    )
    result = []
    for data in encoded:
        spans = []
        for i in range(len(data) - size + 1):
            if counts[data[i : i + size]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + size))
        result.append(tuple(spans))
    return result


def assert_matches_reference(spark, rows, min_bytes):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "id_key", "bytes", "repeated_spans"
    )
    result = repeats.with_repeated_spans(docs_df, min_bytes).collect()
    expected = zip(rows, repeated_spans([text for _, text in rows], min_bytes))
    actual = (
        ((row.doc_id, row.text), tuple(map(tuple, row.repeated_spans)))
        for row in result
    )
    assert Counter(actual) == Counter(expected)
    assert {(row.id_key, row["bytes"], row["odd.name"]) for row in result} <= {
        ("clutter",) * 3
    }


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=5), st.integers(1, 12)
)
def test_bounded_common_prefixes_match_brute_force(texts, limit):
    symbols = burrows_wheeler.encode_with_terminators(*as_bytes(pa.array(texts)))
    offsets = burrows_wheeler.suffix_array(symbols)
    suffixes = [symbols[start:].tolist() for start in offsets]
    expected = [0] + [
        min(len(commonprefix(pair)), limit) for pair in zip(suffixes, suffixes[1:])
    ]
    assert suffixes == sorted(suffixes)
    assert (
        list(burrows_wheeler.bounded_common_prefixes(symbols[offsets - 1], limit))
        == expected
    )


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(st.text("ab", min_size=8, max_size=60), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_size
):
    positions, anchors = [], {}
    for row, anchor, start, size, _ in zip(
        *split_into_segments(pa.array(texts), 8, anchor_size, seed=0)
    ):
        assert size < 3 * 8
        for i in range(start, start + size - 7):
            positions.append((row, i))
            assert anchors.setdefault(texts[row][i : i + 8], anchor) == anchor
    assert positions == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 7)
    ]


def test_repeated_spans_match_reference_on_edge_cases(spark):
    rng = Random(1)
    shared_passage = generate_text(rng, 30)
    repeated_passage = generate_text(rng, 20)
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 40),
        (4, "y" * 41),
        (5, "ab" * 500),
        (6, f"{repeated_passage} | {repeated_passage}"),
        (7, f"{generate_text(rng, 30_000)}{shared_passage}"),
        (None, f"{shared_passage}!"),
        (None, generate_text(rng, 40)),
        (0, generate_text(rng, 40)),
        (8, f"<{shared_passage[:20]}>{generate_text(rng, 20)}"),
        (8, f"\U0001f30d{shared_passage[5:70]}\U0001f30d"),
        *[(9, generate_text(rng, 25))] * 2,
    ]
    assert_matches_reference(spark, rows, 40)


def test_detects_frequent_passages_split_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_SYMBOLS", 6 * 24 * 32)
    monkeypatch.setattr(repeats, "_PIECE_WINDOWS", 50)
    rng = Random(2)

    def generate_noise(size):
        return "".join(rng.choices("abc", k=size))

    texts = [
        f"{generate_noise(30)}a frequent phrase{generate_noise(30)}" for _ in range(150)
    ]
    texts += [
        f"{generate_noise(9)}a passage that many of the texts share{generate_noise(9)}"
        for _ in range(50)
    ]
    assert_matches_reference(
        spark, list(enumerate(texts + [generate_noise(80)] * 60)), 24
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 40)


def test_remove_repeats_preserves_utf8_character_boundaries(spark):
    # The characters before the repeat share trailing bytes, and those after it share leading bytes.
    texts = [
        "1\U0001f30d repeated \U0001f30d1",
        "2\U0002f30d repeated \U0001f30e2",
        None,
        "kept",
    ]
    result = (
        repeats.remove_repeats(create_documents_df(spark, texts), 10)
        .orderBy("doc_id")
        .collect()
    )
    expected = ["1\U0001f30d\U0001f30d1", "2\U0002f30d\U0001f30e2", None, "kept"]
    assert [row.text for row in result] == expected


def test_rejects_invalid_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        repeats.with_repeated_spans(create_documents_df(spark, []), 0)


def test_repeated_passages_report_matches_reference(spark):
    rows = read_rows(get_shared_data_dir("sf0.001"), "documents")
    expected = set()
    for row, spans in zip(rows, repeated_spans([row["text"] for row in rows], 400)):
        data = np.frombuffer(row["text"].encode(), np.uint8)
        deduplicated = np.delete(
            data, [i for span in spans for i in range(*span)]
        ).tobytes()
        counts = len(data), len(data) - len(deduplicated), len(spans)
        expected.add((row["doc_id"], *counts, sha256(deduplicated).hexdigest()))
    assert (
        set(jobs.repeated_passages(spark, get_shared_data_dir("sf0.001")).collect())
        == expected
    )
