"""Tests for column expressions against hand-computed expected values."""

import csv
from datetime import date
from io import StringIO
from random import Random

import pytest
from pyspark.sql.functions import col, lit, sort_array

from tests.support import create_df, sparse
from tripcast.functions import (
    cleaning,
    constants,
    csv_fields,
    dates,
    recoding,
    scores,
    vectors,
)


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = create_df(spark, [(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_invalid_ages_are_imputed_before_capping(apply):
    ages = [None, 14, 15, 79, 80, 109, 110, 2014]
    assert apply(cleaning.filled_age, "double", ages) == [
        34,
        34,
        15,
        79,
        80,
        80,
        34,
        34,
    ]


def test_booked_flag_is_zero_only_for_ndf(apply):
    assert apply(cleaning.booked_flag, "string", ["NDF", "US", None]) == [0, 1, 1]


def test_recoding_requires_exact_match(apply):
    devices = ["Chromebook", "iPodtouch", "-unknown-", "iphone", None]
    browsers = ["Chrome", "Opera", "Safari ", "-unknown-"]
    expected_classes = ["Desktop", "Phone", "other", None, None]
    assert apply(recoding.device_class, "string", devices) == expected_classes
    assert apply(recoding.browser_group, "string", browsers) == [
        "Chrome",
        "other",
        None,
        None,
    ]
    assert apply(recoding.provider_group, "string", ["bing", "vast"]) == [
        "bing",
        "minority",
    ]


def test_age_buckets_round_down(apply):
    buckets = apply(recoding.age_bucket, "double", [34.9, 35, 99.5, 100, None])
    assert buckets == ["30-34", "35-39", "95-99", "100+", None]


def test_parse_compact_date_returns_null_for_truncated_or_invalid_dates(apply):
    timestamps = [
        20100101215619,
        20120229,
        20130229000000,
        2014031,
        0,
        -20140101000000,
        None,
    ]
    expected = [date(2010, 1, 1), date(2012, 2, 29)] + [None] * 5
    assert apply(dates.parse_compact_date, "bigint", timestamps) == expected


def test_parse_iso_date_requires_strict_format(apply):
    texts = [
        "2014-02-28",
        "2014-02-30",
        "2014-2-3",
        "2014",
        "2014-02-28 ",
        "2014-02-28\n",
    ]
    assert (
        apply(dates.parse_iso_date, "string", texts) == [date(2014, 2, 28)] + [None] * 5
    )


def test_csv_fields_are_split_and_unquoted(apply):
    # The last three lines are intentionally malformed.
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","","say ""hi""",c\\': ["a,b", "", 'say "hi"', "c\\"],
        '"open,b': None,
        '"a"b,c': None,
        'a"b,c': None,
    }
    assert apply(csv_fields.split_fields, "string", cases) == list(cases.values())


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip(apply, quoting):
    rng = Random(0)
    records = [
        [
            "".join(rng.choices('a ,"\\é\U0001f30d', k=rng.randrange(5)))
            for _ in range(4)
        ]
        for _ in range(500)
    ]
    records.append(['"' * 20_000, "," * 20_000])
    buffer = StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        apply(csv_fields.split_fields, "string", buffer.getvalue().splitlines())
        == records
    )


def test_predictions_and_rankings_break_ties_in_opposite_directions(apply):
    tied = [[0.1, 0.4, 0.4, 0.1]]
    assert apply(scores.top_class, "array<double>", tied) == [1]
    assert apply(
        lambda s: scores.top_classes(s, 3)["index"], "array<double>", tied
    ) == [[2, 1, 3]]
    assert apply(lambda s: scores.class_rank(s, lit(1)), "array<double>", tied) == [2]


def test_ndcg_decreases_with_rank_and_is_zero_beyond_k(apply):
    gains = apply(lambda rank: scores.ndcg_at_k(rank, 4), "int", [1, 2, 3, 4, 5])
    assert gains == pytest.approx([1, 0.630930, 0.5, 0.430677, 0], abs=1e-6)


def test_dcg_uses_graded_relevance(apply):
    relevance = lit([3, 0, 1, 2])
    gains = apply(
        lambda s: scores.dcg_at_k(relevance, s, 3),
        "array<double>",
        [[0.2, 0.3, 0.4, 0.1]],
    )
    assert gains == pytest.approx([1 + 0 + 7 / 2])


def test_blend_falls_back_to_base_scores(apply):
    base = lit([0.6, 0.3, 0.1])
    blended, fallback = apply(
        lambda s: scores.blend_scores(base, s), "array<double>", [[0.1, 0.7, 0.2], None]
    )
    assert blended == pytest.approx([0.35, 0.5, 0.15])
    assert fallback == [0.6, 0.3, 0.1]


def test_sparse_and_dense_vectors_round_trip(apply):
    rows = [[None, 0.0, None, 2.5], [1.0, None, None, None], [None] * 4]

    def round_trip(values):
        return vectors.to_dense(vectors.to_sparse(values), 4, absent=None)

    assert apply(round_trip, "array<double>", rows) == rows


def test_select_slots_preserves_requested_order(apply):
    def select_features(vector):
        return vectors.to_dense(sort_array(vectors.select_slots(vector, [3, 1, 0])), 3)

    assert apply(select_features, vectors.VECTOR_TYPE, [sparse([5, 0, 6, 7, 8])]) == [
        [7, 0, 5]
    ]


def test_lookup_index_finds_names_in_large_list(apply):
    names = ["", "é", "É", 'a "b"', *map(str, range(5000))]
    lookup_keys = ["4999", "", "É", 'a "b"', "unlisted", None]
    indices = apply(
        lambda name: constants.lookup_index(names, name), "string", lookup_keys
    )
    assert indices == [5003, 0, 2, 3, None, None]
