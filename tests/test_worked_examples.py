"""Tests for analyses, audits and scalers on a synthetic dataset small enough to verify by hand."""

from datetime import date
from math import log2

import pytest

from tests.support import (
    collect_by_key,
    make_event,
    create_df,
    sparse,
    make_user,
    write_data,
)
from tripcast.functions.vectors import VECTOR_TYPE
from tripcast.operators import metrics, scaling
from tripcast.operators.comparisons import compare_samples
from tripcast.operators.features import explode_features
from tripcast.plans import audits, evaluation, exploration, features, screening

BOOKING = {"date_first_booking": date(2014, 3, 9)}
USERS = [
    make_user("a", signup_flow=2, age=20.0),
    make_user("b", signup_flow=10, age=2014.0),
    make_user(
        "c", signup_flow=10, gender="MALE", date_account_created=date(2014, 3, 1)
    ),
    make_user("d", signup_flow=10, gender="MALE", country_destination="US", **BOOKING),
    make_user(
        "e", signup_flow=2, gender="MALE", country_destination="FR", language="fr"
    ),
]
EVENTS = [
    *[make_event("a", 30)] * 2,
    make_event("b", 300, action="search"),
    make_event("c", None),
    make_event("c", 60, action_type="click", device_type="Toaster"),
    make_event("d", 120, action="search", action_detail="-unknown-"),
    make_event("e", 600, action_type="click"),
    make_event("stranger"),
    make_event(None),
]
DESCENDING_SCORES = [(12 - index) / 78 for index in range(12)]
SCORES = [
    {"id": "x", "model_name": "no_session", "label": 0, "scores": DESCENDING_SCORES},
    {"id": "y", "model_name": "no_session", "label": 6, "scores": DESCENDING_SCORES},
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    test_users = [
        make_user("a", timestamp_first_active=20140801000000),
        make_user("n", age=60.0),
    ]
    tables = {
        "train_users": USERS,
        "test_users": test_users,
        "sessions": EVENTS,
        "class_scores": SCORES,
    }
    return write_data(tmp_path_factory.mktemp("site"), **tables)


@pytest.fixture(scope="module")
def table(spark):
    rows = zip("01234", map(sparse, [[-2, 5], [0, 5], [2, 5], [6, 5], [8, 9]]))
    return create_df(spark, list(rows), f"id string, features {VECTOR_TYPE}")


def test_medians_aggregate_over_users_and_ignore_null_durations(spark, data):
    medians = exploration.activity_medians_by_booked(spark, data, ["action_type"])
    assert set(medians.drop("dimension").collect()) == {
        (0, "view", 3, 1, 1),
        (0, "click", 1, 1, 1),
        (1, "view", 1, 2, 1),
        (1, "click", 1, 10, 1),
    }


def test_any_event_column_can_be_analysed_by_destination(spark, data):
    medians = exploration.activity_medians_by_destination(spark, data, ["action"])
    heterogeneity = exploration.heterogeneity_by_destination(
        spark, data, ["action_type"]
    )
    assert set(medians.drop("dimension").collect()) == {
        ("NDF", "show", 2, 1, 2),
        ("NDF", "search", 1, 5, 1),
        ("US", "show", 0, 0, 0),
        ("US", "search", 1, 2, 1),
        ("FR", "show", 1, 10, 1),
        ("FR", "search", 0, 0, 0),
    }
    no_booking_shares = heterogeneity.filter("country_destination = 'NDF'").select(
        "n_distinct", "share"
    )
    assert dict(no_booking_shares.collect()) == {1: 2 / 3, 2: 1 / 3}


def test_stacked_bars_sort_signup_flows_numerically(spark, data):
    shares = exploration.attribute_shares_by_destination(spark, data, ["signup_flow"])
    bounds = shares.select(
        "country_destination", "category", "lower_bound", "upper_bound"
    )
    assert set(bounds.collect()) == {
        ("NDF", "2", 0, 1 / 3),
        ("NDF", "10", 1 / 3, 1),
        ("US", "2", 0, 0),
        ("US", "10", 0, 1),
        ("FR", "2", 0, 1),
        ("FR", "10", 1, 1),
    }


def test_user_audit_reports_each_failed_check(spark, data):
    assert set(audits.audit_users(spark, data).collect()) == {
        ("train", "a", "id_in_both"),
        ("test", "a", "id_in_both"),
        ("test", "a", "active_after_created"),
        ("train", "b", "age_out_of_range"),
        ("train", "c", "active_after_created"),
        ("train", "e", "label_booking_mismatch"),
        ("test", "n", "wrong_side_of_split"),
    }


def test_event_audit_counts_rows_and_users(spark, data):
    findings = collect_by_key(audits.audit_sessions(spark, data), "finding")
    assert {name: (row.n_rows, row.n_user_ids) for name, row in findings.items()} == {
        "all_rows": (9, 6),
        "no_user": (1, 0),
        "no_duration": (1, 1),
        "unlisted_device": (1, 1),
        "placeholder": (1, 1),
        "usable": (7, 6),
        "repeated": (1, 1),
        "unknown_user": (1, 1),
    }


def test_variances_count_omitted_values_as_zero(spark, data):
    rows = collect_by_key(
        features.variance_filter(spark, data), "model_name", "feature"
    )
    assert rows["no_session", "language=fr"][2:] == (pytest.approx(0.16), True)
    assert rows["no_session", "signup_app=Web"][2:] == (0, False)
    assert rows["session", "n_events__view_Desktop"].feature_variance == pytest.approx(
        0.56
    )


def test_robust_scaling_centres_on_median_and_handles_zero_iqr(table):
    scaled = scaling.robust_scale(table, {"scaled": (0.25, 0.75)})
    expected = {
        ("0", 0): -4 / 6,
        ("1", 0): -2 / 6,
        ("3", 0): 4 / 6,
        ("4", 0): 1,
        ("4", 1): 4,
    }
    assert {row[:2]: row.scaled for row in scaled.collect()} == pytest.approx(expected)


def test_min_max_scaling_spans_zero_to_one(table):
    scaled = scaling.FeatureRanges.fit(table).scale(explode_features(table, "id"))
    values = [row.scaled for row in scaled.orderBy("slot", "id").collect()]
    assert values == pytest.approx([0, 0.4, 0.8, 1, 0, 0, 0, 0, 1])


def test_ndcg_supports_any_positive_k(spark, data):
    ndcg = dict(
        evaluation.ndcg_score(spark, data, [1, 7]).select("k", "ndcg").collect()
    )
    assert ndcg == pytest.approx({1: 1 / 2, 7: (1 + 1 / 3) / 2})
    assert collect_by_key(evaluation.user_dcg(spark, data, [99]), "id")[
        "y"
    ].dcg_99 == pytest.approx(1 / 3)
    with pytest.raises(ValueError, match="positive integers"):
        evaluation.graded_dcg(spark, data, [0])


def test_graded_dcg_accepts_custom_column_names(spark):
    rows = [([1, 0, 2], [0.9, 0.5, 0.5]), ([0, 0, 0], [0.1, 0.2, 0.3])]
    ratings = create_df(spark, rows, "stars array<int>, guess array<double>")
    relevant, irrelevant = metrics.with_graded_dcg(
        ratings, "stars", "guess", [2]
    ).collect()
    assert (relevant.dcg, relevant.ideal_dcg) == pytest.approx(
        (1 + 3 / log2(3), 3 + 1 / log2(3))
    )
    assert (relevant.ndcg, irrelevant.ndcg) == (relevant.dcg / relevant.ideal_dcg, None)


def test_screening_deduplicates_values_per_user_and_writes_analyses(
    spark, data, tmp_path
):
    columns = ["gender", "signup_app"], ["action"]
    report = screening.screen_chosen_columns(spark, data, str(tmp_path), *columns)
    rows = collect_by_key(report, "column_name", "outcome")
    assert rows["gender", "booked"][2:] == pytest.approx((5, 2, 2, 0.6, 20 / 9, 2 / 3))
    assert rows["action", "booked"][2:] == pytest.approx((5, 2, 2, 0.6, 5 / 36, 1 / 6))
    assert rows["signup_app", "destination"][2:] == (5, 1, 3, 1, None, None)
    assert len(rows) == len(list(tmp_path.glob("*/_SUCCESS"))) == 6
    with pytest.raises(ValueError, match=r"unknown columns \['colour'\]"):
        screening.screen_chosen_columns(spark, data, event_columns=["colour"])


def test_drift_compares_new_users_with_the_training_range(spark, data):
    rows = collect_by_key(
        screening.model_input_drift(spark, data), "model_name", "feature"
    )
    assert rows["no_session", "age"][2:] == pytest.approx((5, 2, 28.8, 45, 0.5, 1))
    assert rows["no_session", "signup_flow"][2:] == pytest.approx((5, 2, 6.8, 0, 1, 2))
    assert ("no_session", "week_first_active") not in rows


def test_drift_ignores_rounding_differences(spark):
    rows = [
        ("f", 0.3, 1, 0),
        ("f", 0.1 + 0.2, 0, 1),
        ("f", 1e12, 1, 0),
        ("f", 1e12 + 1, 0, 1),
    ]
    counts = create_df(
        spark, rows, "name string, value double, n_train long, n_test long"
    )
    assert compare_samples(counts, ["name"]).select(
        "distance", "n_outside"
    ).collect() == [(0, 0)]
