"""Shuffle volume tests on a large synthetic event log with one hot user ID."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, inline

from tests.support import (
    assert_same_rows,
    count_shuffled_bytes,
    make_event,
    get_physical_plan,
    count_shuffled_rows,
    make_user,
    write_data,
)
from tripcast.operators import activity, cohorts, comparisons, skew, slices
from tripcast.plans import audits, builder, features, screening
from tripcast.plans.activity import activity_profile

N_EVENTS = 60_000


@pytest.fixture(scope="module")
def log(spark):
    return spark.range(N_EVENTS, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, 'busy', 'u' || (id DIV 600)) AS user_id",
        "IF(id % 7 = 0, NULL, 'action ' || (id % 25000)) AS action",
        "array('view', 'nan', NULL, 'untracked')[int(id % 4)] AS action_type",
        "IF(id % 5 = 0, NULL, 'detail ' || (id % 20000)) AS action_detail",
        "'iPhone' AS device_type",
        "1e6 + id % 11 AS secs_elapsed",
    )


@pytest.fixture(scope="module")
def visited_site(tmp_path_factory):
    """Write one event each for a training user, a test user and 500 unknown user IDs."""
    events = [make_event(user_id) for user_id in ("old", "new", *map(str, range(500)))]
    users = {"train_users": [make_user("old")], "test_users": [make_user("new")]}
    return write_data(tmp_path_factory.mktemp("site"), sessions=events, **users)


def compute_reference_statistics(events):
    counts = (
        count_distinct(column).alias(name)
        for name, column in activity.CELL_DISTINCT_COUNT_COLUMNS.items()
    )
    keys = ["user_id", "cell"]
    return (
        activity.cell_timings(events)
        .join(events.groupBy(*keys).agg(*counts), keys)
        .toArrow()
    )


def test_profiles_preaggregate_cells_and_merge_slices_exactly(log, monkeypatch):
    monkeypatch.setattr(slices, "SLICE_BYTES", 1)
    events = activity.usable_events(log)
    profiles = activity.user_profiles(events)
    assert count_shuffled_rows(profiles) < N_EVENTS / 20
    cells = profiles.select("user_id", inline("cells"))
    assert_same_rows(cells.toArrow(), compute_reference_statistics(events))


def test_label_events_avoids_shuffling_unknown_users_and_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    events = session.range(20_000).selectExpr(
        "string(id % 2 * id) AS user_id", "6D secs_elapsed"
    )
    users = session.range(1000).selectExpr(
        "string(id) AS id", "'US' AS country_destination"
    )
    labelled = cohorts.label_events(events, users)
    assert count_shuffled_rows(labelled) < 3000
    assert labelled.filter("min_elapsed = 0.1 AND booked = 1").count() == 10_500
    assert cohorts.label_events(events.limit(0), users).isEmpty()


def test_user_totals_preaggregate_before_shuffle(log):
    events = activity.usable_events(log)
    totals = activity.user_totals(events)
    assert count_shuffled_rows(totals) < N_EVENTS / 20
    counts = (
        count_distinct(column).alias(name)
        for name, column in activity.DISTINCT_COUNT_COLUMNS.items()
    )
    expected = events.groupBy("user_id").agg(count("*"), F.sum("secs_elapsed"), *counts)
    assert_same_rows(totals.toArrow(), expected.toDF(*totals.columns).toArrow())


def test_cell_statistics_avoid_expand_for_distinct_counts(log):
    events = activity.usable_events(log)
    statistics = activity.cell_statistics(events)
    assert "Expand" not in get_physical_plan(statistics)
    assert count_shuffled_rows(statistics) <= 2 * N_EVENTS
    assert_same_rows(statistics.toArrow(), compute_reference_statistics(events))


def test_screening_aggregates_only_labelled_user_events(spark, tmp_path, monkeypatch):
    def spy(events, *args, **kwargs):
        aggregated_ids.extend(row.user_id for row in events.collect())
        return category_usage(events, *args, **kwargs)

    aggregated_ids = []
    category_usage = cohorts.category_usage
    monkeypatch.setattr(cohorts, "category_usage", spy)
    data = write_data(
        tmp_path,
        train_users=[make_user("u")],
        sessions=[make_event("u"), make_event("stranger")],
    )
    report = screening.screen_chosen_columns(
        spark, data, user_columns=[], event_columns=["action"]
    )
    assert [row.n_observations for row in report.collect()] == [1, 1]
    assert aggregated_ids == ["u"]


def test_distinct_values_are_shuffled_as_arrays(log):
    values = activity.distinct_values(activity.usable_events(log), ["user_id"])
    assert count_shuffled_rows(values) < N_EVENTS / 20
    for count_name, column in activity.CELL_DISTINCT_COUNT_COLUMNS.items():
        actual = values.filter(col("variety") == count_name).drop("variety")
        expected = log.select("user_id", col(column).alias("value")).dropna().distinct()
        assert_same_rows(actual.toArrow(), expected.toArrow())


def test_audit_partition_count_scales_with_event_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audits, "ROWS_PER_TASK", 10)
    n_tasks = spark.sparkContext.defaultParallelism + 3
    rows = [make_event(None, i % 4) for i in range(10 * n_tasks)]
    findings = audits.audit_sessions(spark, write_data(tmp_path, sessions=rows))
    assert f", {n_tasks}), REPARTITION_BY_NUM" in get_physical_plan(findings)
    assert findings.filter("finding = 'repeated'").first().n_rows == len(rows) - 4


def test_resume_aggregates_only_missing_cohort_regardless_of_size(
    spark, visited_site, monkeypatch
):
    def spy(events):
        event_counts.append(events.count())
        return activity.user_profiles(events)

    event_counts = []
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(builder, "user_profiles", spy)
    features.resume_feature_checkpoints(spark, visited_site)
    assert event_counts == [502, 1]


def test_long_profile_does_not_recompute_wide_profile_join(spark, visited_site):
    profile = activity_profile(spark, visited_site)
    assert count_shuffled_rows(profile) == 0
    assert profile.filter("feature = 'n_events' AND feature_value = 1").count() == 2


def test_each_cohort_is_joined_to_its_own_profiles_only(
    spark, visited_site, monkeypatch
):
    def spy(users, profiles, layout):
        joined_ids.append([row.id for row in profiles.collect()])
        return feature_table(users, profiles, layout)

    joined_ids = []
    feature_table = builder.feature_table
    monkeypatch.setattr(builder, "feature_table", spy)
    features.assemble_scoring_vectors(spark, visited_site)
    assert joined_ids == [["old"], ["new"]]


def test_activity_join_shuffles_under_16_bytes_per_feature(spark, tmp_path):
    events = [make_event("u", action_type=f"type {i}") for i in range(100)]
    data = write_data(tmp_path, train_users=[make_user("u")], sessions=events)
    feature_builder = builder.FeatureBuilder(spark, data)
    layout = feature_builder.saved_layout()
    table = builder.feature_table(
        feature_builder.users("train"), feature_builder.activity(layout), layout
    )
    assert 0 < count_shuffled_bytes(table) < 16 * len(table.first().features)


def test_cells_are_shuffled_once_without_skew(log):
    unskewed_log = log.withColumn(
        "user_id", expr("string(monotonically_increasing_id() DIV 6)")
    )
    profiles = activity.user_profiles(activity.usable_events(unskewed_log))
    n_cells, n_events = profiles.selectExpr("sum(size(cells))", "sum(n_events)").first()
    assert n_events == N_EVENTS
    assert count_shuffled_rows(profiles) < 1.1 * n_cells


def test_compare_samples_shuffles_values_once(spark):
    counts = spark.range(8000, numPartitions=40).selectExpr(
        "'x' AS name",
        "1 + id % 200 + id / 1e6D AS value",
        "1 AS n_train",
        "1 AS n_test",
    )
    comparison = comparisons.compare_samples(counts, ["name"])
    assert count_shuffled_rows(comparison) < 1.2 * 8000
    assert comparison.select("n_train", "distance").collect() == [(8000, 0)]


def test_scoring_features_profile_only_new_users(spark, visited_site, monkeypatch):
    def spy(events):
        profiled_ids.extend(row.user_id for row in events.collect())
        return activity.user_profiles(events)

    profiled_ids = []
    monkeypatch.setattr(builder, "user_profiles", spy)
    values = features.build_scoring_features(spark, visited_site)
    assert values.filter("feature = 'n_events'").first().feature_value == 1
    assert profiled_ids == ["new"]
