"""Tests for activity profiles and feature tables on an event log small enough to verify by hand."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_by_key,
    make_event,
    create_df,
    make_user,
    with_read_counter,
    write_data,
)
from tripcast.operators import activity, features
from tripcast.operators.features import FeatureLayout
from tripcast.plans.activity import activity_profile
from tripcast.plans.builder import FeatureBuilder
from tripcast.plans.features import (
    build_train_features,
    complete_feature_tables,
    user_missing_counts,
)
from tripcast.sources.schemas import EVENTS_SCHEMA, NEW_USERS_SCHEMA

PLACEHOLDER_FIELDS = {
    "action_type": "-unknown-",
    "action_detail": "untracked",
    "device_type": "-unknown-",
}
LOG = [
    make_event("u1", 10, action="search", action_type="click", action_detail="results"),
    make_event("u1", 30, action_type="click", device_type="Windows Desktop"),
    make_event("u1", 60, action=None, **PLACEHOLDER_FIELDS),
    make_event("u1", None, device_type="iPhone"),
    make_event("u2", 0, device_type="Unlisted"),
    make_event("u3", None, device_type="iPhone"),
    make_event(None, 5, device_type="iPhone"),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    users = [make_user(f"u{i}") for i in range(1, 5)]
    data_dir = tmp_path_factory.mktemp("log")
    return write_data(
        data_dir, train_users=users, test_users=[make_user("new")], sessions=LOG
    )


def test_wide_profile_leaves_missing_cells_null(spark, data, tmp_path):
    activity_profile(spark, data, str(tmp_path))
    names = json.loads((tmp_path / "activity_profile_columns.json").read_text())
    profiles = {
        row["id"]: {
            name: row[column]
            for column, name in names.items()
            if row[column] is not None
        }
        for row in pq.read_table(tmp_path / "activity_profile").to_pylist()
    }
    assert len(names) == 1 + 6 + 3 * 7 + 1
    assert profiles["u3"] == profiles["u4"] == profiles["new"] == {"sessions": 0}
    assert [profiles["u1"][name] for name in activity.USER_STATISTICS] == [
        3,
        100,
        2,
        1,
        2,
        2,
    ]
    assert profiles["u1"]["std_secs__click_Desktop"] == pytest.approx(14.142136)
    assert profiles["u1"]["secs_share__nan_other"] == pytest.approx(0.6)
    assert profiles["u1"]["n_actions__nan_other"] == 0
    assert "n_events__view_nan" not in profiles["u1"]
    assert "secs_share__view_nan" not in profiles["u2"]


def test_missing_counts_include_all_absent_columns(spark, data):
    counts = collect_by_key(user_missing_counts(spark, data), "id")
    assert [counts[id].nans for id in ("u1", "u2", "u3", "u4")] == [7, 16, 28, 28]


@pytest.mark.parametrize("job", [activity_profile, build_train_features])
def test_reads_events_once_with_high_cardinality_actions_and_user_skew(
    spark, data, monkeypatch, job
):
    events_df = spark.range(9000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 'u1', 'u' || (id % 500)) AS user_id",
        "'action ' || (id % 7500) AS action",
        "IF(id % 2 = 0, 'view', 'click') AS action_type",
        "IF(id % 5 = 0, NULL, string(id % 7)) AS action_detail",
        "'iPhone' AS device_type",
        "double(id) AS secs_elapsed",
    )
    instrumented_df, rows_read = with_read_counter(events_df)
    monkeypatch.setattr(
        "tripcast.plans.activity.read_table", lambda *_: instrumented_df
    )
    values = dict(
        job(spark, data)
        .filter("id = 'u1'")
        .select("feature", "feature_value")
        .collect()
    )
    user_events_df = events_df.filter("user_id = 'u1'")
    assert rows_read.value == 9000
    assert (
        values["n_actions"] == user_events_df.select("action").distinct().count() > 2048
    )
    assert values["n_details"] == values["n_details__view_Phone"] == 7


def test_saved_layout_ignores_categories_unseen_in_training(spark, data, tmp_path):
    builder = FeatureBuilder(spark, data, str(tmp_path), with_activity=False)
    fitted_layout = builder.fit_layout(
        builder.users("train"), age_fill=41, group_providers=True
    )
    layout = FeatureLayout.load(spark, str(tmp_path))
    assert layout == fitted_layout

    events = [
        make_event("x", 1, action_type="swipe"),
        make_event("x", 2, **PLACEHOLDER_FIELDS),
        make_event("x", 5, **PLACEHOLDER_FIELDS),
    ]
    profiles_df = activity.user_profiles(
        activity.usable_events(create_df(spark, events, EVENTS_SCHEMA))
    )
    new_user_df = create_df(
        spark, [make_user("x", age=None, language="tlh")], NEW_USERS_SCHEMA
    )
    features_df = features.feature_table(
        new_user_df, features.activity_block(profiles_df, layout), layout
    )
    values = {layout.names[slot]: value for slot, value in features_df.first().features}

    assert (values["age"], values["n_events"], values["total_secs"]) == (41, 3, 8)
    assert values["event_share__nan_other"] == pytest.approx(2 / 3)
    assert values["NANs"] == 8 + 7
    assert not [name for name in values if name.startswith(("language=", "std_secs"))]


def test_restart_reuses_complete_tables_and_rebuilds_incomplete_or_stale_ones(
    spark, data, tmp_path
):
    def list_part_files(cohort):
        return set(Path(tmp_path, f"{cohort}_features").glob("part-*"))

    layout, first_run = complete_feature_tables(spark, data, str(tmp_path))
    expected = first_run["test"].collect()
    train_files = list_part_files("train")
    test_files = list_part_files("test")
    (tmp_path / "test_features" / "_SUCCESS").unlink()

    _, second_run = complete_feature_tables(spark, data, str(tmp_path))
    assert list_part_files("train") == train_files
    assert list_part_files("test").isdisjoint(test_files)
    assert second_run["test"].collect() == expected

    replace(layout, age_fill=50).save(spark, str(tmp_path))
    complete_feature_tables(spark, data, str(tmp_path), cohorts=["train"])
    assert list_part_files("train").isdisjoint(train_files)
