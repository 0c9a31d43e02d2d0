"""Query plan tests for scalability: scan pruning, shuffles, JVM-only execution and data skew."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import create_df, get_physical_plan, with_read_counter
from tripcast.operators import skew
from tripcast.operators.quantiles import exact_medians
from tripcast.plans import activity, evaluation, exploration, users


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@pytest.mark.parametrize(
    "job",
    [users.clean_users, activity.clean_session_events, evaluation.rank_destinations],
    ids=lambda job: job.__name__,
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, odd_data, job):
    plan = get_physical_plan(job(spark, odd_data))
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


def test_profiles_preaggregate_before_shuffle_without_collect_aggregates(
    spark, odd_data
):
    plan = get_physical_plan(activity.user_cell_statistics(spark, odd_data))
    assert plan.count("FileScan") == 1
    assert plan.rindex("partial_count") > plan.rindex("Exchange hashpartitioning")
    assert "collect_" not in plan


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize(
    "job", [exploration.label_session_events, exploration.semi_join_sessions]
)
def test_event_joins_prune_unused_columns(
    spark, odd_data, monkeypatch, job, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    plan = get_physical_plan(job(spark, odd_data).select("user_id", "action"))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "ReadSchema: struct<user_id:string,action:string>" in plan


def test_category_totals_prune_columns_and_aggregate_events_before_join(
    spark, odd_data
):
    plan = get_physical_plan(exploration.user_category_totals(spark, odd_data))
    assert "ReadSchema: struct<id:string,country_destination:string>" in plan
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "action_detail" not in plan
    assert plan.index("Join") < plan.index("partial_count")


def test_exact_medians_read_input_once_without_buffering_groups(spark):
    df, rows_read = with_read_counter(spark.range(101).withColumn("team", lit("a")))
    medians_df = exact_medians(df, ["team"], {"median": "id"})
    assert medians_df.collect() == [("a", 101, 50)]
    assert rows_read.value == 101
    assert "percentile" not in get_physical_plan(medians_df)


def test_join_keys_are_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 150)
    df = spark.range(10)
    assert skew.make_join_prefilter(spark.range(3), "id")(df).count() == 3
    assert skew.make_join_prefilter(spark.range(4), "id")(df) is df


def test_skew_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = session.range(30_000, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 0, id % 999) AS key"
    )
    lookup_df = create_df(
        session, [(key, -key) for key in range(999)], "key bigint, value bigint"
    )

    joined_df = skew.skew_join(fact_df, lookup_df, "key").filter("value = -key")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 3
