"""Tests that approximate aggregates match exact results within their stated error bounds."""

import numpy as np
from pyspark.sql.functions import expr

from tests.support import collect_by_key, create_df, get_physical_plan, run_sql, sparse
from tripcast.functions.vectors import VECTOR_TYPE, to_sparse
from tripcast.operators import slices
from tripcast.operators.scaling import approx_feature_quantiles
from tripcast.plans.exploration import approx_action_reach, approx_activity_medians
from tripcast.plans.features import SCALING_FRACTIONS, approx_scaling_quantiles
from tripcast.plans.features_sql import FILLED_FEATURE_CTES
from tripcast.plans.shared_sql import usable_events


def assert_near_quantile(estimate, values, fraction, rank_error):
    values = np.asarray(values)
    equal_mask = np.isclose(values, estimate, rtol=1e-9, atol=0)
    for tail_mask, tail_fraction in (
        (values < estimate, fraction),
        (values > estimate, 1 - fraction),
    ):
        assert (equal_mask | tail_mask).sum() >= max(
            (tail_fraction - rank_error) * len(values) - 1, 1
        )


def test_approx_medians_per_destination_and_action_are_within_rank_error(
    spark, medium_data
):
    estimates = collect_by_key(
        approx_activity_medians(spark, medium_data), "country_destination", "action"
    )
    query = """
        SELECT country_destination, action, list(n_events) AS events, list(secs) AS secs
        FROM (
            SELECT country_destination, action, id, count(*) AS n_events,
                   coalesce(sum(secs_elapsed), 0) AS secs
            FROM sessions JOIN train_users ON user_id = id WHERE action IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
    """
    groups = run_sql(query, medium_data).to_pylist()
    assert len(groups) == len(estimates)
    for group in groups:
        row = estimates[group["country_destination"], group["action"]]
        assert row.n_users == len(group["events"])
        assert_near_quantile(row.median_events, group["events"], 0.5, rank_error=0.001)
        assert_near_quantile(row.median_secs, group["secs"], 0.5, rank_error=0.001)


def test_approx_distinct_users_per_action_are_within_tolerance(spark, medium_data):
    estimates = collect_by_key(
        approx_action_reach(spark, medium_data), "action", "device_class"
    )
    query = f"""
        SELECT coalesce(action, 'nan') AS action, device, count(*) AS n_events,
               count(DISTINCT user_id) AS n_users
        FROM (SELECT *, unnest([coalesce(device_class, 'nan'), 'all']) AS device
              FROM ({usable_events()}))
        GROUP BY ALL
    """
    groups = run_sql(query, medium_data).to_pylist()
    assert len(groups) == len(estimates)
    for group in groups:
        row = estimates[group["action"], group["device"]]
        assert row.n_events == group["n_events"]
        assert abs(row.approx_users - group["n_users"]) <= max(
            0.05 * group["n_users"], 2
        )


def test_approx_session_feature_quantiles_are_within_rank_error(spark, odd_data):
    estimates = collect_by_key(
        approx_scaling_quantiles(spark, odd_data), "feature", "fraction"
    )
    query = f"""{FILLED_FEATURE_CTES}
        SELECT feature, list(x) AS x FROM filled WHERE model_name = 'session'
        GROUP BY feature HAVING bool_or(listed)
    """
    columns = run_sql(query, odd_data).to_pylist()
    assert len(estimates) == len(columns) * len(SCALING_FRACTIONS)
    for column in columns:
        for fraction in SCALING_FRACTIONS:
            row = estimates[column["feature"], fraction]
            assert row.n_users == len(column["x"])
            assert_near_quantile(row.estimate, column["x"], fraction, rank_error=0.001)


def test_approx_quantiles_rank_implicit_zeros_between_negatives_and_positives(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal([0, 0, -5, 5], size=(20_000, 4))
    matrix *= rng.random(matrix.shape) < [1, 0.2, 0.5, 0.1]
    df = create_df(spark, [(sparse(row),) for row in matrix], f"features {VECTOR_TYPE}")
    estimates = collect_by_key(
        approx_feature_quantiles(df, SCALING_FRACTIONS), "slot", "fraction"
    )
    for slot, values in enumerate(matrix.T):
        quantiles = [
            estimates[slot, fraction].estimate for fraction in SCALING_FRACTIONS
        ]
        assert quantiles == sorted(quantiles)
        for estimate, fraction in zip(quantiles, SCALING_FRACTIONS):
            assert_near_quantile(estimate, values, fraction, rank_error=0.001)


def test_wide_vectors_are_sketched_in_slices_without_object_hash_aggregate(
    spark, monkeypatch
):
    monkeypatch.setattr(slices, "SLICE_BYTES", 1)
    values_expr = "transform(sequence(1, 130), n -> (id * 7919 % 25000 - 100 * n) / n)"
    df = spark.range(25_000, numPartitions=2).select(
        to_sparse(expr(values_expr)).alias("features")
    )
    result_df = approx_feature_quantiles(df, SCALING_FRACTIONS)
    assert "ObjectHashAggregate" not in get_physical_plan(result_df)
    estimates = collect_by_key(result_df, "slot", "fraction")
    assert len(estimates) == 130 * len(SCALING_FRACTIONS)
    for (slot, fraction), row in estimates.items():
        values = (np.arange(25_000) - 100 * (slot + 1)) / (slot + 1)
        assert_near_quantile(row.estimate, values, fraction, rank_error=0.001)


def test_approx_quantile_of_all_zero_feature_is_zero(spark):
    df = create_df(
        spark, [([{"slot": 3, "value": 0.0}],), ([],)], f"features {VECTOR_TYPE}"
    )
    assert approx_feature_quantiles(df, [0.5]).collect() == [(3, 0.5, 2, 0.0)]
    assert approx_feature_quantiles(df.limit(0), [0.5]).isEmpty()
