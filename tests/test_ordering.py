"""Tests for row numbering, exact quantiles and random splits, using NumPy and invariant checks."""

from collections import Counter
from math import ceil, sqrt

import numpy as np
import pytest

from tests.support import collect_by_key, create_df, read_rows, write_data
from tripcast.operators.quantiles import exact_quantiles
from tripcast.plans.users import holdout_split, shuffle_training_rows, stratified_folds


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    samples = {
        "both signs": rng.normal(size=500) * 10.0 ** rng.integers(-20, 20, 500),
        "one band": 1000 + rng.random(300),
        "ties": rng.integers(-1, 2, 100).astype(float),
        "far apart": np.array([-1e300, 5e-324]),
        None: np.array([4.0]),
    }
    weights = {
        name: rng.integers(1, 4, len(values)) for name, values in samples.items()
    }
    rows = [
        (name, *pair) for name in samples for pair in zip(samples[name], weights[name])
    ]
    fractions = {
        "least": 0.0,
        "low": 0.009,
        "median": 0.5,
        "high": 0.9,
        "greatest": 1.0,
    }

    df = create_df(spark, rows, "name string, value double, weight bigint")
    result = collect_by_key(exact_quantiles(df, ["name"], fractions), "name")
    for name in samples:
        expected = np.quantile(
            np.repeat(samples[name], weights[name]), list(fractions.values())
        )
        assert result[name][1:] == pytest.approx(
            [weights[name].sum(), *expected], rel=1e-9, abs=0
        )


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    df = create_df(
        spark, [("a", 0.0, 8), ("a", 1.0, 93)], "name string, value double, weight int"
    )
    assert 0.07 * 100 > 7
    assert exact_quantiles(df, ["name"], {"low": 0.07}).first().low == 0


@pytest.mark.parametrize(
    "job", [holdout_split, stratified_folds, shuffle_training_rows]
)
def test_random_assignment_depends_on_seed_but_not_row_order(
    spark, odd_data, tmp_path, job
):
    reversed_data = write_data(
        tmp_path, train_users=read_rows(odd_data, "train_users")[::-1]
    )
    baseline = collect_by_key(job(spark, odd_data), "id")
    assert collect_by_key(job(spark, reversed_data), "id") == baseline
    assert collect_by_key(job(spark, odd_data, seed=7), "id") != baseline


@pytest.mark.parametrize("n_users", [0, 1, 30, 31])
def test_holdout_size_is_ten_percent_rounded_up(spark, odd_data, tmp_path, n_users):
    data_dir = write_data(
        tmp_path, train_users=read_rows(odd_data, "train_users")[:n_users]
    )
    sizes = Counter(row.split_name for row in holdout_split(spark, data_dir).collect())
    assert (sizes["holdout"], sizes.total()) == (ceil(n_users / 10), n_users)


def test_holdout_is_unbiased_across_destinations(spark, medium_data):
    rows = holdout_split(spark, medium_data).collect()
    holdout_counts = Counter(
        row.country_destination for row in rows if row.split_name == "holdout"
    )
    for destination, size in Counter(row.country_destination for row in rows).items():
        assert abs(holdout_counts[destination] - size / 10) <= 1.5 * sqrt(size)


def test_folds_are_balanced_within_each_destination(spark, odd_data):
    sizes = Counter(row[1:] for row in stratified_folds(spark, odd_data).collect())
    assert {fold for _, fold in sizes} == {0, 1, 2}
    for destination, _ in list(sizes):
        assert np.ptp([sizes[destination, fold] for fold in range(3)]) <= 1


def test_shuffle_is_permutation_uncorrelated_with_ids(spark, medium_data):
    positions = [
        row[1] for row in sorted(shuffle_training_rows(spark, medium_data).collect())
    ]
    id_ranks = list(range(len(positions)))
    assert sorted(positions) == id_ranks
    assert abs(np.corrcoef(positions, id_ranks)[0, 1]) < 5 / sqrt(len(positions))
