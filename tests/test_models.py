"""Tests for trees, boosting, feature selection and grid search on rule-labelled synthetic data."""

import pickle
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from pyspark.sql.functions import col

from tests.support import create_df, sparse
from tripcast.domain import CLASSES
from tripcast.functions.vectors import VECTOR_TYPE, to_sparse
from tripcast.kernels.blocks import SparseBlock
from tripcast.kernels.trees import Tree
from tripcast.operators.scaling import FeatureRanges

N_FEATURES = 8


def to_sparse_block(matrix):
    arrow_type = pa.list_(pa.struct({"slot": pa.int32(), "value": pa.float64()}))
    return SparseBlock.from_arrow(pa.array(map(sparse, matrix), arrow_type))


def generate_labelled_data(n_rows, seed):
    """Generate features and labels: 4 if feature 0 < -1, else 10 or 7 based on features 1 and 2."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(n_rows, N_FEATURES)) * (
        rng.random((n_rows, N_FEATURES)) < 0.7
    )
    interaction_mask = (matrix[:, 1] > 0) & (matrix[:, 2] <= 0)
    return matrix, np.where(matrix[:, 0] < -1, 4, np.where(interaction_mask, 10, 7))


def create_features_df(spark, matrix, labels):
    rows = [
        (f"u{i}", CLASSES[y], y, sparse(x))
        for i, (x, y) in enumerate(zip(matrix, labels))
    ]
    schema = f"id string, country_destination string, label int, features {VECTOR_TYPE}"
    return create_df(spark, rows, schema)


def predict(score_fn, df):
    return np.array([row[0] for row in df.select(score_fn(col("features"))).collect()])


def measure_peak_memory(iterator):
    """Return the peak memory in bytes allocated while materializing an iterator as a list."""
    tracemalloc.start()
    try:
        list(iterator)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def rows(spark):
    return create_features_df(spark, *generate_labelled_data(2000, seed=4))


def test_tree_assigns_same_leaves_to_uint8_bins_and_floats():
    tree = (
        Tree.root()
        .split(np.array([0]), [1], [127])
        .split(np.array([1, 2]), [0, 2], [0, 254])
    )
    bins = np.random.default_rng(6).integers(256, size=(3, 20_000), dtype=np.uint8).T
    expected = np.where(bins[:, 1] > 127, 5 + (bins[:, 2] > 254), 3 + (bins[:, 0] > 0))
    for matrix in (bins, bins.astype(np.float32)):
        np.testing.assert_equal(tree.leaves_of(matrix), expected)
