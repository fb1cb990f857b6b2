"""Brute-force reference for exact random forest proximity, and a bootstrap sampling test."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from panelkit.learning.learners import RandomForest
from panelkit.operators.sampling import with_bootstrap_counts
from panelkit.schema import CUSTOMER, MONTH
from tests.helpers import local, rows


def _make_leaves_df(spark, leaves):
    return spark.createDataFrame(
        enumerate(np.asarray(leaves).tolist()), f"{CUSTOMER} bigint, leaves array<int>"
    )


def _brute_force_proximity(leaves: np.ndarray):
    """Return pairwise shared tree counts, pairwise proximities and each row's neighbours, nearest first."""
    shared_trees = (leaves[:, None] >= 0) & (leaves >= 0)
    proximity = (shared_trees & (leaves[:, None] == leaves)).sum(
        axis=2
    ) / shared_trees.sum(axis=2).clip(min=1)
    return (
        shared_trees.sum(axis=2),
        proximity,
        np.argsort(2 * np.eye(len(leaves)) - proximity, kind="stable")[:, :-1],
    )


def _make_clustered_leaves(n_clusters: int, seed: int = 0) -> np.ndarray:
    """Generate shuffled leaf assignments for 24 trees, in clusters of eight rows that differ in only a few trees."""
    rng = np.random.default_rng(seed)
    leaves = rng.integers(0, 12, (n_clusters, 24)).repeat(8, axis=0)
    return rng.permutation(np.where(rng.random(leaves.shape) < 0.04, 12, leaves))


def test_bootstrap_sample_sizes_match_input_row_count(spark):
    df = spark.range(300).selectExpr(f"id AS {CUSTOMER}", f"202101 AS {MONTH}")
    sample_counts = np.stack(local(with_bootstrap_counts(df, 40, seed=1))["copies"])
    assert sample_counts.shape == (300, 40) and set(sample_counts.sum(axis=0)) == {300}
    assert (sample_counts == 0).mean() == pytest.approx(np.exp(-1), abs=0.02)
