"""PCA embedding of a forest's leaf assignments.

Each row is one-hot encoded with one indicator per tree and leaf. The squared distance between two such vectors is twice
the number of trees in which the rows reach different leaves, so the principal components are the best linear embedding
of forest similarity. They are computed by block Krylov iteration (Musco and Musco, 2015), which needs only a few passes
and never materializes the covariance matrix.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.learning.arrays import map_rows, to_matrix
from panelkit.learning.wide_embedding import (
    MAX_PASSES,
    NORM_EPSILON,
    VARIANCE_EPSILON,
    OVERSAMPLING_DIMS,
    TOLERANCE,
    with_wide_embedding,
)
from panelkit.runtime import materialize

# Limits the directions sent to each task to about 10 MB and the in-memory basis to under 700 MB.
# Above this limit, both are stored as DataFrames.
MAX_BROADCAST_INDICATORS = 100_000


def _one_hot_indices(leaves: np.ndarray, leaves_per_tree: int) -> np.ndarray:
    return leaves + np.arange(leaves.shape[1]) * leaves_per_tree


def _project(indices: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return sum(directions[tree_indices] for tree_indices in indices.T)


def _gram_product(
    df: DataFrame, directions: np.ndarray, leaves_per_tree: int
) -> np.ndarray:
    """Compute X'X times ``directions`` for the one-hot matrix X by summing per-partition products."""

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(directions)
        for batch in batches:
            indices = _one_hot_indices(to_matrix(batch["leaves"]), leaves_per_tree)
            for column, scores in enumerate(_project(indices, directions).T):
                product[:, column] += np.bincount(
                    indices.ravel(), np.repeat(scores, indices.shape[1]), len(product)
                )
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    partials_df = df.select("leaves").mapInArrow(
        compute_partial_product, "cell bigint, value double"
    )
    total = (
        partials_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return total["value"].to_numpy().reshape(directions.shape)


def _orthonormalize_block(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the part of ``block`` that is orthogonal to ``basis``."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    directions, singular_values, _ = np.linalg.svd(block, full_matrices=False)
    return np.ascontiguousarray(directions[:, singular_values > NORM_EPSILON])


def _compute_principal_components(
    df: DataFrame,
    n_rows: int,
    n_trees: int,
    leaves_per_tree: int,
    dimensions: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indicator means and the top unit-norm components. Zero-variance components are all zeros."""
    n_indicators = n_trees * leaves_per_tree
    means = _gram_product(df, np.ones((n_indicators, 1)), leaves_per_tree)[:, 0] / (
        n_trees * n_rows
    )
    basis = np.empty((n_indicators, 0))
    cov_products = np.empty((n_indicators, 0))
    block = np.random.default_rng(seed).normal(
        size=(n_indicators, dimensions + OVERSAMPLING_DIMS)
    )
    top_variances = np.zeros(min(dimensions, n_indicators))
    for _ in range(MAX_PASSES):
        directions = _orthonormalize_block(block, basis)
        if not directions.size:
            break
        block = _gram_product(df, directions, leaves_per_tree) / n_rows - np.outer(
            means, means @ directions
        )
        basis = np.hstack([basis, directions])
        cov_products = np.hstack([cov_products, block])
        variances, eigenvectors = np.linalg.eigh(basis.T @ cov_products)
        prev_variances = top_variances
        top_variances = variances[::-1][:dimensions]
        if np.allclose(prev_variances, top_variances, rtol=TOLERANCE, atol=0):
            break
    else:
        logging.getLogger(__name__).warning(
            "The components had not converged after %d passes", MAX_PASSES
        )
    components = (
        basis
        @ eigenvectors[:, ::-1][:, :dimensions]
        * (top_variances > VARIANCE_EPSILON)
    )
    return means, np.pad(components, ((0, 0), (0, dimensions - len(top_variances))))


def with_embedding(df: DataFrame, seed: int, dimensions: int = 2) -> DataFrame:
    """Add ``point``, the projection of each row's ``leaves`` onto the top principal components."""
    materialized_df = materialize(df)
    shape_df = materialized_df.selectExpr(
        "count(*)", "max(size(leaves))", "max(array_max(leaves)) + 1"
    )
    n_rows, n_trees, leaves_per_tree = shape_df.first()
    if not n_rows:
        return materialized_df.withColumn("point", F.lit(None).cast("array<double>"))
    if n_trees * leaves_per_tree > MAX_BROADCAST_INDICATORS:
        return with_wide_embedding(materialized_df, n_rows, seed, dimensions)
    means, components = _compute_principal_components(
        materialized_df, n_rows, n_trees, leaves_per_tree, dimensions, seed
    )
    projected_mean = means @ components

    def embed_leaves(leaves: np.ndarray) -> np.ndarray:
        return (
            _project(_one_hot_indices(leaves, leaves_per_tree), components)
            - projected_mean
        )

    return materialized_df.withColumn(
        "point", map_rows(embed_leaves, "double", F.col("leaves"))
    )
