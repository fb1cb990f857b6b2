"""Bin edges computed once from all rows and shared by every tree fitted on a feature matrix."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.learning.arrays import map_rows
from panelkit.learning.bin_ranges import compute_bin_ranges
from panelkit.learning.matrix import MISSING_SENTINEL, FEATURES_COL, FeatureMatrix
from panelkit.learning.trees import MAX_THRESHOLD, TreeModel

# Sized so that a batch stays in the CPU cache while it is compared against each edge.
_VALUES_PER_BATCH = 50_000


def compute_bin_indices(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index, which is the number of its feature's ``edges`` strictly below it."""
    indices = np.zeros(rows.shape, np.min_scalar_type(edges.shape[1] - 1))
    transposed_edges = edges.T.copy()
    for start in range(
        0, len(rows), batch_size := max(1, _VALUES_PER_BATCH // len(edges))
    ):
        for edge in transposed_edges:
            indices[start : start + batch_size] += (
                rows[start : start + batch_size] > edge
            ).view("u1")
    return indices


@dataclass(frozen=True, eq=False)
class Bins:
    """Bin edges for each feature. A value's bin index is the number of edges strictly below it.

    ``edges`` has one ascending row per feature, ending in infinity. ``fullest`` is each feature's most frequent bin.
    """

    edges: np.ndarray
    fullest: np.ndarray

    @classmethod
    def of(cls, matrix: FeatureMatrix, bins: int) -> Bins:
        """Compute approximately equal-frequency bins.

        Missing values get a dedicated first bin, and low-cardinality features get one bin per distinct value.
        """
        ranges_pdf = compute_bin_ranges(matrix, bins)
        edges = np.full((len(matrix.names), bins), np.inf)
        most_frequent_bins = np.zeros(len(matrix.names), int)
        for column_no, feature_ranges in ranges_pdf.groupby("column_no"):
            lower = feature_ranges["high"].to_numpy()[:-1]
            upper = feature_ranges["low"].to_numpy()[1:]
            midpoints = lower / 2 + upper / 2
            edges[column_no, : len(midpoints)] = np.where(
                midpoints < upper, midpoints, lower
            )
            most_frequent_bins[column_no] = feature_ranges["n_rows"].argmax()
        return cls(edges, most_frequent_bins)

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of features with more than one bin."""
        return np.isfinite(self.edges[:, 0])

    @property
    def has_missing(self) -> np.ndarray:
        """Boolean mask of features with a missing-value first bin and at least one other bin."""
        return self.edges[:, 0] < MISSING_SENTINEL / 4

    def numbers(self) -> Column:
        """Return an array column with the bin index of each feature."""
        edges = self.edges
        return map_rows(
            lambda rows: compute_bin_indices(rows, edges),
            "smallint",
            vector_to_array(F.col(FEATURES_COL)),
        )

    def on_values(self, model: TreeModel) -> TreeModel:
        """Convert a model's split thresholds from bin indices to raw feature values."""
        splits = model.nodes[model.is_split]
        edges = self.edges[splits["feature"], splits["threshold"].astype(int)]
        return _with_thresholds(model, edges.clip(max=MAX_THRESHOLD))

    def on_numbers(self, model: TreeModel) -> TreeModel:
        """Convert a model's split thresholds from raw feature values to bin indices (the inverse of ``on_values``)."""
        splits = model.nodes[model.is_split]
        return _with_thresholds(
            model,
            (self.edges[splits["feature"]] < splits["threshold"][:, None]).sum(axis=1),
        )


def _with_thresholds(model: TreeModel, thresholds: np.ndarray) -> TreeModel:
    nodes = model.nodes.copy()
    nodes["threshold"][model.is_split] = thresholds
    return replace(model, nodes=nodes)


def fit_on_shared_bins(
    matrix: FeatureMatrix,
    bins: int,
    num_trees: int,
    fit_tree: Callable[[FeatureMatrix, int], TreeModel],
) -> TreeModel:
    """Fit trees independently and return their averaged ensemble.

    The matrix is binned and cached once, then passed to ``fit_tree`` along with each tree's index.
    """

    def fit_ensemble(train_matrix: FeatureMatrix) -> TreeModel:
        return TreeModel.from_trees(
            train_matrix.names,
            train_matrix.fit_each(
                lambda idx: fit_tree(train_matrix, idx), range(num_trees)
            ),
        )

    if not matrix.rows:
        return fit_ensemble(matrix)
    binning = matrix.once(("bins", bins), lambda: Bins.of(matrix, bins))
    binned_df = matrix.frame.withColumn(
        FEATURES_COL, array_to_vector(binning.numbers().cast("array<double>"))
    ).persist()
    try:
        return binning.on_values(
            fit_ensemble(FeatureMatrix(binned_df, matrix.names, binned_df.count()))
        )
    finally:
        binned_df.unpersist()
