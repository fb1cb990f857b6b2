"""Train and score forests on tall, narrow datasets, where many rows fall into the same bins for every feature.

Trees cannot distinguish such rows, so they are grouped and each group is trained on or scored once. The cost of the
trees then scales with the number of distinct bin combinations instead of the row count.
"""

from dataclasses import replace

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import array_sql
from panelkit.functions.draws import derive_seed
from panelkit.learning.arrays import map_rows
from panelkit.learning.binning import Bins
from panelkit.learning.learners import RandomForest, Tree
from panelkit.learning.matrix import MISSING_SENTINEL, FEATURES_COL, FeatureMatrix
from panelkit.learning.tree_table import TreeTable
from panelkit.operators.joins import look_up
from panelkit.runtime import materialize

ROWS_WORTH_COUNTING = 1_000_000
# Training on grouped rows needs one fit per tree, which only pays off if groups average at least this many rows.
_MIN_ROWS_PER_GROUP = 8


def _count_by_label_and_bins(
    matrix: FeatureMatrix, target: Column, binning: Bins
) -> DataFrame:
    """Count rows per combination of ``label`` and ``bins``. Categorical features use their category code as the bin."""
    nominal_attrs = (
        matrix.frame.schema[FEATURES_COL]
        .metadata.get("ml_attr", {})
        .get("attrs", {})
        .get("nominal", [])
    )
    is_categorical = np.isin(
        np.arange(len(matrix.names)), [attr["idx"] for attr in nominal_attrs]
    )
    edges = binning.edges

    def assign_bins(rows: np.ndarray) -> np.ndarray:
        return np.where(is_categorical, rows, sum(rows > edge for edge in edges.T))

    bins = map_rows(assign_bins, "double", vector_to_array(F.col(FEATURES_COL)))
    binned_df = matrix.frame.select(
        bins.alias("bins"), target.cast("double").alias("label")
    )
    return binned_df.groupBy("bins", "label").count()


def _copies(forest: RandomForest, seed: int) -> Column:
    """Return each group's bootstrap sample count per tree.

    A sum of independent Poisson variables is also Poisson, so one draw covers all rows in a group.
    """
    num_trees = forest.trees
    sample_fraction = forest.row_share

    def sample_counts(rows: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.random.default_rng(key).poisson(sample_fraction * count, num_trees)
                for key, count in rows.tolist()
            ]
        )

    key = F.shiftrightunsigned(
        F.xxhash64(F.lit(derive_seed(seed, "copies")), "bins", "label"), 1
    )
    return map_rows(sample_counts, "int", F.array(key, "count"))


def fit_on_grouped_rows(
    learner: RandomForest | Tree, matrix: FeatureMatrix, target: Column, seed: int
) -> TreeTable:
    """Fit like ``learner.fit_table``, training bootstrap forests on grouped rows when that is cheaper.

    All rows must have a non-null target.
    """
    if matrix.rows < ROWS_WORTH_COUNTING or not (
        isinstance(learner, RandomForest) and learner.bootstrap
    ):
        return learner.fit_table(matrix, target, seed=seed)
    binning = Bins.of(matrix, learner.bins)
    grouped_df = materialize(_count_by_label_and_bins(matrix, target, binning))
    if grouped_df.count() * _MIN_ROWS_PER_GROUP > matrix.rows:
        return learner.fit_table(matrix, target, seed=seed)
    vector = array_to_vector(F.col("bins")).alias(
        FEATURES_COL, metadata=matrix.frame.schema[FEATURES_COL].metadata
    )
    bootstrap_matrix = FeatureMatrix(
        grouped_df.select(
            "bins", "label", vector, _copies(learner, seed).alias("copies")
        ),
        matrix.names,
    )
    with bootstrap_matrix.cached(["bins", "label"]) as cached_matrix:
        trees = learner.fit_on_counts(
            cached_matrix, F.col("label"), F.col("copies"), seed
        )
    edge_offset = (
        F.array_position(F.lit(list(matrix.names)), F.col("feature")) - 1
    ) * learner.bins
    threshold = F.get(
        F.expr(array_sql(binning.edges.ravel(), "double")),
        (edge_offset + F.col("threshold")).cast("int"),
    )
    return replace(trees, nodes=trees.nodes.withColumn("threshold", threshold))


def score_deduplicated(trees: TreeTable, matrix: FeatureMatrix) -> DataFrame:
    """Compute ``trees.scores`` once per group of rows that no split threshold separates, then join the scores back.

    The number of thresholds collected to the driver is bounded by the number of bins.
    """
    thresholds = dict(
        trees.nodes.groupBy("feature")
        .agg(F.sort_array(F.collect_set("threshold")))
        .collect()
    )
    upper_bounds = {
        idx: np.sort([MISSING_SENTINEL, *thresholds[name], np.inf])
        for idx, name in enumerate(matrix.names)
        if thresholds.get(name)
    }
    is_unused = np.array([name not in thresholds for name in matrix.names])

    def round_up_to_thresholds(rows: np.ndarray) -> np.ndarray:
        rows = np.where(is_unused | np.isnan(rows), MISSING_SENTINEL, rows)
        for idx, bounds in upper_bounds.items():
            rows[:, idx] = bounds[np.searchsorted(bounds, rows[:, idx])]
        return rows

    keyed_df = matrix.frame.withColumn(
        "_kind",
        map_rows(
            round_up_to_thresholds, "double", vector_to_array(F.col(FEATURES_COL))
        ),
    )
    keyed_df = materialize(
        keyed_df.drop(FEATURES_COL).withColumn("_row", F.monotonically_increasing_id())
    )
    distinct_df = (
        keyed_df.select("_kind")
        .distinct()
        .withColumn(FEATURES_COL, array_to_vector(F.col("_kind")))
    )
    scored_df = trees.scores(FeatureMatrix(distinct_df, matrix.names))
    return look_up(keyed_df, scored_df.hint("merge"), "_kind", "_row").drop(
        "_kind", "_row"
    )
