"""Fit MLlib tree estimators on a feature matrix and extract their nodes as an in-memory model or a table."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.learning.matrix import FEATURES_COL, FeatureMatrix
from panelkit.learning.tree_table import TreeTable, collapse_to_leaves
from panelkit.learning.trees import LEAF_DEFAULTS, NODE_DTYPE, TreeModel, with_depths
from panelkit.operators.cells import column_name
from panelkit.runtime import materialize, get_checkpoint_dir
from panelkit.sources import files

# A tree of this depth has at most 2,047 nodes, so collecting them is faster than pruning them on the executors.
_MAX_SHALLOW_DEPTH = 10
# A single tree with up to this many nodes (about 5 MB of JSON) is transferred directly instead of through files.
_MOST_NODES_AS_TEXT = 20_000
_SAVED_NODE_SCHEMA = """id int, prediction double, impurityStats array<double>, rawCount long, gain double, leftChild int,
    rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"""


class _LightweightForestModel(RandomForestRegressionModel):
    trees = None


class ForestRegressor(RandomForestRegressor):
    """MLlib random forest whose model skips the per-tree Python wrappers, which cost 70 JVM calls each."""

    def _create_model(self, java_model) -> RandomForestRegressionModel:
        return _LightweightForestModel(java_model)


@contextmanager
def _export_nodes(
    spark: SparkSession, fitted: Model, names: Sequence[str], as_copies: bool = False
) -> Iterator[DataFrame]:
    """Yield a fitted model's nodes in the ``TreeTable`` schema. They are only valid inside the ``with`` block."""
    with files.own_folder(
        spark, f"{get_checkpoint_dir(spark)}/panelkit/fitted"
    ) as temp_dir:
        fitted.save(f"{temp_dir}/model")
        if isinstance(fitted, DecisionTreeRegressionModel):
            saved_df = (
                spark.read.schema(_SAVED_NODE_SCHEMA)
                .parquet(f"{temp_dir}/model/data")
                .selectExpr("0 AS treeID", "*")
            )
        else:
            saved_df = spark.read.schema(
                f"treeID int, nodeData struct<{_SAVED_NODE_SCHEMA}>"
            ).parquet(f"{temp_dir}/model/data")
            saved_df = saved_df.select("treeID", "nodeData.*")
        indexed_df = saved_df.selectExpr(
            "*", "nullif(split.featureIndex, -1) AS column_no"
        )
        nodes = indexed_df.withColumn("feature", column_name(names)).selectExpr(
            "treeID AS tree_no",
            "id AS node",
            "feature",
            "if(split.numCategories < 0, get(split.leftCategoriesOrThreshold, 0), NULL) AS threshold",
            "if(split.numCategories < 0, NULL, CAST(split.leftCategoriesOrThreshold AS array<int>)) AS categories",
            "true AS missing_left",
            "leftChild AS `left`",
            "rightChild AS `right`",
            "gain * impurityStats[0] AS gain",
            "bigint(impurityStats[0]) AS n_rows" if as_copies else "rawCount AS n_rows",
            "prediction AS value",
        )
        yield collapse_to_leaves(nodes, F.isnull("feature"))


def _prune_small_splits(nodes: DataFrame, min_split: int) -> DataFrame:
    """Keep the roots and the children of nodes with enough rows to split. Pruned nodes never leave the executors."""
    nodes = collapse_to_leaves(nodes, F.col("n_rows") < min_split)
    reachable_df = nodes.selectExpr(
        "tree_no",
        "explode(array_compact(array(`left`, `right`, if(node = 0, 0, NULL)))) node",
    )
    return nodes.join(reachable_df, ["tree_no", "node"], "semi")


@cache
def _make_json_serializer(spark: SparkSession) -> Callable[[JavaObject], str]:
    """Return a function that serializes a tree's MLlib node records to JSON, avoiding Spark write and read jobs."""
    jvm = spark._jvm
    node_data = getattr(
        getattr(jvm.org.apache.spark.ml.tree, "DecisionTreeModelReadWrite$NodeData$"),
        "MODULE$",
    )
    gson = jvm.com.google.gson.Gson()
    as_java = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection
    return lambda tree: gson.toJson(as_java(node_data.build(tree.rootNode(), 0)._1()))


def _get_single_tree(fitted: Model) -> JavaObject | None:
    if isinstance(fitted, RandomForestRegressionModel) and fitted.getNumTrees == 1:
        return fitted._java_obj.trees()[0]
    return fitted._java_obj if isinstance(fitted, DecisionTreeRegressionModel) else None


def _convert_small_tree(
    spark: SparkSession, tree: JavaObject, names: Sequence[str]
) -> TreeModel:
    def parse_node(node: dict) -> tuple:
        feature, [threshold] = node["split"]["featureIndex"], node["split"][
            "leftCategoriesOrThreshold"
        ] or [np.nan]
        gain = max(node["gain"], 0) * node["impurityStats"][0]
        children = (node["leftChild"], node["rightChild"])
        return (
            0,
            0,
            feature,
            threshold,
            True,
            *children,
            gain,
            node["rawCount"],
            node["prediction"],
        )

    nodes = np.array(
        [parse_node(node) for node in json.loads(_make_json_serializer(spark)(tree))],
        NODE_DTYPE,
    )
    return TreeModel(tuple(names), with_depths(nodes))


def _make_single_leaf_model(names: Sequence[str]) -> TreeModel:
    return TreeModel(
        tuple(names),
        np.array(
            [tuple(LEAF_DEFAULTS.get(field, 0) for field in NODE_DTYPE.names)],
            NODE_DTYPE,
        ),
    )


def _select_labelled_rows(
    matrix: FeatureMatrix, target: Column, weight: Column | None
) -> DataFrame:
    weight = F.lit(1.0) if weight is None else weight.cast("double")
    rows = matrix.frame.select(
        FEATURES_COL, target.cast("double").alias("label"), weight.alias("weight")
    )
    return rows.where("label IS NOT NULL AND weight > 0")


def _fit(estimator: Estimator, rows: DataFrame) -> Model | None:
    """Fit the estimator and return the model, or None if ``rows`` is empty."""
    if not isinstance(
        estimator,
        (DecisionTreeRegressor, RandomForestRegressor, GBTRegressor, GBTClassifier),
    ):
        raise TypeError(f"{type(estimator).__name__} does not grow regression trees")
    try:
        return estimator.setWeightCol("weight").fit(rows)
    except PySparkException:
        if not rows.isEmpty():
            raise
        return None


def fit_rows(
    estimator: Estimator, rows: DataFrame, names: Sequence[str], min_split: int = 2
) -> TreeModel:
    """Like ``fit_estimator``, but for a DataFrame that already has ``features``, ``label`` and ``weight`` columns."""
    if (fitted := _fit(estimator, rows)) is None:
        return _make_single_leaf_model(names)
    if (
        tree := _get_single_tree(fitted)
    ) is not None and tree.numNodes() <= _MOST_NODES_AS_TEXT:
        model = _convert_small_tree(rows.sparkSession, tree, names)
    else:
        with _export_nodes(rows.sparkSession, fitted, names) as nodes:
            if (
                min_split > 2 * estimator.getMinInstancesPerNode()
                and estimator.getMaxDepth() > _MAX_SHALLOW_DEPTH
            ):
                nodes = _prune_small_splits(nodes, min_split)
            model = TreeModel.from_nodes(names, nodes.drop("categories").toArrow())
    model = model.cut_at(model.nodes["n_rows"] < min_split)
    if not isinstance(estimator, (GBTRegressor, GBTClassifier)):
        return model
    # GBTClassifier's tree outputs sum to half the log-odds.
    is_logistic = isinstance(estimator, GBTClassifier)
    model.nodes["value"] *= np.array(fitted.treeWeights)[model.nodes["tree_no"]] * (
        2 if is_logistic else 1
    )
    return TreeModel(model.names, model.nodes, averaged=False, logistic=is_logistic)


def fit_estimator(
    estimator: Estimator,
    matrix: FeatureMatrix,
    target: Column,
    weight: Column | None = None,
    min_split: int = 2,
) -> TreeModel:
    """Fit on the rows with a non-null target. If there are none, the model predicts 0.

    Nodes with fewer than ``min_split`` rows become leaves.
    """
    if matrix.has_categories:
        raise ValueError(
            "Only a table of trees holds splits on categories; use fit_table"
        )
    return fit_rows(
        estimator,
        _select_labelled_rows(matrix, target, weight),
        matrix.names,
        min_split,
    )


def fit_estimator_to_table(
    estimator: DecisionTreeRegressor | RandomForestRegressor,
    matrix: FeatureMatrix,
    target: Column,
    weight: Column | None = None,
    min_split: int = 2,
    as_copies: bool = False,
) -> TreeTable:
    """Like ``fit_estimator``, but for trees of any size: nodes go to shared storage instead of being collected.

    With ``as_copies``, weights are treated as frequency weights for ``n_rows`` and ``min_split``.
    """
    if (
        fitted := _fit(estimator, _select_labelled_rows(matrix, target, weight))
    ) is None:
        return TreeTable.of(matrix.spark, _make_single_leaf_model(matrix.names))
    with _export_nodes(matrix.spark, fitted, matrix.names, as_copies) as nodes:
        needs_pruning = min_split > 2 * estimator.getMinInstancesPerNode()
        return TreeTable(
            matrix.names,
            materialize(
                _prune_small_splits(nodes, min_split) if needs_pruning else nodes
            ),
        )
