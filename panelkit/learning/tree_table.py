"""Tree models stored as a distributed DataFrame of nodes.

Fully grown trees have about as many nodes as training rows, so a forest can exceed both single-process memory and
the broadcast size limit. This module prunes, summarises and scores such models with joins and aggregations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import array_sql
from panelkit.learning.arrays import apply_in_batches, to_matrix
from panelkit.learning.matrix import FEATURES_COL, FeatureMatrix
from panelkit.learning.trees import MAX_THRESHOLD, LEAF_DEFAULTS, NODE_DTYPE, TreeModel
from panelkit.operators.cells import column_name, build_column_index
from panelkit.operators.ordering import unpartitioned_window
from panelkit.runtime import materialize, union_by_name

# Memory budget per scoring task: about 60 MB of nodes, plus at most one extra tree, and 64 MB of values and results.
NODES_PER_GROUP = 1_000_000
VALUES_PER_BLOCK = 8_000_000
_NODES_PER_TASK = 200_000


def nodes_to_dataframe(
    spark: SparkSession, model: TreeModel, **extra_columns: np.ndarray
) -> DataFrame:
    """Return one row per ``node``, with feature names and any ``extra_columns``. Split fields are null on leaves.

    A ``null_test`` split only separates missing from non-missing values, so its threshold is infinite.
    """
    is_leaf = ~model.is_split
    nodes = model.nodes.copy()
    is_null_test = np.abs(nodes["threshold"]) > MAX_THRESHOLD / 2
    nodes["threshold"][is_null_test] *= np.inf
    columns = {"node": pa.array(np.arange(len(nodes), dtype=np.int32))}
    for name in NODE_DTYPE.names:
        columns[name] = pa.array(
            nodes[name].copy(), mask=is_leaf if name in LEAF_DEFAULTS else None
        )
    columns["feature"] = pa.array(model.names, pa.string()).take(columns["feature"])
    table = pa.table(
        columns | {"null_test": pa.array(is_null_test, mask=is_leaf)} | extra_columns
    )
    return spark.createDataFrame(table).coalesce(1 + len(nodes) // _NODES_PER_TASK)


def collapse_to_leaves(nodes: DataFrame, condition: Column) -> DataFrame:
    """Set the split fields to null on nodes that match ``condition``."""
    keep_split = ~condition.eqNullSafe(True)
    return nodes.withColumns(
        {
            name: F.when(keep_split, F.col(name))
            for name in (*LEAF_DEFAULTS, "categories")
        }
    )


@dataclass(frozen=True, eq=False)
class _CategoricalTreeModel(TreeModel):
    """A tree model that supports categorical splits, which have no threshold.

    ``left_codes`` lists the categories that go left, encoded as ``node << 32 | code``. Missing or unknown categories
    go to the child with more training rows.
    """

    left_codes: np.ndarray | None = None

    def goes_left(self, node: np.ndarray, value: np.ndarray) -> np.ndarray:
        result = TreeModel.goes_left(self, node, value)
        is_categorical = np.isnan(self.nodes["threshold"][node])
        node = node[is_categorical]
        code = value[is_categorical]
        row_counts = self.nodes["n_rows"]
        lookup_keys = node.astype(np.int64) << 32 | code.clip(min=0).astype(np.int64)
        is_left_code = (
            self.left_codes.take(
                np.searchsorted(self.left_codes, lookup_keys), mode="clip"
            )
            == lookup_keys
        )
        left_is_larger = (
            row_counts[self.nodes["left"][node]]
            >= row_counts[self.nodes["right"][node]]
        )
        result[is_categorical] = np.where(code >= 0, is_left_code, left_is_larger)
        return result


def _nodes_to_model(nodes: pa.Table, names: Sequence[str]) -> TreeModel:
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node", "ascending")])
    categories = nodes["categories"].combine_chunks()
    if categories.null_count == len(nodes):
        return TreeModel.from_nodes(names, nodes)
    codes = (
        pc.list_parent_indices(categories).to_numpy() << 32
        | categories.flatten().to_numpy()
    )
    return _CategoricalTreeModel.from_nodes(names, nodes, left_codes=np.sort(codes))


def _map_pruned_indices(full_tree: TreeModel, pruned_tree: TreeModel) -> np.ndarray:
    """Map each node of a single pruned tree to its index in the full tree."""
    indices = np.zeros(len(pruned_tree.nodes), np.int64)
    level = pruned_tree.roots
    while (level := level[pruned_tree.is_split[level]]).size:
        for side in ("left", "right"):
            indices[pruned_tree.nodes[side][level]] = full_tree.nodes[side][
                indices[level]
            ]
        level = np.concatenate(
            [pruned_tree.nodes["left"][level], pruned_tree.nodes["right"][level]]
        )
    return indices


@dataclass(frozen=True, eq=False)
class TreeTable:
    """A tree ensemble with one row per ``tree_no`` and ``node``. The lowest node ID in each tree is its root.

    A split has a ``feature``, a ``threshold`` or the ``categories`` that go left, ``missing_left``, the children
    ``left`` and ``right``, and its ``gain``. Every node has ``n_rows`` and a ``value``. ``combination`` holds the
    same aggregation settings as in ``TreeModel``; by default the trees are averaged.
    """

    names: tuple[str, ...]
    nodes: DataFrame
    combination: dict = field(default_factory=dict)

    @classmethod
    def from_nodes(
        cls, names: Sequence[str], nodes: DataFrame, combination: dict
    ) -> TreeTable:
        """Build a table from nodes that may lack ``categories``, such as the output of ``nodes_to_dataframe``."""
        if "categories" not in nodes.columns:
            nodes = nodes.withColumn("categories", F.lit(None).cast("array<int>"))
        return cls(tuple(names), nodes.drop("null_test"), combination)

    @classmethod
    def of(cls, spark: SparkSession, model: TreeModel) -> TreeTable:
        """Convert an in-memory model to a table."""
        return cls.from_nodes(
            model.names,
            materialize(nodes_to_dataframe(spark, model)),
            model.combination,
        )

    @classmethod
    def averaging(
        cls, tables: Sequence[TreeTable], tree_counts: Sequence[int]
    ) -> TreeTable:
        """Merge tables with the same features into one averaged forest, given the number of trees in each."""
        offsets = np.cumsum([0, *tree_counts]).tolist()
        renumbered = (
            table.nodes.withColumn("tree_no", F.col("tree_no") + offset)
            for table, offset in zip(tables, offsets)
        )
        return cls(tables[0].names, union_by_name(renumbered))

    def cut_at(self, condition: Column) -> TreeTable:
        """Turn nodes that match ``condition`` into leaves, drop their descendants and add each node's ``depth``.

        The outgoing edges of matching nodes are removed. Pointer doubling then finds each node's highest ancestor
        (five self-joins for a depth of 30), and a node is kept only if that ancestor is the root.
        """
        nodes = collapse_to_leaves(self.nodes.drop("depth"), condition)
        node_keys = ["tree_no", "node"]
        children_sql = "explode(array_compact(array(`left`, `right`))) AS node"
        ancestors = materialize(
            nodes.selectExpr("tree_no", "node AS top", "1 AS depth", children_sql)
        )
        stride = 1
        while not ancestors.where(F.col("depth") == stride).isEmpty():
            next_hops = ancestors.selectExpr(
                "tree_no", "top AS higher", "depth AS further", "node AS top"
            )
            # Exclude nodes that already found their highest ancestor: they share a join key and would cause skew.
            active = ancestors.where(F.col("depth") == stride).join(
                next_hops, ["tree_no", "top"], "left"
            )
            updated = active.selectExpr(
                *node_keys,
                "coalesce(higher, top) AS top",
                "depth + coalesce(further, 0) AS depth",
            )
            ancestors = materialize(
                ancestors.where(F.col("depth") < stride).unionByName(updated)
            )
            stride = 2 * stride
        roots = nodes.groupBy("tree_no").agg(F.min("node").alias("top"))
        descendants = ancestors.join(roots, ["tree_no", "top"], "semi").drop("top")
        reachable = descendants.unionByName(
            roots.selectExpr("tree_no", "top AS node", "0 AS depth")
        )
        return replace(self, nodes=materialize(nodes.join(reachable, node_keys)))

    def pruned(self, prune_fn: Callable[[TreeModel], TreeModel]) -> TreeTable:
        """Prune with a rule that needs the whole tree, such as a leaf limit. Each task loads one tree at a time."""
        names = self.names

        def prune_tree(nodes: pa.Table) -> pa.Table:
            tree = TreeModel.from_nodes(names, nodes)
            pruned = prune_fn(tree)
            return (
                nodes.sort_by("node")
                .take(_map_pruned_indices(tree, pruned))
                .append_column("_stops", pa.array(~pruned.is_split))
            )

        flagged = self.nodes.groupBy("tree_no").applyInArrow(
            prune_tree, f"{self.nodes.schema.toDDL()}, _stops boolean"
        )
        return replace(
            self,
            nodes=materialize(
                collapse_to_leaves(flagged, F.col("_stops")).drop("_stops")
            ),
        )

    def importance(self) -> DataFrame:
        """Return each input ``feature`` with its number of ``splits`` and its share of total gain as ``importance``."""
        all_features = build_column_index(self.nodes.sparkSession, self.names).select(
            column_name(self.names).alias("feature")
        )
        splits = (
            self.nodes.select("feature", "gain")
            .dropna()
            .unionByName(all_features, allowMissingColumns=True)
        )
        totals = splits.groupBy("feature").agg(
            F.count("gain").cast("int").alias("splits"), F.sum("gain").alias("gain")
        )
        gain_share = F.try_divide("gain", F.sum("gain").over(unpartitioned_window()))
        return totals.select(
            "feature", "splits", F.coalesce(gain_share, F.lit(0.0)).alias("importance")
        )

    def with_outputs(
        self,
        matrix: FeatureMatrix,
        output_col: str,
        output_fn: Callable[..., np.ndarray],
        element_type: str,
        prepare_fn: Callable[[TreeModel], object] = lambda trees: trees,
    ) -> DataFrame:
        """Add the array ``output_col``: ``output_fn(prepare_fn(trees), values)``, concatenated across tree groups.

        Blocks of rows are cogrouped with groups of whole trees, both of bounded size. Only features used in a split
        are shuffled, once per group.
        """
        tree_sizes = self.nodes.groupBy("tree_no").count().toArrow()
        tree_sizes = np.bincount(
            tree_sizes["tree_no"].to_numpy(), tree_sizes["count"].to_numpy()
        )
        group_ids = np.unique_inverse(
            (tree_sizes.cumsum() - tree_sizes) // NODES_PER_GROUP
        ).inverse_indices
        used_features = sorted(
            row[0] for row in self.nodes.select("feature").dropna().distinct().collect()
        ) or [matrix.names[0]]
        indexed = FeatureMatrix(
            materialize(
                matrix.frame.withColumn("_row", F.monotonically_increasing_id())
            ),
            matrix.names,
        )
        num_blocks = max(
            1,
            math.ceil(
                indexed.rows
                * (len(used_features) + np.bincount(group_ids).max())
                / VALUES_PER_BLOCK
            ),
        )

        def evaluate_block(block: pa.Table, nodes: pa.Table) -> pa.Table:
            trees = prepare_fn(_nodes_to_model(nodes, used_features))
            values = (
                to_matrix(block["values"])
                if len(block)
                else np.empty((0, len(used_features)))
            )
            outputs = apply_in_batches(
                lambda batch: output_fn(trees, batch), element_type, values
            )
            return block.select(["_row", "tree_group"]).append_column("part", outputs)

        keys = ["tree_group", "block"]
        replicated_rows = indexed.with_slice(used_features, "_split_on").select(
            F.explode(F.sequence(F.lit(0), F.lit(int(group_ids[-1])))).alias(
                "tree_group"
            ),
            F.pmod(F.hash("_row"), F.lit(num_blocks)).alias("block"),
            "_row",
            vector_to_array(F.col("_split_on")).alias("values"),
        )
        replicated_nodes = self.nodes.selectExpr(
            "*",
            f"{array_sql(group_ids, 'int')}[tree_no] AS tree_group",
            f"explode(sequence(0, {num_blocks - 1})) AS block",
        )
        partials = replicated_rows.groupBy(*keys).cogroup(
            replicated_nodes.groupBy(*keys)
        )
        partials = partials.applyInArrow(
            evaluate_block, f"_row long, tree_group int, part array<{element_type}>"
        )
        ordered_outputs = F.flatten(
            F.sort_array(F.collect_list(F.struct("tree_group", "part")))["part"]
        )
        return indexed.frame.join(
            partials.groupBy("_row").agg(ordered_outputs.alias(output_col)), "_row"
        ).drop("_row")

    def with_leaves(self, matrix: FeatureMatrix) -> DataFrame:
        """Add ``leaves``, the index of the leaf that the row reaches in each tree."""
        return self.with_outputs(
            matrix,
            "leaves",
            lambda trees, values: trees.leaf_numbers(trees.reach(values)),
            "int",
        )

    def with_variant_scores(
        self,
        matrix: FeatureMatrix,
        variant_fns: Sequence[Callable[[TreeModel], TreeModel]],
    ) -> DataFrame:
        """Add ``scores``, one per variant (e.g. a pruning) of a single numeric tree. Variants are built on executors."""

        def score_variants(trees: list[TreeModel], values: np.ndarray) -> np.ndarray:
            return np.column_stack([tree.predict(values) for tree in trees])

        return self.with_outputs(
            matrix,
            "scores",
            score_variants,
            "double",
            lambda tree: [fn(tree) for fn in variant_fns],
        )

    def scores(self, matrix: FeatureMatrix) -> DataFrame:
        """Add the model's score as ``prob`` and drop the feature vector column."""

        def sum_leaf_values(trees: TreeModel, values: np.ndarray) -> np.ndarray:
            return trees.leaf_values(values).sum(axis=1, keepdims=True)

        settings = TreeModel(self.names, np.empty(0, NODE_DTYPE), **self.combination)
        divisor = (
            self.nodes.select("tree_no").distinct().count() if settings.averaged else 1
        )
        raw_score = (
            F.aggregate("_sums", F.lit(0.0), lambda acc, x: acc + x) / divisor
            + settings.offset
        )
        prob = 1 / (1 + F.exp(-raw_score)) if settings.logistic else raw_score
        return (
            self.with_outputs(matrix, "_sums", sum_leaf_values, "double")
            .withColumn("prob", prob)
            .drop("_sums", FEATURES_COL)
        )
