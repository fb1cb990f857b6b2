"""Score a feature matrix with any number of models, choosing the execution strategy by model size.

Small models are compiled to SQL expressions. Larger ones are broadcast and applied to Arrow batches, with as many
models per pass as the broadcast limit allows. A model that exceeds the limit is joined to the rows as a table.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.learning.arrays import map_rows
from panelkit.learning.matrix import FEATURES_COL, FeatureMatrix
from panelkit.learning.tree_sql import leaves_sql, score_sql, steps_per_row
from panelkit.learning.tree_table import TreeTable
from panelkit.learning.trees import TreeModel
from panelkit.runtime import materialize

# Evaluating up to this many splits per row in the JVM is cheaper than serializing the row to Python.
MAX_STEPS_IN_SQL = 300
_MAX_NODES_IN_SQL = 4_000
# About 250 MB of nodes. Models beyond this limit are sent to the executors in additional passes.
MAX_NODES_PER_PASS = 4_000_000


def can_broadcast(nodes: int) -> bool:
    """Return whether this node count is within the broadcast limit."""
    return nodes <= MAX_NODES_PER_PASS


def passes(node_counts: Sequence[int]) -> Iterator[range]:
    """Yield consecutive ranges of model indices that each fit the broadcast limit or contain a single model."""
    start = nodes = 0
    for index, node_count in enumerate(node_counts):
        if index > start and not can_broadcast(nodes + node_count):
            yield range(start, index)
            start, nodes = index, 0
        nodes += node_count
    yield range(start, len(node_counts))


def can_score_in_sql(models: Sequence[TreeModel]) -> bool:
    """Return whether the models combined are small enough to evaluate as SQL expressions."""
    nodes = sum(len(model.nodes) for model in models)
    return (
        nodes <= _MAX_NODES_IN_SQL
        and can_broadcast(nodes)
        and sum(map(steps_per_row, models)) <= MAX_STEPS_IN_SQL
    )


def _with_sql_column(matrix: FeatureMatrix, name: str, sql: str) -> DataFrame:
    unpacked_df = matrix.frame.withColumn(
        "_values", vector_to_array(F.col(FEATURES_COL))
    )
    return unpacked_df.withColumn(name, F.expr(sql)).drop("_values")


class _PrecomputedLeafModel(TreeModel):
    """Proxy for a model already evaluated by a join. Its inputs are the precomputed leaf values."""

    def leaf_values(self, values: np.ndarray) -> np.ndarray:
        return values


def _make_output_fn(
    models_by_index: dict[int, TreeModel], output: Callable[..., np.ndarray]
) -> Callable[..., np.ndarray]:
    return lambda *inputs: np.column_stack(
        [output(index, model, *inputs) for index, model in models_by_index.items()]
    )


def with_model_outputs(
    matrix: FeatureMatrix,
    models: Sequence[TreeModel],
    name: str,
    output: Callable[..., np.ndarray],
    *extra_cols: Column,
    element_type: str = "double",
) -> DataFrame:
    """Add the array column ``name``, concatenating ``output(index, model, values, *extra_cols)`` across all models.

    ``output`` may use the model's ``leaf_values`` and anything derived from them. Only features that at least one
    model splits on are passed to Python.
    """
    used_features = sorted(set().union(*(model.used_names for model in models))) or [
        matrix.names[0]
    ]
    df = matrix.with_slice(used_features, "_used")
    for indices in passes([len(model.nodes) for model in models]):
        df = materialize(df) if indices.start else df
        first_model = models[indices.start]
        if can_broadcast(len(first_model.nodes)):
            models_by_index = {
                index: models[index].reading(used_features) for index in indices
            }
            outputs = map_rows(
                _make_output_fn(models_by_index, output),
                element_type,
                vector_to_array(F.col("_used")),
                *extra_cols,
            )
        else:
            tree_table = TreeTable.of(matrix.spark, first_model)
            input_matrix = FeatureMatrix(df, matrix.names)
            df = tree_table.with_outputs(
                input_matrix, "_leaf_values", TreeModel.leaf_values, "double"
            )
            proxy_models = {
                indices.start: _PrecomputedLeafModel(
                    first_model.names, first_model.nodes[:0], **first_model.combination
                )
            }
            outputs = map_rows(
                _make_output_fn(proxy_models, output),
                element_type,
                F.col("_leaf_values"),
                *extra_cols,
            )
        df = df.withColumn(
            name, F.concat(name, outputs) if indices.start else outputs
        ).drop("_leaf_values")
    return df.drop("_used")


def with_scores(matrix: FeatureMatrix, models: Sequence[TreeModel]) -> DataFrame:
    """Add a ``scores`` array column with one element per model."""
    if can_score_in_sql(models):
        score_exprs = (
            score_sql(model.reading(matrix.names), "_values") for model in models
        )
        return _with_sql_column(matrix, "scores", f"array({', '.join(score_exprs)})")
    return with_model_outputs(
        matrix, models, "scores", lambda _, model, values: model.predict(values)
    )


def array_mean(values: Column) -> Column:
    """Return the mean of an array column, or null for an empty array."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def with_mean_score(matrix: FeatureMatrix, *models: TreeModel) -> DataFrame:
    """Add ``prob``, the mean score across the models, and drop the feature vector."""
    return (
        with_scores(matrix, models)
        .withColumn("prob", array_mean(F.col("scores")))
        .drop("scores", FEATURES_COL)
    )


def with_staged_scores(
    matrix: FeatureMatrix, model: TreeModel, tree_counts: Sequence[int]
) -> DataFrame:
    """Return one row per input row and tree count, with ``prob`` computed from only the first ``trees`` trees."""
    capped_counts = np.minimum(tree_counts, len(model.roots))

    def predict_staged(_: int, ensemble: TreeModel, values: np.ndarray) -> np.ndarray:
        return ensemble.running_scores(ensemble.leaf_values(values))[:, capped_counts]

    scored_df = with_model_outputs(matrix, [model], "scores", predict_staged).drop(
        FEATURES_COL
    )
    staged_df = scored_df.select(
        "*", F.posexplode("scores").alias("step", "prob")
    ).drop("scores")
    tree_counts_col = F.expr(f"array({', '.join(map(str, tree_counts))})")
    return staged_df.withColumn("trees", tree_counts_col[F.col("step")]).drop("step")


def with_leaves(matrix: FeatureMatrix, model: TreeModel) -> DataFrame:
    """Add a ``leaves`` array column with the ID of the leaf that the row reaches in each tree."""
    if can_score_in_sql([model]):
        return _with_sql_column(
            matrix, "leaves", leaves_sql(model.reading(matrix.names), "_values")
        )
    if not can_broadcast(len(model.nodes)):
        return TreeTable.of(matrix.spark, model).with_leaves(matrix)

    def predict_leaves(_: int, ensemble: TreeModel, values: np.ndarray) -> np.ndarray:
        return ensemble.leaf_numbers(ensemble.reach(values))

    return with_model_outputs(
        matrix, [model], "leaves", predict_leaves, element_type="int"
    )
