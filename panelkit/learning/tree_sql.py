"""Compile small tree models to SQL expressions that score rows in the JVM, without a Python worker.

Nodes are encoded as constant arrays that each row traverses one level at a time. Unlike nested ``CASE`` expressions,
planning time does not grow with tree size and no new code is generated per tree, which matters in a boosting round.

``values`` always names an array column in the model's feature order, with ``missing`` lower than all other values.
"""

import numpy as np

from panelkit.functions.columns import array_sql, double_sql
from panelkit.learning.matrix import MISSING_SENTINEL
from panelkit.learning.trees import TreeModel


def steps_per_row(model: TreeModel) -> int:
    """Return the number of splits that the model's SQL expression evaluates per row."""
    return len(model.roots) * int(model.nodes["depth"].max(initial=0))


def leaf_indices_sql(
    model: TreeModel, values: str, missing: float = MISSING_SENTINEL
) -> str:
    """Build SQL for an array with the node index of the leaf that the row reaches in each tree."""
    nodes = model.nodes
    node_indices = np.arange(len(model.nodes))
    feature_value = f"{values}[{array_sql(nodes['feature'].clip(min=0), 'int')}[node]]"
    lower_bounds = array_sql(
        np.where(nodes["missing_left"], -np.inf, missing), "double"
    )
    left, right = (
        array_sql(np.where(model.is_split, nodes[side], node_indices), "int")
        for side in ("left", "right")
    )
    # Referencing the column twice also stops the optimizer from inlining an expensive definition of it into the loop.
    goes_left = f"{feature_value} <= {array_sql(nodes['threshold'], 'double')}[node] AND {feature_value} > {lower_bounds}[node]"
    levels = f"array_repeat(0, {nodes['depth'].max(initial=0)})"
    traversal = f"aggregate({levels}, root, (node, level) -> if({goes_left}, {left}[node], {right}[node]))"
    return f"transform({array_sql(model.roots, 'int')}, root -> {traversal})"


def leaves_sql(model: TreeModel, values: str) -> str:
    """Build SQL for an array of the leaf IDs that the row reaches, numbered within each tree."""
    leaf_counts = model.leaves_per_tree()
    leaf_ids = (
        np.cumsum(~model.is_split)
        - 1
        - (np.cumsum(leaf_counts) - leaf_counts)[model.nodes["tree_no"]]
    )
    return f"transform({leaf_indices_sql(model, values)}, leaf -> {array_sql(leaf_ids, 'int')}[leaf])"


def leaf_sum_sql(
    model: TreeModel,
    values: str,
    initial_value: str = "0D",
    missing: float = MISSING_SENTINEL,
) -> str:
    """Build SQL that adds the row's leaf values to ``initial_value`` in tree order."""
    if not len(model.nodes):
        return initial_value
    leaf_values = array_sql(model.nodes["value"], "double")
    return f"aggregate({leaf_indices_sql(model, values, missing)}, {initial_value}, (total, leaf) -> total + {leaf_values}[leaf])"


def score_sql(model: TreeModel, values: str) -> str:
    """Build the SQL equivalent of ``model.predict``."""
    divisor = max(len(model.roots), 1) if model.averaged else 1
    raw_score = (
        f"({leaf_sum_sql(model, values)} / {divisor} + {double_sql(model.offset)})"
    )
    return f"1 / (1 + exp(-{raw_score}))" if model.logistic else raw_score
