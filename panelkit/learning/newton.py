"""A single round of Newton boosting with logistic loss.

Each round fits an MLlib regression tree to (y - p) / p(1 - p) with weights p(1 - p). The leaf means are then Newton
steps G / H, and splits maximise the sum of G^2 / H over the children (Friedman, Hastie and Tibshirani, "Additive
Logistic Regression", 2000). A feature with missing values is encoded twice, once with them sorted first and once with
them sorted last, so that every split also learns a default direction for missing values.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import array_sql
from panelkit.learning.binning import Bins
from panelkit.learning.learners import MAX_DEPTH
from panelkit.learning.matrix import FEATURES_COL, with_vector_slice
from panelkit.learning.mllib import fit_rows
from panelkit.learning.tree_sql import leaf_indices_sql
from panelkit.learning.trees import TreeModel

MIN_HESSIAN = 1e-6
MISSING_BIN = 0

_INITIAL_DEPTH = 8
_RECENT_TREES = 5
# Node budget per fit, as a multiple of the pruned size of recent trees. Deeper levels are grown only where needed.
_SPARE_NODES = 16
# MLlib samples ``maxBins`` squared rows to find split thresholds, and that square must fit in 32 bits.
_MAX_MLLIB_BINS = 46_340


def graft_branch(tree: TreeModel, leaf: int, branch: TreeModel) -> TreeModel:
    """Return the tree with ``leaf`` replaced by ``branch``. All other nodes keep their indices."""
    branch_nodes = branch.nodes.copy()
    branch_nodes["depth"] += tree.nodes["depth"][leaf]
    for side in ("left", "right"):
        branch_nodes[side][branch.is_split] += len(tree.nodes) - 1
    nodes = np.concatenate([tree.nodes, branch_nodes[1:]])
    nodes[leaf] = branch_nodes[0]
    return replace(tree, nodes=nodes)


class SlotEncoder:
    """Encode binned features as an MLlib input vector.

    The vector has one slot per feature, followed by a duplicate slot for each feature with missing values, in which
    they sort last. Each slot is shifted so that its most frequent bin is 0, since MLlib skips zeros in most of its
    per-row work.
    """

    def __init__(self, binning: Bins):
        self.cuts = binning
        self.bins = binning.edges.shape[1]
        self.feature = np.concatenate(
            [np.arange(len(binning.edges)), np.flatnonzero(binning.has_missing)]
        )
        self.is_twin = np.arange(len(self.feature)) >= len(binning.edges)
        self.shift = (binning.fullest[self.feature] - self.is_twin) % self.bins

    def added_to(self, rows: DataFrame) -> DataFrame:
        """Add the ``slots`` vector column, encoded from the ``bins`` column."""
        feature_sql, is_duplicate_sql, shift_sql = (
            array_sql(values, "int")
            for values in (self.feature, self.is_twin * 1, self.shift)
        )
        value_sql = f"double(pmod(bins[place] - {is_duplicate_sql}[slot], {self.bins}) - {shift_sql}[slot])"
        dense_vector = array_to_vector(
            F.expr(f"transform({feature_sql}, (place, slot) -> {value_sql})")
        )
        rows = rows.select(
            "*",
            dense_vector.alias(
                "dense", metadata={"ml_attr": {"num_attrs": len(self.feature)}}
            ),
        )
        sparse_df = VectorAssembler(inputCols=["dense"], outputCol="slots").transform(
            rows
        )
        return sparse_df.drop("dense").withMetadata("slots", {})

    def of(self, feature_mask: Sequence[bool]) -> np.ndarray:
        """Return the slots of the selected non-constant features. Falls back to slot 0, as MLlib needs at least one."""
        slots = np.flatnonzero((feature_mask & self.cuts.varies)[self.feature])
        return slots if slots.size else np.array([0])

    def on_numbers(self, nodes: np.ndarray, selected_slots: np.ndarray) -> np.ndarray:
        """Decode the nodes of a tree fitted on ``selected_slots`` to feature indices and bin thresholds."""
        nodes, is_split = nodes.copy(), nodes["feature"] >= 0
        slot = selected_slots[nodes["feature"][is_split]]
        nodes["feature"][is_split], nodes["missing_left"][is_split] = (
            self.feature[slot],
            ~self.is_twin[slot],
        )
        nodes["threshold"][is_split] += self.shift[slot] + self.is_twin[slot]
        return nodes


@dataclass(frozen=True, eq=False)
class BoostingRound:
    """Training state for one boosting round, including the trees fitted so far (``grown``).

    ``rows`` holds ``n_rows`` training rows with the columns ``bins``, ``slots``, ``y`` (target), ``w`` (weight) and
    ``chance`` (the probability predicted by the trees so far). ``seed`` is specific to this round.
    """

    rows: DataFrame
    n_rows: int
    names: tuple[str, ...]
    slots: SlotEncoder
    grown: Sequence[TreeModel]
    seed: int

    def grow(
        self,
        features: Sequence[str],
        min_leaf: int,
        get_prune_mask: Callable[[TreeModel], np.ndarray],
        max_depth: float = np.inf,
    ) -> TreeModel:
        """Fit a tree of Newton steps, equivalent to a fully grown tree pruned with ``get_prune_mask``.

        MLlib grows whole levels, most of which would be pruned. To avoid that, fit to about the depth of recent trees
        first, then expand each leaf that survives pruning and was stopped only by that depth limit.
        """
        feature_set = set(features)
        selected_slots = self.slots.of([name in feature_set for name in self.names])
        fit_depth = int(min(self._first_levels(min_leaf), max_depth, MAX_DEPTH))
        tree = self._fit(self.rows, selected_slots, fit_depth, min_leaf)
        is_expandable = tree.nodes["depth"] == fit_depth
        while True:
            prune_mask = get_prune_mask(tree)
            is_expandable &= (tree.nodes["n_rows"] >= 2 * min_leaf) & (
                tree.nodes["depth"] < max_depth
            )
            if not (
                candidates := np.flatnonzero(is_expandable & tree.surviving(prune_mask))
            ).size:
                return self.slots.cuts.on_values(tree.cut_at(prune_mask))
            leaf = candidates[tree.nodes["n_rows"][candidates].argmax()]
            leaf_df = self.rows.where(
                f"{leaf_indices_sql(tree, 'bins', MISSING_BIN)}[0] = {leaf}"
            )
            branch = self._fit(leaf_df, selected_slots, fit_depth, min_leaf)
            tree, is_expandable[leaf] = graft_branch(tree, leaf, branch), False
            is_expandable = np.append(
                is_expandable, branch.nodes["depth"][1:] == fit_depth
            )

    def _first_levels(self, min_leaf: int) -> int:
        if not (recent_trees := self.grown[-_RECENT_TREES:]):
            return _INITIAL_DEPTH
        depth = 2 + max(tree.nodes["depth"].max() for tree in recent_trees)
        node_budget = _SPARE_NODES * max(len(tree.nodes) for tree in recent_trees)
        return (
            depth
            if self.n_rows / min_leaf <= node_budget
            else min(depth, node_budget.bit_length() - 1)
        )

    def _fit(
        self, rows: DataFrame, selected_slots: np.ndarray, depth: int, min_leaf: int
    ) -> TreeModel:
        """Fit a single MLlib tree, with thresholds expressed as bin indices."""
        hessian_sql = f"greatest(chance * (1 - chance), {MIN_HESSIAN}D)"
        train_df = rows.selectExpr(
            "slots",
            f"(y - chance) / {hessian_sql} AS label",
            f"w * {hessian_sql} AS weight",
        )
        # Features have few distinct values regardless of maxBins. A large setting makes MLlib scan all rows for them.
        max_bins = min(max(self.slots.bins, isqrt(self.n_rows)) + 1, _MAX_MLLIB_BINS)
        estimator = DecisionTreeRegressor(
            maxDepth=depth, minInstancesPerNode=min_leaf, maxBins=max_bins, seed=0
        )
        tree = fit_rows(
            estimator,
            with_vector_slice(train_df, selected_slots.tolist(), FEATURES_COL, "slots"),
            selected_slots.astype(str).tolist(),
        )
        return TreeModel(self.names, self.slots.on_numbers(tree.nodes, selected_slots))
