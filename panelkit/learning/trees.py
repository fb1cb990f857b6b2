"""A common node-array representation for tree models, whether fitted by MLlib or loaded from a text file."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelkit.learning.matrix import MISSING_SENTINEL

# ``feature`` indexes the model's names, ``left`` and ``right`` index the node array; all three are -1 on leaves.
NODE_DTYPE = np.dtype(
    [
        ("tree_no", "i4"),
        ("depth", "i4"),
        ("feature", "i4"),
        ("threshold", "f8"),
        ("missing_left", "?"),
        ("left", "i4"),
        ("right", "i4"),
        ("gain", "f8"),
        ("n_rows", "i8"),
        ("value", "f8"),
    ],
    align=True,
)
# Values of the split fields on leaf nodes. Node tables use null instead.
LEAF_DEFAULTS = {
    "feature": -1,
    "threshold": np.nan,
    "missing_left": True,
    "left": -1,
    "right": -1,
    "gain": 0.0,
}
# Threshold of a split that only separates missing from non-missing values; negated if missing values go left.
MAX_THRESHOLD = -MISSING_SENTINEL / 2


def with_depths(nodes: np.ndarray) -> np.ndarray:
    """Fill in ``depth`` in place and return the nodes, which must be ordered by tree with each root first."""
    level = np.flatnonzero(np.diff(nodes["tree_no"], prepend=-1))
    depth = 0
    while level.size:
        nodes["depth"][level], depth = depth, depth + 1
        children = np.concatenate([nodes["left"][level], nodes["right"][level]])
        level = children[children >= 0]
    return nodes


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble that sums or averages leaf values, adds ``offset`` and, if ``logistic``, applies a sigmoid."""

    names: tuple[str, ...]
    nodes: np.ndarray
    averaged: bool = True
    logistic: bool = False
    offset: float = 0.0

    @classmethod
    def from_trees(
        cls, names: Sequence[str], models: Sequence[TreeModel], **combination
    ) -> TreeModel:
        """Merge separately fitted models into one ensemble. Each may use any subset of ``names``."""
        node_arrays = [np.empty(0, NODE_DTYPE)]
        node_offset = 0
        tree_offset = 0
        for model in models:
            nodes = model.reading(names).nodes
            nodes["tree_no"] += tree_offset
            for side in ("left", "right"):
                nodes[side][model.is_split] += node_offset
            node_arrays.append(nodes)
            node_offset = node_offset + len(nodes)
            tree_offset = tree_offset + len(model.roots)
        return cls(tuple(names), np.concatenate(node_arrays), **combination)

    @classmethod
    def from_nodes(
        cls, names: Sequence[str], table: pa.Table, **combination
    ) -> TreeModel:
        """Build a model from a table of complete trees with named features. A tree's lowest ``node`` is its root."""
        table = table.sort_by([("tree_no", "ascending"), ("node", "ascending")])
        columns = {field: table[field] for field in (*LEAF_DEFAULTS, "n_rows", "value")}
        columns["feature"] = pc.index_in(
            columns["feature"], pa.array(names, columns["feature"].type)
        )
        nodes = np.zeros(len(table), NODE_DTYPE)
        for field, column in columns.items():
            nodes[field] = column.fill_null(LEAF_DEFAULTS.get(field, 0)).to_numpy()
        nodes["tree_no"] = np.unique_inverse(
            table["tree_no"].to_numpy()
        ).inverse_indices
        nodes["threshold"] = nodes["threshold"].clip(-MAX_THRESHOLD, MAX_THRESHOLD)
        tree_keys = nodes["tree_no"].astype(np.int64) << 32
        is_split = nodes["feature"] >= 0
        for side in ("left", "right"):
            nodes[side][is_split] = np.searchsorted(
                tree_keys + table["node"].to_numpy(),
                (tree_keys + nodes[side])[is_split],
            )
        return cls(tuple(names), with_depths(nodes), **combination)

    @property
    def combination(self) -> dict:
        """The settings for aggregating leaf values into a score."""
        return {
            "averaged": self.averaged,
            "logistic": self.logistic,
            "offset": self.offset,
        }

    @property
    def is_split(self) -> np.ndarray:
        """Boolean mask of the nodes that have children."""
        return self.nodes["feature"] >= 0

    @property
    def roots(self) -> np.ndarray:
        """The root node index of each tree, in tree order."""
        return np.flatnonzero(self.nodes["depth"] == 0)

    @property
    def used_names(self) -> set[str]:
        """The names of the features used in at least one split."""
        return {
            self.names[index]
            for index in np.unique(self.nodes["feature"][self.is_split])
        }

    def leaves_per_tree(self) -> np.ndarray:
        """Return the number of leaves in each tree."""
        return np.bincount(self.nodes["tree_no"][~self.is_split])

    def splits_on(self, prefix: str) -> np.ndarray:
        """Return a mask of the nodes that split on a feature whose name starts with ``prefix``."""
        feature_indices = [
            index for index, name in enumerate(self.names) if name.startswith(prefix)
        ]
        return np.isin(self.nodes["feature"], feature_indices)

    def reading(self, names: Sequence[str]) -> TreeModel:
        """Return a copy reindexed to the feature order of ``names``, which must include every used feature."""
        if names is self.names:
            return replace(self, nodes=self.nodes.copy())
        index_by_name = {name: index for index, name in enumerate(names)}
        if missing := self.used_names - index_by_name.keys():
            raise ValueError(f"The model needs the features {sorted(missing)}")
        nodes = self.nodes.copy()
        nodes["feature"] = np.array(
            [*(index_by_name.get(name, -1) for name in self.names), -1]
        )[nodes["feature"]]
        return replace(self, names=tuple(names), nodes=nodes)

    def each_tree(self) -> list[TreeModel]:
        """Split the ensemble into single-tree models, in tree order."""
        trees = []
        for node_offset, nodes in zip(
            self.roots, np.split(self.nodes.copy(), self.roots[1:])
        ):
            nodes["tree_no"] = 0
            for side in ("left", "right"):
                nodes[side][nodes["feature"] >= 0] -= node_offset
            trees.append(TreeModel(self.names, nodes))
        return trees

    def goes_left(self, node: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Return whether each value is at or below its threshold. NaN and ``MISSING_SENTINEL`` use ``missing_left``."""
        return np.where(
            value > MISSING_SENTINEL,
            value <= self.nodes["threshold"][node],
            self.nodes["missing_left"][node],
        )

    def reach(self, values: np.ndarray) -> np.ndarray:
        """Traverse the trees and return the node index of the leaf that each row reaches in each tree."""
        feature, roots = self.nodes["feature"], self.roots
        current_nodes = np.tile(roots, len(values))
        active = np.flatnonzero(feature[current_nodes] >= 0)
        while active.size:
            node = current_nodes[active]
            goes_left = self.goes_left(
                node, values[active // len(roots), feature[node]]
            )
            current_nodes[active] = child = np.where(
                goes_left, self.nodes["left"][node], self.nodes["right"][node]
            )
            active = active[feature[child] >= 0]
        return current_nodes.reshape(len(values), len(roots))

    def leaf_numbers(self, leaf_nodes: np.ndarray) -> np.ndarray:
        """Convert node indices to zero-based leaf indices within each tree, in node order."""
        leaf_counts = self.leaves_per_tree()
        return (np.cumsum(~self.is_split) - 1)[leaf_nodes] - (
            np.cumsum(leaf_counts) - leaf_counts
        )

    def leaf_values(self, values: np.ndarray) -> np.ndarray:
        """Return each tree's leaf value for each row."""
        return self.nodes["value"][self.reach(values)]

    def running_scores(self, leaf_values: np.ndarray) -> np.ndarray:
        """Return staged predictions: each row's score after zero trees, one tree, and so on up to all trees."""
        totals = np.pad(leaf_values, ((0, 0), (1, 0))).cumsum(axis=1)
        if self.averaged:
            totals /= np.arange(totals.shape[1]).clip(min=1)
        totals += self.offset
        return 1 / (1 + np.exp(-totals.clip(min=-700))) if self.logistic else totals

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the score for each row."""
        return self.running_scores(self.leaf_values(values))[:, -1]

    def surviving(self, prune_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that have no ancestor in ``prune_mask``."""
        keep_mask = np.zeros(len(self.nodes), bool)
        level = self.roots
        while level.size:
            keep_mask[level] = True
            level = level[~prune_mask[level]]
            children = np.concatenate(
                [self.nodes["left"][level], self.nodes["right"][level]]
            )
            level = children[children >= 0]
        return keep_mask

    def cut_at(self, prune_mask: np.ndarray) -> TreeModel:
        """Turn the nodes in ``prune_mask`` into leaves and drop their descendants."""
        nodes = self.nodes.copy()
        keep_mask = self.surviving(prune_mask)
        for field, default in LEAF_DEFAULTS.items():
            nodes[field][prune_mask] = default
        new_indices = np.append(np.cumsum(keep_mask) - 1, -1)
        for side in ("left", "right"):
            nodes[side] = new_indices[nodes[side]]
        return replace(self, nodes=nodes[keep_mask])

    def trimmed(
        self, max_depth: int, min_split: int, complexity: float, max_leaves: int | None
    ) -> TreeModel:
        """Prune a single tree fitted on a 0/1 target to the limits of a ``Tree``."""
        tree = self.cut_at(
            (self.nodes["depth"] >= max_depth) | (self.nodes["n_rows"] < min_split)
        )
        if complexity > 0:
            root = tree.nodes[0]
            tree = tree.cut_unprofitable(
                complexity * root["n_rows"] * root["value"] * (1 - root["value"])
            )
        return tree.cut_to_leaves(max_leaves) if max_leaves else tree

    def cut_unprofitable(self, cost_per_split: float) -> TreeModel:
        """Apply cost-complexity pruning: drop each subtree whose total gain does not exceed the cost of its splits."""
        nodes = self.nodes
        net_gain = np.zeros(len(self.nodes))
        for depth in range(nodes["depth"].max(), -1, -1):
            level = np.flatnonzero(self.is_split & (nodes["depth"] == depth))
            child_gain = (
                net_gain[nodes["left"][level]] + net_gain[nodes["right"][level]]
            )
            net_gain[level] = (nodes["gain"][level] - cost_per_split + child_gain).clip(
                min=0
            )
        return self.cut_at(net_gain == 0)

    def cut_to_leaves(self, max_leaves: int) -> TreeModel:
        """Prune each tree to at most ``max_leaves`` leaves, keeping the splits that best-first growth would choose."""
        return self.cut_at(self.beyond_leaves(max_leaves))

    def beyond_leaves(self, max_leaves: int) -> np.ndarray:
        """Return a mask of the splits that ``cut_to_leaves`` turns into leaves."""
        gain, left, right = (
            self.nodes[field].tolist() for field in ("gain", "left", "right")
        )
        prune_mask = np.zeros(len(self.nodes), bool)
        for root in self.roots[self.leaves_per_tree() > max_leaves].tolist():
            frontier = [(-gain[root], root)]
            for _ in range(max_leaves - 1):
                _, node = heapq.heappop(frontier)
                for child in (left[node], right[node]):
                    if left[child] >= 0:
                        heapq.heappush(frontier, (-gain[child], child))
            prune_mask[[node for _, node in frontier]] = True
        return prune_mask
