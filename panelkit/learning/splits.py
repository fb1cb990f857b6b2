"""Per-task histogram building and split finding for growing many trees level by level on a binary target."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The root is node 1 and node k has children 2k and 2k + 1, so tasks can assign node IDs without coordination.
# Bins up to and including ``bin`` go left. ``totals`` holds the negative weight, positive weight and row count.
GROWN_NODE_DTYPE = np.dtype(
    [
        *((name, "i4") for name in ("tree", "node", "feature", "bin")),
        ("gain", "f8"),
        ("totals", "f8", 3),
    ]
)
LIMITS_DTYPE = np.dtype([("max_depth", "i8"), ("min_split", "i8"), ("min_leaf", "i8")])

# Batch sizes that keep intermediate results within the CPU cache.
_VALUES_PER_STEP, _SUMS_PER_STEP = 50_000, 200_000

# Training data for one tree: row-major bin matrix, labels, per-row sample counts, and the total weight of those samples.
# The counts are None if every row counts once, and the weights are None if they equal the counts.
RowArrays = tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray | None]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value to 64 bits with the SplitMix64 output function."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def leaves(
    trees: np.ndarray, node_ids: np.ndarray | int, totals: np.ndarray | float = 0.0
) -> np.ndarray:
    """Create an array of leaf nodes."""
    nodes = np.zeros(len(trees), GROWN_NODE_DTYPE)
    nodes["tree"], nodes["node"], nodes["feature"], nodes["totals"] = (
        trees,
        node_ids,
        -1,
        totals,
    )
    return nodes


def depths(nodes: np.ndarray) -> np.ndarray:
    """Return the depth of each node, with the root at depth 0."""
    return np.frexp(nodes["node"])[1] - 1


def counts_by_pairs(
    columns: np.ndarray, members: np.ndarray, features: np.ndarray, bins: int
) -> np.ndarray:
    """Count the rows in ``members`` per feature and bin from a feature-major bin matrix, two features per pass."""
    pairs = np.resize(features, ((len(features) + 1) // 2, 2))
    joint_counts = np.empty((len(pairs), bins, bins))
    for pair_counts, (first, second) in zip(
        joint_counts.reshape(len(pairs), -1), pairs.tolist()
    ):
        pair_counts[:] = np.bincount(
            (columns[first] * np.uint16(bins) + columns[second]).take(members),
            minlength=bins**2,
        )
    return np.hstack(
        [joint_counts @ np.ones(bins), np.ones(bins) @ joint_counts]
    ).reshape(-1, bins)[: len(features)]


@dataclass(frozen=True, eq=False)
class TreeGrower:
    """Grow a set of trees, each with its own entry in ``limits`` and ``seeds``.

    Each tree uses the features in its row of ``subspaces``. If that is None, each node samples ``per_split`` of the
    ``width`` features.
    """

    limits: np.ndarray
    seeds: np.ndarray
    width: int
    bins: int
    per_split: int
    subspaces: np.ndarray | None = None

    def steps(self, nodes: np.ndarray) -> list[slice]:
        """Return slices that split the nodes into batches for histogram processing."""
        batch_size = max(1, _SUMS_PER_STEP // (2 * self.per_split * self.bins))
        return [
            slice(start, start + batch_size)
            for start in range(0, len(nodes), batch_size)
        ]

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that contain both classes and satisfy their tree's depth and size limits."""
        node_limits, (negative, positive, n_rows) = (
            self.limits[nodes["tree"]],
            nodes["totals"].T,
        )
        has_enough_rows = n_rows >= np.maximum(
            node_limits["min_split"], 2 * node_limits["min_leaf"]
        )
        return (
            has_enough_rows
            & (depths(nodes) < node_limits["max_depth"])
            & (negative > 0)
            & (positive > 0)
        )

    def features(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's candidate features. They are determined by its tree and node ID, so all tasks agree."""
        if self.subspaces is not None:
            return self.subspaces[nodes["tree"]]
        node_seeds = splitmix64(self.seeds[nodes["tree"]] + nodes["node"].astype("u8"))
        hashes = splitmix64(
            node_seeds[:, None] + np.arange(self.width, dtype="u8") * 0x9E3779B97F4A7C15
        )
        return np.sort(hashes.argpartition(self.per_split - 1)[:, : self.per_split])

    def sums(
        self,
        rows: RowArrays,
        members: np.ndarray,
        node_indices: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        """Build histograms of ``totals`` per node, feature and bin, omitting row counts if they equal the weights.

        ``node_indices`` maps each of the ``members`` to a row of ``features`` and must be sorted in ascending order.
        """
        (bins, labels, counts, weights), histogram_size = (
            rows,
            self.per_split * self.bins,
        )
        sums = np.zeros((len(features), 2 if weights is None else 3, histogram_size))
        batch_size = max(1, _VALUES_PER_STEP // self.per_split)
        offsets = np.arange(0, histogram_size, self.bins)
        for start in range(0, len(members), batch_size):
            batch_rows, batch_nodes = (
                members[start : start + batch_size],
                node_indices[start : start + batch_size],
            )
            batch_sums = sums[batch_nodes[0] : batch_nodes[-1] + 1]
            if self.per_split == self.width:
                values = bins.take(batch_rows, axis=0)
            elif len(batch_sums) == 1:
                values = bins.take(batch_rows, axis=0).take(
                    features[batch_nodes[0]], axis=1
                )
            else:
                values = bins.take(
                    features.take(batch_nodes, axis=0)
                    + batch_rows[:, None] * self.width
                )
            flat_indices = (
                (2 * (batch_nodes - batch_nodes[0]) + labels[batch_rows])
                * histogram_size
            )[:, None] + offsets
            flat_indices += values

            def sum_by_class(row_weights: np.ndarray | None) -> np.ndarray:
                repeated_weights = (
                    None
                    if row_weights is None
                    else row_weights[batch_rows].astype(float).repeat(self.per_split)
                )
                return np.bincount(
                    flat_indices.ravel(),
                    repeated_weights,
                    2 * histogram_size * len(batch_sums),
                ).reshape(len(batch_sums), 2, histogram_size)

            batch_sums[:, :2] += sum_by_class(counts if weights is None else weights)
            if weights is not None:
                batch_sums[:, 2] += sum_by_class(counts).sum(axis=1)
        return sums.reshape(len(features), -1, self.per_split, self.bins)

    def split(
        self, nodes: np.ndarray, features: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split nodes by largest impurity decrease, taking the first on ties. Return the nodes and their children."""
        nodes = nodes.copy()
        left_sums = sums.cumsum(axis=3, dtype=float).reshape(*sums.shape[:2], -1)
        negative = left_sums[:, 0]
        positive = left_sums[:, 1]
        weight = negative + positive
        n_rows = left_sums[:, 2] if sums.shape[1] > 2 else weight
        min_leaf = self.limits["min_leaf"][nodes["tree"], None]
        nodes["totals"] = np.column_stack(
            [negative[:, -1], positive[:, -1], n_rows[:, -1]]
        )
        weight_product = weight * (weight[:, -1:] - weight)
        is_valid = (
            (n_rows >= min_leaf)
            & (n_rows <= n_rows[:, -1:] - min_leaf)
            & (weight_product > 0)
        )
        scores = (
            (positive * negative[:, -1:] - negative * positive[:, -1:]) ** 2
            * is_valid
            / (weight_product + ~is_valid)
        )
        to_split = np.flatnonzero((scores.max(axis=1) > 0) & self.may_split(nodes))
        best = scores.argmax(axis=1)[to_split]
        nodes["feature"][to_split], nodes["bin"][to_split] = (
            features[to_split, best // self.bins],
            best % self.bins,
        )
        nodes["gain"][to_split] = scores[to_split, best] / weight[to_split, -1]
        left_totals = np.column_stack(
            [negative[to_split, best], positive[to_split, best], n_rows[to_split, best]]
        )
        child_totals = np.hstack(
            [left_totals, nodes["totals"][to_split] - left_totals]
        ).reshape(-1, 3)
        return nodes, leaves(
            nodes["tree"][to_split].repeat(2),
            (2 * nodes["node"][to_split, None] + [0, 1]).ravel(),
            child_totals,
        )

    def branches(
        self, nodes: np.ndarray, rows: RowArrays, node_indices: np.ndarray
    ) -> np.ndarray:
        """Grow and return the full subtrees rooted at ``nodes``. ``node_indices`` maps each row to its node."""
        finished_nodes = []
        members = np.arange(len(node_indices))
        while len(nodes):
            order = np.argsort(node_indices, kind="stable")
            split_results = []
            members = members[order]
            node_indices = node_indices[order]
            for batch in self.steps(nodes):
                row_slice = slice(
                    *np.searchsorted(node_indices, [batch.start, batch.stop])
                )
                features = self.features(nodes[batch])
                sums = self.sums(
                    rows,
                    members[row_slice],
                    node_indices[row_slice] - batch.start,
                    features,
                )
                split_results.append(self.split(nodes[batch], features, sums))
            parents, children = map(np.concatenate, zip(*split_results))
            is_split = parents["feature"] >= 0
            is_splittable = self.may_split(children)
            finished_nodes += [parents, children[~is_splittable]]
            members = members[is_split[node_indices]]
            node_indices = node_indices[is_split[node_indices]]
            goes_right = (
                rows[0].take(members * self.width + parents["feature"][node_indices])
                > parents["bin"][node_indices]
            )
            node_indices = (2 * is_split.cumsum() - 2)[node_indices] + goes_right
            members = members[is_splittable[node_indices]]
            node_indices = (is_splittable.cumsum() - 1)[
                node_indices[is_splittable[node_indices]]
            ]
            nodes = children[is_splittable]
        return np.concatenate(finished_nodes)
