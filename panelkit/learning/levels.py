"""Level-wise training of many trees on rows that are binned once, for datasets where MLlib is too expensive.

MLlib converts and bins all rows again for every fit, and every task sends a full histogram for every node, however
few rows it has. Here, each level of all trees takes one aggregation over cached blocks that store one byte per value.
Once a node's rows are cheaper to send than its subtree's histograms, they are shuffled to a task that builds the
subtree locally (Panda et al., "PLANET", 2009). Sampling is based on key hashes and histogram sums are exact, so the
trees do not depend on the cluster configuration.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cache
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.draws import uniform
from panelkit.learning.arrays import to_matrix
from panelkit.learning.binning import Bins, compute_bin_indices
from panelkit.learning.matrix import FEATURES_COL, FeatureMatrix
from panelkit.learning.splits import (
    GROWN_NODE_DTYPE,
    TreeGrower,
    RowArrays,
    counts_by_pairs,
    depths,
    leaves,
    splitmix64,
)
from panelkit.learning.tree_table import TreeTable
from panelkit.learning.trees import MAX_THRESHOLD, TreeModel
from panelkit.runtime import (
    get_available_cores,
    materialize,
    create_small_df,
    union_by_name,
)
from panelkit.schema import KEYS

# Above this row count, MLlib computes thresholds from a sample of this size, as does ``LevelwiseTrainer`` by default.
ROWS_WORTH_LEVELS = _ROWS_FOR_THRESHOLDS = 10_000
_VALUES_WORTH_A_TASK = 2_000_000
_VALUES_PER_BLOCK = 48_000_000
# Each task builds subtrees from one bundle of at most twice ``VALUES_PER_BUNDLE`` bytes. Each shuffle handles up to
# ``_BUNDLES_PER_BLOCK`` bundles per block.
VALUES_PER_BUNDLE = 16_000_000
_BUNDLES_PER_BLOCK = 6
# Scanning a block for a node's rows takes as long as shuffling this many bytes.
_BYTES_PER_VISIT = 12_000
_STEPS_PER_TASK = 16
# Cache the histogram of a node with at least this fraction of its tree's rows, so that its larger child's histogram
# can be derived by subtraction.
_MIN_CACHE_FRACTION = 1 / 16
# Counting features in pairs is faster once a node has this fraction of a block's rows and this many rows per bin pair.
_SHARE_WORTH_PAIRS = 1 / 8
_ROWS_PER_PAIR_OF_BINS = 3
_TRANSPOSE_TILE_ROWS = 256
_SAMPLE_HASH_BITS = 16
_NODE_SCHEMA = """tree_no int, node int, feature string, threshold double, categories array<int>, missing_left boolean,
    `left` int, `right` int, gain double, n_rows long, value double"""


def should_fit_levelwise(
    matrix: FeatureMatrix,
    bins: int,
    target: Column,
    weight: Column | None = None,
    above: int | None = None,
) -> bool:
    """Return whether a fit is large enough for level-wise training and meets its requirements.

    It needs the panel's key columns, numeric features, at most 256 bins and a boolean target. Neither the target nor
    the weight may reference the feature vector.
    """
    if (
        bins > 256
        or matrix.has_categories
        or not set(KEYS) <= set(matrix.frame.columns)
    ):
        return False
    if FEATURES_COL in f"{target} {weight}" or matrix.rows <= (
        ROWS_WORTH_LEVELS if above is None else above
    ):
        return False
    return matrix.frame.select(target).dtypes[0][1] == "boolean"


def build_sample_count_table(row_share: float, bootstrap: bool) -> np.ndarray | None:
    """Build a lookup table from a short row hash to a sample count, or return None if every row is used exactly once."""
    if row_share == 1 and not bootstrap:
        return None
    poisson_pmf = (
        math.exp(-row_share) * row_share**count / math.factorial(count)
        for count in range(12)
    )
    cdf = list(accumulate(poisson_pmf)) if bootstrap else [1 - row_share]
    return np.searchsorted(
        cdf, (np.arange(2**_SAMPLE_HASH_BITS) + 0.5) / 2**_SAMPLE_HASH_BITS
    ).astype("u1")


def _bin_matrix(
    matrix: FeatureMatrix, bins: int, exact: bool
) -> tuple[Bins, DataFrame]:
    """Return the cut points and a DataFrame of all rows, with one bin index byte per feature in ``_bins``."""
    sample_fraction = max(_ROWS_FOR_THRESHOLDS, bins**2) / matrix.rows
    cut_points = Bins.of(
        (
            matrix
            if exact or sample_fraction >= 1
            else matrix.where(uniform(0) < sample_fraction)
        ),
        bins,
    )
    edges = cut_points.edges

    def encode_bins(vectors: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, compute_bin_indices(to_matrix(vectors), edges)), pa.binary()
        )

    bin_indices = F.arrow_udf(encode_bins, "binary")(
        vector_to_array(F.col(FEATURES_COL))
    )
    return cut_points, materialize(
        matrix.frame.withColumn("_bins", bin_indices).drop(FEATURES_COL)
    )


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack batches into pickled blocks of bin indices, targets, key hashes and weights (none, one, or one per tree)."""

    def serialize_block(parts: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": [pickle.dumps(tuple(map(np.concatenate, zip(*parts))))]}
        )

    buffered, num_values = [], 0
    for batch in filter(len, batches):
        bins = np.frombuffer(b"".join(batch["_bins"].to_numpy(False)), "u1").reshape(
            len(batch), -1
        )
        buffered.append(
            (
                bins,
                batch["y"].to_numpy(False),
                batch["key"].to_numpy().view("u8"),
                to_matrix(batch["ws"]),
            )
        )
        if (num_values := num_values + bins.size) >= _VALUES_PER_BLOCK:
            yield serialize_block(buffered)
            buffered, num_values = [], 0
    if buffered:
        yield serialize_block(buffered)


def _node_keys(nodes: np.ndarray) -> list[tuple[int, int]]:
    return nodes[["tree", "node"]].tolist()


def _concat_sorted_nodes(parts: Iterable[np.ndarray]) -> np.ndarray:
    nodes = np.concatenate([np.empty(0, GROWN_NODE_DTYPE), *parts])
    return nodes[np.lexsort((nodes["node"], nodes["tree"]))]


def _nodes_to_arrow(
    nodes: np.ndarray, names: tuple[str, ...], edges: np.ndarray
) -> pa.RecordBatch:
    """Convert nodes to a record batch with the ``TreeTable`` schema."""
    is_leaf, (negative, positive, row_counts) = nodes["feature"] < 0, nodes["totals"].T
    thresholds = edges[nodes["feature"], nodes["bin"]].clip(max=MAX_THRESHOLD)
    columns = {
        "tree_no": nodes["tree"].copy(),
        "node": nodes["node"].copy(),
        "feature": pa.array(names, pa.string()).take(
            pa.array(nodes["feature"].copy(), mask=is_leaf)
        ),
        "threshold": pa.array(thresholds, mask=is_leaf),
        "categories": pa.nulls(len(nodes), pa.list_(pa.int32())),
        "missing_left": pa.array(~is_leaf, mask=is_leaf),
        "left": pa.array(2 * nodes["node"], mask=is_leaf),
        "right": pa.array(2 * nodes["node"] + 1, mask=is_leaf),
        "gain": pa.array(nodes["gain"].copy(), mask=is_leaf),
        "n_rows": row_counts.astype("i8"),
        "value": positive / np.where(row_counts > 0, negative + positive, 1),
    }
    return pa.record_batch(columns)


def _transpose_bins(bins: np.ndarray) -> np.ndarray:
    """Transpose to one row per feature, in tiles that fit in the CPU cache."""
    tile_size = _TRANSPOSE_TILE_ROWS
    return np.hstack(
        [
            bins[start : start + tile_size].T.copy()
            for start in range(0, len(bins), tile_size)
        ]
    )


class _TrainingBlock:
    """A block of training rows within a task, along with the ``splits`` found so far, which route rows to nodes."""

    def __init__(
        self,
        packed: tuple,
        grower: TreeGrower,
        sample_count_table: np.ndarray | None,
        splits: dict,
    ):
        bins, self.ys, self.keys, self.ws = packed
        self.bins = bins
        self.growth = grower
        self.draws = sample_count_table
        self.splits = splits
        self.factors = splitmix64(grower.seeds) | 1
        self.column = cache(lambda feature: bins[:, feature].copy())
        self.columns = cache(lambda: _transpose_bins(bins))
        self.draws_twice = (
            sample_count_table is not None and sample_count_table.max() > 1
        )

    def members(
        self, nodes: np.ndarray
    ) -> Iterator[tuple[slice, RowArrays, np.ndarray, np.ndarray]]:
        """Yield, per tree, its slice of ``nodes``, its row arrays, the row indices in those nodes, and each row's slot.

        A slot is the position of the row's node within the slice.
        """
        start = 0
        for tree, node_keys in groupby(_node_keys(nodes), itemgetter(0)):
            node_ids, (rows, is_sampled) = [node for _, node in node_keys], self._drawn(
                tree
            )
            indices_by_node = self._reaching(tree, set(node_ids), is_sampled)
            row_indices = [indices_by_node[node] for node in node_ids]
            slots = np.arange(len(node_ids)).repeat(list(map(len, row_indices)))
            yield slice(start, start := start + len(node_ids)), rows, np.concatenate(
                row_indices
            ), slots

    def sums(self, nodes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield this block's partial histograms per step of nodes. Unweighted counts use the smallest dtype that fits."""
        grower = self.growth
        first_indices = self._first_alike(nodes)
        is_shared = (
            np.bincount(first_indices)[first_indices] * grower.per_split > grower.width
        )

        @cache
        def compute_full_histogram(index: int) -> np.ndarray:
            [(_, *membership)] = self.members(nodes[[index]])
            return replace(grower, per_split=grower.width).sums(
                *membership, np.arange(grower.width)[None]
            )[0]

        for step in grower.steps(nodes):
            features = grower.features(nodes[step])
            unshared = np.flatnonzero(~is_shared[step])
            histograms = np.empty(
                (len(features), 3 if self.ws.size else 2, grower.per_split, grower.bins)
            )
            for node_slice, *membership in self.members(nodes[step][unshared]):
                histograms[unshared[node_slice]] = self._sums_in_tree(
                    *membership, features[unshared[node_slice]]
                )
            for index in np.flatnonzero(is_shared[step]):
                histograms[index] = compute_full_histogram(first_indices[step][index])[
                    :, features[index]
                ]
            yield (
                histograms
                if self.ws.size
                else histograms.astype(np.min_scalar_type(int(histograms.max())))
            )

    def rows_in(self, nodes: np.ndarray) -> list[np.ndarray | None]:
        """Return the ``RowArrays`` fields for the rows in ``nodes``, followed by each row's index into ``nodes``."""
        return _concat_chunks(
            [
                *(
                    None if field is None else field.take(row_indices, axis=0)
                    for field in rows
                ),
                np.int32(node_slice.start + slots),
            ]
            for node_slice, rows, row_indices, slots in self.members(nodes)
        )

    def _sums_in_tree(
        self,
        rows: RowArrays,
        row_indices: np.ndarray,
        slots: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        """Compute ``TreeGrower.sums`` for one tree.

        Without sample counts or weights, the negative rows of large nodes are counted two features at a time.
        """
        (_, labels, counts, weights), grower = rows, self.growth
        is_large = np.bincount(slots) >= max(
            _SHARE_WORTH_PAIRS * len(labels), _ROWS_PER_PAIR_OF_BINS * grower.bins**2
        )
        if counts is not None or weights is not None or not is_large.any():
            return grower.sums(rows, row_indices, slots, features)
        is_pairwise = is_large[slots] & (labels[row_indices] == 0)
        histograms = grower.sums(
            rows, row_indices[~is_pairwise], slots[~is_pairwise], features
        )
        for slot in np.flatnonzero(is_large):
            negative_indices = row_indices[is_pairwise & (slots == slot)]
            histograms[slot, 0] = counts_by_pairs(
                self.columns(), negative_indices, features[slot], grower.bins
            )
        return histograms

    def _first_alike(self, nodes: np.ndarray) -> np.ndarray:
        """Return, for each node, the index of the first node with the same rows.

        Without sampling or weights, nodes with the same split path contain the same rows in every tree.
        """
        if self.draws is not None or self.ws.size:
            return np.arange(len(nodes))
        node_keys = _node_keys(nodes)
        splits = self.splits
        first_index_by_path = {}
        paths = (
            (
                node,
                *(splits[tree, node >> shift] for shift in range(1, node.bit_length())),
            )
            for tree, node in node_keys
        )
        return np.array(
            [
                first_index_by_path.setdefault(path, index)
                for index, path in enumerate(paths)
            ]
        )

    def _drawn(self, tree: int) -> tuple[RowArrays, np.ndarray]:
        counts = None
        weights = None
        is_sampled = np.ones(len(self.ys), bool)
        if self.draws is not None:
            counts = self.draws.take(
                (self.keys * self.factors[tree] >> 64 - _SAMPLE_HASH_BITS).view("i8")
            )
            counts, is_sampled = counts if self.draws_twice else None, counts > 0
        if self.ws.size:
            weights = self.ws[:, tree % self.ws.shape[1]].astype(float) * (
                1 if counts is None else counts
            )
            is_sampled = weights > 0
        return (self.bins, self.ys, counts, weights), is_sampled

    def _reaching(
        self, tree: int, node_ids: set[int], is_sampled: np.ndarray
    ) -> dict[int, np.ndarray]:
        path_nodes = {
            node >> shift for node in node_ids for shift in range(node.bit_length())
        }
        indices_by_node, stack = {}, [(1, is_sampled)]
        while stack:
            node, in_node = stack.pop()
            if node in node_ids:
                indices_by_node[node] = in_node.nonzero()[0]
            elif node in path_nodes:
                feature, split_bin = self.splits[tree, node]
                goes_left = in_node & (self.column(feature) <= split_bin)
                stack += [(2 * node, goes_left), (2 * node + 1, in_node ^ goes_left)]
        return indices_by_node


def _concat_chunks(chunks: Iterable[list]) -> list[np.ndarray | None]:
    return [
        None if parts[0] is None else np.concatenate(parts) for parts in zip(*chunks)
    ]


@dataclass(eq=False)
class LevelwiseTrainer(AbstractContextManager):
    """Trains multiple trees level by level on one target. Use it as a context manager to release the cached rows.

    ``weights`` is an array column with either one weight or one per tree, and ``draws`` is a lookup table from
    ``build_sample_count_table``. Nodes that pruning to ``max_leaves`` is certain to remove are not expanded; the
    pruning itself is left to the caller.
    """

    matrix: FeatureMatrix
    target: Column
    growth: TreeGrower
    weights: Column | None = None
    draws: np.ndarray | None = None
    max_leaves: int | None = None
    exact_bins: bool = False

    def __enter__(self) -> LevelwiseTrainer:
        matrix = self.matrix
        binning_args = (self.growth.bins, self.exact_bins)
        self._cuts, binned_df = matrix.once(
            ("bytes", *binning_args), lambda: _bin_matrix(matrix, *binning_args)
        )
        # Single-precision weights sum exactly in double precision, so the result does not depend on summation order.
        weights = (F.array() if self.weights is None else self.weights).cast(
            "array<float>"
        )
        train_df = binned_df.select(
            "_bins",
            self.target.alias("y"),
            F.xxhash64(*KEYS).alias("key"),
            weights.alias("ws"),
        )
        num_values = matrix.rows * len(matrix.names)
        parallelism = min(
            get_available_cores(matrix.spark),
            math.ceil(num_values / _VALUES_WORTH_A_TASK),
        )
        self._tasks = max(2, parallelism, math.ceil(num_values / _VALUES_PER_BLOCK))
        packed_df = (
            train_df.where("y IS NOT NULL")
            .coalesce(self._tasks)
            .mapInArrow(_pack_blocks, "block binary")
        )
        self._blocks = packed_df.rdd.map(lambda row: pickle.loads(row[0])).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._splits: dict[tuple[int, int], tuple[int, int]] = {}
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def model(self) -> TreeModel:
        """Train the trees and collect them into an in-memory model."""
        top_nodes, subtree_roots = self._tops()
        subtrees = [
            part for rdd in self._branches(subtree_roots) for part in rdd.collect()
        ]
        return self._as_model(np.concatenate([top_nodes, *subtrees]))

    def table(self) -> TreeTable:
        """Train the trees and return them as a ``TreeTable``, without collecting the subtrees to the driver."""
        (top_nodes, subtree_roots), spark, names, edges = (
            self._tops(),
            self.matrix.spark,
            self.matrix.names,
            self._cuts.edges,
        )
        node_dfs = [
            create_small_df(spark, [{"nodes": top_nodes.tobytes()}], "nodes binary")
        ]
        for rdd in self._branches(subtree_roots):
            node_dfs.append(
                materialize(
                    spark.createDataFrame(
                        rdd.map(lambda part: (part.tobytes(),)), "nodes binary"
                    )
                )
            )

        def deserialize_nodes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _nodes_to_arrow(
                        np.frombuffer(part.as_py(), GROWN_NODE_DTYPE), names, edges
                    )
                    for part in batch["nodes"]
                )

        return TreeTable(
            names,
            union_by_name(node_dfs)
            .coalesce(len(node_dfs))
            .mapInArrow(deserialize_nodes, _NODE_SCHEMA),
        )

    def _as_model(self, nodes: np.ndarray) -> TreeModel:
        return TreeModel.from_nodes(
            self.matrix.names,
            pa.table(_nodes_to_arrow(nodes, self.matrix.names, self._cuts.edges)),
        )

    def _routed(self) -> RDD[_TrainingBlock]:
        block_args = self.growth, self.draws, self._splits
        return self._blocks.map(lambda packed: _TrainingBlock(packed, *block_args))

    def _tops(self) -> tuple[np.ndarray, np.ndarray]:
        """Grow the top levels from distributed histograms. Return their nodes and the roots of the remaining subtrees."""
        level = frontier = leaves(np.arange(len(self.growth.limits)), 1)
        top_nodes = []
        subtree_roots = []
        histogram_cache = {}
        while len(frontier):
            parents, level, histogram_cache = self._split(
                frontier,
                level,
                histogram_cache,
                top_nodes[0]["totals"][:, 2] if top_nodes else None,
            )
            self._splits |= zip(
                _node_keys(parents), parents[["feature", "bin"]].tolist()
            )
            top_nodes.append(parents)
            is_splittable = self.growth.may_split(level) & self._may_stay(
                top_nodes, level
            )
            is_small = is_splittable & self._is_small(
                level, top_nodes[0]["totals"][:, 2]
            )
            top_nodes.append(level[~is_splittable])
            subtree_roots.append(level[is_small])
            frontier = level[is_splittable & ~is_small]
        return _concat_sorted_nodes(top_nodes), _concat_sorted_nodes(subtree_roots)

    def _may_stay(
        self, top_nodes: list[np.ndarray], level: np.ndarray
    ) -> np.ndarray | bool:
        """Return whether each node of the latest level survives pruning the current trees to ``max_leaves``."""
        if not self.max_leaves or not len(level):
            return True
        model = self._as_model(np.concatenate([*top_nodes, level]))
        return model.surviving(model.beyond_leaves(self.max_leaves))[
            model.nodes["depth"] == depths(level)[0]
        ]

    def _is_small(
        self, nodes: np.ndarray, tree_row_counts: np.ndarray
    ) -> np.ndarray | bool:
        """Return whether each node's rows are within the size limits and cheaper to shuffle than its subtree's histograms."""
        if self.max_leaves:
            return False
        grower, (negative, positive, row_counts) = self.growth, nodes["totals"].T
        limits = grower.limits[nodes["tree"]]
        minority_counts = (
            row_counts * np.minimum(negative, positive) / (negative + positive)
        )
        max_splits_by_size = row_counts / np.maximum(
            limits["min_split"], 2 * limits["min_leaf"]
        )
        estimated_splits = np.minimum.reduce(
            [
                2.0 ** (limits["max_depth"] - depths(nodes)) - 1,
                max_splits_by_size,
                2 * minority_counts,
            ]
        )
        histogram_cost = (
            estimated_splits
            * self._tasks
            * (_BYTES_PER_VISIT + 8 * grower.per_split * grower.bins)
        )
        return (
            row_counts * grower.width <= np.minimum(histogram_cost, VALUES_PER_BUNDLE)
        ) & (row_counts <= tree_row_counts[nodes["tree"]] / 4)

    def _split(
        self,
        frontier: np.ndarray,
        level: np.ndarray,
        histogram_cache: dict,
        tree_row_counts: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray, dict]:
        """Split a level's ``frontier`` nodes. Return them with their splits, the next level, and the histograms to cache.

        When all nodes of a tree use the same features, histogram subtraction applies: the larger child's histogram is
        its parent's entry in ``histogram_cache`` minus the smaller child's histogram.
        """
        grower = self.growth
        node_keys = _node_keys(level)
        row_counts = level["totals"][:, 2]
        frontier_keys = set(_node_keys(frontier))
        in_frontier = np.array([key in frontier_keys for key in node_keys])
        should_cache = in_frontier & (
            depths(level) + 1 < grower.limits["max_depth"][level["tree"]]
        )
        should_cache &= grower.subspaces is not None
        derived_indices = np.empty(0, int)
        if tree_row_counts is not None:
            should_cache &= (
                row_counts >= _MIN_CACHE_FRACTION * tree_row_counts[level["tree"]]
            )
            has_cached_parent = np.array(
                [(tree, node // 2) in histogram_cache for tree, node in node_keys]
            )
            derived_indices = np.flatnonzero(
                in_frontier
                & has_cached_parent
                & (row_counts > row_counts[np.arange(len(level)) ^ 1])
            )
        should_aggregate = in_frontier.copy()
        should_collect = should_cache.copy()
        (
            should_aggregate[derived_indices],
            should_aggregate[derived_indices ^ 1],
            should_collect[derived_indices ^ 1],
        ) = (False, True, True)
        split_results, histograms = self._summed(
            level[should_aggregate],
            in_frontier[should_aggregate],
            should_collect[should_aggregate],
        )
        if not histograms and not split_results:
            # There are no training rows.
            return frontier, level[:0], {}
        for step in grower.steps(derived_indices):
            nodes = level[derived_indices[step]]
            derived_histograms = {
                (tree, node): histogram_cache[tree, node // 2]
                - histograms[tree, node ^ 1]
                for tree, node in _node_keys(nodes)
            }
            split_results.append(
                grower.split(
                    nodes,
                    grower.features(nodes),
                    np.stack(list(derived_histograms.values())),
                )
            )
            histograms |= derived_histograms
        return *map(_concat_sorted_nodes, zip(*split_results)), {
            key: histograms[key].copy() for key in _node_keys(level[should_cache])
        }

    def _summed(
        self, nodes: np.ndarray, should_split: np.ndarray, should_collect: np.ndarray
    ) -> tuple[list[tuple], dict]:
        """Aggregate the nodes' histograms across all blocks.

        Return the splits and children of the ``should_split`` nodes, and the histograms of the ``should_collect`` nodes.
        """
        grower = self.growth
        steps = self.growth.steps(nodes)

        def merge_and_split(
            parts: Iterable[tuple[int, np.ndarray]],
        ) -> Iterator[tuple[list[tuple], dict]]:
            totals: dict[int, np.ndarray] = {}
            for step_no, part in parts:
                totals[step_no] = totals.get(step_no, 0) + part.astype(float)
            for step_no, histograms in totals.items():
                step_nodes, split_mask, collect_mask = (
                    array[steps[step_no]]
                    for array in (nodes, should_split, should_collect)
                )
                splits = (
                    [
                        grower.split(
                            step_nodes[split_mask],
                            grower.features(step_nodes[split_mask]),
                            histograms[split_mask],
                        )
                    ]
                    if split_mask.any()
                    else []
                )
                yield splits, dict(
                    zip(_node_keys(step_nodes[collect_mask]), histograms[collect_mask])
                )

        partial_histograms = self._routed().flatMap(
            lambda block: enumerate(block.sums(nodes))
        )
        if len(steps) * self._tasks <= _STEPS_PER_TASK:
            results = list(merge_and_split(partial_histograms.collect()))
        else:
            num_partitions = max(
                math.ceil(len(steps) / _STEPS_PER_TASK),
                min(len(steps), self._tasks) // 2,
            )
            shuffled = partial_histograms.partitionBy(num_partitions, int)
            results = shuffled.mapPartitions(merge_and_split).collect()
            shuffled.cleanShuffleDependencies()
        return [split for splits, _ in results for split in splits], {
            key: histograms[key] for _, histograms in results for key in histograms
        }

    def _branches(self, subtree_roots: np.ndarray) -> Iterator[RDD[np.ndarray]]:
        """Yield RDDs of subtree nodes, one per bounded-size shuffle. Consume each RDD before requesting the next."""
        grower = self.growth
        sizes = subtree_roots["totals"][:, 2] * self.growth.width
        bundle_starts = np.unique(
            sizes.cumsum() // VALUES_PER_BUNDLE, return_index=True
        )[1]
        bundles = np.split(subtree_roots, bundle_starts)[1:]
        for start in range(
            0, len(bundles), bundles_per_shuffle := _BUNDLES_PER_BLOCK * self._tasks
        ):
            shuffle_bundles = bundles[start : start + bundles_per_shuffle]

            def build_subtrees(
                partition_index: int, chunks: Iterable[tuple[int, list]]
            ) -> list[np.ndarray]:
                *rows, slots = _concat_chunks(chunk for _, chunk in chunks)
                return [
                    grower.branches(
                        shuffle_bundles[partition_index], tuple(rows), slots.astype(int)
                    )
                ]

            rows_by_bundle = self._routed().flatMap(
                lambda block: enumerate(map(block.rows_in, shuffle_bundles))
            )
            shuffled = rows_by_bundle.partitionBy(len(shuffle_bundles), int)
            yield shuffled.mapPartitionsWithIndex(build_subtrees)
            shuffled.cleanShuffleDependencies()
