"""Histogram-based Newton trees, for training sets where one MLlib fit per boosting round is too expensive.

MLlib converts, samples and bins all rows again for every tree. Here the binned rows stay cached on the executors, in
blocks of one byte per value. Each tree level is one Spark job that aggregates gradients, Hessians and row counts per
node, feature and bin. Only these histograms are collected to the driver. The histogram of a split's larger child is
derived by subtracting the smaller child's from the parent's.
Large trees have many nodes with few rows. Those rows are shuffled to tasks that grow the remaining subtrees in parallel.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from threading import Condition

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from panelkit.learning.arrays import to_matrix
from panelkit.learning.binning import Bins
from panelkit.learning.newton import MISSING_BIN, MIN_HESSIAN, graft_branch
from panelkit.learning.trees import NODE_DTYPE, TreeModel

_VALUES_PER_BLOCK = 16_000_000
# Limits: 8 MB of histograms per task result, a fan-in of 16 per reducer, and 64 MB of cached parent histograms.
_SUMS_PER_JOB = 1_000_000
_MOST_SUMMANDS = 16
_SUMS_KEPT = 8_000_000
# Gains below this fraction of the children's score are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-10
# Maximum row fraction and value count of a subtree grown in one task, and the minimum leaves that justify a shuffle.
_BRANCH_SHARE = 1 / 4
_VALUES_PER_BRANCH = 4_000_000
_LEAVES_WORTH_A_SHUFFLE = 16

# The fields of a ``TrainingBlock``, cached as a plain tuple because the class may reach workers only pickled by value.
PackedBlock = tuple[Sequence[np.ndarray], ...]


@dataclass(frozen=True, eq=False)
class TrainingBlock:
    """Columnar training rows: one ``bins`` array per feature, and one ``ys``, ``ws`` and ``margins`` array per model."""

    bins: np.ndarray
    ys: Sequence[np.ndarray]
    ws: Sequence[np.ndarray]
    margins: np.ndarray

    def with_trees(self, trees: Sequence[np.ndarray]) -> PackedBlock:
        """Return the block with margins updated by each model's new trees, given as nodes that split on bin indices."""
        return (
            self.bins,
            self.ys,
            self.ws,
            np.stack(
                [
                    self._margins(model_idx, nodes)
                    for model_idx, nodes in enumerate(trees)
                ]
            ),
        )

    def sums(
        self,
        model_idx: int,
        pending: np.ndarray,
        nodes: np.ndarray,
        leaf_ids: list[int],
        features: np.ndarray,
        bins: int,
    ) -> np.ndarray:
        """Compute gradient, Hessian and count histograms for ``leaf_ids``, after applying the ``pending`` trees."""
        rows_by_leaf = dict(self._leaves(model_idx, nodes))
        rows = np.concatenate([rows_by_leaf[leaf] for leaf in leaf_ids])
        offsets = np.repeat(
            np.arange(len(leaf_ids)) * bins,
            [len(rows_by_leaf[leaf]) for leaf in leaf_ids],
        )
        prob = 1 / (1 + np.exp(-self._margins(model_idx, pending)[rows].clip(min=-700)))
        weight = self.ws[model_idx][rows]
        gradient = weight * (self.ys[model_idx][rows] - prob)
        hessian = weight * np.maximum(prob * (1 - prob), MIN_HESSIAN)
        # Pack both into a complex number to accumulate them in one pass, with the same rounding as separate sums.
        grad_hess = gradient + 1j * hessian
        shape = (len(features), len(leaf_ids) * bins)
        totals = np.zeros(shape, complex)
        counts = np.empty(shape)
        covers_all_rows = len(leaf_ids) == 1 and len(rows) == self.bins.shape[1]
        for i, feature in enumerate(features):
            bin_indices = (
                self.bins[feature].astype(np.intp)
                if covers_all_rows
                else offsets + self.bins[feature].take(rows)
            )
            np.add.at(totals[i], bin_indices, grad_hess)
            counts[i] = np.bincount(bin_indices, minlength=shape[1])
        histograms = np.stack([totals.real, totals.imag, counts])
        return histograms.reshape(3, len(features), len(leaf_ids), bins).transpose(
            2, 0, 1, 3
        )

    def rows_in(
        self,
        model_idx: int,
        pending: np.ndarray,
        nodes: np.ndarray,
        leaf_ids: Container[int],
        features: np.ndarray,
    ) -> Iterator[tuple[int, PackedBlock]]:
        """Yield each leaf in ``leaf_ids`` with its rows, as a block restricted to one model and the given features."""
        arrays = (
            self.bins[features],
            self.ys[model_idx][None],
            self.ws[model_idx][None],
            self._margins(model_idx, pending)[None],
        )
        for leaf, rows in self._leaves(model_idx, nodes):
            if leaf in leaf_ids:
                yield leaf, tuple(array.take(rows, axis=1) for array in arrays)

    def _margins(self, model_idx: int, nodes: np.ndarray) -> np.ndarray:
        margins = self.margins[model_idx].copy()
        values = nodes["value"]
        for leaf, rows in self._leaves(model_idx, nodes):
            margins[rows] += values[leaf]
        return margins

    def _leaves(
        self, model_idx: int, nodes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the model's training rows that reach it, one tree at a time."""
        train_rows = np.flatnonzero(
            ~np.isnan(self.ys[model_idx]) & (self.ws[model_idx] > 0)
        )
        splits = nodes[
            ["feature", "threshold", "missing_left", "left", "right"]
        ].tolist()
        stack = [
            (root, train_rows)
            for root in np.flatnonzero(nodes["depth"] == 0)[::-1].tolist()
        ]
        while stack:
            node, rows = stack.pop()
            feature, threshold, missing_left, left, right = splits[node]
            if feature < 0:
                yield node, rows
                continue
            bins = self.bins[feature].take(rows)
            goes_left = bins <= int(threshold)
            if not missing_left:
                goes_left &= bins != MISSING_BIN
            stack += [
                (left, rows.compress(goes_left)),
                (right, rows.compress(~goes_left)),
            ]


def _intern_arrays(arrays: np.ndarray) -> list[np.ndarray]:
    """Share one object between equal arrays, so a target common to an ensemble's seeds is stored and serialized once."""
    interned: dict[bytes, np.ndarray] = {}
    return [interned.setdefault(array.tobytes(), array) for array in arrays]


def pack_blocks(rows: DataFrame, bins: int) -> RDD[PackedBlock]:
    """Pack the ``bins``, ``ys``, ``ws`` and ``margins`` array columns into blocks within each partition."""

    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        dtypes = {
            "bins": np.min_scalar_type(bins),
            "ys": float,
            "ws": float,
            "margins": float,
        }
        column_chunks = (
            [to_matrix(batch[name]).astype(dtype) for batch in batches]
            for name, dtype in dtypes.items()
        )
        bin_indices, ys, ws, margins = (
            np.vstack(chunks).T.copy() for chunks in column_chunks
        )
        return pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        (bin_indices, _intern_arrays(ys), _intern_arrays(ws), margins)
                    )
                ]
            }
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_values = [], 0
        for batch in batches:
            buffer.append(batch)
            n_values += len(batch["bins"].flatten())
            if n_values >= _VALUES_PER_BLOCK:
                yield build_block(buffer)
                buffer, n_values = [], 0
        if buffer:
            yield build_block(buffer)

    packed_df = rows.select("bins", "ys", "ws", "margins").mapInArrow(
        pack_partition, "block binary"
    )
    return packed_df.rdd.map(lambda row: pickle.loads(row[0]))


def _compress_histograms(sums: np.ndarray | int) -> tuple:
    """Losslessly compress histograms for transfer. Zero entries take one bit, and most row counts take two bytes."""
    flat = np.ravel(sums)
    values = flat[is_nonzero := flat != 0]
    is_count = (values > 0) & (values < 2**16) & (values == np.floor(values))
    return (
        np.shape(sums),
        np.packbits(is_nonzero),
        np.packbits(is_count),
        np.uint16(values[is_count]),
        values[~is_count],
    )


def _decompress_histograms(compact: tuple) -> np.ndarray:
    shape, nonzero_bits, count_bits, counts, float_values = compact
    values = np.empty(len(counts) + len(float_values))
    histograms = np.zeros(math.prod(shape))
    is_count = np.unpackbits(count_bits, count=len(values)).view(bool)
    values[is_count], values[~is_count] = counts, float_values
    histograms[np.unpackbits(nonzero_bits, count=len(histograms)).view(bool)] = values
    return histograms.reshape(shape)


def _total(
    blocks: RDD[PackedBlock], measure: Callable[[PackedBlock], np.ndarray]
) -> np.ndarray:
    """Sum ``measure`` over all blocks, in a fixed order so that floating-point results are deterministic."""

    def sum_in_order(partials: Iterable[tuple[int, tuple]]) -> np.ndarray:
        return sum(
            _decompress_histograms(partial)
            for _, partial in sorted(partials, key=itemgetter(0))
        )

    partials = blocks.mapPartitionsWithIndex(
        lambda index, partition: [
            (index, _compress_histograms(sum(map(measure, partition))))
        ]
    )
    n_partitions = blocks.getNumPartitions()
    fan_in = _MOST_SUMMANDS
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials = (
            partials.keyBy(lambda kv: kv[0] // fan_in)
            .groupByKey(n_partitions, int)
            .mapValues(sum_in_order)
            .mapValues(_compress_histograms)
        )
    return sum_in_order(partials.collect())


class HistogramAggregator:
    """Aggregates histograms over cached ``blocks`` for models trained concurrently.

    Requests that arrive while all cores are busy are batched into a shared Spark job.
    """

    def __init__(self, blocks: RDD[PackedBlock], cores: int):
        self.blocks, self._changed = blocks, Condition()
        self._free_jobs = math.ceil(cores / max(blocks.getNumPartitions(), 1))
        self._waiting: dict[Future, tuple[tuple, int]] = {}

    def sums(self, request: tuple, shape: tuple[int, ...]) -> np.ndarray:
        """Sum ``TrainingBlock.sums(*request)`` over all blocks. The result does not depend on request batching."""
        future = Future()
        with self._changed:
            self._waiting[future] = request, math.prod(shape)
            self._changed.wait_for(
                lambda: self._free_jobs or future not in self._waiting
            )
            batch = self._take_with(future) if future in self._waiting else {}
        if batch:
            self._answer(batch)
        return future.result().reshape(shape)

    def _take_with(self, first: Future) -> dict[Future, tuple[tuple, int]]:
        batch = {first: self._waiting.pop(first)}
        for future, (_, size) in list(self._waiting.items()):
            if (
                size + sum(batched_size for _, batched_size in batch.values())
                <= _SUMS_PER_JOB
            ):
                batch[future] = self._waiting.pop(future)
        self._free_jobs -= 1
        return batch

    def _answer(self, batch: dict[Future, tuple[tuple, int]]) -> None:
        requests, sizes = zip(*batch.values())

        def compute_histograms(packed: PackedBlock) -> np.ndarray:
            return np.concatenate(
                [TrainingBlock(*packed).sums(*request) for request in requests],
                axis=None,
            )

        try:
            for future, histograms in zip(
                batch,
                np.split(_total(self.blocks, compute_histograms), np.cumsum(sizes)),
            ):
                future.set_result(histograms)
        except BaseException as error:
            for future in batch:
                if not future.done():
                    future.set_exception(error)
            raise
        finally:
            with self._changed:
                self._free_jobs += 1
                self._changed.notify_all()


def _make_leaf(depth: int, totals: np.ndarray) -> tuple:
    gradient, hessian, n_rows = totals
    return 0, depth, -1, np.nan, True, -1, -1, 0.0, int(n_rows), gradient / hessian


def _find_best_split(
    sums: np.ndarray, has_missing: np.ndarray, min_leaf: int
) -> tuple | None:
    """Return the best split's feature index, last left bin, ``missing_left``, gain and child totals, or None."""
    nullable_features = np.flatnonzero(has_missing)
    left = sums.cumsum(axis=2)
    totals = np.concatenate([left[:, :, -1:], left[:, nullable_features, -1:]], axis=1)
    left = np.concatenate(
        [
            left,
            left[:, nullable_features] - sums[:, nullable_features, MISSING_BIN, None],
        ],
        axis=1,
    )
    left, right = left.reshape(3, -1), (totals - left).reshape(3, -1)
    valid_splits = np.flatnonzero(
        (np.minimum(left[2], right[2]) >= min_leaf)
        & (np.minimum(left[1], right[1]) > 0)
    )
    if not valid_splits.size:
        return None
    scores = sum(
        side[0][valid_splits] ** 2 / side[1][valid_splits] for side in (left, right)
    )
    best = valid_splits[scores.argmax()]
    gain = scores.max() - totals[0, 0, 0] ** 2 / totals[1, 0, 0]
    if gain <= _ROUNDING_TOLERANCE * scores.max():
        return None
    candidate_idx, threshold = divmod(best, sums.shape[2])
    missing_left = candidate_idx < len(has_missing)
    feature_idx = (
        candidate_idx
        if missing_left
        else nullable_features[candidate_idx - len(has_missing)]
    )
    return feature_idx, threshold, missing_left, gain, (left[:, best], right[:, best])


def _children(
    nodes: np.ndarray, parent_histograms: dict, histogram_fn: Callable
) -> dict[int, np.ndarray]:
    """Return the histograms of both children of each parent, using histogram subtraction where possible."""
    siblings = {
        node: sorted(nodes[["left", "right"]][node].item(), key=nodes["n_rows"].item)
        for node in parent_histograms
    }
    leaf_ids = [
        child
        for node, pair in siblings.items()
        for child in (pair if parent_histograms[node] is None else pair[:1])
    ]
    histograms = dict(zip(leaf_ids, histogram_fn(nodes, leaf_ids)))
    for node, (smaller, larger) in siblings.items():
        if larger not in histograms:
            histograms[larger] = parent_histograms[node] - histograms[smaller]
    return histograms


@dataclass(frozen=True, eq=False)
class _GrowthParams:
    """Parameters for growing a tree or subtree on the features in ``names``."""

    names: tuple[str, ...]
    has_missing: np.ndarray
    min_leaf: int
    stops: Callable[[TreeModel], np.ndarray]
    max_depth: float

    def grow(
        self, histogram_fn: Callable, max_subtree_rows: float = 0
    ) -> tuple[TreeModel, np.ndarray]:
        """Grow a tree and return it with the leaves, of at most ``max_subtree_rows`` rows, still to be expanded."""
        [root_histogram] = histogram_fn(
            np.array([_make_leaf(0, np.ones(3))], NODE_DTYPE), [0]
        )
        nodes = [_make_leaf(0, root_histogram[:, 0].sum(axis=1))]
        # Splits whose children have not been evaluated yet, mapped to their histograms (None if the cache was full).
        frontier: dict[int, np.ndarray | None] = {}

        def try_split(node: int, sums: np.ndarray) -> None:
            _, depth, *_, n_rows, value = nodes[node]
            can_split = (
                self.names and depth < self.max_depth and n_rows >= 2 * self.min_leaf
            )
            if can_split and (
                split := _find_best_split(sums, self.has_missing, self.min_leaf)
            ):
                feature_idx, threshold, missing_left, gain, child_totals = split
                nodes[node] = (
                    0,
                    depth,
                    feature_idx,
                    threshold,
                    missing_left,
                    len(nodes),
                    len(nodes) + 1,
                    gain,
                    n_rows,
                    value,
                )
                nodes.extend(_make_leaf(depth + 1, totals) for totals in child_totals)
                if (
                    depth + 1 < self.max_depth
                    and max(totals[2] for totals in child_totals) >= 2 * self.min_leaf
                ):
                    cache_size = sum(
                        cached.size
                        for cached in frontier.values()
                        if cached is not None
                    )
                    frontier[node] = sums.copy() if cache_size < _SUMS_KEPT else None

        try_split(0, root_histogram)
        while True:
            tree = TreeModel(self.names, np.array(nodes, NODE_DTYPE))
            prune_mask, row_counts = self.stops(tree), tree.nodes["n_rows"]
            is_retained = tree.surviving(prune_mask) & ~prune_mask
            parents = sorted(
                (node for node in frontier if is_retained[node]),
                key=lambda node: -tree.nodes["gain"][node],
            )
            if len(parents) == 1 and not self._has_room_below(tree, *parents):
                parents = []
            large_parents = [
                node for node in parents if row_counts[node] > max_subtree_rows
            ]
            if not parents or (
                not large_parents
                and row_counts[parents].sum() >= _LEAVES_WORTH_A_SHUFFLE * self.min_leaf
            ):
                prune_mask[parents] = True
                return (
                    tree.cut_at(prune_mask),
                    (tree.surviving(prune_mask).cumsum() - 1)[parents],
                )
            batch_size = max(1, _SUMS_PER_JOB // (2 * root_histogram.size))
            batch = {
                node: frontier.pop(node)
                for node in (large_parents or parents)[:batch_size]
            }
            for child, sums in _children(tree.nodes, batch, histogram_fn).items():
                try_split(child, sums)

    def _has_room_below(self, tree: TreeModel, parent: int) -> bool:
        """Check whether a child split with infinite gain would survive ``stops``. If not, its histograms are not needed."""
        child = tree.nodes["left"][parent]
        stump = np.array(
            [_make_leaf(depth, np.ones(3)) for depth in (0, 1, 1)], NODE_DTYPE
        )
        stump[["feature", "left", "right", "gain"]][0] = (
            tree.nodes["feature"][parent],
            1,
            2,
            np.inf,
        )
        return not self.stops(graft_branch(tree, child, TreeModel(self.names, stump)))[
            child
        ]

    def branch(self, depth: int, leaf_blocks: Iterable[PackedBlock]) -> np.ndarray:
        """Grow a subtree locally from the rows of a leaf at ``depth`` and return its nodes."""
        block = TrainingBlock(*map(np.hstack, zip(*leaf_blocks)))
        features = np.arange(len(self.names))
        n_bins = int(block.bins.max()) + 1
        subtree_params = replace(self, max_depth=self.max_depth - depth)
        return subtree_params.grow(
            lambda nodes, leaf_ids: block.sums(
                0, nodes[:0], nodes, leaf_ids, features, n_bins
            )
        )[0].nodes


@dataclass(frozen=True, eq=False)
class HistogramRound:
    """A ``BoostingRound`` on cached blocks, whose margins for ``model`` include all but the ``pending`` nodes."""

    passes: HistogramAggregator
    model: int
    pending: np.ndarray
    n_rows: int
    names: tuple[str, ...]
    cuts: Bins
    grown: Sequence[TreeModel]
    seed: int

    def grow(
        self,
        features: Sequence[str],
        min_leaf: int,
        stops: Callable[[TreeModel], np.ndarray],
        max_depth: float = np.inf,
    ) -> TreeModel:
        """Grow a Newton tree equivalent to a fully grown tree pruned at the nodes flagged by ``stops``.

        Tasks also apply ``stops`` to individual subtrees, where it must not flag any node it would keep in the full tree.
        """
        feature_set = set(features)
        feature_indices = np.flatnonzero(
            [name in feature_set for name in self.names] & self.cuts.varies
        )
        names = tuple(self.names[i] for i in feature_indices)
        histogram_features = feature_indices if feature_indices.size else np.array([0])
        params = _GrowthParams(
            names, self.cuts.has_missing[feature_indices], min_leaf, stops, max_depth
        )
        # If the row count allows far more leaves than the limits do, most of each subtree would be grown only to be pruned.
        use_subtree_tasks = 4 * max_depth * min_leaf >= self.n_rows
        max_subtree_rows = (
            min(
                _BRANCH_SHARE * self.n_rows,
                _VALUES_PER_BRANCH / len(histogram_features),
            )
            if use_subtree_tasks
            else 0
        )
        tree, deferred_leaves = params.grow(
            lambda nodes, leaf_ids: self._sums(nodes, leaf_ids, histogram_features),
            max_subtree_rows,
        )
        if deferred_leaves.size:
            for leaf, subtree in self._branches(
                params, tree.nodes, deferred_leaves, feature_indices
            ):
                tree = graft_branch(tree, leaf, TreeModel(names, subtree))
            tree = tree.cut_at(stops(tree))
        return self.cuts.on_values(
            TreeModel(
                self.names, _remap_feature_indices(tree.nodes, histogram_features)
            )
        )

    def _sums(
        self, nodes: np.ndarray, leaf_ids: list[int], feature_indices: np.ndarray
    ) -> np.ndarray:
        n_bins = self.cuts.edges.shape[1]
        request = (
            self.model,
            self.pending,
            _remap_feature_indices(nodes, feature_indices),
            leaf_ids,
            feature_indices,
            n_bins,
        )
        return self.passes.sums(
            request, (len(leaf_ids), 3, len(feature_indices), n_bins)
        )

    def _branches(
        self,
        params: _GrowthParams,
        nodes: np.ndarray,
        leaves: np.ndarray,
        feature_indices: np.ndarray,
    ) -> list[tuple]:
        """Return each leaf with its subtree's nodes. Rows are merged in a fixed order so that rounding is deterministic."""
        sizes = nodes["n_rows"][leaves]
        depths = nodes["depth"].tolist()
        rows_per_task = (
            min(_BRANCH_SHARE * self.n_rows, _VALUES_PER_BRANCH / len(feature_indices))
            / 2
        )
        task_by_leaf = dict(
            zip(
                leaves.tolist(),
                np.unique_inverse(
                    sizes.cumsum() // rows_per_task
                ).inverse_indices.tolist(),
            )
        )
        request = (
            self.model,
            self.pending,
            _remap_feature_indices(nodes, feature_indices),
            task_by_leaf,
            feature_indices,
        )

        def key_by_leaf(
            partition_idx: int, blocks: Iterable[PackedBlock]
        ) -> Iterator[tuple[tuple, PackedBlock]]:
            for block_idx, packed in enumerate(blocks):
                yield from (
                    ((leaf, partition_idx, block_idx), rows)
                    for leaf, rows in TrainingBlock(*packed).rows_in(*request)
                )

        def grow_subtrees(
            keyed_blocks: Iterable[tuple[tuple, PackedBlock]],
        ) -> Iterator[tuple[int, np.ndarray]]:
            for leaf, group in groupby(
                sorted(keyed_blocks, key=itemgetter(0)), lambda kv: kv[0][0]
            ):
                yield leaf, params.branch(depths[leaf], map(itemgetter(1), group))

        n_tasks = max(task_by_leaf.values()) + 1
        shuffled = self.passes.blocks.mapPartitionsWithIndex(key_by_leaf).partitionBy(
            n_tasks, lambda key: task_by_leaf[key[0]]
        )
        subtrees = shuffled.mapPartitions(grow_subtrees).collect()
        shuffled.cleanShuffleDependencies()
        return subtrees


def _remap_feature_indices(
    nodes: np.ndarray, feature_indices: np.ndarray
) -> np.ndarray:
    """Return a copy of ``nodes`` with positions in ``feature_indices`` mapped to indices in the full feature list."""
    nodes = nodes.copy()
    nodes["feature"] = np.append(feature_indices, -1)[nodes["feature"]]
    return nodes
