"""Train multiple gradient-boosted tree models at once, each initialized from the log-odds of its base rate.

Ensemble seeds, cross-validation folds and tuning trials train in lockstep on one binned, cached copy of the data,
which stores each model's margin in an array. Gradients are recomputed for every model in every round. For small
datasets or with row subsampling, a round is one MLlib fit with margins as SQL expressions; see ``newton``. Otherwise
it aggregates ``histograms`` over cached blocks. Both paths grow the same tree, apart from tie-breaking between splits.

MLlib's built-in boosting is not used because it cannot initialize from the base rate, limit the number of leaves,
handle missing values or warm-start from a fitted model.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from functools import partial
from operator import methodcaller

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import array_sql
from panelkit.functions.draws import derive_seed, uniform_sql
from panelkit.learning.binning import Bins
from panelkit.learning.histograms import (
    TrainingBlock,
    HistogramRound,
    HistogramAggregator,
    pack_blocks,
)
from panelkit.learning.learners import Learner
from panelkit.learning.matrix import FEATURES_COL, FeatureMatrix
from panelkit.learning.newton import (
    MISSING_BIN,
    MIN_HESSIAN,
    BoostingRound,
    SlotEncoder,
)
from panelkit.learning.tree_sql import leaf_sum_sql
from panelkit.learning.trees import TreeModel
from panelkit.operators.canaries import CANARY_PREFIX, sample_features
from panelkit.runtime import get_available_cores, materialize
from panelkit.schema import KEYS

# Trees per model that are evaluated as expressions before a single pass adds them to the cached margins.
ROUNDS_PER_STRETCH = 10
# A single tree has small histograms, so parallelizing pays off at fewer rows than it does for a forest.
_MIN_ROWS_PER_TASK = 1_200
_MIN_SPLIT_GAIN = 1e-4
# At or above this row count, preparing MLlib input every round costs more than calling Python workers.
ROWS_WORTH_HISTOGRAMS = 2_000
# Each tree level calls a Python worker per task, so blocks need more data per task than MLlib fits do.
_VALUES_WORTH_A_TASK = 4_000_000
# Checkpoint after this many margin updates to bound the lineage recomputed when cached blocks are lost.
_CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True, eq=False)
class FitSpec:
    """Specification of one model to fit. Rows with a null ``target`` are excluded from training."""

    learner: Learner
    target: Column
    weight: Column | None = None
    seed: int = 0


class Booster(ABC):
    """Base class for learners that boost up to ``rounds`` trees on features discretized into ``bins`` bins."""

    @property
    def draws_rows(self) -> bool:
        """Whether ``next_tree`` subsamples rows and therefore needs the round's ``rows`` as a DataFrame."""
        return False

    @abstractmethod
    def next_tree(
        self, boosting_round: BoostingRound | HistogramRound
    ) -> TreeModel | None:
        """Return the next tree with its final leaf values, or None to stop training."""

    def fit(
        self,
        matrix: FeatureMatrix,
        target: Column,
        weight: Column | None = None,
        seed: int = 0,
    ) -> TreeModel:
        """Fit a single boosted model. ``fit_models`` is faster for multiple models."""
        return fit_models(matrix, [FitSpec(self, target, weight, seed)])[0]


def _stops(max_leaves: int, tree: TreeModel) -> np.ndarray:
    return tree.beyond_leaves(max_leaves) | (
        tree.is_split & (tree.nodes["gain"] <= _MIN_SPLIT_GAIN)
    )


@dataclass(frozen=True)
class GradientBoosting(Booster):
    """Gradient-boosted trees, each grown leaf-wise (best-first) up to ``max_leaves``.

    Features and rows are subsampled per tree by ``feature_share`` and ``row_share``. A tree with no valid split is a
    single leaf. Unless ``keep_stumps`` is set, training stops at the third consecutive single-leaf tree, or
    immediately if there are too few rows to split.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    max_leaves: int = 31
    min_leaf: int = 20
    feature_share: float = 1.0
    bins: int = 31
    row_share: float = 1.0
    keep_stumps: bool = False

    @property
    def draws_rows(self) -> bool:
        """Whether row subsampling is enabled."""
        return self.row_share < 1

    def next_tree(
        self, boosting_round: BoostingRound | HistogramRound
    ) -> TreeModel | None:
        """Grow a tree on this round's sampled rows and features. Leaves are Newton steps times the learning rate."""
        if boosting_round.n_rows < 2 * self.min_leaf and not self.keep_stumps:
            return None
        if self.draws_rows:
            boosting_round = replace(
                boosting_round,
                rows=boosting_round.rows.where(
                    f"{uniform_sql(boosting_round.seed)} < {self.row_share}"
                ),
            )
        features = sample_features(
            boosting_round.names, self.feature_share, boosting_round.seed
        )
        tree = boosting_round.grow(
            features,
            self.min_leaf,
            partial(_stops, self.max_leaves),
            max_depth=self.max_leaves - 1,
        )
        tree.nodes["value"] *= self.learning_rate
        has_stalled = [
            len(recent_tree.nodes) for recent_tree in (*boosting_round.grown[-2:], tree)
        ] == [1, 1, 1]
        return None if has_stalled and not self.keep_stumps else tree

    def for_more_rows(self, factor: float) -> GradientBoosting:
        """Scale hyperparameters tuned on a sample to a dataset with ``factor`` times as many rows."""
        return replace(self, min_leaf=max(1, round(self.min_leaf * factor)))


@dataclass(frozen=True)
class CanaryBoosting(Booster):
    """Tuning-free boosting for a matrix that includes canary (random noise) features.

    A node whose best split is on a canary remains a leaf, and training stops when this happens at the root. Leaf
    values are clipped to plus or minus ``leaf_bound``.
    """

    max_rounds: int = 9999
    learning_rate: float = 1.0
    leaf_bound: float = 0.1
    min_leaf: int = 20
    feature_share: float = 0.5
    bins: int = 31

    @property
    def rounds(self) -> int:
        """The maximum number of rounds, in case early stopping is never triggered."""
        return self.max_rounds

    def next_tree(
        self, boosting_round: BoostingRound | HistogramRound
    ) -> TreeModel | None:
        """Grow a tree pruned at canary splits. Return None if the root splits on a canary or cannot split."""
        features = self.features_for(boosting_round.names, boosting_round.seed)
        tree = boosting_round.grow(
            features, self.min_leaf, methodcaller("splits_on", CANARY_PREFIX)
        )
        tree.nodes["value"] = (self.learning_rate * tree.nodes["value"]).clip(
            -self.leaf_bound, self.leaf_bound
        )
        return tree if tree.is_split.any() else None

    def features_for(self, names: tuple[str, ...], seed: int) -> list[str]:
        """Sample features for one tree. Real and canary features are sampled separately so every tree has canaries."""
        groups = (
            [name for name in names if name.startswith(CANARY_PREFIX) == is_canary]
            for is_canary in (False, True)
        )
        return [
            name
            for group in groups
            for name in sample_features(group, self.feature_share, seed)
        ]


@dataclass
class _ModelState:
    """Training state of one model in a run. The cached margins include its first ``stored`` trees."""

    number: int
    fit: FitSpec
    n_rows: int
    rate: float
    trees: list[TreeModel] = field(default_factory=list)
    stored: int = 0
    has_stopped: bool = False

    @property
    def offset(self) -> float:
        rate = min(max(self.rate, MIN_HESSIAN), 1 - MIN_HESSIAN)
        return math.log(rate / (1 - rate))

    def is_short_of(self, rounds: float) -> bool:
        return (
            0 < self.rate < 1
            and not self.has_stopped
            and len(self.trees) < min(rounds, self.fit.learner.rounds)
        )


def _bin_matrix(matrix: FeatureMatrix, bins: int) -> tuple[SlotEncoder, DataFrame]:
    binning = Bins.of(matrix, bins)
    binned_matrix = FeatureMatrix(
        matrix.frame.withColumn("_bins", binning.numbers()).drop(FEATURES_COL),
        matrix.names,
        matrix.rows,
    )
    return SlotEncoder(binning), materialize(
        binned_matrix.laid_out(rows_worth_a_task=_MIN_ROWS_PER_TASK)
    )


class BoostingRun(AbstractContextManager):
    """Train boosted models in lockstep on one matrix. Use as a context manager to unpersist the cached data on exit.

    ``initial_trees`` warm-starts each model with trees from an earlier run on the same matrix; the result matches an
    uninterrupted run. A model with a constant target gets no trees.
    """

    def __init__(
        self,
        matrix: FeatureMatrix,
        specs: Sequence[FitSpec],
        initial_trees: Sequence[Sequence[TreeModel]] = (),
    ):
        if len(bins := {spec.learner.bins for spec in specs}) != 1:
            raise ValueError(
                "A run takes one or more fits with the same number of bins"
            )
        self._matrix = matrix
        self._state = None
        self._stretches = 0
        self._in_blocks = matrix.rows >= ROWS_WORTH_HISTOGRAMS and not any(
            spec.learner.draws_rows for spec in specs
        )
        self._slots, binned_df = matrix.once(
            ("binned", *bins), lambda: _bin_matrix(matrix, *bins)
        )
        targets = F.array(*(spec.target.cast("double") for spec in specs))
        weights = F.array(
            *(
                F.lit(1.0) if spec.weight is None else spec.weight.cast("double")
                for spec in specs
            )
        )
        train_df = binned_df.select(
            *KEYS,
            F.col("_bins").alias("bins"),
            targets.alias("ys"),
            weights.alias("ws"),
        )

        exploded_df = train_df.selectExpr("posexplode(arrays_zip(ys, ws))").where(
            "col.ys IS NOT NULL AND col.ws > 0"
        )
        target_stats = (
            exploded_df.groupBy("pos")
            .agg(F.count("*"), F.expr("sum(col.ys * col.ws) / sum(col.ws)"))
            .collect()
        )
        target_stats = {
            idx: (count, base_rate) for idx, count, base_rate in target_stats
        }
        self._lanes = [
            _ModelState(idx, spec, *target_stats.get(idx, (0, 0.0)))
            for idx, spec in enumerate(specs)
        ]
        for model, trees in zip(self._lanes, initial_trees):
            model.trees = [tree.reading(matrix.names) for tree in trees]
        offsets = array_sql([model.offset for model in self._lanes], "double")
        self._first_state = train_df.withColumn("margins", F.expr(offsets))

    def __exit__(self, *_) -> None:
        if self._state is not None:
            self._state.unpersist()

    @property
    def models(self) -> list[TreeModel]:
        """The models built from the trees trained so far."""
        names = self._matrix.names
        ensemble_kwargs = {"averaged": False, "logistic": True}
        return [
            TreeModel.from_trees(
                names, model.trees, offset=model.offset, **ensemble_kwargs
            )
            for model in self._lanes
        ]

    def stretches(self, rounds: float = math.inf) -> Iterator[list[list[TreeModel]]]:
        """Train each model until it has ``rounds`` trees or stops, yielding its new trees after each batch of rounds."""
        while active_models := [
            model for model in self._lanes if model.is_short_of(rounds)
        ]:
            self._store_margins()
            self._matrix.fit_each(
                lambda model: self._advance(model, rounds), active_models
            )
            yield [model.trees[model.stored :] for model in self._lanes]

    def grow(self, rounds: float = math.inf) -> list[TreeModel]:
        """Run ``stretches`` to completion and return the models."""
        for _ in self.stretches(rounds):
            pass
        return self.models

    def _advance(self, model: _ModelState, rounds: float) -> None:
        while model.is_short_of(min(rounds, model.stored + ROUNDS_PER_STRETCH)):
            if (tree := model.fit.learner.next_tree(self._next_round(model))) is None:
                model.has_stopped = True
            else:
                model.trees.append(tree)

    def _next_round(self, model: _ModelState) -> BoostingRound | HistogramRound:
        names = self._matrix.names
        seed = derive_seed(model.fit.seed, len(model.trees))
        if self._in_blocks:
            pending_nodes = self._pending(model).nodes
            binning = self._slots.cuts
            return HistogramRound(
                self._passes,
                model.number,
                pending_nodes,
                model.n_rows,
                names,
                binning,
                model.trees,
                seed,
            )
        target_and_weight = f"ys[{model.number}] AS y", f"ws[{model.number}] AS w"
        train_df = self._state.selectExpr(
            *KEYS, "bins", "slots", "margins", *target_and_weight
        ).where("y IS NOT NULL AND w > 0")
        scored_df = train_df.selectExpr(
            "*", f"1 / (1 + exp(-{self._margin_sql(model)})) AS chance"
        )
        return BoostingRound(
            scored_df, model.n_rows, names, self._slots, model.trees, seed
        )

    def _pending(self, model: _ModelState) -> TreeModel:
        """Return the next batch of trees not yet included in the cached margin, with thresholds as bin indices."""
        trees = model.trees[model.stored : model.stored + ROUNDS_PER_STRETCH]
        return self._slots.cuts.on_numbers(
            TreeModel.from_trees(self._matrix.names, trees)
        )

    def _margin_sql(self, model: _ModelState) -> str:
        """Return SQL for the cached margin plus the output of the next batch of pending trees."""
        return leaf_sum_sql(
            self._pending(model), "bins", f"margins[{model.number}]", MISSING_BIN
        )

    def _store_margins(self) -> None:
        """Add all models' pending trees to the margins, one pass per batch. The cache is backed by a checkpoint."""
        update_margins = self._store_blocks if self._in_blocks else self._store_rows
        while self._state is None or any(
            model.stored < len(model.trees) for model in self._lanes
        ):
            update_margins()
            self._stretches += 1
            for model in self._lanes:
                model.stored = min(len(model.trees), model.stored + ROUNDS_PER_STRETCH)

    def _store_rows(self) -> None:
        previous_df = self._first_state if self._state is None else self._state
        margins = F.expr(f"array({', '.join(map(self._margin_sql, self._lanes))})")
        self._state = self._slots.added_to(
            materialize(previous_df.drop("slots").withColumn("margins", margins))
        )
        previous_df.unpersist()
        self._state.persist().count()

    def _first_blocks(self) -> RDD:
        names = self._matrix.names
        num_rows = self._matrix.rows
        rows_per_task = math.ceil(min(num_rows / 2, _VALUES_WORTH_A_TASK / len(names)))
        return pack_blocks(
            FeatureMatrix(self._first_state, names, num_rows).laid_out(
                rows_worth_a_task=rows_per_task
            ),
            self._slots.bins,
        )

    def _store_blocks(self) -> None:
        previous_rdd = self._first_blocks() if self._state is None else self._state
        pending_nodes = [self._pending(model).nodes for model in self._lanes]
        self._state = previous_rdd.map(
            lambda block: TrainingBlock(*block).with_trees(pending_nodes)
        )
        self._state.persist(StorageLevel.MEMORY_AND_DISK)
        if self._stretches % _CHECKPOINT_INTERVAL == 0:
            self._state.checkpoint()
        self._state.count()
        self._passes = HistogramAggregator(
            self._state, get_available_cores(self._matrix.spark)
        )
        previous_rdd.unpersist()


def estimate_trial_cost(settings: pd.DataFrame) -> pd.Series:
    """Estimate each trial's relative runtime as its rounds plus about ten rounds of setup and evaluation overhead."""
    return settings["rounds"] + 10.0


def can_share_boosting_run(specs: Sequence[FitSpec]) -> bool:
    """Return whether the models can be trained in a single ``BoostingRun``."""
    return (
        all(isinstance(spec.learner, Booster) for spec in specs)
        and len({spec.learner.bins for spec in specs}) == 1
    )


def fit_models(matrix: FeatureMatrix, specs: Sequence[FitSpec]) -> list[TreeModel]:
    """Fit one model per spec, in a shared ``BoostingRun`` if possible and otherwise independently in parallel."""
    if not can_share_boosting_run(specs):
        return matrix.fit_each(
            lambda spec: spec.learner.fit(matrix, spec.target, spec.weight, spec.seed),
            specs,
        )
    with BoostingRun(matrix, specs) as run:
        return run.grow()
