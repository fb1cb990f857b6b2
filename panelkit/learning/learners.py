"""Tree learner hyperparameters and their mapping to MLlib estimators.

Trees and forests are regressors on the 0/1 target. They choose the same splits as Gini classifiers and their leaf
means are probabilities, whereas MLlib's classifiers merge leaves with the same majority class and so collapse to
a single node when churners are rare. Constraints that MLlib lacks are enforced by pruning, which yields the same tree.
On large datasets, forests and groups of trees are trained by ``levels`` instead, with the same rules but its own
random sampling.
"""

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from operator import methodcaller
from typing import Protocol

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.draws import derive_seed, uniform_sql
from panelkit.learning.binning import fit_on_shared_bins
from panelkit.learning.levels import (
    LevelwiseTrainer,
    build_sample_count_table,
    should_fit_levelwise,
)
from panelkit.learning.matrix import FeatureMatrix
from panelkit.learning.mllib import (
    ForestRegressor,
    fit_estimator,
    fit_estimator_to_table,
)
from panelkit.learning.splits import LIMITS_DTYPE, TreeGrower
from panelkit.learning.tree_table import TreeTable
from panelkit.learning.trees import TreeModel
from panelkit.runtime import materialize

MAX_DEPTH = 30
_TREES_PER_FIT = 100
# With caller-supplied sample counts, MLlib needs one fit per tree, so it is only used for the smallest datasets.
_MAX_ROWS_FOR_SEPARATE_FITS = 500


def _clamp_depth(depth: int) -> int:
    if depth > MAX_DEPTH:
        logging.getLogger(__name__).info(
            "Growing to depth %d, MLlib's limit, instead of %d", MAX_DEPTH, depth
        )
    return min(depth, MAX_DEPTH)


class Learner(Protocol):
    """Interface for objects that fit a model. Rows with a null target are excluded from training."""

    def fit(
        self,
        matrix: FeatureMatrix,
        target: Column,
        weight: Column | None = None,
        seed: int = 0,
    ) -> TreeModel:
        """Fit a model that predicts the probability that ``target`` is true."""


def fit_per_seed(
    learner: Learner, matrix: FeatureMatrix, target: Column, seeds: Iterable[int]
) -> list[TreeModel]:
    """Fit one model per seed. Averaging their scores gives lower variance than any single model."""
    return matrix.fit_each(lambda seed: learner.fit(matrix, target, seed=seed), seeds)


@dataclass(frozen=True)
class Tree:
    """A decision tree learner. A split must reduce impurity by more than ``complexity`` times the root's impurity."""

    max_depth: int = MAX_DEPTH
    min_split: int = 2
    min_leaf: int = 1
    complexity: float = 0.0
    max_leaves: int | None = None
    bins: int = 32

    def fit(
        self,
        matrix: FeatureMatrix,
        target: Column,
        weight: Column | None = None,
        seed: int = 0,
    ) -> TreeModel:
        """Fit the tree and prune it according to these hyperparameters."""
        return self.trim(
            fit_estimator(self._estimator(seed), matrix, target, weight, self.min_split)
        )

    def fit_table(
        self,
        matrix: FeatureMatrix,
        target: Column,
        weight: Column | None = None,
        seed: int = 0,
    ) -> TreeTable:
        """Fit the same tree as ``fit`` and return it as a ``TreeTable``, pruned on an executor."""
        tree_table = fit_estimator_to_table(
            self._estimator(seed), matrix, target, weight, self.min_split
        )
        return (
            tree_table.pruned(self.trim)
            if self.max_leaves or self.complexity > 0
            else tree_table
        )

    def _estimator(self, seed: int) -> DecisionTreeRegressor:
        return DecisionTreeRegressor(
            maxDepth=_clamp_depth(self.max_depth),
            minInstancesPerNode=self.min_leaf,
            maxBins=self.bins,
            seed=seed,
        )

    @property
    def trim(self) -> Callable[[TreeModel], TreeModel]:
        """A function that prunes a larger tree to these hyperparameters without refitting. It can run on executors.

        The larger tree must have been fitted on the same rows with the same minimum leaf size.
        """
        return methodcaller(
            "trimmed", self.max_depth, self.min_split, self.complexity, self.max_leaves
        )


def fit_trees(
    trees: Sequence[Tree],
    matrix: FeatureMatrix,
    target: Column,
    subspaces: Sequence[Sequence[str]] | None = None,
) -> list[TreeModel]:
    """Fit trees with the same bin count in shared passes over a matrix that satisfies ``should_fit_levelwise``.

    ``subspaces`` assigns each tree its own feature subset, all of the same size. In that case, bin edges are computed
    from all rows.
    """
    index_by_name = {name: index for index, name in enumerate(matrix.names)}
    features = np.sort(
        [
            [index_by_name[name] for name in subspace]
            for subspace in subspaces or [matrix.names] * len(trees)
        ]
    )
    limits = np.array(
        [
            (_clamp_depth(tree.max_depth), tree.min_split, tree.min_leaf)
            for tree in trees
        ],
        LIMITS_DTYPE,
    )

    def fit_group(start: int) -> list[TreeModel]:
        group_slice = slice(start, start + _TREES_PER_FIT)
        shape = (len(index_by_name), trees[0].bins, features.shape[1])
        grower = TreeGrower(
            limits[group_slice],
            np.zeros(len(limits[group_slice]), "u8"),
            *shape,
            features[group_slice],
        )
        with LevelwiseTrainer(
            matrix, target, grower, exact_bins=subspaces is not None
        ) as trainer:
            return [
                tree.trim(model)
                for tree, model in zip(
                    trees[group_slice], trainer.model().each_tree(), strict=True
                )
            ]

    return [
        tree
        for group in matrix.fit_each(fit_group, range(0, len(trees), _TREES_PER_FIT))
        for tree in group
    ]


def fit_on_subspaces(
    tree: Tree,
    matrix: FeatureMatrix,
    target: Column,
    subspaces: Sequence[Sequence[str]],
) -> TreeModel:
    """Fit one tree per feature subset on shared bins and average them. All subsets must be the same size."""
    if should_fit_levelwise(matrix, tree.bins, target):
        return TreeModel.from_trees(
            matrix.names, fit_trees([tree] * len(subspaces), matrix, target, subspaces)
        )

    def fit_tree(rows: FeatureMatrix, tree_no: int) -> TreeModel:
        return tree.fit(rows.select(subspaces[tree_no]), target)

    return fit_on_shared_bins(matrix, tree.bins, len(subspaces), fit_tree)


@dataclass(frozen=True)
class RandomForest:
    """A random forest learner. ``features_per_split`` is a count, a fraction, or ``"sqrt"``."""

    trees: int = 100
    max_depth: int = MAX_DEPTH
    min_split: int = 2
    min_leaf: int = 1
    max_leaves: int | None = None
    features_per_split: int | float | str = "sqrt"
    row_share: float = 1.0
    bootstrap: bool = True
    bins: int = 32

    def fit(
        self,
        matrix: FeatureMatrix,
        target: Column,
        weight: Column | None = None,
        seed: int = 0,
    ) -> TreeModel:
        """Fit the trees in groups that share passes over the data. The grouping depends only on the tree count."""
        use_levelwise = should_fit_levelwise(matrix, self.bins, target, weight)

        def fit_group(estimator: ForestRegressor) -> TreeModel:
            if use_levelwise:
                with self._levels(
                    estimator,
                    matrix,
                    target,
                    None if weight is None else F.array(weight),
                ) as trainer:
                    model = trainer.model()
            else:
                model = fit_estimator(estimator, matrix, target, weight, self.min_split)
            return model.cut_to_leaves(self.max_leaves) if self.max_leaves else model

        return TreeModel.from_trees(
            matrix.names, matrix.fit_each(fit_group, self._groups(matrix, seed))
        )

    def fit_table(
        self,
        matrix: FeatureMatrix,
        target: Column,
        weight: Column | None = None,
        seed: int = 0,
    ) -> TreeTable:
        """Fit the same forest as ``fit`` and return it as a ``TreeTable``, pruned on the executors."""
        groups = self._groups(matrix, seed)
        use_levelwise = should_fit_levelwise(matrix, self.bins, target, weight)

        def fit_group(estimator: ForestRegressor) -> TreeTable:
            if not use_levelwise:
                return fit_estimator_to_table(
                    estimator, matrix, target, weight, self.min_split
                )
            with self._levels(
                estimator, matrix, target, None if weight is None else F.array(weight)
            ) as trainer:
                return trainer.table()

        forest = TreeTable.averaging(
            matrix.fit_each(fit_group, groups),
            [group.getNumTrees() for group in groups],
        )
        return (
            forest.pruned(methodcaller("cut_to_leaves", self.max_leaves))
            if self.max_leaves
            else forest
        )

    def fit_on_draws(
        self,
        matrix: FeatureMatrix,
        target: Column,
        sample_counts: Column,
        seed: int = 0,
    ) -> TreeTable:
        """Fit a forest on caller-supplied samples: the array ``sample_counts`` holds the row's weight in each tree.

        With MLlib this takes one fit per tree, and only one group of trees is held in memory at a time.
        """
        base_learner = replace(self, trees=1, bootstrap=False, row_share=1.0)
        starts = range(0, self.trees, _TREES_PER_FIT)
        group_sizes = [min(_TREES_PER_FIT, self.trees - start) for start in starts]

        def fit_group_mllib(start: int, size: int) -> TreeTable:
            def fit_tree(rows: FeatureMatrix, offset: int) -> TreeModel:
                return base_learner.fit(
                    rows,
                    target,
                    sample_counts[start + offset],
                    derive_seed(seed, start + offset),
                )

            return TreeTable.of(
                matrix.spark, fit_on_shared_bins(matrix, self.bins, size, fit_tree)
            )

        def fit_group_levelwise(start: int) -> TreeTable:
            size = group_sizes[start // _TREES_PER_FIT]
            [estimator] = replace(base_learner, trees=size)._groups(
                matrix, derive_seed(seed, start)
            )
            with base_learner._levels(
                estimator,
                matrix,
                target,
                F.slice(sample_counts, start + 1, size),
                exact_bins=True,
            ) as trainer:
                return trainer.table()

        if should_fit_levelwise(
            matrix, self.bins, target, sample_counts, above=_MAX_ROWS_FOR_SEPARATE_FITS
        ):
            forest = TreeTable.averaging(
                matrix.fit_each(fit_group_levelwise, starts), group_sizes
            )
            return (
                forest.pruned(methodcaller("cut_to_leaves", self.max_leaves))
                if self.max_leaves
                else forest
            )
        return TreeTable.averaging(
            list(map(fit_group_mllib, starts, group_sizes)), group_sizes
        )

    def fit_on_counts(
        self,
        matrix: FeatureMatrix,
        target: Column,
        sample_counts: Column,
        seed: int = 0,
    ) -> TreeTable:
        """Fit like ``fit_on_draws``, but on binned rows, which may include categorical features.

        Each sampled copy of a row counts as a separate row in all size constraints.
        """
        base_learner = replace(
            self, trees=1, min_leaf=1, bootstrap=False, row_share=1.0
        )
        sample_sizes = dict(
            matrix.frame.select(F.posexplode(sample_counts))
            .groupBy("pos")
            .sum("col")
            .collect()
        )

        def fit_tree(tree_no: int) -> TreeTable:
            [estimator] = base_learner._groups(matrix, derive_seed(seed, tree_no))
            if sample_sizes[tree_no] < 2 * self.min_leaf:
                estimator.setMaxDepth(0)
            else:
                estimator.setMinWeightFractionPerNode(
                    (self.min_leaf - 0.5) / sample_sizes[tree_no]
                )
            return fit_estimator_to_table(
                estimator,
                matrix,
                target,
                sample_counts[tree_no],
                self.min_split,
                as_copies=True,
            )

        forest = TreeTable.averaging(
            matrix.fit_each(fit_tree, range(self.trees)), [1] * self.trees
        )
        forest = replace(forest, nodes=materialize(forest.nodes.repartition("tree_no")))
        return (
            forest.pruned(methodcaller("cut_to_leaves", self.max_leaves))
            if self.max_leaves
            else forest
        )

    def _groups(self, matrix: FeatureMatrix, seed: int) -> list[ForestRegressor]:
        num_groups = math.ceil(self.trees / _TREES_PER_FIT)
        return [
            ForestRegressor(
                numTrees=len(range(group_no, self.trees, num_groups)),
                maxDepth=_clamp_depth(
                    min(self.max_depth, (self.max_leaves or math.inf) - 1)
                ),
                minInstancesPerNode=self.min_leaf,
                featureSubsetStrategy=str(self._feature_count(len(matrix.names))),
                subsamplingRate=self.row_share,
                bootstrap=self.bootstrap,
                maxBins=self.bins,
                seed=derive_seed(seed, group_no),
            )
            for group_no in range(num_groups)
        ]

    def _levels(
        self,
        group: ForestRegressor,
        matrix: FeatureMatrix,
        target: Column,
        weights: Column | None,
        exact_bins: bool = False,
    ) -> LevelwiseTrainer:
        """Build a ``LevelwiseTrainer`` that fits one of the ``_groups`` without MLlib."""
        seeds = np.array(
            [
                derive_seed(group.getSeed(), tree_no)
                for tree_no in range(group.getNumTrees())
            ],
            "u8",
        )
        limits = np.array(
            [(group.getMaxDepth(), self.min_split, self.min_leaf)] * len(seeds),
            LIMITS_DTYPE,
        )
        grower = TreeGrower(
            limits,
            seeds,
            len(matrix.names),
            self.bins,
            self._feature_count(len(matrix.names)),
        )
        sample_count_table = build_sample_count_table(self.row_share, self.bootstrap)
        return LevelwiseTrainer(
            matrix,
            target,
            grower,
            weights,
            sample_count_table,
            self.max_leaves,
            exact_bins,
        )

    def _feature_count(self, available: int) -> int:
        if self.features_per_split == "sqrt":
            return math.ceil(math.sqrt(available))
        if isinstance(self.features_per_split, float):
            return math.ceil(self.features_per_split * available)
        return min(self.features_per_split, available)


def estimate_max_nodes(learner: Tree | RandomForest, rows: int) -> int:
    """Return an upper bound on the node count for ``rows`` training rows, before leaf-limit or complexity pruning."""
    splits_per_level = (
        min(2**depth, rows // max(learner.min_split, 1))
        for depth in range(min(learner.max_depth, MAX_DEPTH))
    )
    max_splits = min(sum(splits_per_level), rows // learner.min_leaf)
    return (2 * max_splits + 1) * (
        learner.trees if isinstance(learner, RandomForest) else 1
    )


@dataclass(frozen=True)
class KeyedBootstrapForest:
    """A forest whose bootstrap samples are derived from the row keys, so each tree's out-of-bag rows are known."""

    trees: int = 100
    max_depth: int = 8
    min_leaf: int = 20
    feature_share: float = 0.3
    row_share: float = 0.7

    def unseen(self, seed: int) -> Column:
        """Return a boolean array column that indicates, for each tree, whether the row is out-of-bag."""
        oob_exprs = (
            f"{self._draw_sql(tree_no, seed)} < {math.exp(-self.row_share)}D"
            for tree_no in range(self.trees)
        )
        return F.expr(f"array({', '.join(oob_exprs)})")

    def _draw_sql(self, tree_no: int, seed: int) -> str:
        return uniform_sql(derive_seed(seed, "bag", tree_no))

    def _copies(self, tree_no: int, seed: int) -> Column:
        """Return the row's sample count for the tree, which is Poisson-distributed with mean ``row_share``."""
        poisson_pmf = (
            math.exp(-self.row_share) * self.row_share**count / math.factorial(count)
            for count in range(10)
        )
        return F.expr(
            " + ".join(
                f"int({self._draw_sql(tree_no, seed)} >= {cum_prob}D)"
                for cum_prob in accumulate(poisson_pmf)
            )
        )

    def fit(
        self,
        matrix: FeatureMatrix,
        target: Column,
        weight: Column | None = None,
        seed: int = 0,
    ) -> TreeModel:
        """Fit each tree with its bootstrap sample counts as row weights."""
        limits = {"max_depth": self.max_depth, "min_leaf": self.min_leaf}
        base_learner = RandomForest(
            trees=1,
            features_per_split=float(self.feature_share),
            bootstrap=False,
            **limits,
        )

        def fit_tree(rows: FeatureMatrix, tree_no: int) -> TreeModel:
            counts = self._copies(tree_no, seed)
            return base_learner.fit(
                rows,
                target,
                counts if weight is None else counts * weight,
                derive_seed(seed, tree_no),
            )

        return fit_on_shared_bins(matrix, base_learner.bins, self.trees, fit_tree)


@dataclass(frozen=True)
class EstimatorLearner:
    """A learner that wraps a configured MLlib regression tree, regression forest or boosted-tree estimator."""

    estimator: Estimator

    def fit(
        self,
        matrix: FeatureMatrix,
        target: Column,
        weight: Column | None = None,
        seed: int = 0,
    ) -> TreeModel:
        """Fit a new estimator with the same params, so that concurrent fits share no state."""
        estimator_copy = type(self.estimator)()
        for param, value in self.estimator.extractParamMap().items():
            estimator_copy.set(estimator_copy.getParam(param.name), value)
        return fit_estimator(estimator_copy.setSeed(seed), matrix, target, weight)
