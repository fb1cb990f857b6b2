"""Jobs built on single decision trees: a baseline contact list, validation, tuning and overfitting checks."""

import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.campaign import DEFAULT_PAYOFF, Payoff, is_target_churner
from panelkit.functions.draws import DEFAULT_SEED, derive_seed
from panelkit.functions.months import in_months, month_range
from panelkit.learning.learners import Learner, Tree
from panelkit.learning.matrix import FEATURES_COL, FeatureMatrix, cached_matrix
from panelkit.learning.model_tables import importance_frame
from panelkit.learning.scoring import with_mean_score, with_scores
from panelkit.learning.search import Budget
from panelkit.learning.spaces import Integer, Real, Space
from panelkit.learning.tree_table import TreeTable, nodes_to_dataframe
from panelkit.learning.trees import TreeModel
from panelkit.learning.validation import (
    TEST_FOLD,
    TEST_SHARE,
    TRAIN_TEST_SHARES,
    Metric,
    held_out_scores,
    repeat_tests,
)
from panelkit.operators.canaries import (
    CANARY_PREFIX,
    sample_features,
    with_permuted_canaries,
    with_uniform_canaries,
)
from panelkit.operators.contacts import above_threshold
from panelkit.operators.labels import select_labelled_months
from panelkit.operators.ordering import unpartitioned_window
from panelkit.operators.profit import auc, campaign_totals
from panelkit.operators.sampling import with_fold, with_repeated_folds
from panelkit.operators.significance import sequential_test
from panelkit.plans.outputs import deliver_contact_list
from panelkit.plans.training import (
    month_matrix,
    search_by_profit,
    split_matrix,
    with_cv_folds,
)
from panelkit.runtime import run_in_parallel, materialize, union_by_name
from panelkit.schema import (
    CLASS,
    KEYS,
    LEAVES_IN_ONE,
    LEAVES_IN_TWO,
    STAYS,
    get_feature_columns,
)
from panelkit.sources.tables import read_panel
from panelkit.sources.workspace import Workspace

_TREE_SEARCH_SPACE = Space(
    {
        "cp": Real(-1.0, 0.1),
        "minsplit": Integer(1, 8000, log=True),
        "minbucket": Integer(1, 4000, log=True),
        "maxdepth": Integer(3, 20),
    },
    forbidden=lambda params: 2 * params["minbucket"] > params["minsplit"],
)
_CANARY_TREE_CONFIGS = {
    "loose": Tree(max_depth=10, min_split=10, min_leaf=3),
    "cautious": Tree(max_depth=10, min_split=200, min_leaf=100),
}
_KNOWN_DRIFT_FEATURES = (
    "master_fultimo_cierre",
    "visa_fultimo_cierre",
    "mcomisiones_mantenimiento",
)


def _break_even_aggregates(payoff: Payoff = DEFAULT_PAYOFF) -> list[Column]:
    return campaign_totals(above_threshold(payoff.break_even), payoff)


def _holdout_aggregates(payoff: Payoff = DEFAULT_PAYOFF) -> list[Column]:
    """Return aggregates for contacts, hits and profit on the holdout set, with profit scaled up to all customers."""
    contacts, hits, profit = _break_even_aggregates(payoff)
    return [
        contacts.alias("envios"),
        hits.alias("aciertos"),
        (profit / TEST_SHARE).alias("ganancia_test"),
    ]


def _score_pruned_trees(
    matrix: FeatureMatrix, full_tree: TreeModel | TreeTable, configs: Sequence[Tree]
) -> DataFrame:
    """Return one ``prob`` per row and configuration, pruning ``full_tree`` to match each configuration."""
    if isinstance(full_tree, TreeTable):
        scored_df = full_tree.with_variant_scores(
            matrix, [tree.trim for tree in configs]
        ).drop(FEATURES_COL)
    else:
        scored_df = with_scores(
            matrix, [tree.trim(full_tree) for tree in configs]
        ).drop(FEATURES_COL)
    param_values = {
        "maxdepth": [tree.max_depth for tree in configs],
        "minsplit": [tree.min_split for tree in configs],
    }
    exploded_df = scored_df.select("*", F.posexplode("scores").alias("setting", "prob"))
    return exploded_df.withColumns(
        {name: F.lit(values)[F.col("setting")] for name, values in param_values.items()}
    )


def tree_contact_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    training_month: int = 202104,
    scoring_month: int = 202106,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a tree model with random hyperparameters and select all customers above the break-even threshold.

    This is the minimal end-to-end job. The model has one tree per class (one-vs-rest), and their scores are
    normalised. Each run writes to its own directory.
    """
    workspace = Workspace.open(spark, "tree_contact_list", output_dir).new_child()
    rng = random.Random(seed)
    min_split = rng.randint(50, 500)
    tree = Tree(
        max_depth=rng.randint(4, 10),
        min_split=min_split,
        min_leaf=rng.randint(1, min_split // 2),
    )
    workspace.save_settings("settings.json", {"seed": seed, "tree": tree})

    classes = {
        "prob_continua": STAYS,
        "prob_baja1": LEAVES_IN_ONE,
        "prob": LEAVES_IN_TWO,
    }
    with month_matrix(
        read_panel(spark, data_dir), training_month, scoring_month
    ) as matrix:
        train_matrix = matrix.where(in_months(training_month))
        models = train_matrix.fit_each(
            lambda label: tree.fit(train_matrix, F.col(CLASS) == label),
            classes.values(),
        )
        scores = [F.col("scores")[index] for index in range(len(classes))]
        probabilities = [
            F.coalesce(F.try_divide(score, sum(scores)), F.lit(1 / len(classes)))
            for score in scores
        ]
        scored_df = with_scores(matrix.where(in_months(scoring_month)), models).select(
            *KEYS,
            F.lit(tree.max_depth).alias("maxdepth"),
            F.lit(tree.min_split).alias("minsplit"),
            F.lit(tree.min_leaf).alias("minbucket"),
            *(
                probability.alias(name)
                for name, probability in zip(classes, probabilities)
            ),
        )
        predicted = above_threshold(DEFAULT_PAYOFF.break_even).cast("int")
        return deliver_contact_list(
            workspace, scored_df.withColumn("predicted", predicted)
        )


def tree_depth_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    depths: Sequence[int] = range(2, 25),
    min_split: int = 5,
    min_leaf: int = 2,
    complexity: float = 0.0,
    training_month: int = 202102,
    test_month: int = 202104,
) -> DataFrame:
    """Backtest a tree at each depth to show overfitting: training profit rises while out-of-time profit falls.

    One tree is fitted and then pruned to each depth. Pass a single depth to backtest just one configuration.
    """
    workspace = Workspace.open(spark, "tree_depth_curve", output_dir)
    configs = [Tree(depth, min_split, min_leaf, complexity) for depth in sorted(depths)]
    agg_exprs = []
    for split_name, month in {"train": training_month, "test": test_month}.items():
        totals = campaign_totals(
            in_months(month) & above_threshold(DEFAULT_PAYOFF.break_even)
        )
        agg_exprs += [F.count_if(in_months(month)).alias(f"{split_name}_rows")]
        agg_exprs += [
            total.alias(f"{split_name}_{name}")
            for name, total in zip(("contacts", "hits", "profit"), totals)
        ]
    with month_matrix(
        read_panel(spark, data_dir), training_month, test_month
    ) as matrix:
        full_tree = configs[-1].fit_table(
            matrix.where(in_months(training_month)), is_target_churner()
        )
        curve_df = materialize(
            _score_pruned_trees(matrix, full_tree, configs)
            .groupBy("maxdepth")
            .agg(*agg_exprs)
        )
    workspace.export("curve.csv", curve_df.orderBy("maxdepth"))
    return curve_df


def monte_carlo_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    learner: Learner = Tree(max_depth=7, min_split=170, min_leaf=70),
    payoff: Payoff = DEFAULT_PAYOFF,
    metrics: Mapping[str, str] | None = None,
    month: int = 202104,
    runs: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate a learner's profit and its variability from repeated stratified 70/30 splits of one month.

    ``metrics`` adds custom columns as SQL aggregates over each run's test rows, which include ``prob`` and the class.
    Run ``k`` uses the split seed ``seed + k - 1``, which is recorded in ``runs.tsv``.
    """
    workspace = Workspace.open(spark, "monte_carlo_validation", output_dir)
    with split_matrix(
        read_panel(spark, data_dir),
        month,
        with_repeated_folds,
        TRAIN_TEST_SHARES,
        seed,
        runs,
    ) as matrix:
        scores_df = held_out_scores(
            matrix, [learner], is_target_churner(), repeat_tests(range(runs)), seed
        )
        results_df = scores_df.groupBy((F.col("split") + 1).alias("run_no")).agg(
            F.count("*").alias("testing"),
            F.count_if(is_target_churner()).alias("testing_pos"),
            *_holdout_aggregates(payoff),
            *(F.expr(sql).alias(name) for name, sql in (metrics or {}).items()),
        )
        results_df = materialize(
            results_df.withColumn(
                "running_mean",
                F.avg("ganancia_test").over(unpartitioned_window("run_no")),
            )
        )
    workspace.export(
        "runs.tsv",
        results_df.withColumn("semilla", F.col("run_no").cast("long") + (seed - 1)),
    )
    return results_df


def tree_duel(
    spark: SparkSession,
    data_dir: str,
    *,
    first: Learner = Tree(max_depth=7, min_split=800, min_leaf=400),
    second: Learner = Tree(max_depth=6, min_split=650, min_leaf=300),
    month: int = 202104,
    max_runs: int = 50,
    runs_per_batch: int = 10,
    alpha: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare two learners' profit over batches of splits, stopping early once the difference is significant."""
    profits = [
        F.round(
            campaign_totals(
                above_threshold(DEFAULT_PAYOFF.break_even)
                & (F.col("candidate") == index)
            )[-1]
            / TEST_SHARE
        )
        for index in range(2)
    ]
    panel_df = read_panel(spark, data_dir)
    batch_dfs = []
    with split_matrix(
        panel_df, month, with_repeated_folds, TRAIN_TEST_SHARES, seed, max_runs
    ) as matrix:
        for batch_start in range(0, max_runs, runs_per_batch):
            test_splits = repeat_tests(
                range(batch_start, min(batch_start + runs_per_batch, max_runs))
            )
            scores_by_run = held_out_scores(
                matrix,
                [first, second],
                is_target_churner(),
                test_splits,
                derive_seed(seed, batch_start),
            ).groupBy((F.col("split") + batch_start + 1).alias("run_no"))
            batch_dfs.append(
                materialize(
                    scores_by_run.agg(
                        profits[0].alias("ganancia1"), profits[1].alias("ganancia2")
                    )
                )
            )
            comparison_df = materialize(
                sequential_test(union_by_name(batch_dfs), [], max_runs, alpha)
            )
            if not comparison_df.where(F.col("p_value") <= alpha).isEmpty():
                break
    return comparison_df.select("run_no", "ganancia1", "ganancia2", "p_value", "winner")


def tree_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    depths: Sequence[int] = (4, 6, 8, 10, 12, 14),
    min_splits: Sequence[int] = (1000, 800, 600, 400, 200, 100, 50, 20, 10),
    min_leaf: int = 5,
    month: int = 202104,
    seeds: Sequence[int] = (DEFAULT_SEED,),
) -> DataFrame:
    """Evaluate a full grid of tree configurations on one 70/30 split per seed, and rank them by mean test profit.

    Each configuration is pruned from the least constrained tree, so only one fit is needed per seed. Results already
    in the log are skipped.
    """
    workspace = Workspace.open(spark, "tree_grid_search", output_dir)
    trial_log = workspace.log("grid_log")
    param_cols = ["maxdepth", "minsplit"]
    logged_df = trial_log.read()
    completed_trials = (
        set()
        if logged_df is None
        else set(logged_df.select("semilla", *param_cols).collect())
    )
    pending_by_seed = defaultdict(list)
    for seed, depth, min_split in sorted(
        set(product(seeds, depths, min_splits)) - completed_trials
    ):
        pending_by_seed[seed].append(Tree(depth, min_split, min_leaf))

    with month_matrix(read_panel(spark, data_dir), month) as matrix:
        workspace.pin_settings(
            "search.json", {"rows": matrix.fingerprint, "min_leaf": min_leaf}
        )

        def evaluate_seed(seed: int) -> None:
            fold_matrix = FeatureMatrix(
                with_fold(matrix.frame, TRAIN_TEST_SHARES, seed),
                matrix.names,
                matrix.rows,
            )
            is_test = F.col("fold") == TEST_FOLD
            full_tree = Tree(max(depths), min_leaf=min_leaf).fit(
                fold_matrix, F.when(~is_test, is_target_churner())
            )
            results_df = (
                _score_pruned_trees(
                    fold_matrix.where(is_test), full_tree, pending_by_seed[seed]
                )
                .groupBy(*param_cols)
                .agg(*_holdout_aggregates())
            )
            trial_log.append(results_df.withColumn("semilla", F.lit(seed).cast("long")))

        matrix.fit_each(evaluate_seed, pending_by_seed)

    is_requested = (
        F.col("semilla").isin(*seeds)
        & F.col("maxdepth").isin(*depths)
        & F.col("minsplit").isin(*min_splits)
    )
    summary_df = (
        trial_log.read()
        .where(is_requested)
        .groupBy(*param_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("envios", "aciertos")),
            F.avg("ganancia_test").alias("ganancia_test"),
        )
    )
    ranking_df = summary_df.withColumn(
        "position",
        F.row_number().over(unpartitioned_window(F.desc("ganancia_test"), *param_cols)),
    )
    workspace.export("ranking.tsv", ranking_df)
    return ranking_df


def tree_adaptive_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    budget: Budget = Budget(initial=16, guided=50, batch=5),
    payoff: Payoff = DEFAULT_PAYOFF,
    metric: Metric | None = None,
    month: int = 202102,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune tree hyperparameters by cross-validated profit, with a resumable search guided by earlier trials."""

    def build_learner(cp: float, minsplit: int, minbucket: int, maxdepth: int) -> Tree:
        return Tree(maxdepth, minsplit, minbucket, complexity=cp)

    workspace = Workspace.open(spark, "tree_adaptive_search", output_dir)
    with split_matrix(
        read_panel(spark, data_dir), month, with_cv_folds, seed
    ) as matrix:
        return search_by_profit(
            matrix,
            _TREE_SEARCH_SPACE,
            build_learner,
            budget,
            workspace,
            seed,
            payoff,
            metric,
        )


def _compute_heap_indices(tree: TreeModel) -> np.ndarray:
    """Return each node's binary heap index, where the root is 1 and node k has children 2k and 2k + 1."""
    heap_indices = np.ones(len(tree.nodes), np.int32)
    for node in np.flatnonzero(tree.is_split):
        heap_indices[[tree.nodes["left"][node], tree.nodes["right"][node]]] = (
            2 * heap_indices[node] + np.arange(2)
        )
    return heap_indices


def canary_tree_report(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: Mapping[str, Tree] = _CANARY_TREE_CONFIGS,
    canaries: int = 89,
    month: int = 202102,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Detect overfitting by adding canary (noise) features and listing each tree's nodes, flagging canary splits.

    By default, compares a weakly regularised tree with a strongly regularised one.
    """
    train_df = with_uniform_canaries(
        select_labelled_months(read_panel(spark, data_dir), month), canaries, seed
    )
    with cached_matrix(train_df) as matrix:
        models = matrix.fit_each(
            lambda tree: tree.fit(matrix, is_target_churner()), trees.values()
        )
    return union_by_name(
        nodes_to_dataframe(spark, model, heap_no=_compute_heap_indices(model)).select(
            F.lit(name).alias("tree_name"),
            F.col("heap_no").alias("node"),
            "depth",
            "feature",
            "threshold",
            F.coalesce(F.col("feature").startswith(CANARY_PREFIX), F.lit(False)).alias(
                "is_canary"
            ),
            "n_rows",
            F.round(F.col("value") * F.col("n_rows")).cast("long").alias("n_baja2"),
        )
        for name, model in zip(trees, models)
    )


def canary_pruned_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    training_month: int = 202102,
    test_month: int = 202104,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a full tree with canary (noise) features, prune it at every canary split, and backtest the pruned tree."""
    workspace = Workspace.open(spark, "canary_pruned_tree", output_dir)
    panel_df = read_panel(spark, data_dir)
    train_df = select_labelled_months(panel_df, training_month)
    features_to_permute = sample_features(get_feature_columns(panel_df), 0.2, seed)
    canary_dfs = {
        "uniform": with_uniform_canaries(train_df, 10, seed),
        "permuted": with_permuted_canaries(
            train_df, panel_df, features_to_permute, seed
        ),
    }
    is_canary_split = F.col("feature").startswith(CANARY_PREFIX)

    def backtest(canary_type: str) -> DataFrame:
        with cached_matrix(
            canary_dfs[canary_type], get_feature_columns(canary_dfs[canary_type])
        ) as matrix:
            full_tree = Tree().fit_table(matrix, is_target_churner())
        pruned_tree, node_counts = full_tree.cut_at(is_canary_split), {}
        workspace.save(f"nodes_{canary_type}", pruned_tree.nodes.drop("categories"))
        counts_before, counts_after = (
            tree.nodes.agg(F.count("*"), F.count_if(is_canary_split)).first()
            for tree in (full_tree, pruned_tree)
        )
        for name, *counts in zip(
            ("nodes", "canary_splits"), counts_before, counts_after
        ):
            node_counts |= zip((f"{name}_before", f"{name}_after"), counts)
        totals_df = pruned_tree.scores(test_matrix).agg(
            F.count("*").alias("test_rows"), *_break_even_aggregates()
        )
        count_cols = [
            F.lit(count).cast("long").alias(name) for name, count in node_counts.items()
        ]
        return totals_df.select(F.lit(canary_type).alias("kind"), *count_cols, "*")

    with month_matrix(panel_df, test_month) as test_matrix:
        return materialize(union_by_name(run_in_parallel(spark, backtest, canary_dfs)))


def adversarial_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    months: Sequence[int] = month_range(202101, 202106),
    scoring_months: Sequence[int] = (202104, 202106),
    exclude: Sequence[str] = _KNOWN_DRIFT_FEATURES,
    tree: Tree = Tree(max_depth=3),
) -> DataFrame:
    """Find drifting features by adversarial validation: fit a shallow tree to separate scoring months from the rest."""
    workspace = Workspace.open(spark, "adversarial_drift", output_dir)
    panel_df = read_panel(spark, data_dir).where(in_months(*months))
    is_scoring_month = in_months(*scoring_months)
    with cached_matrix(panel_df.drop(*exclude)) as matrix:
        model = tree.fit(matrix, is_scoring_month)
        auc_score = auc(
            with_mean_score(matrix, model), [], {"scored": is_scoring_month}
        ).first()["auc_scored"]
    workspace.export(
        "splits.tsv", nodes_to_dataframe(spark, model).dropna(subset="feature")
    )
    return importance_frame(spark, model).withColumn(
        "auc", F.lit(auc_score).cast("double")
    )
