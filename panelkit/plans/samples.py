"""Jobs that split and sample the labelled panel. Results are deterministic per seed, regardless of partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.draws import DEFAULT_SEED, derive_seed
from panelkit.functions.months import in_months, month_range
from panelkit.operators.labels import compute_classes, with_class
from panelkit.operators.sampling import (
    in_undersample,
    with_fold,
    with_repeated_folds,
    with_study_sample,
)
from panelkit.runtime import broadcast_if_small, materialize
from panelkit.schema import CLASS, CUSTOMER, KEYS, MONTH
from panelkit.sources.tables import read_panel


def _load_labelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        with_class(read_panel(spark, data_dir).select(*KEYS)).dropna(subset=CLASS)
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_shares: Sequence[float] = (0.7, 0.3),
    cv_shares: Sequence[float] = (1, 1, 1, 1, 1),
    first: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each labelled row a holdout fold and a cross-validation fold, stratified exactly by month and class."""
    df = _load_labelled_keys(spark, data_dir)
    for fold_col, shares in {
        "holdout_fold": holdout_shares,
        "cv_fold": cv_shares,
    }.items():
        df = with_fold(
            df, shares, derive_seed(seed, fold_col), name=fold_col, first=first
        )
    return df.select(*KEYS, CLASS, "stratum_rows", "holdout_fold", "cv_fold")


def repeated_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = 202102,
    splits: int = 20,
    test_share: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate repeated independent train/test splits of one month, with and without stratification by class."""
    df = materialize(compute_classes(read_panel(spark, data_dir), [month]))
    strata_by_col = {"stratified_test": (MONTH, CLASS), "plain_test": (MONTH,)}
    for name, strata in strata_by_col.items():
        folds_df = with_repeated_folds(
            df,
            (test_share, 1 - test_share),
            derive_seed(seed, name),
            splits,
            strata=strata,
        )
        df = folds_df.withColumnRenamed("folds", name)
    exploded_df = df.select(
        CUSTOMER,
        CLASS,
        F.posexplode(F.arrays_zip(*strata_by_col)).alias("repeat", "folds"),
    )
    test_flags = [(F.col("folds")[name] == 1).alias(name) for name in strata_by_col]
    return exploded_df.select(
        (F.col("repeat") + 1).alias("split_no"), CUSTOMER, CLASS, *test_flags
    )


def undersample_stayers(
    spark: SparkSession,
    data_dir: str,
    *,
    tuning_months: Sequence[int] = month_range(201901, 202104),
    tuning_rate: float = 0.05,
    final_months: Sequence[int] = month_range(201901, 202106),
    final_rate: float = 0.10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag the rows used for tuning and for the final fit: all churners and a small fraction of non-churners."""
    return with_class(read_panel(spark, data_dir).select(*KEYS)).withColumns(
        {
            "in_tuning": in_months(*tuning_months) & in_undersample(tuning_rate, seed),
            "in_final": in_months(*final_months) & in_undersample(final_rate, seed),
        }
    )


def study_sample(
    spark: SparkSession, data_dir: str, *, stayers: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag each month's study sample: all churners and an exact number of non-churners."""
    df = with_study_sample(_load_labelled_keys(spark, data_dir), stayers, seed)
    sample_sizes = df.groupBy(MONTH).agg(F.count_if("sampled").alias("sample_rows"))
    return df.join(broadcast_if_small(sample_sizes), MONTH).select(
        *KEYS, CLASS, "sampled", "sample_rows"
    )
