"""Reproducible exact-size sampling and splitting, without a full sort or shuffle of the rows.

Each row gets a deterministic uniform random value from its key, and a fold is a range of those values. The value at
a given rank is known in advance to within a few standard deviations, so only the rows in that narrow interval are
sorted to find it exactly (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.campaign import is_churner
from panelkit.functions.columns import double_sql
from panelkit.functions.draws import derive_seed, uniform_sql
from panelkit.operators.ordering import with_position
from panelkit.runtime import broadcast_if_small, materialize
from panelkit.schema import CLASS, KEYS, MONTH, STAYS

MONTH_AND_CLASS = (MONTH, CLASS)


def _draw_sql(seed: int, repeat: int | str) -> str:
    """Return SQL for a row's random value, seeded with ``seed + repeat`` so each split is reproducible on its own."""
    return uniform_sql(f"{seed}L + {repeat}", "'split'")


def _with_cutoffs(
    frame: DataFrame,
    population: DataFrame,
    strata: Sequence[str],
    rank_fn: Callable[[Column], Sequence[Column]],
    seed: int,
    repeats: int,
) -> DataFrame:
    """Add ``stratum_rows`` and ``_cutoffs``, the random values at the ranks from ``rank_fn``, ordered by repeat."""
    stratum = F.struct(*strata).alias("_stratum")
    stratum_size = F.col("stratum_rows")
    rank = F.col("_rank")
    random_value = F.col("_draw")
    sizes_df = broadcast_if_small(
        population.groupBy(stratum).agg(F.count("*").alias("stratum_rows"))
    )
    # Ten standard deviations: the probability that the cutoff falls outside this margin is below 1e-20.
    margin = 10 * F.sqrt(rank) + 100
    group_cols = ["_stratum", "stratum_rows", "_repeat", "_boundary", "_rank"]
    candidates_df = (
        population.select("*", stratum)
        .join(sizes_df, "_stratum")
        .withColumn("_repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .select(
            "_stratum",
            stratum_size,
            "_repeat",
            F.expr(_draw_sql(seed, "_repeat")).alias("_draw"),
        )
        .select(
            "*",
            F.posexplode(F.array(*rank_fn(stratum_size))).alias("_boundary", "_rank"),
        )
        .where(random_value * stratum_size <= rank + margin)
        .groupBy(
            *group_cols,
            F.when(random_value * stratum_size >= rank - margin, random_value)
            .otherwise(-1.0)
            .alias("_draw"),
        )
        .count()
        .withColumn(
            "_reached",
            F.sum("count").over(Window.partitionBy(*group_cols).orderBy(random_value)),
        )
    )
    cutoff = F.max(
        F.when(F.col("_reached") <= rank, random_value).otherwise(-1.0)
    ).alias("_cutoff")
    ordered_cutoffs = F.sort_array(
        F.collect_list(F.struct("_repeat", "_boundary", "_cutoff"))
    )["_cutoff"]
    cutoffs_df = (
        candidates_df.groupBy(*group_cols)
        .agg(cutoff)
        .groupBy("_stratum", stratum_size)
        .agg(ordered_cutoffs.alias("_cutoffs"))
    )
    return (
        frame.select("*", stratum)
        .join(broadcast_if_small(cutoffs_df), "_stratum")
        .drop("_stratum")
    )


def with_repeated_folds(
    frame: DataFrame,
    shares: Sequence[float],
    seed: int,
    repeats: int,
    *,
    strata: Sequence[str] = MONTH_AND_CLASS,
    first: int = 1,
    population: DataFrame | None = None,
) -> DataFrame:
    """Add ``folds``, the row's fold in each of ``repeats`` independent stratified splits, and ``stratum_rows``.

    Folds are numbered from ``first``. In each stratum, fold sizes match the proportions in ``shares`` to within one
    row. If ``frame`` is a subset of the rows to split, or contains duplicates, pass the full set as ``population``.
    """
    if len(shares) < 2 or min(shares) < 0 or sum(shares) <= 0 or repeats < 1:
        raise ValueError(
            "A split needs two or more non-negative shares and at least one repeat"
        )
    bounds = [share / sum(shares) for share in accumulate(shares[:-1])]

    def get_boundary_ranks(stratum_size: Column) -> list[Column]:
        return [F.floor(stratum_size * bound + 0.5) for bound in bounds]

    def build_fold_sql(repeat: int) -> str:
        cutoff_indices = range(repeat * len(bounds), (repeat + 1) * len(bounds))
        return " + ".join(
            [
                str(first),
                *(
                    f"int({_draw_sql(seed, repeat)} > _cutoffs[{index}])"
                    for index in cutoff_indices
                ),
            ]
        )

    frame = frame.drop("stratum_rows")
    with_cutoffs_df = _with_cutoffs(
        frame,
        frame if population is None else population,
        strata,
        get_boundary_ranks,
        seed,
        repeats,
    )
    return with_cutoffs_df.withColumn(
        "folds", F.expr(f"array({', '.join(map(build_fold_sql, range(repeats)))})")
    ).drop("_cutoffs")


def with_fold(
    frame: DataFrame,
    shares: Sequence[float],
    seed: int,
    *,
    name: str = "fold",
    strata: Sequence[str] = MONTH_AND_CLASS,
    first: int = 1,
) -> DataFrame:
    """Add the row's fold in a single stratified split, and ``stratum_rows``."""
    split_df = with_repeated_folds(frame, shares, seed, 1, strata=strata, first=first)
    return split_df.withColumn(name, F.col("folds")[0]).drop("folds")


def with_study_sample(df: DataFrame, num_non_churners: int, seed: int) -> DataFrame:
    """Flag as ``sampled`` all churners and exactly ``num_non_churners`` non-churners per month, or all if fewer."""
    labelled_df = df.where(F.col(CLASS).isNotNull())
    with_cutoffs_df = _with_cutoffs(
        labelled_df,
        labelled_df,
        MONTH_AND_CLASS,
        lambda size: [F.least(size, F.lit(num_non_churners))],
        seed,
        1,
    )
    is_sampled = F.expr(_draw_sql(seed, 0)) <= F.col("_cutoffs")[0]
    return with_cutoffs_df.withColumn("sampled", is_churner() | is_sampled).drop(
        "_cutoffs", "stratum_rows"
    )


def in_undersample_sql(rate: float, seed: int) -> str:
    """Return a SQL predicate that keeps all churners, and each non-churner with probability ``rate``.

    For the same seed, a sample at a lower rate is a subset of a sample at a higher rate.
    """
    is_sampled = f"{uniform_sql(derive_seed(seed, 'undersample'))} < {double_sql(rate)}"
    return f"({CLASS} IS NOT NULL AND ({CLASS} != '{STAYS}' OR {is_sampled}))"


def in_undersample(rate: float, seed: int) -> Column:
    """Return the ``in_undersample_sql`` predicate as a Column."""
    return F.expr(in_undersample_sql(rate, seed))


def with_bootstrap_counts(frame: DataFrame, num_samples: int, seed: int) -> DataFrame:
    """Add ``copies``, the number of times the row occurs in each bootstrap sample of the same size as ``frame``."""
    indexed_df = materialize(with_position(frame, KEYS))
    draws_df = indexed_df.select(
        "position",
        "n_rows",
        F.explode(F.sequence(F.lit(1), F.lit(num_samples))).alias("sample"),
    )
    sampled_position_sql = f"pmod(xxhash64({derive_seed(seed, 'bootstrap')}L, sample, position), n_rows) + 1"
    occurrences_df = draws_df.selectExpr(
        "sample",
        f"stack(2, position, 0, {sampled_position_sql}, 1) AS (position, copies)",
    )
    counts_df = occurrences_df.groupBy("position", "sample").agg(
        F.sum("copies").cast("int").alias("copies")
    )
    ordered_counts = F.sort_array(F.collect_list(F.struct("sample", "copies")))[
        "copies"
    ].alias("copies")
    return indexed_df.join(
        counts_df.groupBy("position").agg(ordered_counts), "position"
    ).drop("position", "n_rows")
