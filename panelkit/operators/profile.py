"""Descriptive statistics for profiling many columns at once."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import quoted
from panelkit.operators.cells import column_name, build_column_index, unpivot_numeric
from panelkit.operators.quantiles import describe, value_counts
from panelkit.runtime import broadcast_if_small, materialize, get_shuffle_partitions

_DISTINCT_SKETCH_BITS = 13
_QUANTILE_SKETCH_SIZE = 4000


def compute_exact_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the counts, mean, standard deviation, quartiles, min and max of each column per group."""
    group_cols = [*by, "column_no"]
    profile = describe(
        value_counts(unpivot_numeric(df, columns, by), group_cols), group_cols
    )
    return profile.withColumn("column_no", column_name(columns)).withColumnRenamed(
        "column_no", "feature"
    )


def compute_approximate_profile(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Profile columns in one pass, shuffling only sketches. Error is about 0.1% for ranks and 1% for distinct counts.

    Per-task sketches are merged in two stages: into as many groups as there are shuffle partitions, then by column.
    """

    def build_sketch_sql(column: str) -> str:
        value = f"(double({column}) + 0D)"
        return f"""struct(
            count({column}) AS n_values,
            min({value}) AS min_value,
            max({value}) AS max_value,
            hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({value})), {_DISTINCT_SKETCH_BITS}) AS different,
            kll_sketch_agg_double({value}, {_QUANTILE_SKETCH_SIZE}) AS ranks)"""

    sketches = F.expr(
        f"array({', '.join(build_sketch_sql(quoted(name)) for name in columns)})"
    )
    bucketed_df = df.withColumn(
        "_group", F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    )
    partials_df = bucketed_df.groupBy("_group").agg(
        F.count("*").alias("n_rows"), sketches.alias("columns")
    )
    long_df = partials_df.select(
        "n_rows", F.posexplode("columns").alias("column_no", "own")
    ).select("*", "own.*")
    totals = long_df.groupBy("column_no").agg(
        F.sum("n_values").alias("n_values"),
        F.sum(F.col("n_rows") - F.col("n_values")).alias("n_missing"),
        F.hll_sketch_estimate(F.hll_union_agg("different")).alias("n_distinct"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("ranks", _QUANTILE_SKETCH_SIZE).alias("ranks"),
    )
    all_columns_df = build_column_index(df.sparkSession, columns).join(
        totals, "column_no", "left"
    )
    count_cols = ["n_values", "n_missing", "n_distinct"]
    return (
        all_columns_df.fillna(0, count_cols)
        .withColumn("feature", column_name(columns))
        .selectExpr(
            "feature",
            *count_cols,
            "min_value",
            *(
                f"if(n_values > 0, kll_sketch_get_quantile_double(ranks, {p / 100}D), NULL) AS p{p}"
                for p in percentiles
            ),
            "max_value",
        )
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute control totals per numeric column for reconciling two copies of a table."""
    value = F.col("value")
    totals = (
        unpivot_numeric(df, df.columns)
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_null"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(F.abs(value)).alias("abs_sum"),
        )
    )
    all_columns_df = build_column_index(df.sparkSession, df.columns).join(
        totals, "column_no", "left"
    )
    result_df = all_columns_df.select(
        column_name(df.columns).alias("column_name"), *totals.columns[1:]
    )
    return result_df.fillna(0, ["n_rows", "n_null"])


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute equal-width histograms, omitting empty bins. All groups share bins that span the column's range."""
    long_df = unpivot_numeric(df, columns, by).dropna(subset="value")
    ranges = long_df.groupBy("column_no").agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest")
    )
    bin_index_sql = (
        f"coalesce(floor(try_divide({bins} * (value - lowest), highest - lowest)), 0)"
    )
    bin_no = F.expr(f"int(least({bin_index_sql} + 1, {bins}))")
    grouped = long_df.join(broadcast_if_small(ranges), "column_no").groupBy(
        *ranges.columns, *by, bin_no.alias("bin_no")
    )
    low, high = (
        F.expr(f"lowest + (highest - lowest) * {edge} / {bins}")
        for edge in ("(bin_no - 1)", "bin_no")
    )
    return grouped.agg(F.count("*").alias("n_values")).select(
        column_name(columns).alias("feature"),
        *by,
        "bin_no",
        low.alias("low"),
        high.alias("high"),
        "n_values",
    )


def density(
    df: DataFrame, column: str, by: Sequence[str], num_points: int = 512
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid over each group's range, with Silverman's bandwidth.

    Each distinct value is evaluated once, weighted by its count. Groups with only one distinct value are omitted.
    """
    values = df.select(*by, F.col(column).cast("double").alias("value")).dropna()
    counts = materialize(value_counts(values, by))
    low, high = F.col("min_value"), F.col("max_value")
    scale = F.least("sd", F.nullif((F.col("q3") - F.col("q1")) / 1.34, F.lit(0.0)))
    stats_df = describe(counts, by).where(F.col("n_distinct") > 1)
    stats_df = stats_df.select(
        *by,
        "n_values",
        low,
        high,
        (0.9 * scale * F.pow("n_values", -0.2)).alias("bandwidth"),
    )

    distance = (F.col("x") - F.col("value")) / F.col("bandwidth")
    kernel_mean = F.sum(
        F.col("count") * F.exp(-0.5 * distance * distance) / F.col("n_values")
    )
    return (
        counts.join(broadcast_if_small(stats_df), list(by))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", low + (high - low) * F.col("point_no") / (num_points - 1))
        .groupBy(*by, "point_no", "bandwidth", "x")
        .agg(
            (kernel_mean / (F.col("bandwidth") * math.sqrt(2 * math.pi))).alias(
                "density"
            )
        )
    )
