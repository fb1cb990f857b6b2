"""Row numbers and running aggregates that scale to groups of any size.

``Window.partitionBy(month)`` would sort a whole month in one task. Instead, rows are range-partitioned on both the
group and sort keys, so a large group spans many partitions. Each partition is aggregated locally and then
adjusted with the group's aggregates from the other partitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelkit.runtime import materialize

_NO_AGGREGATES: Mapping[str, Column] = MappingProxyType({})


def unpartitioned_window(*order_by: Column | str) -> WindowSpec:
    """Return a global window for reports whose size is bounded by configuration, such as one row per trial or feature.

    It runs in a single task. Use ``with_running_aggregates`` for anything that grows with the data.
    """
    return Window.orderBy(*order_by)


def _compute_partition_carry(
    partials_df: DataFrame,
    by: Sequence[str],
    sums: Iterable[str],
    totals: Iterable[str],
    maxima: Iterable[str],
) -> DataFrame:
    """Compute the ``_carry`` struct of cross-partition aggregates for each partition of a multi-partition group."""
    group_window = Window.partitionBy(*(f"_part.{name}" for name in by))
    preceding_window = group_window.orderBy("_part._slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(F.sum(name).over(group_window).alias(name) for name in totals),
        *(F.max(name).over(preceding_window).alias(name) for name in maxima),
    )
    return partials_df.select(
        "_part", F.when(F.count("*").over(group_window) > 1, carry).alias("_carry")
    ).dropna()


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    *,
    sums: Mapping[str, Column] = _NO_AGGREGATES,
    totals: Mapping[str, Column] = _NO_AGGREGATES,
    earlier_maxima: Mapping[str, Column] = _NO_AGGREGATES,
) -> DataFrame:
    """Add window aggregates ordered by ``order_by``, which must have no ties within a ``by`` group.

    ``sums`` are cumulative through the current row, ``totals`` cover the whole group, and ``earlier_maxima`` cover
    the preceding rows. Each maps an output column name to the expression to aggregate. Nulls are summed as 0.
    """
    # Range boundaries are sampled. Checkpoint so that both consumers and any retried task see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    sum_exprs = {
        name: F.sum(F.coalesce(value, F.lit(0)))
        for name, value in {**sums, **totals}.items()
    }
    max_exprs = {name: F.max(value) for name, value in earlier_maxima.items()}

    window = Window.partitionBy("_slice", *by).orderBy(*order_by)
    start = Window.unboundedPreceding
    local_aggs = {
        name: sum_exprs[name].over(window.rowsBetween(start, Window.currentRow))
        for name in sums
    }
    local_aggs |= {
        name: sum_exprs[name].over(window.rowsBetween(start, Window.unboundedFollowing))
        for name in totals
    }
    local_aggs |= {
        name: max_exprs[name].over(window.rowsBetween(start, -1))
        for name in earlier_maxima
    }
    num_partitions = partitioned_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        # Spark coalesced the small input into one partition, so no cross-partition adjustment is needed.
        return partitioned_df.withColumns(local_aggs).drop("_slice")

    part_key = F.struct("_slice", *by).alias("_part")
    partials_df = partitioned_df.groupBy(part_key).agg(
        *(value.alias(name) for name, value in {**sum_exprs, **max_exprs}.items())
    )
    # Only a partition's first and last groups can cross its boundaries: at most two rows per partition are broadcast.
    carry_df = F.broadcast(
        _compute_partition_carry(partials_df, by, sums, totals, earlier_maxima)
    )
    repartitioned_df = partitioned_df.repartitionById(num_partitions, "_slice").select(
        "*", part_key
    )
    return repartitioned_df.join(carry_df, "_part", "left").select(
        *df.columns,
        *(
            (local_aggs[name] + F.coalesce(f"_carry.{name}", F.lit(0))).alias(name)
            for name in sums
        ),
        *(
            F.coalesce(f"_carry.{name}", local_aggs[name]).alias(name)
            for name in totals
        ),
        *(
            F.greatest(local_aggs[name], f"_carry.{name}").alias(name)
            for name in earlier_maxima
        ),
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    sums: Mapping[str, Column] = _NO_AGGREGATES,
) -> DataFrame:
    """Add the row's 1-based ``position`` in its group, the group's ``n_rows``, and any running ``sums``."""
    return with_running_aggregates(
        df,
        order_by,
        by,
        sums={"position": F.lit(1), **sums},
        totals={"n_rows": F.lit(1)},
    )
