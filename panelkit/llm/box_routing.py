"""Partitioning of oversized blocks of sets into a small number of bounded-size comparison groups.

An entry is a set's ``node`` in one ``block``, with its ``size``, the ``position`` of the block's token in its prefix,
and the ``root`` of its current connected component. Every pair of entries in a block with different roots must be
compared, unless a bound rules out a match.

Pages generated from one template fill dozens of blocks with nearly the same sets. Such blocks share a ``family`` and
are merged whenever that reduces the number of candidate pairs. Each block is then packed into bounding boxes by
``size`` and ``reach`` (size minus position). The boxes form the top level of the block's R-tree: two boxes are paired
only if the overlap bound allows a match between them.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.shingles import ShingleConfig
from panelkit.operators.joins import look_up
from panelkit.operators.ordering import with_running_aggregates
from panelkit.runtime import get_shuffle_partitions

# Larger boxes are replicated less often, so use the largest size that still gives every task several box pairs.
_BOX_PAIRS_PER_TASK = 4
_FEWEST_SETS_PER_BOX = 128
_MOST_SETS_PER_BOX = 8_192


def _compute_key_loads(entries: DataFrame, *keys: str) -> DataFrame:
    """Per key, find the largest component (``main``), whose sets need not probe, and count the remaining ``pairs``."""
    component_sizes = entries.groupBy(*keys, "root").agg(F.count("*").alias("n"))
    main_root = F.max(F.struct("n", "root"))["root"]
    num_pairs = (F.sum("n") - F.max("n")) * F.sum("n").cast("double")
    return component_sizes.groupBy(*keys).agg(
        main_root.alias("main"), num_pairs.alias("pairs")
    )


def get_unresolved_entries(
    entries: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Materialize the entries of multi-root blocks, merged by family and with ``is_probe``; return None if there are none."""
    block_loads = materialize_fn(
        _compute_key_loads(entries, "family", "block").where("pairs > 0")
    )
    if block_loads.isEmpty():
        return None
    unmerged = materialize_fn(
        look_up(
            entries, block_loads.select("block", "main"), "block", spread_by="node"
        ).where("main IS NOT NULL")
    )
    merged = materialize_fn(
        unmerged.groupBy("family", "node", "root", "size").agg(
            F.min("position").alias("position")
        )
    )
    families_to_merge = _compute_key_loads(merged, "family").join(
        block_loads.groupBy("family").agg(F.sum("pairs").alias("apart")), "family"
    )
    families_to_merge = families_to_merge.where("pairs < apart").selectExpr(
        "family", "main AS merged_main"
    )
    candidates = look_up(
        unmerged.unionByName(merged, allowMissingColumns=True),
        families_to_merge,
        "family",
        spread_by="node",
    )
    selected = candidates.where("isnull(block) = isnotnull(merged_main)").selectExpr(
        "coalesce(block, xxhash64(family)) AS block",
        "node",
        "root",
        "size",
        "size - position AS reach",
        "root != coalesce(merged_main, main) AS is_probe",
    )
    return materialize_fn(selected)


def _choose_sets_per_box(entries: DataFrame) -> int:
    pairs_per_block = entries.groupBy("block").agg(
        F.expr("double(count(*)) * count_if(is_probe) AS pairs")
    )
    pairs_per_task = pairs_per_block.agg(F.sum("pairs")).first()[
        0
    ] / get_shuffle_partitions(entries.sparkSession)
    return min(
        max(
            math.ceil(math.sqrt(pairs_per_task / _BOX_PAIRS_PER_TASK)),
            _FEWEST_SETS_PER_BOX,
        ),
        _MOST_SETS_PER_BOX,
    )


def route_box_pairs(
    entries: DataFrame,
    points: DataFrame,
    shingle_config: ShingleConfig,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the member and probe rows for each box-pair ``key``, each with its node's ``point``.

    ``entries`` is the output of ``get_unresolved_entries``.
    """
    ranked = with_running_aggregates(
        entries,
        ["size", "reach", "node"],
        ["block", "is_probe"],
        sums={"rank": F.lit(1)},
    )
    box_id = F.expr(
        f"xxhash64(block, is_probe, (rank - 1) div {_choose_sets_per_box(entries)})"
    )
    boxed_entries = materialize_fn(
        ranked.withColumn("box", box_id).drop("rank").join(points, "node")
    )

    boxes = boxed_entries.groupBy("block", "is_probe", "box").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    overlap_filter = shingle_config.suffices_sql(
        "least(a.reach, b.reach)", "a.size + b.size"
    )
    box_pairs = boxes.where("is_probe").alias("a").join(boxes.alias("b"), "block")
    box_pairs = box_pairs.where(
        f"(NOT b.is_probe OR a.box <= b.box) AND {overlap_filter}"
    )
    box_pairs = materialize_fn(
        box_pairs.selectExpr(
            "xxhash64(a.box, b.box) AS key", "b.box AS member_box", "a.box AS probe_box"
        )
    )
    members, probes = (
        box_pairs.selectExpr("key", f"{side}_box AS box")
        for side in ("member", "probe")
    )
    return boxed_entries.join(members, "box"), boxed_entries.join(probes, "box")
