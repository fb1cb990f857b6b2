"""Size-balanced sharding that keeps groups of rows together, using Karmarkar-Karp differencing.

The heaviest groups are partitioned first. The rest are hashed into batches that are partitioned in parallel. Each
batch starts from its share of the imbalance left by the heavy groups, so that together the batches offset it.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import text_bytes
from panelkit.llm.frames import nest_columns, unnest_columns, text_digest
from panelkit.operators.joins import look_up
from panelkit.operators.ordering import with_running_aggregates
from panelkit.runtime import materialize

_HEAVY_GROUPS_PER_SHARD = 32


def stored_size(text: Column | str = "text") -> Column:
    """Return the size of a text in bytes plus one separator byte, or 1 for null."""
    return F.octet_length(text_bytes(text)).cast("long") + 1


def partition_by_differencing(
    weights: Sequence[int], initial_loads: Sequence[float]
) -> np.ndarray:
    """Return the shard index for each weight, given the shards' ``initial_loads``.

    Each weight starts as its own partial partition. The two with the largest spread are repeatedly merged, pairing the
    heaviest subset of one with the lightest of the other and so on, until one partition remains.
    """
    num_shards = len(initial_loads)
    # A subset is (sum, representative item), with -1 if it is empty. The first items represent the shards themselves.
    partials = [sorted(zip(initial_loads, range(num_shards)))]
    partials += [
        [(0, -1)] * (num_shards - 1) + [(weight, item_id)]
        for item_id, weight in enumerate(weights, num_shards)
    ]
    heap = [
        (subsets[0][0] - subsets[-1][0], partial_id, subsets)
        for partial_id, subsets in enumerate(partials)
    ]
    heapq.heapify(heap)
    parents = np.arange(num_shards + len(weights))
    while len(heap) > 1:
        (_, partial_id, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        subsets = []
        for (left_sum, left_root), (right_sum, right_root) in zip(
            left, reversed(right)
        ):
            min_root = min(left_root, right_root)
            max_root = max(left_root, right_root)
            if min_root >= 0:
                parents[max_root] = min_root
            subsets.append(
                (left_sum + right_sum, min_root if min_root >= 0 else max_root)
            )
        subsets.sort()
        heapq.heappush(heap, (subsets[0][0] - subsets[-1][0], partial_id, subsets))
    while parents.max() >= num_shards:
        parents = parents[parents]
    return parents[num_shards:].astype(np.int32)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group_key: Column | None = None,
    lot_size: int = 20_000,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's consecutive index in its shard by ``doc_id``. Both start at 0.

    Rows with the same ``group_key`` share a shard, and total ``size`` is balanced across shards as far as that allows.
    By default, rows are grouped by identical text, treating null as empty, and sized by ``stored_size``. A null size
    counts as 0, and null keys form an ordinary group. Rows with a null or duplicate id each get their own slot, ordered
    deterministically by a content hash. With fewer groups than shards, some shards stay empty. Empty input gives empty
    output. No task holds much more than ``lot_size`` groups.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    size = stored_size() if size is None else size
    group_key = text_digest() if group_key is None else group_key
    weight = F.greatest(size.cast("long"), F.lit(0)).alias("weight")
    rows = materialize(
        docs.select(F.xxhash64(group_key).alias("group"), weight, nest_columns(docs))
    )
    groups = materialize(rows.groupBy("group").agg(F.sum("weight").alias("weight")))

    heavy_groups = groups.orderBy(F.desc("weight"), "group").limit(
        _HEAVY_GROUPS_PER_SHARD * num_shards
    )
    heavy_assignments = materialize(
        _assign_batches_to_shards(heavy_groups, 1, [0] * num_shards)
    )
    shard_loads = dict(heavy_assignments.groupBy("shard").sum("weight").collect())
    num_batches = max(1, math.ceil(groups.count() / lot_size))
    light_groups = groups.join(F.broadcast(heavy_assignments), "group", "anti")
    light_assignments = _assign_batches_to_shards(
        light_groups,
        num_batches,
        [shard_loads.get(shard, 0) / num_batches for shard in range(num_shards)],
    )

    assigned = look_up(
        rows,
        heavy_assignments.unionByName(light_assignments).drop("weight"),
        "group",
        spread_by="row.doc_id",
    )
    sort_keys = [
        F.col("row.doc_id").asc_nulls_last(),
        "group",
        F.xxhash64(F.col("row").cast("string")),
    ]
    ranked = with_running_aggregates(
        assigned, sort_keys, ["shard"], sums={"rank": F.lit(1)}
    )
    return unnest_columns(ranked.withColumn("slot", F.col("rank") - 1), "shard", "slot")


def _assign_batches_to_shards(
    groups: DataFrame, num_batches: int, initial_loads: Sequence[float]
) -> DataFrame:
    def partition_batch(batch: pa.Table) -> pa.Table:
        batch = batch.select(["group", "weight"]).sort_by("group")
        return batch.append_column(
            "shard",
            pa.array(
                partition_by_differencing(batch["weight"].to_pylist(), initial_loads)
            ),
        )

    batches = groups.withColumn("lot", F.pmod("group", F.lit(num_batches))).groupBy(
        "lot"
    )
    return batches.applyInArrow(partition_batch, "group long, weight long, shard int")


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents to the new directory ``path``, partitioned by shard and sorted by slot."""
    assigned = (
        assign_shards(docs, num_shards)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    assigned.write.partitionBy("shard").parquet(path)
