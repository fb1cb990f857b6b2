"""Distributed connected components for graphs of any size, returned as a node-to-root mapping."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.joins import look_up
from panelkit.runtime import materialize

_EDGES_PER_BATCH = 1_000_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node ID in its connected component.

    ``edges`` must have two long columns. Each iteration runs two steps, based on the small-star and large-star
    operations of Kiveris et al. (2014): contract the edges within each partition, then point each edge at its root's
    parent. Edges are partitioned by their larger endpoint, so the centre of a huge star does not become a hot key.
    """
    edges = _contract_partitions(edges.toDF("node", "root"))
    while True:
        stars = materialize(_contract_partitions(edges.repartition("node")))
        node_roles = stars.selectExpr(
            "inline(array(struct(node AS id, 1 AS child), struct(root AS id, 0 AS child)))"
        )
        node_roles = node_roles.groupBy("id").agg(
            F.max("child").alias("child"), F.count("*").alias("edges")
        )
        if node_roles.where("child = 1 AND edges > 1").count() == 0:
            return stars
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges = look_up(stars, parents, "root", spread_by="node").selectExpr(
            "node", "coalesce(above, root) AS root"
        )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    # Sort so that contraction is deterministic across task retries.
    return edges.sortWithinPartitions("node", "root").mapInArrow(
        _contract_batches, "node long, root long"
    )


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_BATCH:
            yield _to_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return edges that connect each non-root node directly to the minimum node in its component."""
    nodes, endpoints = np.unique_inverse(edges)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = roots < np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})
