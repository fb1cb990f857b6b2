"""A hierarchical k-means index that scales with its input and is stored in DataFrames.

The tree is stored in pages. A page is a small subtree, fitted by one task on a bounded sample of the vectors routed to
it. Any leaf that is still oversized after all rows are assigned gets its own page in the next tier. This keeps leaves
small at any table size, and each additional tier increases capacity by about a thousand times.

Queries descend one tier at a time. Each visited page is searched best-bin-first, and the nearest of all candidate bins
advance to the next tier.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.draws import DEFAULT_SEED
from panelkit.learning.arrays import to_matrix
from panelkit.llm.batches import probe_groups
from panelkit.llm.kmeans_tree import KMeansTree
from panelkit.runtime import broadcast_if_small, materialize, union_by_name

# A leaf is oversized if its distinct vector count exceeds this multiple of the leaf size limit used for fitting.
_LEAF_OVERFLOW_FACTOR = 4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and calibrating a vector index.

    Each page is fitted on at most about ``sample_values`` scalars, with up to ``leaf_rows`` sampled rows per leaf.
    A task holds about ``cell_rows`` vectors. Recall is measured on at most ``calibration_queries`` queries.
    """

    branching: int = 32
    leaf_rows: int = 32
    sample_values: int = 2_000_000
    cell_rows: int = 2_048
    calibration_queries: int = 200
    seed: int = DEFAULT_SEED


def to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``embedding`` column to a float64 matrix."""
    return to_matrix(rows["embedding"]).astype(float)


class _IndexTier:
    """The pages that split a set of oversized leaves. Each page is replicated ``ways`` times to spread its load."""

    def __init__(
        self,
        rows: DataFrame,
        oversized_leaves: DataFrame,
        dim: int,
        settings: IndexSettings,
    ):
        def fit_page(sample: pa.Table) -> pa.Table:
            tree = KMeansTree.fit(
                to_embedding_matrix(sample),
                settings.branching,
                settings.leaf_rows,
                settings.seed,
            )
            return sample.select(["leaf", "ways"])[:1].append_column(
                "tree", pa.array([pickle.dumps(vars(tree))])
            )

        sample_size = max(
            settings.sample_values // dim, _LEAF_OVERFLOW_FACTOR * settings.leaf_rows
        )
        self._leaves_per_cell = max(1, settings.cell_rows // settings.leaf_rows)
        self._crowded = broadcast_if_small(
            oversized_leaves.withColumn(
                "ways", F.ceil(F.col("n") * _LEAF_OVERFLOW_FACTOR / sample_size)
            )
        )
        random_value = (
            F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), "leaf", "vec_id"), 11)
            / 2**53
        )
        is_sampled = (F.col("copy") == 1) & (
            random_value * F.col("n") < sample_size
        ) | (F.col("vec_id") == F.col("first_id"))
        samples = (
            rows.join(self._crowded, "leaf")
            .where(is_sampled)
            .select("leaf", "ways", "embedding")
        )
        self._pages = materialize(
            samples.groupBy("leaf").applyInArrow(
                fit_page, "leaf long, ways long, tree binary"
            )
        )

    def passed_over(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``leaf`` has no page in this tier."""
        return rows.join(self._crowded, "leaf", "anti")

    def descend(
        self,
        rows: DataFrame,
        probe_fn: Callable[..., Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Route rows to their pages in this tier and map each ``bin`` from ``probe_fn`` to a ``leaf`` and ``cell``."""
        key_expr = "xxhash64(leaf, way) AS key"
        pages = self._pages.selectExpr(
            "*", "explode(sequence(0L, ways - 1)) AS way"
        ).selectExpr("tree", key_expr)
        probes = rows.join(self._crowded, "leaf").withColumn(
            "way", F.pmod(F.xxhash64("vec_id"), "ways")
        )
        binned = probe_groups(
            pages,
            probes.selectExpr(*rows.columns, key_expr),
            _load_page_tree,
            probe_fn,
            f"{schema}, bin long",
        )
        cell = F.xxhash64("leaf", F.floor(F.col("bin") / self._leaves_per_cell))
        return binned.withColumns(
            {"page": F.col("leaf"), "cell": cell, "leaf": F.xxhash64("leaf", "bin")}
        ).drop("bin")


def _load_page_tree(page: pa.RecordBatch) -> KMeansTree:
    return KMeansTree(**pickle.loads(page["tree"][0].as_py()))


def _find_oversized_leaves(assignments: DataFrame, max_size: int) -> DataFrame:
    """Return the leaves with more than ``max_size`` distinct vectors, with their count ``n`` and ``first_id``."""
    sizes = assignments.groupBy("page", "leaf").agg(
        F.expr("count_if(copy = 1) AS n"), F.min("vec_id").alias("first_id")
    )
    # A page with a single leaf failed to separate its vectors, so splitting it again would not help.
    can_split = F.isnull("page") | (F.count("*").over(Window.partitionBy("page")) > 1)
    return materialize(
        sizes.withColumn("can_split", can_split)
        .where(f"can_split AND n > {max_size}")
        .drop("page")
    )


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """The ``tiers`` of pages and each row's ``leaf`` assignment (``filed``). A ``cell`` groups adjacent leaves."""

    tiers: list[_IndexTier]
    filed: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, dim: int, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Index materialized rows of ``vec_id``, ``embedding`` (length ``dim``) and ``copy`` (rank among duplicates)."""
        columns = ["vec_id", "embedding", "copy", "leaf"]

        def assign_bins(
            tree: KMeansTree, rows: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            yield rows.select(columns).append_column(
                "bin", pa.array(tree.leaf_of(to_embedding_matrix(rows)), pa.int64())
            )

        rows, tiers, finalized = (
            vectors.selectExpr(
                *columns[:-1], "0L AS leaf", "bigint(NULL) page", "0L cell"
            ),
            [],
            [],
        )
        oversized_leaves = _find_oversized_leaves(rows, settings.leaf_rows)
        schema = rows.select(columns).schema.toNullable().toDDL()
        while not oversized_leaves.isEmpty():
            tiers.append(tier := _IndexTier(rows, oversized_leaves, dim, settings))
            finalized.append(tier.passed_over(rows))
            rows = materialize(tier.descend(rows.select(columns), assign_bins, schema))
            oversized_leaves = _find_oversized_leaves(
                rows, _LEAF_OVERFLOW_FACTOR * settings.leaf_rows
            )
        return cls(tiers, union_by_name([*finalized[1:], rows]).drop("page"))

    def best_leaves(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Return the ``leaf`` and ``cell`` of the top ``num_probes`` leaves per query ``vec_id``, or all if fewer exist.

        ``needed`` estimates the minimum number of probes required to reach the leaf.
        """
        result_schema = "vec_id long, leaf long, distance double, needed long"

        def search_page(
            tree: KMeansTree, rows: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            for row_idx, (query, min_probes) in enumerate(
                zip(to_embedding_matrix(rows), rows["needed"].to_pylist())
            ):
                bins = np.fromiter(islice(tree.best_bins(query), num_probes), np.int64)
                key_columns = (
                    rows.select(["vec_id", "leaf"])
                    .take(np.full(len(bins), row_idx))
                    .columns
                )
                result_columns = [
                    tree.leaf_distances(query, bins),
                    np.arange(1, len(bins) + 1).clip(min=min_probes),
                    bins,
                ]
                yield pa.record_batch(
                    [*key_columns, *result_columns],
                    ["vec_id", "leaf", "distance", "needed", "bin"],
                )

        rank = F.row_number().over(
            Window.partitionBy("vec_id").orderBy("distance", "leaf")
        )
        top_leaves = queries.selectExpr(
            "vec_id", "0L AS leaf", "0L AS cell", "0D AS distance", "1L AS needed"
        )
        for depth, tier in enumerate(self.tiers):
            probes = top_leaves.select("vec_id", "leaf", "needed").join(
                queries.select("vec_id", "embedding"), "vec_id"
            )
            candidates = tier.descend(probes, search_page, result_schema).drop("page")
            if depth:
                candidates = (
                    candidates.unionByName(tier.passed_over(top_leaves))
                    .withColumn("place", rank)
                    .where(f"place <= {num_probes}")
                )
                candidates = candidates.withColumn(
                    "needed", F.greatest("needed", "place")
                ).drop("place")
            top_leaves = materialize(candidates)
        return top_leaves
