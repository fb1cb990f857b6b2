"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree with a calibrated search width.

Each query is shuffled only to the cells containing the leaves it probes; see ``vector_index``. Within a cell, a matrix
product prefilters the rows of those leaves for a batch of queries, and exact distances are computed for the remaining
candidates.

Queries are deduplicated before the search. Identical vectors tie for every query and ties go to the smaller id, so only
the first k + 1 duplicates are indexed. This prevents duplicates from creating hot keys without changing the results.
"""

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import find, probe_groups
from panelkit.llm.frames import sample_by_id
from panelkit.llm.vector_index import IndexSettings, VectorIndex, to_embedding_matrix
from panelkit.operators.joins import look_up
from panelkit.runtime import materialize, create_small_df, union_by_name

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf long"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double, leaf_visits int, calibrated_recall double"
_WIDENING_FACTOR = 8
_QUERIES_PER_MATMUL = 64


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows that are valid for search.

    Drops null ids and vectors that are null, empty, all zero, or have a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    valid_df = embeddings.select(F.col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    return materialize(
        valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``rank`` starts at 1 and ``score`` is the distance. Both inputs must come from ``filter_valid_vectors``. A query
    never matches its own id, and ties go to the smaller id. A query with fewer than ``k`` candidates returns all of
    them, or no rows if it has none.

    Each query probes ``leaf_visits`` leaves, or all leaves if there are fewer. That number is increased until
    ``calibrated_recall``, measured against a brute-force search over all rows, reaches ``recall``. Vectors of different
    dimensions are not comparable, so each dimension gets its own index. Other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    dim_col = F.size("embedding").alias("length")
    results = [create_small_df(vectors.sparkSession, [], _RESULT_SCHEMA)]
    for [dim] in sorted(
        queries.select(dim_col)
        .distinct()
        .intersect(vectors.select(dim_col).distinct())
        .collect()
    ):
        dim_vectors, dim_queries = (
            df.where(dim_col == dim).select("vec_id", "embedding")
            for df in (vectors, queries)
        )
        results.append(
            _search_for_dimension(dim_vectors, dim_queries, dim, k, recall, settings)
        )
    return union_by_name(results)


def _search_for_dimension(
    vectors: DataFrame,
    queries: DataFrame,
    dim: int,
    k: int,
    recall: float,
    settings: IndexSettings,
) -> DataFrame:
    # Spark also applies the row_number limit before the shuffle, so each task sends at most k + 1 copies of a vector.
    numbered = vectors.withColumn(
        "copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    )
    index = VectorIndex.build(
        materialize(numbered.where(F.col("copy") <= k + 1)), dim, settings
    )
    distinct_queries = materialize(
        queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    )
    calibration_queries = materialize(
        sample_by_id(
            distinct_queries, "vec_id", settings.calibration_queries, settings.seed + 1
        )
    )
    leaf_visits, calibrated_recall = _calibrate_leaf_visits(
        index, calibration_queries, k, recall
    )
    logging.getLogger(__name__).info(
        "%d visits in %d tiers give recall %.3f",
        leaf_visits,
        len(index.tiers),
        calibrated_recall,
    )

    neighbours = _top_k(
        _search_index(index, distinct_queries, k + 1, leaf_visits), k + 1
    ).groupBy(F.col("query_id").alias("asked"))
    neighbours = neighbours.agg(
        F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("nearest")
    )
    neighbours_by_embedding = distinct_queries.withColumnRenamed(
        "vec_id", "asked"
    ).join(neighbours, "asked")
    joined = look_up(
        queries.withColumnRenamed("vec_id", "query_id"),
        neighbours_by_embedding,
        "embedding",
        spread_by="query_id",
    )
    explode_sql = (
        f"posexplode(slice(filter(nearest, one -> one.vec_id != query_id), 1, {k}))"
    )
    ranked = joined.selectExpr("query_id", explode_sql).selectExpr(
        "query_id", "pos + 1 rank", "col.vec_id", "col.score"
    )
    return ranked.withColumns(
        {
            "leaf_visits": F.lit(leaf_visits),
            "calibrated_recall": F.lit(calibrated_recall),
        }
    )


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


class _VectorBlock:
    """An in-memory batch of indexed vectors."""

    def __init__(self, rows: pa.RecordBatch):
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = to_embedding_matrix(rows)
        self._leaves, self._leaf_numbers = np.unique_inverse(rows["leaf"].to_numpy())

    def nearest(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's ``k`` nearest rows within its ``leaves``, or among all rows if that column is absent."""
        for start in range(0, len(queries), _QUERIES_PER_MATMUL):
            query_batch = queries[start : start + _QUERIES_PER_MATMUL]
            query_vectors = to_embedding_matrix(query_batch)
            query_idx, row_idx = self._screened(
                query_vectors, self._is_visited(query_batch), k
            )
            differences = self._vectors[row_idx] - query_vectors[query_idx]
            distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
            top_k = np.lexsort([self._ids[row_idx], distances, query_idx])[
                np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k
            ]
            leaves = self._leaves[self._leaf_numbers[row_idx[top_k]]]
            columns = [
                query_batch["vec_id"].take(query_idx[top_k]),
                self._ids[row_idx[top_k]],
                distances[top_k],
                leaves,
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "leaf"])

    def _is_visited(self, queries: pa.RecordBatch) -> np.ndarray:
        if "leaves" not in queries.schema.names:
            return np.ones((len(queries), len(self._ids)), bool)
        leaf_mask = np.zeros((len(queries), len(self._leaves)), bool)
        in_block, leaf_idx = find(self._leaves, queries["leaves"].flatten().to_numpy())
        leaf_mask[
            np.arange(len(queries)).repeat(
                queries["leaves"].value_lengths().to_numpy()
            )[in_block],
            leaf_idx,
        ] = True
        return leaf_mask[:, self._leaf_numbers]

    def _screened(
        self, query_vectors: np.ndarray, is_visited: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, row) index pairs for each query's ``k`` nearest visited rows and any within rounding error."""
        visited_rows = np.flatnonzero(is_visited.any(axis=0))
        is_candidate = is_visited[:, visited_rows]
        if len(visited_rows) > k:
            query_vectors = query_vectors - self._vectors[0]
            vectors = self._vectors[visited_rows] - self._vectors[0]
            sq_norms = np.einsum("ij,ij->i", query_vectors, query_vectors)[
                :, None
            ] + np.einsum("ij,ij->i", vectors, vectors)
            sq_distances = np.where(
                is_candidate, sq_norms - 2 * query_vectors @ vectors.T, np.inf
            )
            tolerance = (
                4 * (query_vectors.shape[1] + 4) * np.finfo(float).eps * sq_norms
            )
            is_candidate &= ~(
                sq_distances - tolerance
                > np.partition(sq_distances + tolerance, k - 1)[:, k - 1, None]
            )
        query_idx, row_idx = np.nonzero(is_candidate)
        return query_idx, visited_rows[row_idx]


def _calibrate_leaf_visits(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> tuple[int, float]:
    """Return the number of leaves these queries must probe to reach the target ``recall``, and the measured recall.

    Leaves are never empty, so probing more than ``k`` of them guarantees enough candidates for every query.
    """
    query_batches = queries.toArrow().combine_chunks().to_batches()

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            result
            for block in map(_VectorBlock, batches)
            for query_batch in query_batches
            for result in block.nearest(query_batch, k + 1)
        )

    ground_truth = materialize(
        _top_k(
            index.filed.mapInArrow(brute_force_search, _CANDIDATE_SCHEMA).where(
                "vec_id != query_id"
            ),
            k,
        )
    )

    def measure_recall(leaf_visits: int) -> tuple[float, np.ndarray]:
        visited = index.best_leaves(queries, leaf_visits).selectExpr(
            "vec_id AS query_id", "leaf", "double(needed) needed"
        )
        required_visits = (
            ground_truth.join(visited, ["query_id", "leaf"], "left")
            .toArrow()["needed"]
            .fill_null(np.inf)
            .to_numpy()
        )
        return (
            (float(np.isfinite(required_visits).mean()), required_visits)
            if len(required_visits)
            else (1.0, np.ones(1))
        )

    max_visits, max_recall = k + 1, 0.0
    while max_recall < recall:
        max_recall, required_visits = measure_recall(
            max_visits := max_visits * _WIDENING_FACTOR
        )
    tuned_visits = int(
        np.quantile(
            required_visits.clip(k + 1, max_visits), recall, method="inverted_cdf"
        )
    )
    tuned_recall, _ = measure_recall(tuned_visits)
    return (
        (tuned_visits, tuned_recall)
        if tuned_recall >= recall
        else (max_visits, max_recall)
    )


def _search_index(
    index: VectorIndex, queries: DataFrame, k: int, leaf_visits: int
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours in every cell it probes."""
    visited = index.best_leaves(queries, leaf_visits).groupBy(
        "vec_id", F.col("cell").alias("key")
    )
    probes = visited.agg(F.collect_list("leaf").alias("leaves")).join(queries, "vec_id")
    indexed_vectors = index.filed.selectExpr(
        "vec_id", "embedding", "leaf", "cell AS key"
    )
    return probe_groups(
        indexed_vectors,
        probes,
        _VectorBlock,
        lambda block, query_batch: block.nearest(query_batch, k),
        _CANDIDATE_SCHEMA,
    )
