"""Tests that nearest-neighbour search meets its recall target and returns exact distances in a deterministic order."""

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm.kmeans_tree import KMeansTree
from panelkit.llm.neighbours import nearest_neighbours, filter_valid_vectors
from panelkit.llm.vector_index import IndexSettings, VectorIndex
from tests.llm.corpora import with_conflicting_columns

_SMALL_INDEX_SETTINGS = IndexSettings(
    branching=6, leaf_rows=8, sample_values=8_000, cell_rows=100, calibration_queries=60
)


def _vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return filter_valid_vectors(
        with_conflicting_columns(spark.createDataFrame(table), "leaf", "score")
    )


def test_recall_generalises_beyond_calibration_queries(spark, many_tasks):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(0, 3, (30, 8))[rng.integers(0, 30, 3000)]
        + rng.normal(size=(3000, 8))
    ).astype("f4")
    points[::3] = points[0]
    vectors_df = _vectors(spark, enumerate(points.tolist()))
    results = (
        nearest_neighbours(
            vectors_df,
            vectors_df.where("vec_id % 10 = 0"),
            settings=_SMALL_INDEX_SETTINGS,
        )
        .orderBy("rank")
        .collect()
    )
    hits = 0
    for query_id in range(0, 3000, 10):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = [
            (row.score, row.vec_id) for row in results if row.query_id == query_id
        ]
        assert len(neighbours) == 10 and neighbours == sorted(neighbours)
        assert [score for score, _ in neighbours] == pytest.approx(
            [distances[vec_id] for _, vec_id in neighbours], rel=1e-12
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert hits >= 0.9 * 3000
    assert results[0].calibrated_recall >= 0.95 and results[0].leaf_visits < 40


def _brute_force_neighbours(points, query_id):
    distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
    distances[query_id] = np.inf
    return np.argsort(distances, kind="stable")[:10].tolist()


def test_larger_table_deepens_tree_and_query_cost_grows_sublinearly(spark):
    rng = np.random.default_rng(2)
    candidate_counts = []
    tier_counts = []
    centres = rng.normal(0, 5, (20, 4))
    settings = IndexSettings(
        branching=6, leaf_rows=16, sample_values=2_000, calibration_queries=60
    )
    for num_rows in (1_000, 32_000):
        points = (
            centres[rng.integers(0, 20, num_rows)] + rng.normal(size=(num_rows, 4))
        ).astype("f4")
        vectors_df = _vectors(spark, enumerate(points.tolist()))
        queries_df = vectors_df.where("vec_id < 300")
        results = nearest_neighbours(
            vectors_df, queries_df, settings=settings
        ).collect()
        ground_truth = {
            (query_id, vec_id)
            for query_id in range(300)
            for vec_id in _brute_force_neighbours(points, query_id)
        }
        assert (
            len(results) == 3000
            and len(ground_truth & {(row.query_id, row.vec_id) for row in results})
            >= 0.9 * 3000
        )

        index = VectorIndex.build(vectors_df.selectExpr("*", "1 AS copy"), 4, settings)
        leaf_sizes = [
            row["count"] for row in index.filed.groupBy("leaf").count().collect()
        ]
        assert sum(leaf_sizes) == num_rows and max(leaf_sizes) <= 64
        candidate_counts.append(
            index.best_leaves(queries_df, results[0].leaf_visits)
            .join(index.filed, "leaf")
            .count()
        )
        tier_counts.append(len(index.tiers))
    assert (
        tier_counts[0] < tier_counts[1]
        and candidate_counts[1] < 2 * candidate_counts[0]
    )


def test_full_recall_is_exact_for_dense_cluster_far_from_origin(spark):
    # The cluster's points lie on a grid at the limit of float32 precision, so many of their distances tie.
    offsets = np.random.default_rng(3).integers(0, 4, (600, 6))
    points = np.vstack([2.0**23 + offsets, -offsets[:40] - 1]).astype("f4")
    vectors_df = _vectors(spark, enumerate(points.tolist()))
    results = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 16 = 0"),
        recall=1.0,
        settings=_SMALL_INDEX_SETTINGS,
    ).collect()
    expected = [
        vec_id
        for query_id in range(0, 640, 16)
        for vec_id in _brute_force_neighbours(points, query_id)
    ]
    assert [row.vec_id for row in sorted(results)] == expected


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1], [1, 2, 3]]
    rows = [
        (0, [1, 1]),
        (3, [1, 2]),
        (2, [2, 1]),
        (2, [2, 1]),
        (1, [4, 5]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = _vectors(spark, rows)
    results = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10")
    ).collect()
    assert sorted(row[:4] for row in results) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 5.0),
    ]


def test_compares_only_vectors_of_same_dimension(spark):
    vectors_df = _vectors(
        spark,
        [
            (0, [1, 1]),
            (1, [1, 2]),
            (2, [1, 4]),
            (3, [1, 1, 1]),
            (4, [1, 1, 6]),
            (5, [9]),
        ],
    )
    results = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IN (0, 3, 5)")
    ).collect()
    assert sorted(row[:4] for row in results) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 3.0),
        (3, 1, 4, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    vectors_df = _vectors(spark, rows)
    assert (
        nearest_neighbours(vectors_df, vectors_df.where("vec_id = 0")).collect() == []
    )


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves():
    points = np.random.default_rng(1).normal(size=(500, 4))
    tree = KMeansTree.fit(points, branching=4, leaf_rows=10, seed=0)
    for point, leaf in zip(points[:20], tree.leaf_of(points)):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.leaves)
        )
