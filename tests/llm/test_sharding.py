"""Tests that sharding balances byte sizes, never splits a group and numbers rows contiguously."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelkit.llm.sharding import assign_shards, partition_by_differencing, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)


def _compute_shard_sizes(rows, num_shards):
    return np.bincount(
        [row.shard for row in rows],
        [len((row.text or "").encode()) + 1 for row in rows],
        num_shards,
    )


def test_differencing_balances_better_than_greedy_largest_first():
    # Greedily assigning each weight to the least loaded shard gives loads of 17 and 13.
    weights = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_by_differencing(weights, [0, 0]), weights)) == [
        14,
        16,
    ]


@pytest.mark.parametrize("shards", [2, 3])
def test_differencing_stays_within_approximation_bound(shards):
    # The maximum shard load is within a factor of 4/3 - 1/(3 * shards) of the optimum (Michiels et al., 2007).
    is_in_shard = (
        np.array(list(product(range(shards), repeat=8)))[:, None]
        == np.arange(shards)[:, None]
    )
    for weights in np.random.default_rng(shards).integers(1, 100, (60, 8)):
        max_load = np.bincount(
            partition_by_differencing(weights.tolist(), [0] * shards), weights
        ).max()
        assert (
            3 * shards * max_load
            <= (4 * shards - 1) * (is_in_shard @ weights).max(axis=1).min()
        )


def test_two_shard_imbalance_matches_karmarkar_karp_residual():
    for weights in np.random.default_rng(0).integers(1, 10**6, (40, 15)).tolist():
        remaining = sorted(weights)
        while len(remaining) > 1:
            remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
        assert (
            np.ptp(np.bincount(partition_by_differencing(weights, [0, 0]), weights))
            == remaining[0]
        )


def test_slots_are_deterministic_for_rows_with_same_id_and_text(spark):
    rows = [(1, "same", f"source {i}") for i in range(30)]
    first, second = (
        assign_shards(documents(spark, *layout), 2).collect()
        for layout in ((rows, 1), (rows[::-1], 4))
    )
    assert sorted(first) == sorted(second)


def test_differencing_accounts_for_initial_loads():
    assert np.bincount(
        partition_by_differencing([1] * 12, [9, 0, 3]), minlength=3
    ).tolist() in ([0, 8, 4], [0, 7, 5])


def test_shards_stay_balanced_with_skewed_group(spark, many_tasks):
    rows = [(i, make_random_text(i, 1 + i % 60)) for i in range(1500)]
    rows += [(2000 + i, "a hot text " * 8) for i in range(750)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 5000),
        (None, "no id"),
        (3, "same"),
        (3, "same"),
    ]
    result = assign_shards(
        with_conflicting_columns(documents(spark, rows), "shard", "slot"),
        4,
        lot_size=300,
    ).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    assert np.ptp(_compute_shard_sizes(result, 4)) < 40
    assert len({(row.text or "", row.shard) for row in result}) == len(
        {text or "" for _, text in rows}
    )
    for shard in range(4):
        shard_rows = [row for row in result if row.shard == shard]
        slots, ids = zip(
            *sorted(
                (row.slot, 10**9 if row.doc_id is None else row.doc_id)
                for row in shard_rows
            )
        )
        assert slots == tuple(range(len(slots))) and list(ids) == sorted(ids)


def test_oversized_group_gets_dedicated_shard(spark, tmp_path):
    rows = [(i, make_random_text(i, 5) if i % 2 else "hot " * 9) for i in range(400)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    texts = [
        set(pq.read_table(tmp_path / f"shards/shard={shard}")["text"].to_pylist())
        for shard in range(3)
    ]
    assert sorted(map(len, texts)) == [1, 100, 100]


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "b")]])
def test_groups_get_distinct_shards_when_fewer_than_shards(spark, rows):
    assert len(
        {row.shard for row in assign_shards(documents(spark, rows), 8).collect()}
    ) == len(rows)
