"""Tests that sequence packing places every token exactly once, in a near-minimal number of sequences."""

from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pytest

from panelkit.llm.cutting_stock import find_best_patterns, solve_cutting_stock
from panelkit.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)


def test_column_generation_beats_first_fit():
    # First-fit decreasing needs 11,000 bins here; the optimal packing uses 9,000 with no waste.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6_000, 6_000, 6_000])
    patterns, counts = solve_cutting_stock(sizes, demand, 100)
    assert (counts.sum(), (counts @ patterns).tolist()) == (9_000, demand.tolist())


@pytest.mark.parametrize("scale", [3, 10**9])
def test_solution_meets_demand_with_low_waste(scale):
    sizes = np.arange(40, 100)
    demand = np.random.default_rng(0).integers(1, scale + 1, 60)
    patterns, counts = solve_cutting_stock(sizes, demand, 256)
    assert (counts @ patterns == demand).all() and (patterns @ sizes <= 256).all()
    assert counts.sum() <= 1.001 * sizes @ demand / 256 + 2


@pytest.mark.parametrize("seed", range(12))
def test_solution_is_within_one_bin_of_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(5, 22), 4, replace=False))
    demand = rng.integers(1, 7, 4)
    feasible_patterns = [
        pattern for pattern in product(range(7), repeat=4) if 0 < sizes @ pattern <= 30
    ]

    @cache
    def min_bins(*remaining_demand):
        residuals = [
            residual
            for residual in np.subtract(remaining_demand, feasible_patterns).tolist()
            if min(residual) >= 0
        ]
        return min((1 + min_bins(*residual) for residual in residuals), default=0)

    patterns, counts = solve_cutting_stock(sizes, demand, 30)
    assert (counts @ patterns == demand).all() and 0 <= counts.sum() - min_bins(
        *demand
    ) <= 1


def test_pricing_finds_best_pattern_for_each_size():
    sizes = np.array([2, 3, 5, 7])
    prices = np.array([0.1, -0.2, 0.45, 0.5])
    feasible_patterns = np.array(
        [pattern for pattern in product(range(9), repeat=4) if sizes @ pattern <= 16]
    )
    best_values = [
        (feasible_patterns[feasible_patterns[:, size_idx] > 0] @ prices).max()
        for size_idx in range(4)
    ]
    assert find_best_patterns(sizes, prices, 16) @ prices == pytest.approx(best_values)


@pytest.mark.parametrize("capacity, classes", [(128, 128), (131, 32)])
def test_documents_round_trip_through_packed_sequences(
    spark, many_tasks, encoder, plain_ids, capacity, classes
):
    rows = [(i, make_random_text(i, i % 40)) for i in range(300)] + [
        (1, "the same")
    ] * 150
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 400),
        (None, "no id"),
        (500, "1" * (capacity - 1)),
        (501, "1" * capacity),
    ]
    chunks_df = with_conflicting_columns(
        chunk_documents(
            with_conflicting_columns(documents(spark, rows), "start"), encoder, capacity
        ),
        "offset",
    )
    assigned_df = assign_chunks_to_sequences(chunks_df, capacity, classes)
    assignments = assigned_df.collect()
    sequences = assemble_sequences(assigned_df, capacity, pad_id=99_999).collect()
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences
    }

    tokenized_docs = [(doc_id, plain_ids(text)) for doc_id, text in rows]
    expected = [
        (doc_id, start, *tokens[start : start + capacity])
        for doc_id, tokens in tokenized_docs
        for start in range(0, len(tokens), capacity)
    ]
    unpacked = [
        (
            row.doc_id,
            row.start,
            *sequence_tokens[row.sequence_id][row.offset :][: row.length],
        )
        for row in assignments
    ]
    assert Counter(unpacked) == Counter(expected) and preserves_conflicting_columns(
        assignments
    )
    padded = np.stack([sequence_tokens[i] for i in range(len(sequence_tokens))])
    total_tokens = sum(len(tokens) for _, tokens in tokenized_docs)
    assert (
        padded.shape[1] == capacity
        and (padded != 99_999).sum() == total_tokens > 0.95 * padded.size
    )


def test_empty_input_returns_no_chunks(spark, encoder):
    assert (
        assign_chunks_to_sequences(
            chunk_documents(documents(spark, []), encoder)
        ).collect()
        == []
    )


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError):
        assign_chunks_to_sequences(
            spark.range(1).selectExpr("id AS doc_id", "id AS start", "9 AS length"),
            capacity=8,
        )
