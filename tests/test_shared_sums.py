"""Tests that concurrent histogram requests from boosted models are batched into shared Spark jobs."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from panelkit.learning import histograms
from panelkit.learning.trees import NODE_DTYPE

_MODELS, _SHAPE = 4, (1, 3, 2, 5)


@pytest.mark.parametrize(
    "room, jobs, fails", [(1000, 2, False), (60, 3, False), (1000, 2, True)]
)
def test_batches_requests_within_size_limit_and_propagates_results_or_errors(
    spark, monkeypatch, room, jobs, fails
):
    rng = np.random.default_rng(0)
    root = np.array([histograms._make_leaf(0, np.ones(3))], NODE_DTYPE)
    blocks = [
        (rng.integers(0, 5, (2, 30), "u1"), *rng.random((3, _MODELS, 30)))
        for _ in range(2)
    ]
    requests = [
        (model, root[:0], root, [0], np.arange(2), 5) for model in range(_MODELS)
    ]
    aggregator = histograms.HistogramAggregator(
        spark.sparkContext.parallelize(blocks, 2), 2
    )
    original_total = histograms._total
    calls = []

    def total_after_requests_queued(*args):
        deadline = time.monotonic() + 30
        while (
            not calls
            and len(aggregator._waiting) < _MODELS - 1
            and time.monotonic() < deadline
        ):
            time.sleep(0.01)
        calls.append(1)
        if fails:
            raise RuntimeError("The job failed")
        return original_total(*args)

    monkeypatch.setattr(histograms, "_total", total_after_requests_queued)
    monkeypatch.setattr(histograms, "_SUMS_PER_JOB", room)
    with ThreadPoolExecutor(_MODELS) as pool:
        futures = [
            pool.submit(aggregator.sums, request, _SHAPE) for request in requests
        ]
    assert len(calls) == jobs
    for request, future in zip(requests, futures):
        if fails:
            assert isinstance(future.exception(), RuntimeError)
        else:
            expected = sum(
                histograms.TrainingBlock(*block).sums(*request) for block in blocks
            )
            np.testing.assert_array_equal(future.result(), expected)
