"""Tests for the histograms that a task computes over a single boosting block."""

import numpy as np
import pytest

from panelkit.learning import histograms
from panelkit.learning.trees import NODE_DTYPE


@pytest.mark.parametrize("left_out", [0, 40])
def test_single_pass_matches_separate_gradient_and_hessian_sums(monkeypatch, left_out):
    rng = np.random.default_rng(0)
    root = np.array([histograms._make_leaf(0, np.ones(3))], NODE_DTYPE)
    bins = rng.integers(0, 7, (3, 200), "u1")
    targets = rng.integers(0, 2, 200) * 1.0
    weights = rng.random(200)
    weights[:left_out] = 0
    expected = [
        [np.bincount(feature_bins, summand, 7) for feature_bins in bins]
        for summand in (weights * (targets - 0.5), weights / 4, weights > 0)
    ]
    original_bincount, calls = np.bincount, []
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args, **kwargs: calls.append(1) or original_bincount(*args, **kwargs),
    )
    block = histograms.TrainingBlock(
        bins, targets[None], weights[None], np.zeros((1, 200))
    )
    np.testing.assert_array_equal(
        block.sums(0, root[:0], root, [0], np.arange(3), 7), [expected]
    )
    assert len(calls) == len(bins)
