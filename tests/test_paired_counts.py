"""Tests that histograms for large forest nodes are computed two features at a time."""

import numpy as np
import pytest

from panelkit.learning import levels
from panelkit.learning.splits import LIMITS_DTYPE, TreeGrower, leaves, splitmix64


@pytest.mark.parametrize(
    "per_split, bootstrap, paired", [(3, False, 2), (4, False, 2), (3, True, 0)]
)
def test_paired_counts_match_per_feature_counts(
    monkeypatch, per_split, bootstrap, paired
):
    rng = np.random.default_rng(0)
    sample_count_table = levels.build_sample_count_table(0.79, bootstrap)
    bins = rng.integers(0, 31, (8000, 9), "u1")
    labels = rng.random(8000) < 0.1
    keys = splitmix64(np.arange(8000, dtype="u8"))
    grower = TreeGrower(
        np.array([(5, 2, 1)] * 2, LIMITS_DTYPE),
        np.array([1, 2], "u8"),
        9,
        31,
        per_split,
    )
    block = levels._TrainingBlock(
        (bins, labels, keys, np.empty((8000, 0))),
        grower,
        sample_count_table,
        {(1, 1): (0, 1)},
    )
    nodes = leaves(np.array([0, 1, 1]), np.array([1, 2, 3]))
    original_counts_by_pairs = levels.counts_by_pairs
    calls = []
    monkeypatch.setattr(
        levels,
        "counts_by_pairs",
        lambda *args: calls.append(1) or original_counts_by_pairs(*args),
    )

    [actual] = block.sums(nodes)
    row_masks = True, bins[:, 0] <= 1, bins[:, 0] > 1
    for histogram, tree, features, row_mask in zip(
        actual, nodes["tree"], grower.features(nodes), row_masks, strict=True
    ):
        sample_counts = sample_count_table[keys * block.factors[tree] >> 48] * row_mask
        expected = [
            [
                np.bincount(bins[:, feature], sample_counts * (labels == label), 31)
                for feature in features
            ]
            for label in (0, 1)
        ]
        np.testing.assert_array_equal(histogram, expected)
    assert len(calls) == paired
