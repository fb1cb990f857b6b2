"""Tests that cached boosting blocks deduplicate identical target and weight arrays."""

import pickle

from panelkit.learning.histograms import pack_blocks


def test_deduplicates_targets_and_weights_shared_across_models(spark):
    targets_expr = (
        "array_append(array_repeat(double(id % 2), 49), double(id % 3)) AS ys"
    )
    columns = (
        "array(smallint(id % 5)) AS bins",
        targets_expr,
        "array_repeat(1D, 50) AS ws",
        "array_repeat(0D, 50) AS margins",
    )
    [block] = pack_blocks(spark.range(0, 1000, 1, 1).selectExpr(*columns), 5).collect()
    assert len(pickle.dumps(block)) < 1.1 * block[3].nbytes
    assert [list(targets[:4]) for targets in block[1]] == [[0, 1, 0, 1]] * 49 + [
        [0, 1, 2, 0]
    ]
