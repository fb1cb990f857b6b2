"""Tests that boosting skips unneeded histogram passes and omits empty bins when transferring histograms."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.learning import histograms
from panelkit.learning.boosting import GradientBoosting
from panelkit.schema import CUSTOMER
from tests.test_boosting import _make_range_matrix


@pytest.mark.parametrize("leaves, passes", [(3, 2), (4, 3), (5, 3)])
def test_skips_histogram_pass_after_final_split(spark, monkeypatch, leaves, passes):
    original_total, calls = histograms._total, []
    monkeypatch.setattr(
        histograms, "_total", lambda *args: calls.append(1) or original_total(*args)
    )
    # The positive rate depends most on a, then on b, and on c only where a and b are both 1.
    target = F.expr(
        f"{CUSTOMER} div 8 % 20 < array(1, 1, 5, 5, 12, 12, 17, 19)[int({CUSTOMER} % 8)]"
    )
    with _make_range_matrix(
        spark, 3200, "id div 4 % 2 AS a", "id div 2 % 2 AS b", "id % 2 AS c"
    ) as matrix:
        model = GradientBoosting(1, max_leaves=leaves).fit(matrix, target)
    assert list(model.leaves_per_tree()) == [leaves] and len(calls) == passes


def test_histogram_compression_reduces_size_losslessly(spark):
    sums = np.zeros((3, 100, 31))
    sums[:, :, :3] = np.array(
        [[-2, 0.1, 1e-300], [0.25, 3, np.inf], [1, 65535, 65536]]
    )[:, None]
    assert len(pickle.dumps(histograms._compress_histograms(sums))) < sums.nbytes / 8
    rdd_with_empty_partition = spark.sparkContext.parallelize(
        [sums, np.zeros_like(sums), sums], 4
    )
    np.testing.assert_array_equal(
        histograms._total(rdd_with_empty_partition, lambda block: block), 2 * sums
    )
