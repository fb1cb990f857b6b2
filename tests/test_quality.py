"""Tests for drift detection with the population stability index (PSI)."""

import math

import numpy as np
import pandas as pd
import pytest

from panelkit.operators import drift
from tests.helpers import KEY_DDL, rows

# Baseline values, current values and the expected PSI with two bins.
_PSI_CASES = [
    ([1, 2, 3, 4], [1, 3, 3, 4, None], 0.274653),
    ([1, 2, 3, 4, None], [1, 3, 3, 4, None, None], 0.342763),
    ([1, 2, 3, 4], [3, 3, 4, 4], math.inf),
    ([0, 0, 0, 0], [1, 2], None),
    ([1, 2, 3, 4], [], None),
]


def _compute_psi(spark, base, current, **options):
    data = [
        (1, month, value)
        for month, values in {202101: base, 202102: current}.items()
        for value in values
    ]
    panel = spark.createDataFrame(data, f"{KEY_DDL}, x int")
    (report,) = drift.compare_months(
        panel, ["x"], 202101, 202102, bins=2, **options
    ).collect()
    return report["psi"]


@pytest.mark.parametrize("base, current, expected", _PSI_CASES)
def test_population_stability_index(spark, base, current, expected):
    assert _compute_psi(spark, base, current) == pytest.approx(expected, abs=1e-6)


def test_open_ended_bins_and_epsilon_keep_psi_finite(spark):
    expected = (0.01 - 0.5) * math.log(0.01 / 0.5) + 0.5 * math.log(2)
    assert _compute_psi(
        spark, [1, 2, 3, 4], [50, 60], open_ends=True, epsilon=0.01
    ) == pytest.approx(expected)
