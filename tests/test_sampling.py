"""Tests for data splits and sampling: exact sizes, independence and reproducibility."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.operators.sampling import with_fold, with_repeated_folds
from panelkit.plans import samples
from panelkit.schema import CLASS, CUSTOMER, MONTH
from tests.helpers import local


@pytest.fixture(scope="module")
def uneven(spark):
    """Build classes of 1, 3 and 40 rows, plus a majority class large enough that most rows fall outside the sorted range."""
    label = "CASE WHEN id = 0 THEN 'BAJA+1' WHEN id < 4 THEN NULL WHEN id < 44 THEN 'BAJA+2' ELSE 'CONTINUA' END"
    return spark.range(60_001).selectExpr(
        f"id AS {CUSTOMER}", f"202101 AS {MONTH}", f"{label} AS {CLASS}"
    )


@pytest.mark.parametrize("shares", [(0.7, 0.3), (1, 0, 2, 4)])
def test_fold_sizes_are_within_one_row_in_every_class(uneven, shares):
    result = local(with_fold(uneven, shares, seed=3, first=0))
    assert len(result) == 60_001
    for _, stratum in result.groupby(CLASS, dropna=False):
        sizes = np.bincount(stratum["fold"], minlength=len(shares))
        assert np.abs(sizes - len(stratum) * np.array(shares) / sum(shares)).max() < 1
        assert set(stratum["stratum_rows"]) == {len(stratum)}


def test_single_repeat_is_reproducible_after_repartitioning(uneven):
    third_repeat = local(
        with_repeated_folds(uneven, (1, 1), 10, 3).withColumn(
            "fold", F.col("folds")[2]
        ),
        CUSTOMER,
    )
    single_split = local(with_fold(uneven.repartition(5), (1, 1), 12), CUSTOMER)
    assert list(third_repeat["fold"]) == list(single_split["fold"])
    assert abs(single_split["fold"].corr(single_split[CUSTOMER])) < 0.02


def test_rejects_fewer_than_two_folds(uneven):
    with pytest.raises(ValueError, match="two or more"):
        with_fold(uneven, [1], seed=1)


def test_holdout_and_cross_validation_folds_are_independent(spark, planted):
    result = local(samples.stratified_folds(spark, planted))
    crosstab = pd.crosstab(result["holdout_fold"], result["cv_fold"], normalize=True)
    np.testing.assert_allclose(crosstab, np.outer([0.7, 0.3], [0.2] * 5), atol=0.015)
    assert result[CLASS].notna().all()


def test_repeated_splits_are_exact_and_independent(spark, planted):
    result = local(samples.repeated_splits(spark, planted))
    for flag, strata in {
        "stratified_test": ["split_no", CLASS],
        "plain_test": ["split_no"],
    }.items():
        groups = result.groupby(strata)[flag]
        assert (groups.sum() - 0.3 * groups.size()).abs().max() <= 0.5
        in_test = result.pivot(
            index=CUSTOMER, columns="split_no", values=flag
        ).to_numpy(float)
        pairwise_overlap = (in_test.T @ in_test / len(in_test))[np.triu_indices(20, 1)]
        assert np.abs(pairwise_overlap - 0.09).max() < 0.04


def test_undersamples_keep_all_churners_and_are_nested(spark, planted):
    result = local(samples.undersample_stayers(spark, planted))
    eligible = result[result[MONTH] <= 202104]
    assert eligible[eligible[CLASS] != "CONTINUA"]["in_tuning"].all()
    assert eligible[eligible[CLASS] == "CONTINUA"]["in_tuning"].mean() == pytest.approx(
        0.05, abs=0.015
    )
    assert (result["in_final"] >= result["in_tuning"]).all()
    assert not result[result[MONTH] > 202106]["in_final"].any()


def test_study_sample_caps_non_churners_per_month(spark, planted):
    result = local(samples.study_sample(spark, planted, stayers=750))
    non_churners = result[result[CLASS] == "CONTINUA"].groupby(MONTH)["sampled"]
    assert non_churners.size().min() < 750 < non_churners.size().max()
    assert list(non_churners.sum()) == list(non_churners.size().clip(upper=750))
    assert result[result[CLASS] != "CONTINUA"]["sampled"].all()
    assert list(result["sample_rows"]) == list(
        result.groupby(MONTH)["sampled"].transform("sum")
    )
