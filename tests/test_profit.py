"""Tests for campaign profit metrics and contact lists."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.functions.campaign import Payoff, is_target_churner
from panelkit.operators import contacts, profit
from panelkit.schema import CLASS, CUSTOMER, MONTH
from tests.helpers import KEY_DDL, local, rows


@pytest.fixture(scope="module")
def judged(spark):
    labelled_scores = [
        (0.9, "BAJA+2"),
        (0.5, "BAJA+1"),
        (0.5, "BAJA+2"),
        (0.025, "CONTINUA"),
        (None, "CONTINUA"),
    ]
    data = [(customer, 202104, *row) for customer, row in enumerate(labelled_scores, 1)]
    return spark.createDataFrame(data, f"{KEY_DDL}, prob double, {CLASS} string")


def test_gain_curve_best_cutoff_and_plateau(judged, many_tasks):
    curve = profit.compute_gain_curve(judged, [MONTH])
    assert list(local(curve, CUSTOMER)["gan_acum"]) == [
        780_000,
        760_000,
        1_540_000,
        1_520_000,
        1_500_000,
    ]
    assert rows(profit.find_best_cut(curve, [MONTH])) == [
        (202104, 5, 1_540_000, 3, 0.5)
    ]
    assert rows(profit.find_best_plateau(curve, [MONTH])) == [(202104, 1_520_000, 4)]
    assert profit.find_best_plateau(curve, [MONTH], reach=90_000).isEmpty()


def test_peaks_match_moving_average_including_flat_curves(spark, many_tasks):
    rng = np.random.default_rng(4)
    payoff = Payoff(hit=2, miss=-1)
    curves = [
        rng.random(size) < rate
        for size in (1, 3, 8, 9, 40, 300)
        for rate in (0, 0.2, 1 / 3, 1 / 3, 1)
    ]
    data = [
        (curve_id, customer, 0.5, "BAJA+2" if hit else "CONTINUA")
        for curve_id, hits in enumerate(curves)
        for customer, hit in enumerate(hits)
    ]
    scores = spark.createDataFrame(
        data, f"curve int, {CUSTOMER} bigint, prob double, {CLASS} string"
    )
    candidates = profit.select_peak_candidates(
        profit.compute_gain_curve(scores, ["curve"], payoff)
    )

    expected_peaks, expected_plateaus = [], []
    for curve_id, hits in enumerate(curves):
        gains = np.where(hits, 2, -1).cumsum()
        half_window = math.ceil(len(hits) / 10)
        expected_peaks.append((curve_id, gains.max(), gains.argmax() + 1))
        if len(hits) > 2 * half_window:
            moving_avg = np.convolve(gains, np.ones(2 * half_window + 1), "valid") / (
                2 * half_window + 1
            )
            expected_plateaus.append(
                (curve_id, moving_avg.max(), moving_avg.argmax() + half_window + 1)
            )
    assert (
        rows(
            profit.find_best_cut(candidates, ["curve"]),
            "curve",
            "best_profit",
            "best_position",
        )
        == expected_peaks
    )
    assert (
        rows(
            profit.find_best_plateau(candidates, ["curve"], reach=16_200, payoff=payoff)
        )
        == expected_plateaus
    )


@pytest.mark.parametrize("payoff", [Payoff(hit=2, miss=-1), Payoff(hit=-3, miss=1)])
def test_bucketed_peak_profit_matches_full_sort(spark, many_tasks, payoff):
    rng = np.random.default_rng(5)
    data = []
    expected_peaks = []
    score_pools = [
        rng.random(400).tolist(),
        [0.5, 0.5001, 0.025],
        [None, 0.0, -2.0, 1.0, 7.5],
        [None],
    ]
    for curve_id, (pool, size, rate) in enumerate(
        product(score_pools, (1, 9, 400), (0, 0.25, 1 / 3, 1))
    ):
        curve_rows = [
            (customer, pool[rng.integers(len(pool))], rng.random() < rate)
            for customer in range(size)
        ]
        curve_rows.sort(key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
        data += [
            (curve_id or None, customer, prob, "BAJA+2" if hit else "BAJA+1")
            for customer, prob, hit in curve_rows
        ]
        expected_peaks.append(
            (
                curve_id or None,
                np.cumsum(
                    [payoff.hit if hit else payoff.miss for *_, hit in curve_rows]
                ).max(),
            )
        )
    scores = spark.createDataFrame(
        data, f"curve int, {CUSTOMER} bigint, prob double, {CLASS} string"
    )
    assert dict(
        profit.compute_peak_profit(scores, ["curve"], payoff).collect()
    ) == dict(expected_peaks)


def test_peak_profit_is_empty_for_empty_input(judged):
    assert profit.compute_peak_profit(judged.where("prob > 1"), [MONTH]).isEmpty()


def test_threshold_is_derived_from_payoff(judged):
    assert rows(
        profit.profit_at_threshold(judged, []), "profit", "profit_inclusive"
    ) == [(1_540_000, 1_520_000)]
    assert rows(
        profit.profit_at_threshold(judged, [], payoff=Payoff(hit=3, miss=-7)),
        "contacts",
        "profit",
    ) == [(1, 3)]


def test_auc_gives_ties_half_credit_and_requires_both_classes(judged):
    auc_df = profit.auc(
        judged, [MONTH], {"hit": is_target_churner(), "nobody": F.lit(False)}
    )
    assert rows(auc_df, "n_rows", "auc_hit", "auc_nobody") == [(4, 0.875, None)]


@pytest.mark.parametrize(
    "cut, expected",
    [(1, [1, 0, 0, 0, 0]), (64_800, [1, 1, 0, 0, 0]), (500_000, [1] * 5)],
)
def test_contact_list_stays_within_budget_when_scores_tie(judged, cut, expected):
    assert (
        list(local(contacts.predict_by_budget(judged, cut), CUSTOMER)["predicted"])
        == expected
    )
