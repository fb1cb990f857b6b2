"""Tests for hyperparameter search trial proposals."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from panelkit.plans.experiments import propose_next_trials
from tests.helpers import rows


def _objective(rate: float, size: int, kind: str) -> float:
    return -((math.log10(rate) + 2) ** 2) - ((size - 70) / 25) ** 2 - 2 * (kind == "a")


def test_proposes_trials_for_every_logged_search(spark, medium_tables):
    search_ids = sorted(
        set(pd.read_parquet(f"{medium_tables}/search_log.parquet")["search_id"])
    )
    proposals = propose_next_trials(spark, medium_tables, proposals=2)
    assert rows(proposals, "search_id", "proposal_no") == [
        (search_id, proposal_no) for search_id in search_ids for proposal_no in (1, 2)
    ]
