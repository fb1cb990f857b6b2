"""Tests for the CLI and runtime helpers."""

import json
from types import SimpleNamespace

import pandas as pd
import pytest
from panelkit.runtime import broadcast_if_small, get_checkpoint_dir
from panelkit.sources.files import read_text
from tests.helpers import settings


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "max_rows, strategy", [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, capsys, max_rows, strategy):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.range(1000).join(
            broadcast_if_small(spark.range(100), max_rows), "id"
        ).explain()
    assert strategy in capsys.readouterr().out
