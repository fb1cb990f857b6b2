"""Tests for the DataFrame helpers shared by the corpus operators."""

from panelkit.llm.frames import sample_by_id


def _ids(df, sample_size: int, seed: int = 1) -> list[int]:
    return [row.id for row in sample_by_id(df, "id", sample_size, seed).collect()]


def test_sample_is_prefix_of_seeded_order_regardless_of_partitioning(spark):
    all_ids = _ids(spark.range(5000, numPartitions=1), 10_000)
    assert sorted(all_ids) == list(range(5000))
    assert (
        _ids(spark.range(5000, numPartitions=7), 40)
        == all_ids[:40]
        != _ids(spark.range(5000), 40, seed=2)
    )


def test_empty_input_returns_empty_sample(spark):
    assert _ids(spark.range(0), 5) == []
