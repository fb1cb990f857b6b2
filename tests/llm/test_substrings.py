"""Tests that repeated-passage removal matches a brute-force comparison of all windows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelkit.llm.anchor_index import BlockMatchLookup
from panelkit.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)


def _brute_force_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        starts = range(0 if doc_id is None else len(words) - window + 1)
        repeated = [
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window])] < doc_id
        ]
        removed = {start + offset for start in repeated for offset in range(window)}
        yield doc_id, len(words), len(removed), tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )


def _assert_matches_reference(result, rows, window):
    summary = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in result
    ]
    assert Counter(summary) == Counter(_brute_force_dedup(rows, window))


def test_removes_passages_of_at_least_window_length_at_any_offset(spark, many_tasks):
    rows = []
    for shift in range(26):
        for length in (49, 50, 77):
            passage = make_random_text((shift, length), length)
            rows += [
                (len(rows), f"{make_random_text(len(rows), shift)} {passage}"),
                (len(rows) + 1, f"x\n{passage}\ty z"),
            ]
    long_text = make_random_text("long", 40_000)
    common_text = make_random_text("common", 60)
    rows += [(1000, long_text), (999, mutate_text(long_text, 1, 300))]
    rows += [
        (2000 + i, f"{make_random_text(i, i % 30)} {common_text}") for i in range(200)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 3000),
        (None, common_text),
        (-5, make_random_text("twice", 60)),
        (-5, make_random_text("twice", 60)),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "n_words")
    ).collect()
    _assert_matches_reference(result, rows, 50)
    assert preserves_conflicting_columns(result)
    assert {
        row.doc_id: row.text for row in result if (row.doc_id or 0) >= 3000
    } == dict(enumerate(EDGE_CASE_TEXTS, 3000))


@pytest.mark.parametrize("window", [1, 7, 10])
def test_matches_brute_force_on_two_word_vocabulary(spark, window):
    rows = [(i % 45, make_random_text(i, i, vocabulary=2)) for i in range(50)]
    _assert_matches_reference(
        remove_repeated_passages(documents(spark, rows), window).collect(), rows, window
    )


def test_repeats_are_maximal_and_whitespace_is_preserved(spark):
    rows = [(1, "a b c"), (2, "d e f d e f"), (3, "x\n\na b  c d e f y\tz a b c")]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows), 3).collect()
    }
    assert result[2].text == "d e f d e f"
    assert (result[3].text, result[3].repeats) == ("x\n\ny\tz ", [(1, 7), (9, 12)])


@pytest.mark.parametrize(
    "repeated", [(2, f"own {make_random_text(1, 60)}"), (None, None)]
)
def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, many_tasks, monkeypatch, repeated
):
    monkeypatch.setattr("panelkit.llm.substrings._TEXT_BYTES_PER_CHUNK", 4000)
    rows = [
        (1, make_random_text(1, 60)),
        (3, f"own {make_random_text(1, 49)}"),
        *[repeated] * 1200,
    ]
    result = (
        remove_repeated_passages(documents(spark, rows))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    _assert_matches_reference(result, rows, 50)
    assert max(Counter(row.task for row in result).values()) < len(rows) / 2


def test_two_level_fanout_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("panelkit.llm.anchor_index._MOST_ADDRESSEES", 3)
    monkeypatch.setattr("panelkit.llm.substrings._TEXT_BYTES_PER_CHUNK", 2_000)
    monkeypatch.setattr("panelkit.llm.substrings._TEXT_BYTES_PER_BUCKET", 4_000)
    common_text = make_random_text("common", 12)
    rare_texts = [make_random_text(("rare", i), 8 + i % 6) for i in range(150)]
    rows = [
        (i, f"{make_random_text(i, i % 7)} {rare_texts[i % 150]} own{i} {common_text}")
        for i in range(300)
    ]
    rows += [(None, common_text), (400, None), (401, make_random_text("alone", 30))]
    result_df = remove_repeated_passages(documents(spark, rows), 10)
    _assert_matches_reference(result_df.collect(), rows, 10)
    assert BlockMatchLookup.over(
        sum(len(text or "") for _, text in rows) // 4_000
    ) == BlockMatchLookup(span=9, fanout=3)


@pytest.mark.parametrize("buckets", [1, 1024, 1025, 6_000_000])
def test_messages_per_chunk_are_bounded_for_any_index_size(buckets):
    hashes = np.random.default_rng(0).integers(0, buckets << 32, 50_000)
    assert (
        len(BlockMatchLookup.over(buckets).messages(pa.scalar(0), hashes[::25], hashes))
        <= 1024
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
