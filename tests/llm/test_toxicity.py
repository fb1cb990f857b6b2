"""Tests for training the toxicity model, locating toxic passages and classifying unseen documents."""

import random
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm.segments import find_maximal_segments
from panelkit.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from panelkit.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)

# Made-up words that stand in for real insults.
_INSULTS = ["grumbuck", "snarfle", "blorgish", "blorgiest", "blorgified", "wazzle"]


def _make_text(seed, toxic: bool) -> str:
    rng = random.Random(seed)
    words = make_random_text(seed, 120, vocabulary=300).split()
    for insult in rng.sample(_INSULTS, 3 * toxic):
        words[rng.randrange(120)] = insult
    return " ".join(words)


def _make_labels(spark, pairs):
    return create_small_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs],
        "doc_id long, toxic int",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, _make_text(i, i % 8 == 0)) for i in range(400)]
    rows += [(400 + 8 * i, f"copied {_make_text(0, True)}") for i in range(50)] + list(
        enumerate(EDGE_CASE_TEXTS, 801)
    )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 7),
        (8, 0),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, rows), "toxic", "fold"),
        _make_labels(spark, labels),
    )


def _reference_maximal_segments(scores, offset=0):
    spans = combinations(range(len(scores) + 1), 2)
    best_score, _, start, stop = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if best_score <= 0:
        return []
    left = _reference_maximal_segments(scores[:start], offset)
    right = _reference_maximal_segments(scores[stop:], offset + stop)
    return [*left, (offset + start, offset + stop - 1, best_score), *right]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    steps = enumerate(zip(scores, accumulate(scores)))
    assert find_maximal_segments(
        (pos, cumsum - score, cumsum) for pos, (score, cumsum) in steps if score > 0
    ) == _reference_maximal_segments(scores)


def test_drops_only_toxic_documents_from_unseen_data(spark, model):
    rows = [(i, _make_text(i, i % 2 == 0)) for i in range(1000, 1200)]
    rows += [(None, text) for text in EDGE_CASE_TEXTS * 2] + [(1, "copied")]
    clean_rows = drop_toxic(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert sorted(row.doc_id or 0 for row in clean_rows) == [0] * 2 * len(
        EDGE_CASE_TEXTS
    ) + [1, *range(1001, 1200, 2)]
    assert preserves_conflicting_columns(clean_rows) and {
        row.score for row in clean_rows
    } == {"score"}


def test_passage_false_positive_rate_is_low_on_clean_texts(spark, model):
    scored_df = score_toxicity(
        documents(spark, [(i, _make_text(i, False)) for i in range(2000, 3000)]), model
    )
    assert scored_df.where("size(passages) > 0").count() <= 50


def test_lexicon_retains_all_significant_tokens(spark):
    toxic_text = " ".join(f"madeupword{i}" for i in range(101_000))
    rows = [
        (i, f"{toxic_text if i % 2 else make_random_text(i, 101_000)} own{i}")
        for i in range(6)
    ]
    labels_df = _make_labels(spark, [(doc_id, doc_id % 2) for doc_id, _ in rows])
    assert (
        len(
            fit_toxicity(
                documents(spark, rows),
                labels_df,
                ToxicityTrainingConfig(significance=2.5),
            ).lexicon.tokens
        )
        >= 101_000
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grumbuck, w1 SNARFLE wazzle", "blorgiferous w2 wazzle w3 grumbuck"]
    text = f"Été {make_random_text(1, 40_000, 300)} {passages[0]} {make_random_text(2, 40_000, 300)} {passages[1]}!"
    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert (
        row.score > 0.7
        and [text[passage.start : passage.stop] for passage in row.passages] == passages
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_flags_nothing_when_training_labels_lack_a_class(spark, labels):
    docs_df = documents(spark, [(1, _make_text(1, True)), (2, None)])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, _make_labels(spark, labels))
    )
    assert all(0 <= row.score < 0.7 for row in scored_df.collect())


def test_empty_input_returns_no_scores(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
