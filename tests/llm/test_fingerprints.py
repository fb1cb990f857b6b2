"""Tests for content-defined chunking and position-independent overlap detection with fingerprints."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm.batches import unpack_arrays
from panelkit.llm.fingerprints import GEAR_TABLE, Chunker, containment, fingerprint
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    make_random_text,
    with_conflicting_columns,
)


def _reference_chunk_lengths(data: bytes):
    rolling_hash = length = 0
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        length = length + 1
        if length == 256 or (
            length >= 16 and rolling_hash >> (9 if length <= 64 else 11) == 0
        ):
            yield length
            length = 0
    yield from [length] if length else []


def _compute_similarities(spark, pairs):
    docs_df = with_conflicting_columns(
        documents(spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)])
    )
    scores = docs_df.select(
        "doc_id", containment(fingerprint("text"), fingerprint("source"))
    ).collect()
    return [score for _, score in sorted(scores)]


def test_boundaries_match_reference_rolling_hash():
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(i, i * 7) for i in range(40))]
    lengths = [
        length
        for text in texts
        for length in _reference_chunk_lengths((text or "").encode())
    ]
    assert Chunker().boundaries(*unpack_arrays(pa.array(texts))) == [
        0,
        *accumulate(lengths),
    ]


def test_normalisation_reduces_chunk_length_variance():
    buffers = unpack_arrays(pa.array([make_random_text(0, 20_000)]))
    baseline_std, normalised_std = (
        np.diff(Chunker(normalisation=level).boundaries(*buffers)).std()
        for level in (0, 2)
    )
    assert normalised_std < 0.6 * baseline_std


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = make_random_text(1, 3000)
    other = make_random_text(2, 1000)
    pairs = [
        (text, f"shifted {text}"),
        (text, other + text),
        (other + text, text),
        (text, other),
        (text + text, text),
    ]
    assert _compute_similarities(spark, pairs) == pytest.approx(
        [1, 1, 0.75, 0, 1], abs=0.03
    )


def test_containment_equals_fraction_of_bytes_in_shared_chunks(spark):
    def get_chunks(text):
        content = text.encode()
        return {
            content[start:stop]
            for start, stop in pairwise(
                [0, *accumulate(_reference_chunk_lengths(content))]
            )
        }

    texts = [make_random_text(i, 20 + 40 * i) for i in range(12)]
    pairs = [
        (f"é {text} {text}", mutate_text(text, 0, num_edits))
        for num_edits, text in enumerate(texts)
    ]
    expected = [
        sum(map(len, get_chunks(a) & get_chunks(b))) / sum(map(len, get_chunks(a)))
        for a, b in pairs
    ]
    assert _compute_similarities(spark, pairs) == expected


def test_containment_of_identical_and_empty_texts(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS * 2] + [
        (None, ""),
        ("", "some"),
        ("some", None),
    ]
    assert _compute_similarities(spark, pairs) == [1] * (
        2 * len(EDGE_CASE_TEXTS) + 1
    ) + [0, 0]


def test_empty_input_returns_no_fingerprints(spark):
    assert _compute_similarities(spark, []) == []
