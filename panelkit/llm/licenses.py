"""Detect license texts and notices anywhere in a document using the Dice coefficient of word bigrams.

Text is normalized to lowercase words. Any span of consecutive sentences is a candidate passage for a template; for
notices, so is any span of words. To reach a coefficient of ``t``, a passage must have between ``t / (2 - t)`` and
``(2 - t) / t`` times as many bigrams as the template. The lower bound prunes templates that share too few bigrams with
the document. The upper bound limits the passage length, which keeps the runtime linear in the length of the text.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import find, map_texts, runs
from panelkit.llm.frames import nest_columns, unnest_columns
from panelkit.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LicenseTemplate,
    standard_templates,
)
from panelkit.llm.words import TokenizedTexts, sanitize_text

_SENTENCE_END = re.compile(rb"[\n\r]|[.!?;:|]\s")
# Templates with at least this many bigrams count as full license texts rather than references to a license.
_WHOLE_TEXT_THRESHOLD = 90
# Caps a passage's word count at this multiple of the upper bound; anything longer would be mostly repetition.
_MAX_REPETITION = 2
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``matches`` (best first) and the top match's ``license`` and ``dice``, overwriting any existing columns.

    Each match has a ``license``, a ``dice`` score of at least ``threshold``, and ``start`` and ``stop`` offsets in code
    points. Full license texts rank first, then headers and notices, then "all rights reserved". Ties are broken by
    higher score, longer passage, earlier position and license name. When matches overlap, only the best is kept.

    ``license`` and ``dice`` are null for texts with no match, including null and empty texts. Rows are processed
    independently with no shuffle, so duplicate rows get the same result and empty input gives empty output. Each text
    is held in memory in full, regardless of length, in arrays several times its size.
    """
    matcher = _TemplateMatcher(
        standard_templates() if templates is None else templates, threshold
    )
    match_schema = "struct<license: string, dice: double, start: long, stop: long>"
    scanned = docs.select(
        nest_columns(docs),
        map_texts(matcher.matches, f"array<{match_schema}>", sanitize_text()).alias(
            "matches"
        ),
    )
    top_match_cols = {name: F.get("matches", 0)[name] for name in ("license", "dice")}
    return unnest_columns(
        scanned.withColumns(top_match_cols), "license", "dice", "matches"
    )


def _extract_bigrams(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts, with "licence" normalized to "license", and each bigram's start index and hash."""
    words = TokenizedTexts.normalised(
        pc.replace_substring(
            pc.replace_substring(texts, "icenc", "icens"), "ICENC", "ICENS"
        )
    )
    starts = words.window_starts(2)
    return words, starts, words.window_hashes(starts, 2)


class _Match(NamedTuple):
    standing: int
    dice: float
    first: int
    stop: int
    license: str


class _BigramBatch(NamedTuple):
    """Tokenized texts, with the hash and vocabulary index (-1 if unknown) of the bigram starting at each word."""

    words: TokenizedTexts
    bigrams: np.ndarray
    numbered: np.ndarray


class _TemplateMatcher:
    """Matches texts using a bigram-by-template incidence matrix. The last row, for unknown bigrams, is all false."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        words, starts, hashes = _extract_bigrams(
            pa.array([template.text for template in templates], pa.string())
        )
        if not 0 < threshold <= 1 or not templates or words.counts.min() < 2:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and templates need two words or more"
            )
        self._vocabulary, bigram_ids = np.unique_inverse(hashes)
        self._holds, self._needs = np.zeros(
            (2, len(self._vocabulary) + 1, len(templates)), bool
        )
        self._holds[bigram_ids, words.owners[starts]] = True
        name_words, starts, hashes = _extract_bigrams(
            pa.array([template.name for template in templates], pa.string())
        )
        in_vocab, bigram_ids = find(self._vocabulary, hashes)
        self._needs[bigram_ids, name_words.owners[starts[in_vocab]]] = True
        self._sizes, self._name_sizes = self._holds.sum(axis=0), self._needs.sum(axis=0)
        self._licenses = [template.license for template in templates]
        self._threshold = threshold - 1e-12
        self._standing = (np.array(self._licenses) != ALL_RIGHTS_RESERVED) * (
            1 + (self._sizes >= _WHOLE_TEXT_THRESHOLD)
        )
        self._least_share = self._threshold / (2 - self._threshold)
        self._reach = np.ceil(
            _MAX_REPETITION * words.counts / self._least_share
        ).astype(int)
        # Templates of the same type (notice or not) and similar maximum passage length are scored together.
        self._group = 2 * (np.log2(self._reach) // 2) + (self._name_sizes > 0)

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of license matches for each text."""
        words, starts, hashes = _extract_bigrams(texts)
        in_vocab, bigram_ids = find(self._vocabulary, hashes)
        batch = _BigramBatch(
            words,
            np.zeros(len(words.starts), np.uint64),
            np.full(len(words.starts), -1),
        )
        batch.bigrams[starts], batch.numbered[starts[in_vocab]] = hashes, bigram_ids
        text_indices = words.owners[starts[in_vocab]]
        results = [[] for _ in range(len(texts))]
        for run in runs(text_indices):
            text, present_ids = text_indices[run.start], list(
                set(bigram_ids[run].tolist())
            )
            candidates = np.flatnonzero(
                self._holds[present_ids].sum(axis=0) >= self._least_share * self._sizes
            )
            if len(candidates):
                eligible = candidates[
                    self._needs[present_ids].sum(axis=0)[candidates]
                    == self._name_sizes[candidates]
                ]
                groups = (
                    eligible[self._group[eligible] == group_id]
                    for group_id in set(self._group[eligible])
                )
                best_matches = _drop_overlapping_matches(
                    [
                        match
                        for group in groups
                        for match in self._best_passages(batch, text, group)
                    ]
                )
                results[text] = [
                    (
                        match.license,
                        match.dice,
                        *words.characters(match.first, match.stop - 1),
                    )
                    for match in best_matches
                ]
        return pa.array(results, pa.list_(_MATCH_TYPE))

    def _best_passages(
        self, batch: _BigramBatch, text: int, candidates: np.ndarray
    ) -> Iterator[_Match]:
        """Yield each template's best passage from each start position, counting distinct bigrams incrementally.

        To match a notice, a passage must contain the full license name and end with one of the template's bigrams.
        """
        text_start, text_end = batch.words.first[text : text + 2]
        bigram_ids = batch.numbered[text_start : text_end - 1]
        last_seen = _find_previous_occurrences(batch.bigrams[text_start : text_end - 1])
        in_template = self._holds[:, candidates]
        in_name = self._needs[:, candidates]
        template_sizes = self._sizes[candidates]
        boundaries = (_word_boundaries if in_name.any() else _sentence_boundaries)(
            batch.words, text
        ) - text_start
        # A leading or trailing segment cannot improve the score if none of its words is part of a template bigram.
        cum_hits = np.concatenate(
            [[0, 0], in_template.any(axis=1)[bigram_ids], [0]]
        ).cumsum()
        has_hit = cum_hits[boundaries[1:] + 1] > cum_hits[boundaries[:-1]]
        max_length = self._reach[candidates].max()
        starts = boundaries[:-1][has_hit]
        stops = boundaries[1:][has_hit]
        has_enough_hits = (
            cum_hits.take(starts + max_length, mode="clip") - cum_hits[starts + 1]
            >= self._least_share * template_sizes.min()
        )
        for start in starts[has_enough_hits].tolist():
            window_stops, window = stops[
                slice(*stops.searchsorted([start + 2, start + max_length + 1]))
            ], slice(start, start + max_length)
            first_occurrences = np.flatnonzero(last_seen[window] < start)
            passage_sizes = first_occurrences.searchsorted(window_stops - 1 - start)
            overlap, name_overlap = (
                matrix[bigram_ids[window][first_occurrences]].cumsum(axis=0)[
                    passage_sizes - 1
                ]
                for matrix in (in_template, in_name)
            )
            is_valid = (name_overlap == self._name_sizes[candidates]) & (
                (name_overlap == 0) | in_template[bigram_ids[window_stops - 2]]
            )
            dice = 2 * overlap / (passage_sizes[:, None] + template_sizes) * is_valid
            for candidate_idx in np.flatnonzero(
                dice.max(axis=0, initial=0) >= self._threshold
            ):
                stop_idx = -1 - dice[::-1, candidate_idx].argmax()
                template_idx = candidates[candidate_idx]
                passage = text_start + start, text_start + window_stops[stop_idx]
                yield _Match(
                    self._standing[template_idx],
                    dice[stop_idx, candidate_idx],
                    *passage,
                    self._licenses[template_idx],
                )


def _find_previous_occurrences(bigrams: np.ndarray) -> np.ndarray:
    """Return the index of each bigram's previous occurrence, or -1 if there is none."""
    order = np.argsort(bigrams, kind="stable")
    previous = np.full(len(bigrams), -1)
    previous[order[1:]] = np.where(np.diff(bigrams[order]) == 0, order[:-1], -1)
    return previous


def _sentence_boundaries(words: TokenizedTexts, text: int) -> np.ndarray:
    """Return the word index at which each sentence or line of a text starts, plus the text's exclusive end index."""
    ends = [
        match.end()
        for match in _SENTENCE_END.finditer(
            words.data, words.offsets[text], words.offsets[text + 1]
        )
    ]
    return np.union1d(
        words.first[text : text + 2],
        np.searchsorted(words.starts, np.array(ends, np.int64)),
    )


def _word_boundaries(words: TokenizedTexts, text: int) -> np.ndarray:
    """Return a text's word boundaries. Hyphenated words are not split, so that "MIT-0" does not match "MIT"."""
    word_indices = np.arange(words.first[text] + 1, words.first[text + 1])
    gap_starts = words.stops[word_indices - 1]
    is_hyphenated = (words.starts[word_indices] == gap_starts + 1) & (
        np.frombuffer(words.data, np.uint8)[gap_starts] == ord("-")
    )
    return np.union1d(words.first[text : text + 2], word_indices[~is_hyphenated])


def _drop_overlapping_matches(matches: list[_Match]) -> Iterator[_Match]:
    def sort_key(match: _Match) -> tuple:
        return (
            -match.standing,
            -match.dice,
            match.first - match.stop,
            match.first,
            match.license,
        )

    covered: set[int] = set()
    for match in sorted(matches, key=sort_key):
        if covered.isdisjoint(span := range(match.first, match.stop)):
            covered.update(span)
            yield match
