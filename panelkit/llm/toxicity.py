"""Detect toxic passages as maximal scoring segments of token log-odds, a technique from sequence analysis.

A word's score is the log-odds of its use in toxic versus clean documents, under a Dirichlet prior centred on no
difference. A word that is not significant on its own falls back to its stem, and then to the slightly negative pooled
log-odds of all ordinary words. Cumulative scores therefore drift downward in clean text, and the best segment score
follows a Gumbel distribution whose location grows with the logarithm of the length (Karlin and Altschul, 1990). A
document's evidence is the amount by which its passages exceed that location, so a short passage counts even in a very
long text. The Gumbel curve that calibrates evidence to a probability is fitted on out-of-fold scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.draws import DEFAULT_SEED
from panelkit.llm.batches import find, rebatch_by_bytes, map_texts, runs
from panelkit.llm.frames import (
    nest_columns,
    unnest_columns,
    sample_by_id,
    staging,
    text_digest,
)
from panelkit.llm.segments import Segment, find_maximal_segments
from panelkit.llm.words import TokenizedTexts, sanitize_text
from panelkit.runtime import repartition_small_scan

_STEM_BYTES = (4, 6)
_NUM_FOLDS = 5
_MIN_DRIFT = 0.005
_ECHO_WORDS = 100
_PASSAGE_P_VALUE = 0.05
_LABEL_NOISE = 0.005
_EVIDENCE_STEP, _MOST_EVIDENCE = 0.125, 64.0
_PASSAGE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. At most ``max_examples`` labelled documents are sampled by a hash of ``seed`` and their id.

    ``prior`` is the Dirichlet pseudo-count per token. ``significance`` is the minimum likelihood-ratio statistic for a
    token to get its own score. The lexicon size is not capped.
    """

    max_examples: int = 200_000
    prior: float = 1.0
    significance: float = 12.0
    seed: int = DEFAULT_SEED


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Sorted word and stem hashes (``tokens``) with their ``log_odds``. Out-of-vocabulary words score ``-drift``."""

    tokens: np.ndarray
    log_odds: np.ndarray
    drift: float

    def chance_level(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the score that one segment is expected to reach by chance in a clean text of the given length."""
        return np.log1p(self.drift * word_counts)

    def scan(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, dict[int, list[Segment]]]:
        """Return the evidence for each text, and the maximal segments by text index for texts that have any."""
        scores = np.full(len(words.starts), -self.drift)
        for tokens in _hash_stems_and_words(words):
            matched, lexicon_indices = find(self.tokens, tokens)
            scores[matched] = self.log_odds[lexicon_indices]
        scores[_find_recent_repeats(words, np.flatnonzero(scores > 0))] = -self.drift
        positive_indices = np.flatnonzero(scores > 0)
        baseline = self.chance_level(words.counts)
        evidence, segments = -baseline, {}
        for run in runs(words.owners[positive_indices]):
            positions, text_idx = (
                positive_indices[run],
                words.owners[positive_indices[run.start]],
            )
            cum_scores = np.cumsum(scores[positions[0] : positions[-1] + 1])[
                positions - positions[0]
            ]
            segments[text_idx] = find_maximal_segments(
                zip(
                    positions.tolist(),
                    (cum_scores - scores[positions]).tolist(),
                    cum_scores.tolist(),
                )
            )
            excess = (
                np.array([segment.score for segment in segments[text_idx]])
                - baseline[text_idx]
            )
            evidence[text_idx] = excess[excess > 0].sum() or excess.max()
        return evidence, segments


class GumbelCalibrator(NamedTuple):
    """A Gumbel calibration curve with lower bound ``floor``, the toxicity rate among texts with no evidence."""

    location: float
    scale: float
    floor: float

    def chance(self, evidence: np.ndarray) -> np.ndarray:
        """Return the probability that a text with the given evidence is toxic."""
        cdf = np.exp(-np.exp(np.minimum((self.location - evidence) / self.scale, 700)))
        return self.floor + (1 - self.floor) * cdf


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the calibrator that converts its evidence to a toxicity probability."""

    lexicon: Lexicon
    calibration: GumbelCalibrator

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the ``score`` and statistically significant ``passages`` of each text."""
        words = TokenizedTexts.normalised(texts)
        (evidence, segments), passages = self.lexicon.scan(words), [
            [] for _ in range(len(texts))
        ]
        for text_idx, text_segments in segments.items():
            baseline = self.lexicon.chance_level(words.counts[text_idx])
            for first, last, log_odds in text_segments:
                if (
                    p_value := -math.expm1(-math.exp(baseline - log_odds))
                ) <= _PASSAGE_P_VALUE:
                    passages[text_idx].append(
                        (*words.characters(first, last), log_odds, p_value)
                    )
        scores = pa.array(self.calibration.chance(evidence))
        return pa.StructArray.from_arrays(
            [scores, pa.array(passages, pa.list_(_PASSAGE))], ["score", "passages"]
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``passages`` columns. Only ``text`` is read, without truncation.

    Each passage has ``start`` and ``stop`` offsets in code points, ``log_odds`` and a ``p_value`` of at most 0.05.
    Null or empty texts have no evidence, so they get a low score and no passages. Rows are scored independently, so
    duplicates get the same result and empty input gives empty output. Each text is loaded fully into memory, in arrays
    several times its size.
    """
    passage_schema = (
        "struct<start: long, stop: long, log_odds: double, p_value: double>"
    )
    prediction = map_texts(
        model.assess,
        f"struct<score: double, passages: array<{passage_schema}>>",
        sanitize_text(),
    )
    scored = docs.select(nest_columns(docs), prediction.alias("verdict"))
    return unnest_columns(scored.select("row", "verdict.*"), "score", "passages")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns. Null and empty texts are kept."""
    scored = score_toxicity(docs.select("text", nest_columns(docs)), model)
    return unnest_columns(scored.where(F.col("score") < threshold))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Other labels and null ids are skipped. Texts are deduplicated and count as toxic if any of their labels is 1.
    Unless both classes are present, the model flags nothing as toxic.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = F.broadcast(
        sample_by_id(labels, "doc_id", config.max_examples, config.seed)
    )
    by_digest = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy(text_digest().alias("digest"))
    )
    examples = by_digest.agg(
        F.first(sanitize_text()).alias("text"), F.max("toxic").alias("toxic")
    )
    with staging(docs.sparkSession) as stage:
        examples = repartition_small_scan(
            stage(
                examples.selectExpr(
                    "text", "toxic", f"pmod(xxhash64(digest), {_NUM_FOLDS}) AS fold"
                )
            )
        )
        counts = stage(_count_tokens(examples))
        *fold_lexicons, lexicon = _fit_fold_lexicons(counts, config)
        return ToxicityModel(lexicon, _fit_calibrator(examples, fold_lexicons))


def _hash_stems_and_words(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the stem hashes followed by the full-word hashes, ordered from least to most specific."""
    return [
        tokens.view(np.int64)
        for tokens in (*map(words.stems, _STEM_BYTES), words.hashes)
    ]


def _find_recent_repeats(words: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
    """Return the ``indices`` that repeat a recent word. Word usage is bursty, so repeats add no evidence."""
    indices = indices[np.argsort(words.hashes[indices], kind="stable")]
    is_repeat = (np.diff(words.hashes[indices]) == 0) & (
        np.diff(words.owners[indices]) == 0
    )
    return indices[1:][is_repeat & (np.diff(indices) <= _ECHO_WORDS)]


def _count_tokens(examples: DataFrame) -> DataFrame:
    """Compute per-fold ``clean`` and ``toxic`` document frequencies for each ``token``, with an ``is_word`` flag."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", 4 << 20):
            words = TokenizedTexts.normalised(batch["text"])
            strata = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[
                words.owners
            ]
            stratum_order = np.argsort(strata, kind="stable")
            for token_type, tokens in enumerate(_hash_stems_and_words(words)):
                order = stratum_order[np.argsort(tokens[stratum_order], kind="stable")]
                is_group_start = (np.diff(tokens[order], prepend=0) != 0) | (
                    np.diff(strata[order], prepend=-1) != 0
                )
                is_first_in_doc = is_group_start | (
                    np.diff(words.owners[order], prepend=-1) != 0
                )
                group_starts = order[is_group_start]
                doc_counts = np.bincount(np.cumsum(is_group_start)[is_first_in_doc] - 1)
                columns = [
                    tokens[group_starts],
                    np.full(len(group_starts), token_type == len(_STEM_BYTES)),
                    strata[group_starts],
                    doc_counts,
                ]
                yield pa.record_batch(columns, ["token", "is_word", "cell", "n"])

    def sum_per_fold(label: int) -> Column:
        return F.array(
            *(
                F.expr(f"sum(if(cell = {2 * fold + label}, n, 0))")
                for fold in range(_NUM_FOLDS)
            )
        )

    partial_counts = examples.mapInArrow(
        count_partition, "token long, is_word boolean, cell long, n long"
    )
    return partial_counts.groupBy("token", "is_word").agg(
        sum_per_fold(0).alias("clean"), sum_per_fold(1).alias("toxic")
    )


def _fit_fold_lexicons(
    counts: DataFrame, config: ToxicityTrainingConfig
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all folds."""

    def sum_other_folds(fold: int, label: str) -> Column:
        return F.expr(
            " + ".join(
                f"{label}[{other}]" for other in range(_NUM_FOLDS) if other != fold
            )
        )

    train_counts = [
        (sum_other_folds(fold, "clean"), sum_other_folds(fold, "toxic"))
        for fold in range(_NUM_FOLDS + 1)
    ]
    totals = (
        counts.where("is_word")
        .agg(*(F.array(F.sum(clean), F.sum(toxic)) for clean, toxic in train_counts))
        .first()
    )
    return [
        _fit_lexicon(
            counts.select(
                "token", "is_word", clean.alias("clean"), toxic.alias("toxic")
            ),
            *total,
            config,
        )
        for (clean, toxic), total in zip(train_counts, totals)
    ]


def _fit_lexicon(
    counts: DataFrame,
    total_clean: int | None,
    total_toxic: int | None,
    config: ToxicityTrainingConfig,
) -> Lexicon:
    if not total_clean or not total_toxic:
        return Lexicon(np.empty(0, np.int64), np.empty(0), _MIN_DRIFT)
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_rate = total_toxic / (total_toxic + total_clean)
    log_odds = F.log(toxic / toxic_rate + config.prior) - F.log(
        clean / (1 - toxic_rate) + config.prior
    )
    g_statistic = sum(
        2
        * count
        * F.log(
            F.greatest(count, F.lit(1))
            / (F.greatest(toxic + clean, F.lit(1)) * expected_rate)
        )
        for count, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    significant = counts.withColumn("log_odds", log_odds).where(
        (log_odds > 1) & (g_statistic >= config.significance)
    )
    significant = significant.toArrow().sort_by("token")
    lexicon_totals = {
        label: significant.filter(significant["is_word"])[label].to_numpy().sum()
        for label in ("clean", "toxic")
    }
    drift = math.log1p(-lexicon_totals["clean"] / (total_clean + 1)) - math.log1p(
        -lexicon_totals["toxic"] / (total_toxic + 1)
    )
    return Lexicon(
        significant["token"].to_numpy(),
        significant["log_odds"].to_numpy(),
        max(drift, _MIN_DRIFT),
    )


def _fit_calibrator(
    examples: DataFrame, fold_lexicons: list[Lexicon]
) -> GumbelCalibrator:
    """Grid-search the maximum-likelihood calibration curve using each example's out-of-fold evidence."""

    def score_out_of_fold(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            for fold, lexicon in enumerate(fold_lexicons):
                rows = batch.filter(batch["fold"].to_numpy() == fold)
                evidence = lexicon.scan(TokenizedTexts.normalised(rows["text"]))[
                    0
                ].clip(max=_MOST_EVIDENCE)
                yield pa.record_batch(
                    {
                        "step": (evidence / _EVIDENCE_STEP).round(),
                        "toxic": rows["toxic"],
                    }
                )

    histogram = (
        examples.mapInArrow(score_out_of_fold, "step double, toxic int")
        .groupBy("step", "toxic")
        .count()
    )
    evidence_bin, toxic, count = np.array(sorted(histogram.collect())).reshape(-1, 3).T
    # Require location > scale so that zero evidence scores low. Ties go to the first, most conservative candidate.
    candidates = [
        GumbelCalibrator(location, scale, floor)
        for floor in (0.001, 0.003, 0.01, 0.03, 0.06, 0.12, 0.25)
        for scale in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 4.5, 7.0)
        for location in np.arange(32, scale, -0.25).tolist()
    ]

    def log_likelihood(calibrator: GumbelCalibrator) -> float:
        probability = (1 - _LABEL_NOISE) * calibrator.chance(
            evidence_bin * _EVIDENCE_STEP
        )
        return count @ np.log(np.where(toxic, probability, 1 - probability))

    return max(candidates, key=log_likelihood)
