"""Convert texts to sets of word shingles and sketch those sets for a similarity join."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import (
    find,
    rebatch_by_bytes,
    lengths_to_offsets,
    pack_arrays,
    concat_ranges,
    unpack_arrays,
)
from panelkit.llm.words import TokenizedTexts, mix_hash
from panelkit.runtime import materialize

# Frequencies are only used to order the shingles, and any order yields the same matches. They are therefore estimated
# from a 1-in-16 sample of occurrences, and only the most frequent shingles are broadcast.
_TALLY_ODDS = 16
_FEWEST_TALLIES = 4
_MOST_FREQUENT = 1_000_000


@dataclass(frozen=True)
class ShingleConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``similarity``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is a single shingle,
    and a text with no words is the empty set. ``groups`` is the length of the count vectors and only affects speed.
    """

    width: int = 5
    similarity: float = 0.8
    groups: int = 128

    def __post_init__(self):
        if self.width < 1 or self.groups < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "width and groups must be at least 1, and similarity above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The similarity threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.similarity).limit_denominator(10**6)

    @property
    def least_share(self) -> Fraction:
        """The minimum overlap for a match, as a fraction of the sum of the two set sizes."""
        return self.ratio / (1 + self.ratio)

    def suffices_sql(self, overlap: str, total_size: str) -> str:
        """Build a SQL predicate for whether two sets with this overlap and total size meet the threshold."""
        return f"({overlap}) * {self.least_share.denominator} >= ({total_size}) * {self.least_share.numerator}"

    def pack_points(self, count_vectors: np.ndarray) -> pa.Array:
        """Serialize each count vector as its low bytes, followed by only as many higher byte planes as it needs."""
        byte_planes = (
            count_vectors.astype("<u4")
            .view(np.uint8)
            .reshape(len(count_vectors), self.groups, 4)
            .transpose(0, 2, 1)
        )
        is_needed = (count_vectors.max(axis=1, keepdims=True) | 1) >> np.arange(
            0, 32, 8
        ) > 0
        return pack_arrays(
            byte_planes[is_needed].ravel(),
            lengths_to_offsets(is_needed.sum(axis=1) * self.groups),
        )

    def unpack_points(self, packed: pa.Array) -> np.ndarray:
        """Deserialize the output of ``pack_points``, returning uint8 if every count fits in one byte."""
        data, offsets = unpack_arrays(packed)
        byte_planes = data.reshape(-1, self.groups)
        plane_offsets = offsets // self.groups
        if len(byte_planes) == len(packed):
            return byte_planes
        shifts = 8 * concat_ranges(
            np.zeros(len(packed), np.int64), np.diff(plane_offsets)
        )
        return np.add.reduceat(
            byte_planes << shifts[:, None], plane_offsets[:-1]
        ).astype(np.uint32)

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit tokens, along with each token's text index.

        A token holds the shingle's inverted length in its top 8 bits and its hash in the other 56, so that longer and
        therefore rarer shingles sort first.
        """
        words = TokenizedTexts.split(texts, lower_ascii=True)
        widths = words.counts.clip(max=self.width)
        shingle_counts = (words.counts - widths + 1) * (widths > 0)
        starts = concat_ranges(words.first[:-1], shingle_counts)
        text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        byte_offsets = lengths_to_offsets(words.stops - words.starts)
        widths = widths[text_indices]
        inverted_lengths = (
            (255 - (byte_offsets[starts + widths] - byte_offsets[starts]))
            .clip(min=0)
            .astype(np.uint64)
        )
        tokens = inverted_lengths << 56 | words.window_hashes(starts, widths) >> 8
        for start, stop in pairwise(lengths_to_offsets(shingle_counts).tolist()):
            tokens[start:stop].sort()
        is_first_occurrence = np.ones(len(tokens), bool)
        is_first_occurrence[1:] = (tokens[1:] != tokens[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return tokens[is_first_occurrence], text_indices[is_first_occurrence]


def sketch_shingle_sets(texts: DataFrame, config: ShingleConfig) -> DataFrame:
    """Replace the binary ``text`` column with a sketch of its shingle set, keeping ``digest`` and ``doc_id``.

    The sketch has the set's ``size``, its count vector ``point``, and its ``prefix`` for prefix filtering: enough of
    its rarest tokens to guarantee that any matching set has one of them in its own prefix. ``rare`` counts the tokens
    outside the frequent list, which sort first. ``family`` is the set's most frequent token, which pages generated from
    the same template share.
    """
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_tokens(texts, config)
    )
    threshold = config.ratio

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_tokens, frequencies = frequent_broadcast.value
        for batch in rebatch_by_bytes(batches, "text"):
            tokens, text_indices = config.hashed_sets(batch["text"])
            bin_indices = text_indices * config.groups + (
                tokens % np.uint64(config.groups)
            ).astype(np.int64)
            count_vectors = np.bincount(
                bin_indices, minlength=len(batch) * config.groups
            ).reshape(len(batch), -1)
            sizes, (matched, match_positions) = np.bincount(
                text_indices, minlength=len(batch)
            ), find(frequent_tokens, tokens)
            sort_keys = text_indices << 40
            sort_keys[matched] += frequencies[match_positions]
            prefix_lengths = (
                sizes
                * (threshold.denominator - threshold.numerator)
                // threshold.denominator
                + 1
            ).clip(max=sizes)
            sorted_tokens = tokens[np.argsort(sort_keys, kind="stable")].view(np.int64)
            offsets = lengths_to_offsets(sizes)
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "point": config.pack_points(count_vectors),
                    "prefix": pa.ListArray.from_arrays(
                        lengths_to_offsets(prefix_lengths),
                        sorted_tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                    ),
                    "rare": sizes
                    - np.bincount(text_indices[matched], minlength=len(batch)),
                    "family": np.append(0, sorted_tokens)[offsets[1:] * (sizes > 0)],
                }
            )

    schema = "digest binary, doc_id long, size long, point binary, prefix array<long>, rare long, family long"
    return texts.mapInArrow(sketch_batches, schema)


def _find_frequent_tokens(
    texts: DataFrame, config: ShingleConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens shared by many documents, sorted ascending, and their sampled document frequencies."""

    def sample_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            tokens, text_indices = config.hashed_sets(batch["text"])
            sampling_hashes = mix_hash(
                tokens + batch["seed"].to_numpy().view(np.uint64)[text_indices]
            )
            yield pa.record_batch(
                {
                    "token": tokens[sampling_hashes % np.uint64(_TALLY_ODDS) == 0].view(
                        np.int64
                    )
                }
            )

    samples_by_token = (
        texts.select("text", F.xxhash64("text").alias("seed"))
        .mapInArrow(sample_tokens, "token long")
        .groupBy("token")
    )
    top_counts = select_most_frequent(
        samples_by_token.count().where(F.col("count") >= _FEWEST_TALLIES),
        _MOST_FREQUENT,
    ).toArrow()
    tokens = top_counts["token"].to_numpy().view(np.uint64)
    return np.sort(tokens), top_counts["count"].to_numpy()[np.argsort(tokens)]


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``. Tied rows are either all kept or all dropped.

    The cutoff comes from a histogram of the counts, whose length is below the square root of twice their sum. A sort
    with a limit would instead send every partition's top rows to a single task.
    """
    counts = materialize(counts)
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("rows"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        histogram["rows"].to_numpy().cumsum() > limit
    ]
    return counts.where(F.col("count") > int(excluded_counts.max(initial=0)))
