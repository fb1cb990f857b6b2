"""Substring deduplication: remove passages that appear in an earlier document, using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window. A duplicate at least one window long must contain a
whole block of the earlier text, so only these blocks are indexed, and every rolling window of block length probes the
index.

Each hit is then extended left and right to every full window that contains it. Extensions are grouped by hash rather
than compared pairwise, so a passage in a million documents costs a million lookups. Windows that occur in an earlier
document are merged into maximal duplicate spans.

The texts are shuffled once, into chunks that then exchange only packed hashes with the index; see ``anchor_index``.
Extensions are compared by a 64-bit hash within a bucket chosen by a second hash, so the effective hash width grows with
the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import quoted
from panelkit.llm.anchor_index import BlockMatchLookup, FirstOccurrenceLookup
from panelkit.llm.batches import find, lengths_to_offsets, runs
from panelkit.llm.frames import nest_columns, unnest_columns
from panelkit.llm.words import TokenizedTexts
from panelkit.runtime import materialize, get_shuffle_partitions

_TEXT_BYTES_PER_CHUNK = 4 << 20
_TEXT_BYTES_PER_BUCKET = 16 << 20
# Minimum size estimate per row, so that empty texts also count towards the chunk size.
_BYTES_PER_ROW = 64
_ADDED_COLUMNS = ("n_words", "n_removed", "repeats")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input. Every row is returned, preserving the whitespace of its remaining words, with ``n_words``, ``n_removed`` and
    ``repeats``: the maximal removed spans, as word offsets from ``start`` to ``stop`` (exclusive). These replace any
    existing columns of the same name.

    Null texts stay null and have no words. Duplicates within one text, or between rows with the same id, are kept.
    Rows with a null id are left unchanged and cause no removals from other rows. Identical rows all get the same
    result, and are spread across tasks if there are many of them. Empty input gives empty output. Each text is
    processed whole, whatever its length, using arrays several times its size.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    columns = [
        F.col("doc_id").cast("long"),
        F.col("text").cast("binary"),
        nest_columns(docs, without="text"),
    ]
    rows, total_bytes = _with_partition_hash(docs.select(*columns))
    min_partitions = min(
        get_shuffle_partitions(docs.sparkSession), total_bytes // 2**16 + 1
    )
    search = _AnchorSearch(
        window, max(min_partitions, math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET))
    )
    chunk_id = F.pmod(
        "draw",
        F.lit(max(min_partitions, math.ceil(total_bytes / _TEXT_BYTES_PER_CHUNK))),
    )
    chunks = rows.select(chunk_id.alias("chunk"), "doc_id", "text", "row").groupBy(
        "chunk"
    )

    hits = search.block_hits.replies(
        chunks.applyInArrow(
            lambda texts: search.blocks(texts), BlockMatchLookup.MESSAGE
        )
    )
    extensions = chunks.cogroup(hits.groupBy("chunk")).applyInArrow(
        lambda texts, replies: search.extend(texts, replies),
        FirstOccurrenceLookup.MESSAGE,
    )
    first_occurrences = search.first_owners.replies(extensions)
    deduplicated = chunks.cogroup(first_occurrences.groupBy("chunk")).applyInArrow(
        lambda texts, replies: search.cut(texts, replies),
        docs.select(
            *columns[1:],
            *(
                F.lit(None).cast("long").alias(name)
                for name in ("n_words", "n_removed")
            ),
            F.lit(None).cast("array<struct<start: long, stop: long>>").alias("repeats"),
        ).schema,
    )
    result = unnest_columns(
        deduplicated.withColumn("text", F.col("text").cast("string")),
        "text",
        *_ADDED_COLUMNS,
    )
    return result.select(
        *(quoted(name) for name in docs.columns if name.lower() not in _ADDED_COLUMNS),
        *_ADDED_COLUMNS,
    )


def _with_partition_hash(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add ``draw``, an evenly distributed partition hash that is stable across reads, and return the total bytes too."""
    rows = rows.withColumn("draw", F.xxhash64("doc_id", "text"))
    row_bytes = F.greatest(F.octet_length("text"), F.lit(_BYTES_PER_ROW))
    bytes_per_hash = rows.groupBy("draw").agg(
        F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("each")
    )
    total_bytes, max_duplicate_bytes = bytes_per_hash.selectExpr(
        "coalesce(sum(bytes), 0)", "coalesce(max(bytes - each), 0)"
    ).first()
    if max_duplicate_bytes > _TEXT_BYTES_PER_CHUNK:
        # Identical rows differ only by position, so hash that instead. Materialize to keep it stable on task retries.
        rows = materialize(
            rows.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
        )
    return rows, total_bytes


@dataclass(frozen=True)
class _AnchorSearch:
    """The three per-chunk stages of the search: index blocks, extend hits and remove duplicates."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        """The largest block length for which every window contains a whole block."""
        return (self.window + 1) // 2

    @property
    def block_hits(self) -> BlockMatchLookup:
        """The lookup that matches a chunk's blocks against the index."""
        return BlockMatchLookup.over(self.buckets)

    @property
    def first_owners(self) -> FirstOccurrenceLookup:
        """The lookup that finds the earliest document containing each full window."""
        return FirstOccurrenceLookup.over(self.buckets)

    def _starts(self, texts: pa.Table, words: TokenizedTexts, width: int) -> np.ndarray:
        return words.window_starts(
            width, texts["doc_id"].is_valid().to_numpy() & (words.counts >= self.window)
        )

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.buckets) >> 32).astype(np.int64)

    def _block_codes(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Pack each block's bucket above 32 bits of its hash. Rare false positives are discarded after extension."""
        hashes = words.window_hashes(starts, self.block)
        return self._bucket_of(hashes) << 32 | hashes.astype(np.uint32)

    def blocks(self, texts: pa.Table) -> pa.Table:
        """Build lookup messages for the chunk's fixed blocks and all its other rolling windows of block length."""
        words = TokenizedTexts.split(texts["text"])
        starts = self._starts(texts, words, self.block)
        block_keys = self._block_codes(words, starts)
        is_aligned = (starts - words.first[words.owners[starts]]) % self.block == 0
        return self.block_hits.messages(
            texts["chunk"][0], block_keys[is_aligned], block_keys
        )

    def extend(self, texts: pa.Table, replies: pa.Table) -> pa.Table:
        """Build lookup messages for the full windows around the chunk's hits, with their document ids."""
        texts = texts.select(["chunk", "doc_id", "text"]).sort_by("doc_id")
        words = TokenizedTexts.split(texts["text"])
        hits = self.block_hits.hits(replies)
        starts, is_hit = self._starts(texts, words, self.block), np.zeros(
            len(words.starts), bool
        )
        is_hit[starts[find(hits, self._block_codes(words, starts))[0]]] = True

        cumulative_hits, starts = lengths_to_offsets(is_hit), self._starts(
            texts, words, self.window
        )
        starts = starts[cumulative_hits[starts + self.block] > cumulative_hits[starts]]
        hashes, bucket_hashes = (
            words.window_hashes(starts, self.window, family=family) for family in (0, 1)
        )
        doc_ids = texts["doc_id"].fill_null(0).to_numpy()[words.owners[starts]]
        return self.first_owners.messages(
            texts["chunk"][0], self._bucket_of(bucket_hashes), hashes, doc_ids
        )

    def cut(self, texts: pa.Table, replies: pa.Table) -> pa.Table:
        """Remove the windows that occur in an earlier document from the chunk's texts."""
        words = TokenizedTexts.split(texts["text"])
        starts = self._starts(texts, words, self.window)
        doc_ids = texts["doc_id"].fill_null(0).to_numpy()
        matched, first_doc_ids = self.first_owners.look_up(
            replies, words.window_hashes(starts, self.window)
        )
        starts = starts[matched][doc_ids[words.owners[starts[matched]]] > first_doc_ids]

        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (np.diff(starts) > self.window) | (
            np.diff(words.owners[starts]) > 0
        )
        span_starts = starts[is_span_start]
        span_ends = starts[np.roll(is_span_start, -1)] + self.window
        text_indices = words.owners[span_starts]
        output_texts = texts["text"].to_pylist()
        for spans in runs(text_indices):
            output_texts[text_indices[spans.start]] = _remove_word_spans(
                words, text_indices[spans.start], span_starts[spans], span_ends[spans]
            )
        spans = pa.StructArray.from_arrays(
            [bounds - words.first[text_indices] for bounds in (span_starts, span_ends)],
            ["start", "stop"],
        )
        return pa.table(
            {
                "text": pa.array(output_texts, pa.binary()),
                "row": texts["row"],
                "n_words": words.counts,
                "n_removed": np.bincount(
                    text_indices, span_ends - span_starts, len(output_texts)
                ).astype(np.int64),
                "repeats": pa.ListArray.from_arrays(
                    np.searchsorted(text_indices, np.arange(len(output_texts) + 1)),
                    spans,
                ),
            }
        )


def _remove_word_spans(
    words: TokenizedTexts, text_idx: int, span_starts: np.ndarray, span_ends: np.ndarray
) -> bytes:
    """Return a text with the given word spans and their trailing whitespace removed."""
    keep_starts = [
        words.offsets[text_idx],
        *words.starts[span_ends[span_ends < words.first[text_idx + 1]]],
    ]
    keep_stops = [*words.starts[span_starts], words.offsets[text_idx + 1]]
    return b"".join(
        words.data[start:stop] for start, stop in zip(keep_starts, keep_stops)
    )
