"""Find words at edit distance 1 using Gram matrices of their letter counts.

An insertion changes a word's count vector by a squared distance of 1, and a substitution by 2. Each block contains
words of two consecutive lengths, so one matrix product gives all its pairwise distances, and only pairs within a
squared distance of 2 need to be verified.

Blocking on length alone would make blocks grow with the vocabulary. Since a single edit affects only one segment of a
word, each length is split into three segments, and a block contains only words that are identical outside one of them.
Oversized blocks have their segment split again. No pair is missed, and each is counted in exactly one block: the one
whose segment contains the first position at which the two words differ.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import lengths_to_offsets, concat_ranges, runs, unpack_arrays
from panelkit.runtime import broadcast_if_small, materialize, union_by_name

_NUM_SEGMENTS = 3
# Code points are bucketed into count vector columns modulo this value. Collisions preserve the distance bound per edit.
_LETTER_COLUMNS = 32
_ROWS_PER_TILE = 128
_LETTERS_PER_BATCH = 1 << 20


def _split_into_thirds(members: DataFrame) -> DataFrame:
    """Explode each row into one row per third of its ``start`` to ``stop`` segment, and add the ``block`` key."""
    boundary_sql = f"int(start + (stop - start) * ({{}}) div {_NUM_SEGMENTS})"
    segments = members.selectExpr(
        "*", f"explode(sequence(0L, {_NUM_SEGMENTS - 1}L)) AS third"
    ).selectExpr(
        "word",
        "n",
        "length",
        f"{boundary_sql.format('third')} AS start",
        f"{boundary_sql.format('third + 1')} AS stop",
    )
    block_key = F.expr(
        "xxhash64(length, start, stop, left(word, start), right(word, length - stop))"
    )
    return segments.where("start < stop").withColumn("block", block_key)


def assign_blocks(words: DataFrame, max_block_rows: int) -> DataFrame:
    """Assign words to blocks. A block can exceed ``max_block_rows`` only if its segment is a single letter."""
    members = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS length"
    )
    members = members.selectExpr("*", "0 AS start", "length AS stop")
    finalized_dfs = []
    while True:
        members = _split_into_thirds(members)
        block_sizes = members.where("stop - start > 1").groupBy("block").count()
        oversized_blocks = broadcast_if_small(
            block_sizes.where(F.col("count") > max_block_rows)
        )
        if oversized_blocks.isEmpty():
            return union_by_name([*finalized_dfs, members])
        finalized_dfs.append(members.join(oversized_blocks, "block", "anti"))
        members = materialize(members.join(oversized_blocks, "block", "semi"))


class _WordBlocks:
    """An in-memory batch of complete blocks, with the code points of all words stored in one flat array."""

    def __init__(self, rows: pa.RecordBatch):
        self.block, self.length, self.start, self.stop = (
            rows[name].to_numpy() for name in ("block", "length", "start", "stop")
        )
        self.letters = np.frombuffer(
            unpack_arrays(rows["word"])[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.sizes = pc.utf8_length(rows["word"]).to_numpy()
        self.offsets, self.is_longer = (
            lengths_to_offsets(self.sizes),
            self.sizes > self.length,
        )

    def close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per tile, the index pairs in a block whose letter counts are within a squared distance of 2.

        The first word of each pair has the block's ``length``; the second may be one letter longer.
        """
        flat_indices = (
            np.repeat(np.arange(len(self.sizes)) * _LETTER_COLUMNS, self.sizes)
            + self.letters % _LETTER_COLUMNS
        )
        counts = (
            np.bincount(
                flat_indices, minlength=len(self.sizes) * _LETTER_COLUMNS
            ).reshape(-1, _LETTER_COLUMNS)
            * 1.0
        )
        sq_norms = (counts * counts).sum(axis=1)
        block_ends = np.searchsorted(self.block, self.block, "right")
        for tile_start in range(0, len(counts), _ROWS_PER_TILE):
            rows = slice(tile_start, tile_start + _ROWS_PER_TILE)
            columns = slice(tile_start, block_ends[rows][-1])
            sq_distances = (
                sq_norms[rows, None]
                + sq_norms[columns]
                - 2 * counts[rows] @ counts[columns].T
            )
            left, right = np.add(np.nonzero(sq_distances <= 2), tile_start)
            is_candidate = (
                (left < right)
                & (right < block_ends[left])
                & ~(self.is_longer[left] & self.is_longer[right])
            )
            left = left[is_candidate]
            right = right[is_candidate]
            yield np.where(self.is_longer[left], right, left), np.where(
                self.is_longer[left], left, right
            )

    def is_one_edit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that differ by exactly one edit starting within their block's segment."""
        lengths = self.length[left]
        is_insertion = self.is_longer[right]
        positions = concat_ranges(np.zeros_like(left), lengths)
        pair_starts = lengths_to_offsets(lengths)[:-1]
        left_letters = self.letters[concat_ranges(self.offsets[left], lengths)]
        right_indices = concat_ranges(self.offsets[right], lengths)
        differs = left_letters != self.letters[right_indices]
        differs_from_end = (
            left_letters != self.letters[right_indices + is_insertion.repeat(lengths)]
        )
        first_diff = np.minimum.reduceat(
            np.where(differs, positions, lengths.repeat(lengths)), pair_starts
        )
        last_diff = np.maximum.reduceat(
            np.where(differs_from_end, positions, -1), pair_starts
        )
        edit_pos = np.minimum(first_diff, lengths - 1)
        return (
            np.where(is_insertion, last_diff < first_diff, last_diff == first_diff)
            & (self.start[left] <= edit_pos)
            & (edit_pos < self.stop[left])
        )


def _count_neighbours(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Count each word's neighbours and find the most frequent. Expects complete blocks, each sorted by count descending."""
    blocks = _WordBlocks(rows)
    n_near = np.zeros(len(rows), np.int64)
    top_neighbour = np.full(len(rows), len(rows))
    for left, right in blocks.close_pairs():
        for chunk in runs(blocks.length[left].cumsum() // _LETTERS_PER_BATCH):
            pairs = np.stack([left[chunk], right[chunk]])[
                :, blocks.is_one_edit(left[chunk], right[chunk])
            ]
            np.add.at(n_near, pairs.ravel(), 1)
            np.minimum.at(top_neighbour, pairs.ravel(), pairs[::-1].ravel())
    matched = np.flatnonzero(n_near)
    columns = [
        rows["word"].take(matched),
        n_near[matched],
        rows["word"].take(top_neighbour[matched]),
        rows["n"].take(top_neighbour[matched]),
    ]
    return pa.record_batch(columns, ["word", "n_near", "near", "near_n"])


def _search_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        block_keys = rows["block"].to_numpy()
        last_block_start = np.searchsorted(block_keys, block_keys[-1])
        same_as_next = block_keys[1:] == block_keys[:-1]
        in_multirow_block = np.append(same_as_next, False) | np.append(
            False, same_as_next
        )
        pending = [rows[last_block_start:]]
        yield _count_neighbours(
            rows[:last_block_start].filter(in_multirow_block[:last_block_start])
        )
    yield from map(_count_neighbours, pending)


def find_near_words(words: DataFrame, max_block_rows: int = 2048) -> DataFrame:
    """Find the neighbours at edit distance 1 of each distinct ``word``, given its count ``n``.

    Returns one row per word that has neighbours, with their number ``n_near``, the most frequent one ``near`` and its
    count ``near_n``. Ties are broken by code point order. Pairs are aggregated within each task and never shuffled.
    """
    members = (
        assign_blocks(words, max_block_rows)
        .repartition("block")
        .sortWithinPartitions("block", F.desc("n"), "word")
    )
    grouped = members.mapInArrow(
        _search_blocks, "word string, n_near long, near string, near_n long"
    ).groupBy("word")
    most_frequent = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best")
    return grouped.agg(F.sum("n_near").alias("n_near"), most_frequent).select(
        "word", "n_near", "best.near", "best.near_n"
    )
