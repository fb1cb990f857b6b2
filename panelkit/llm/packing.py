"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Packing is solved as a cutting-stock problem on the histogram of chunk lengths alone. Spark then ranks the chunks of
each length, and a chunk's rank determines its pattern and sequence.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from panelkit.llm.batches import (
    rebatch_by_bytes,
    lengths_to_offsets,
    pack_arrays,
    concat_ranges,
    text_bytes,
)
from panelkit.llm.cutting_stock import solve_cutting_stock
from panelkit.llm.frames import nest_columns, unnest_columns
from panelkit.llm.tokens import Encoder
from panelkit.operators.ordering import with_running_aggregates
from panelkit.runtime import materialize, create_small_df


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize each ``text`` and split it every ``capacity`` tokens, so documents that fit in a sequence stay intact.

    Returns one row per chunk: ``doc_id``, the chunk's ``start`` offset within the document's ``doc_tokens`` tokens,
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only the end-of-text
    token. Rows with null or duplicate ids are chunked like any other. Other columns are ignored.
    """

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            token_ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            start = capacity * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_offsets = np.append(offsets[doc_idx] + start, len(token_ids))
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_idx),
                    start,
                    np.diff(chunk_offsets),
                    pack_arrays(token_ids.astype("<u4"), chunk_offsets),
                    token_counts[doc_idx],
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = 2048, max_length_buckets: int = 512
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to chunks with ``doc_id``, ``start`` and ``length``.

    For planning, lengths are rounded up into at most ``max_length_buckets`` buckets, which by default adds an average
    of 1.5 padding tokens per chunk. Duplicate chunks, such as those of a duplicate document, each get their own slot.
    Ties on the three input columns are broken by a hash of the other atomic-typed columns. Existing ``sequence_id`` and
    ``offset`` columns are overwritten, and empty input gives empty output. Raises ``ValueError`` if a length is null or
    outside the range 1 to ``capacity``.
    """
    bucket_width = math.ceil(capacity / max_length_buckets)
    scaled_capacity = capacity // bucket_width
    size = F.when(
        F.col("length").between(1, capacity),
        F.least(F.ceil(F.col("length") / bucket_width), F.lit(scaled_capacity)),
    )
    bucketed = materialize(chunks.select(size.alias("size"), nest_columns(chunks)))
    histogram = bucketed.groupBy("size").count().toArrow().sort_by("size")
    if histogram["size"].null_count:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    rank_ranges = _assign_ranks_to_patterns(
        histogram["size"].to_numpy(), histogram["count"].to_numpy(), scaled_capacity
    )
    # This table stays small: there are at most a few patterns per length bucket, regardless of the number of chunks.
    rank_ranges = create_small_df(
        chunks.sparkSession,
        rank_ranges,
        "kind long, after long, through long, first long, each long",
    )

    content_hash = F.xxhash64(
        *(
            F.col("row")[field.name]
            for field in chunks.schema
            if isinstance(field.dataType, AtomicType)
        )
    )
    order_by = ["row.doc_id", "row.start", "row.length", content_hash]
    ranked = with_running_aggregates(
        bucketed, order_by, ["size"], sums={"rank": F.lit(1)}
    )
    rank = F.col("rank")
    join_condition = (
        (F.col("size") == F.col("kind"))
        & (rank > F.col("after"))
        & (rank <= F.col("through"))
    )
    assigned = ranked.join(F.broadcast(rank_ranges), join_condition)
    assigned = assigned.withColumn(
        "sequence_id", F.expr("first + (rank - after - 1) div each")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), rank)
    offset = F.sum("row.length").over(sequence_window) - F.col("row.length")
    return unnest_columns(
        assigned.withColumn("offset", offset), "sequence_id", "offset"
    )


def _assign_ranks_to_patterns(
    sizes: np.ndarray, demand: np.ndarray, scaled_capacity: int
) -> list[dict]:
    """Return the range of chunk ranks assigned to each pattern, per chunk size.

    A pattern's sequence ids start at ``first``, and every one of its sequences holds ``each`` chunks of that size.
    """
    patterns, pattern_counts = solve_cutting_stock(sizes, demand, scaled_capacity)
    chunk_counts = patterns * pattern_counts[:, None]
    first_sequence_ids = lengths_to_offsets(pattern_counts)
    end_ranks = chunk_counts.cumsum(axis=0)
    return [
        {
            "kind": sizes[size_idx],
            "after": end_ranks[pattern_idx, size_idx]
            - chunk_counts[pattern_idx, size_idx],
            "through": end_ranks[pattern_idx, size_idx],
            "first": first_sequence_ids[pattern_idx],
            "each": patterns[pattern_idx, size_idx],
        }
        for pattern_idx, size_idx in np.argwhere(patterns)
    ]


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Chunk documents, assign the chunks to sequences, and assemble the padded sequences.

    Assignment uses only a hash of each chunk's token ids, and the texts are then tokenized a second time. This is
    cheaper than carrying the token ids through the checkpoints and sorts of the assignment step.
    """
    chunk_key = F.struct("doc_id", "start", F.xxhash64("ids")).alias("piece")
    assignments = assign_chunks_to_sequences(
        chunk_documents(docs, encoder, capacity).select(
            "doc_id", "start", "length", chunk_key
        ),
        capacity,
    )
    chunk_tokens = (
        chunk_documents(docs, encoder, capacity)
        .select(chunk_key, "ids")
        .repartition("piece")
        .dropDuplicates(["piece"])
    )
    return assemble_sequences(chunk_tokens.join(assignments, "piece"), capacity, pad_id)
