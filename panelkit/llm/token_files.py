"""A compressed file format for the token ids of a corpus.

A corpus is a directory with three parts:

- ``segments``: Parquet rows of whole documents in ``doc_id`` order. ``payload`` holds their token ids, encoded with a
  shared Huffman code. ``checkpoints`` holds the bit offset of each block of ids, so blocks can be decoded independently.
- ``index``: each segment's ``first_token``, the total number of tokens in all preceding segments.
- ``code.json``: the block size and each token id's code length. It is written last and acts as the success marker.
"""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.batches import (
    rebatch_by_bytes,
    lengths_to_offsets,
    pack_arrays,
    text_bytes,
    unpack_arrays,
)
from panelkit.llm.frames import staging, write_compact
from panelkit.llm.huffman import HuffmanCode
from panelkit.llm.tokens import Encoder
from panelkit.operators.ordering import with_running_aggregates
from panelkit.runtime import broadcast_if_small
from panelkit.sources import files

_ID_BYTES_PER_SEGMENT = 1 << 20
_SEGMENT_SCHEMA = "n_tokens long, doc_ids array<long>, doc_lengths array<long>, checkpoints array<long>, payload binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    max_bits: int = 18,
    block_size: int = 256,
) -> None:
    """Tokenize every ``text`` and write the token ids, in ascending ``doc_id`` order, to the new directory ``path``.

    The Huffman code is built from corpus-wide token counts, with at most ``max_bits`` bits per id. Every row is
    written, including duplicates. A null or empty text is encoded as just the end-of-document id. Rows with a null
    ``doc_id`` sort last, and ties are broken by a content hash. Other columns are ignored. An empty table gives an
    empty corpus. Each text is tokenized whole, whatever its length, using arrays several times its size.
    """
    spark = docs.sparkSession

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pack_arrays(*encoder.encode(batch["text"])),
                }
            )

    with staging(spark) as stage:
        texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
        tokenized = stage(texts.mapInArrow(tokenize_batches, "doc_id long, ids binary"))
        huffman_code = HuffmanCode.from_counts(
            _count_token_ids(tokenized, encoder.id_type, encoder.id_limit), max_bits
        )
        write_compact(
            _encode_segments(tokenized, encoder.id_type, huffman_code, block_size),
            f"{path}/segments",
            "uncompressed",
        )
    segment_sizes = _read_segments(spark, path).select("segment", "n_tokens")
    running_totals = with_running_aggregates(
        segment_sizes, ["segment"], sums={"through": F.col("n_tokens")}
    )
    running_totals.selectExpr(
        "segment", "through - n_tokens AS first_token"
    ).write.parquet(f"{path}/index")
    files.write_text(
        spark,
        f"{path}/code.json",
        json.dumps({"block": block_size, "lengths": huffman_code.lengths.tolist()}),
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    header = json.loads(files.read_text(spark, f"{path}/code.json"))
    huffman_code = HuffmanCode(np.array(header["lengths"]))
    block_size = header["block"]

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_token, doc_ids, doc_lengths, checkpoints, payload in zip(
                *batch.columns
            ):
                token_ids = huffman_code.decode(
                    payload.as_py(), checkpoints.values.to_numpy(), block_size
                ).astype("<u4", order="C")
                offsets = lengths_to_offsets(doc_lengths.values.to_numpy())
                columns = [
                    doc_ids.values,
                    first_token.as_py() + offsets[:-1],
                    doc_lengths.values,
                    pack_arrays(token_ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.schema("segment long, first_token long").parquet(f"{path}/index")
    segments = _read_segments(spark, path).join(broadcast_if_small(index), "segment")
    decoder_input = segments.select(
        "first_token", "doc_ids", "doc_lengths", "checkpoints", "payload"
    )
    return decoder_input.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, segment long").parquet(
        f"{path}/segments"
    )


def _count_token_ids(
    tokenized: DataFrame, id_type: np.dtype, id_limit: int
) -> np.ndarray:
    """Count the occurrences of each token id. Each task emits, and the driver collects, at most one row per id."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for batch in rebatch_by_bytes(batches, "ids"):
            counts += np.bincount(
                unpack_arrays(batch["ids"], id_type)[0], minlength=id_limit
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(id_limit, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_segments(
    tokenized: DataFrame, id_type: np.dtype, huffman_code: HuffmanCode, block_size: int
) -> DataFrame:
    """Sort the documents and encode them into segments. ``segment`` ids follow document order but may have gaps."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "ids", _ID_BYTES_PER_SEGMENT):
            token_ids, offsets = unpack_arrays(batch["ids"], id_type)
            payload, checkpoints = huffman_code.encode(token_ids, block_size)
            list_columns = {
                "doc_ids": batch["doc_id"],
                "doc_lengths": np.diff(offsets),
                "checkpoints": checkpoints,
            }
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            yield pa.record_batch(
                {"n_tokens": [len(token_ids)], **list_columns, "payload": [payload]}
            )

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("ids")]
    sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_docs.mapInArrow(encode_batches, _SEGMENT_SCHEMA).withColumn(
        "segment", F.monotonically_increasing_id()
    )
