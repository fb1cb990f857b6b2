"""Text fingerprints based on content-defined chunking, used to measure how much of one text another contains.

A rolling gear hash is computed over the bytes, and a chunk ends where the top bits of the hash are zero. Boundaries
therefore depend on the content, and an insertion only changes nearby chunks. As in FastCDC (Xia et al., 2016), the
boundary condition is stricter before the target chunk size and looser after it, which keeps sizes close to the target.
"""

import base64
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelkit.llm.batches import map_texts, text_bytes, unpack_arrays
from panelkit.llm.words import mix_hash

_GEAR_BITS = 16
GEAR_TABLE = mix_hash(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_LENGTH_MASK = np.uint64(0xFFFF)


@dataclass(frozen=True)
class Chunker:
    """Splits text into content-defined chunks with a target size of ``2 ** bits`` bytes.

    Chunks range from a quarter of the target size to four times the target size; a text's last chunk may be shorter.
    ``normalisation`` is the number of bits added to the boundary mask before the target size and removed after it.
    """

    bits: int = 6
    normalisation: int = 1

    def __post_init__(self):
        if not (
            2 <= self.bits <= 13 and 0 <= self.normalisation <= min(3, self.bits - 1)
        ):
            raise ValueError(
                "bits must be from 2 to 13, and normalisation from 0 to 3 and below bits"
            )

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Return the start offset of each chunk in the concatenated texts, followed by the final end offset."""
        hashes = GEAR_TABLE[data]
        # Reset the hash at each text boundary so that identical texts are chunked identically regardless of position.
        for span in (1, 2, 4, 8):
            shifted = hashes[:-span] << span
            cross_text_idx = (offsets[:, None] - np.arange(1, span + 1)).ravel()
            shifted[
                cross_text_idx[(cross_text_idx >= 0) & (cross_text_idx < len(shifted))]
            ] = 0
            hashes[span:] += shifted
        find_strict, find_loose = (
            (hashes >> (_GEAR_BITS - self.bits - extra_bits) == 0).tobytes().find
            for extra_bits in (self.normalisation, -self.normalisation)
        )
        target_size, cuts, start = 1 << self.bits, [0], 0
        min_size = target_size // 4
        max_size = 4 * target_size
        for end in offsets[1:].tolist():
            while start < end:
                cut = (
                    find_strict(1, start + min_size - 1, start + target_size) + 1
                    or find_loose(1, start + target_size, start + max_size) + 1
                )
                start = min(cut or start + max_size, end)
                cuts.append(start)
        return cuts

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return each text's sorted, distinct chunks as Base64, each packed as a 48-bit hash then a 16-bit length."""
        data, offsets = unpack_arrays(texts)
        cuts = self.boundaries(data, offsets)
        content = data.tobytes()
        digests = np.array(
            [xxh3_64_intdigest(content[start:stop]) for start, stop in pairwise(cuts)],
            np.uint64,
        )
        chunks = (digests & ~_LENGTH_MASK | np.diff(cuts).astype(np.uint64)).astype(
            "<u8"
        )
        chunk_sets = (
            np.unique_counts(chunks[start:stop]).values
            for start, stop in pairwise(np.searchsorted(cuts, offsets))
        )
        return pa.array(
            [base64.b64encode(chunk_set.tobytes()) for chunk_set in chunk_sets],
            pa.string(),
        )


def fingerprint(text: Column | str, chunker: Chunker = Chunker()) -> Column:
    """Compute a string fingerprint of the full text, whatever its length. Null or empty text gives an empty string.

    The result depends only on the text: duplicate rows get identical fingerprints, other columns are ignored, and
    empty input produces empty output. A task needs several times the size of the text in memory.
    """
    return map_texts(chunker.fingerprints, "string", text_bytes(text))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Compute the length-weighted fraction of distinct chunks in fingerprint ``query`` that are also in ``reference``.

    Null is treated as empty. An empty query scores 1 against an empty reference, as identical texts do, and 0 otherwise.
    """

    def compute_ratios(queries: pa.Array, references: pa.Array) -> pa.Array:
        return pa.array(
            [
                _containment_ratio(q.as_py(), ref.as_py())
                for q, ref in zip(queries, references)
            ],
            pa.float64(),
        )

    return F.arrow_udf(compute_ratios, "double")(query, reference)


def _containment_ratio(query: str | None, reference: str | None) -> float:
    if not query:
        return float(not reference)
    query_chunks, ref_chunks = (
        np.frombuffer(base64.b64decode(encoded or ""), "<u8")
        for encoded in (query, reference)
    )
    shared_chunks = np.intersect1d(query_chunks, ref_chunks, assume_unique=True)
    return float(
        (shared_chunks & _LENGTH_MASK).sum() / (query_chunks & _LENGTH_MASK).sum()
    )
