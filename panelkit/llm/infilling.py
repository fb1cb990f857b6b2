"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), implemented as an in-place byte rotation.

A text is split at two token boundaries into prefix, middle and suffix, and a sentinel is inserted before each. Either
training format is then produced by swapping two adjacent blocks with the three-reversal rotation algorithm:

    psm    <P>prefix [<M>middle] [<S>suffix]    becomes    <P>prefix<S>suffix<M>middle
    spm    [<P>prefix<M>middle] [<S>suffix]     becomes    <S>suffix<P>prefix<M>middle

Applying the inverse rotation and removing the sentinels restores the original text byte for byte.
"""

import hashlib
import struct
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import steps, text_bytes
from panelkit.llm.frames import nest_columns, unnest_columns

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_BYTES_PER_SWAP = 1 << 16
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_UTF8_START_BYTE = bytes(byte & 0xC0 != 0x80 for byte in range(256))
_EXAMPLE_TYPE = pa.struct(
    {"text": pa.binary(), "n_tokens": pa.int64(), "form": pa.string()}
    | dict.fromkeys(("prefix_chars", "middle_chars"), pa.int64())
)


def _reverse(buffer: bytearray, start: int, stop: int) -> None:
    """Reverse ``buffer[start:stop]`` in place by swapping bounded-size chunks from both ends."""
    while size := min((stop - start) // 2, _BYTES_PER_SWAP):
        head = slice(start, start + size)
        tail = slice(stop - size, stop)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, stop = head.stop, tail.start


def rotate(buffer: bytearray, start: int, pivot: int, stop: int) -> None:
    """Swap ``buffer[start:pivot]`` with ``buffer[pivot:stop]`` in place."""
    _reverse(buffer, start, pivot)
    _reverse(buffer, pivot, stop)
    _reverse(buffer, start, stop)


class Sentinels(NamedTuple):
    """The sentinel tokens inserted before the prefix, middle and suffix."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of texts are transformed, and ``suffix_first_percent`` of those use the ``spm`` format.

    A token is a run of ASCII letters or any other single character. The split points and the format are derived from
    the SHA-256 of ``<seed>:<doc_id>``, so they are deterministic across runs. Use a different seed for each epoch.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: Sentinels = Sentinels()

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("Percentages must be from 0 to 100")
        # Reject overlapping sentinels: one plus its adjacent text could form another, making the output irreversible.
        for (i, left), (j, right) in product(enumerate(self.sentinels), repeat=2):
            overlaps = any(
                right.startswith(left[start:]) for start in range(1, len(left))
            )
            if overlaps or (i != j and left in right):
                raise ValueError(
                    "No sentinel may contain another, or end as one begins"
                )

    @property
    def _marks(self) -> list[bytes]:
        return [sentinel.encode() for sentinel in self.sentinels]

    def transform(
        self, doc_id: str, text: bytes
    ) -> tuple[bytes, int, str, int | None, int | None]:
        """Apply FIM and return the output, token count, format, and prefix and middle lengths in code points."""
        is_letter, is_char_start = (
            np.frombuffer(text.translate(table), bool)
            for table in (_IS_LETTER, _IS_UTF8_START_BYTE)
        )
        is_boundary = np.append(is_char_start, True)
        is_boundary[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
        boundaries = np.flatnonzero(is_boundary)
        sentinels = self._marks
        *split_hashes, sample_hash, form_hash = struct.unpack_from(
            ">4I", hashlib.sha256(f"{self.seed}:{doc_id}".encode()).digest()
        )
        if (
            not text
            or sample_hash % 100 >= self.percent
            or any(sentinel in text for sentinel in sentinels)
        ):
            return text, len(boundaries) - 1, PLAIN, None, None

        middle_start, suffix_start = sorted(
            int(boundaries[split_hash % len(boundaries)]) for split_hash in split_hashes
        )
        buffer = bytearray(text)
        for offset, sentinel in zip(
            (suffix_start, middle_start, 0), reversed(sentinels)
        ):
            buffer[offset:offset] = sentinel
        form = (
            SUFFIX_FIRST
            if form_hash % 100 < self.suffix_first_percent
            else PREFIX_FIRST
        )
        start = 0 if form == SUFFIX_FIRST else len(sentinels[0]) + middle_start
        rotate(
            buffer,
            start,
            len(sentinels[0]) + len(sentinels[1]) + suffix_start,
            len(buffer),
        )
        lengths = np.count_nonzero(is_char_start[:middle_start]), np.count_nonzero(
            is_char_start[middle_start:suffix_start]
        )
        return buffer, len(boundaries) - 1, form, *lengths

    def restore(self, output: bytes, form: str | None) -> bytes | None:
        """Return the original text, or None if ``output`` does not match the given format."""
        if form == PLAIN:
            return output
        sentinels = self._marks
        prefix_pos, middle_pos, suffix_pos = map(output.find, sentinels)
        is_valid_order = {
            PREFIX_FIRST: 0 == prefix_pos < suffix_pos < middle_pos,
            SUFFIX_FIRST: 0 == suffix_pos < prefix_pos < middle_pos,
        }
        if not is_valid_order.get(form):
            return None
        buffer = bytearray(output)
        rotate(
            buffer,
            suffix_pos,
            middle_pos if form == PREFIX_FIRST else prefix_pos,
            len(buffer),
        )
        for offset, sentinel in reversed(
            [(buffer.index(sentinel), sentinel) for sentinel in sentinels]
        ):
            del buffer[offset : offset + len(sentinel)]
        return buffer


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to ``text`` and add the ``n_tokens``, ``form``, ``prefix_chars`` and ``middle_chars`` columns.

    A text stays ``plain``, with null lengths, if it is not sampled, is empty or contains a sentinel. Null texts become
    empty, and null IDs are hashed as empty strings. Rows are processed independently without a shuffle, so duplicate
    rows give identical results and empty input produces empty output. Texts of any length are processed in full, using
    up to about 12x their size in memory. Other columns are preserved unless an added column has the same name.
    """

    def transform_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        chunks = (
            map(config.transform, doc_ids[rows].to_pylist(), texts[rows].to_pylist())
            for rows in steps(texts)
        )
        return pa.concat_arrays(
            [pa.array(list(chunk), _EXAMPLE_TYPE) for chunk in chunks]
        )

    return_type = "struct<text: binary, n_tokens: long, form: string, prefix_chars: long, middle_chars: long>"
    # Mark the UDF as nondeterministic so that the optimizer does not duplicate the call for each derived column.
    example = F.arrow_udf(transform_batch, return_type).asNondeterministic()(
        F.concat_ws("", "doc_id"), text_bytes()
    )
    examples = docs.select(
        nest_columns(docs, without="text"), example.alias("example")
    ).select("row", "example.*")
    return unnest_columns(
        examples.withColumn("text", F.col("text").cast("string")), *_EXAMPLE_TYPE.names
    )


def restore_original_text(
    output: Column | str,
    form: Column | str,
    config: InfillingConfig = InfillingConfig(),
) -> Column:
    """Invert ``fill_in_middle``, returning the original text or null if ``output`` does not match the given format."""

    def restore_batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        chunks = (
            map(config.restore, outputs[rows].to_pylist(), forms[rows].to_pylist())
            for rows in steps(outputs)
        )
        return pa.concat_arrays(
            [pa.array(list(chunk), pa.binary()) for chunk in chunks]
        )

    return F.arrow_udf(restore_batch, "binary")(text_bytes(output), form).cast("string")
