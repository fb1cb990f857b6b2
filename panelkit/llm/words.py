"""Vectorized word tokenization and 64-bit hashing of words and n-grams, without allocating a string per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.llm.batches import lengths_to_offsets, concat_ranges, unpack_arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Lookup tables that flag which byte values can be part of a word.
_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(
    byte >= 128 or bytes([byte]).isalnum() for byte in range(256)
)

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8, as ``TokenizedTexts.normalised`` requires."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is several times faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


@dataclass(frozen=True, eq=False)
class TokenizedTexts:
    """Texts concatenated in ``data`` and delimited by ``offsets``. Word ``i`` is ``data[starts[i]:stops[i]]``."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False
    ) -> TokenizedTexts:
        """Tokenize on ASCII whitespace."""
        data, offsets = unpack_arrays(texts)
        return cls._of(
            data.tobytes().lower() if lower_ascii else data.tobytes(),
            offsets,
            _NON_SPACE_TABLE,
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercased runs of Unicode letters and digits, preserving character positions."""
        data, offsets = unpack_arrays(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
            )
        )
        return cls._of(data.tobytes(), offsets, _ALPHANUMERIC_TABLE)

    @classmethod
    def _of(
        cls, data: bytes, offsets: np.ndarray, word_byte_table: bytes
    ) -> TokenizedTexts:
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        return cls(
            data,
            offsets,
            np.flatnonzero(in_word & ~continues_word[:-1]),
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        )

    @cached_property
    def first(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _cells(self) -> np.ndarray:
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))

    def _read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._cells[positions] & _PREFIX_BYTE_MASKS[lengths.clip(max=8)]

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes of each word. ``length`` must be at most 7."""
        return mix_hash(
            self._read(self.starts, (self.stops - self.starts).clip(max=length))
            | np.uint64(length << 56)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each full word, computed in 8-byte chunks."""
        lengths = self.stops - self.starts
        hashes = mix_hash(self._read(self.starts, lengths)) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            chunk_counts = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, chunk_counts)
            byte_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
            tail_chunks = self._read(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            )
            tail_chunks = mix_hash(
                tail_chunks + byte_offsets.astype(np.uint64) * np.uint64(_GOLDEN)
            )
            hashes[long_words] += np.add.reduceat(
                tail_chunks, lengths_to_offsets(chunk_counts)[:-1]
            )
        return mix_hash(hashes)

    def window_starts(
        self, width: int, text_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return the start index of every ``width``-word window within each text selected by ``text_mask``."""
        return concat_ranges(
            self.first[:-1], (self.counts - width + 1).clip(min=0) * text_mask
        )

    def window_hashes(
        self, starts: np.ndarray, width: np.ndarray | int, family: int = 0
    ) -> np.ndarray:
        """Compute a rolling polynomial hash of ``width`` words from each start. ``family`` selects the base."""
        base = pow(_GOLDEN, 2 * family + 1, 1 << 64)
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(num_words, base, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        inverse_powers = np.full(num_words, pow(base, -1, 1 << 64), np.uint64).cumprod()
        return mix_hash(
            (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
        )

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)

    def characters(self, first: int, last: int) -> tuple[int, int]:
        """Return the span of words ``first`` through ``last`` as code point offsets within their text."""
        byte_offsets = np.array(
            [self.offsets[self.owners[first]], self.starts[first], self.stops[last]]
        )
        text_start, start, stop = (
            byte_offsets - np.searchsorted(self._continuations, byte_offsets)
        ).tolist()
        return start - text_start, stop - text_start
