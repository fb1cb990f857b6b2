"""Canonical, length-limited Huffman coding with independently decodable blocks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from panelkit.llm.batches import lengths_to_offsets

# A code plus a bit offset of up to 7 within its first byte must fit in a single 32-bit read.
MAX_CODE_LENGTH = 25


@dataclass(frozen=True, eq=False)
class HuffmanCode:
    """A canonical Huffman code in which symbol ``i`` has ``lengths[i]`` bits. A length of 0 marks an unused symbol.

    Codes are assigned in order of length and then symbol, so only the lengths need to be serialized.
    """

    lengths: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> HuffmanCode:
        """Build the optimal code of at most ``max_bits`` bits using package-merge (Larmore and Hirschberg, 1990)."""
        symbols = np.flatnonzero(counts)
        if not max(1, (len(symbols) - 1).bit_length()) <= max_bits <= MAX_CODE_LENGTH:
            raise ValueError(
                f"max_bits must suffice for {len(symbols)} symbols and be at most {MAX_CODE_LENGTH}"
            )
        symbols = symbols[np.argsort(counts[symbols], kind="stable")]
        levels, packages = [], np.empty(0, np.int64)
        for _ in range(max_bits):
            weights = np.concatenate([counts[symbols], packages])
            order = np.argsort(weights, kind="stable")
            levels.append(order < len(symbols))
            packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

        lengths = np.zeros(len(counts), np.int64)
        num_selected = max(2 * len(symbols) - 2, len(symbols))
        for is_symbol in reversed(levels):
            num_leaves = int(is_symbol[:num_selected].sum())
            lengths[symbols[:num_leaves]] += 1
            num_selected = 2 * (num_selected - num_leaves)
        return cls(lengths)

    @cached_property
    def _symbols(self) -> np.ndarray:
        symbols = np.flatnonzero(self.lengths)
        return symbols[np.argsort(self.lengths[symbols], kind="stable")]

    @cached_property
    def codes(self) -> np.ndarray:
        """The code for each symbol, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._symbols] = lengths_to_offsets(
            1 << (32 - self.lengths[self._symbols])
        )[:-1]
        return codes << 32

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding lookup table, which maps the next ``lengths.max()`` bits to ``symbol << 5 | code_length``."""
        lengths = self.lengths[self._symbols]
        return np.repeat(
            (self._symbols << 5 | lengths).astype(np.uint32),
            1 << (lengths.max() - lengths),
        )

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty symbol array MSB-first, returning the payload and the bit offset of each block."""
        offsets = lengths_to_offsets(self.lengths[symbols])
        codes = self.codes[symbols]
        # Every 32-bit word, except possibly the last, contains the start of a code, which may spill into the next word.
        word_starts = np.flatnonzero(np.diff(offsets[:-1] >> 5, prepend=-1))
        word_pairs = np.add.reduceat(
            codes >> (offsets[:-1] & 31).astype(np.uint64), word_starts
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            offsets[:-1:block_size],
        )

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of ``block_size`` symbols per bit offset, in lockstep. Symbols past the end are arbitrary."""
        padded = payload + bytes(4 * block_size + 4)
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        offsets = block_offsets.astype(np.int64)
        unused_bits = 32 - int(self.lengths.max())
        entries = np.empty((block_size, len(offsets)), np.uint32)
        for row in entries:
            self._table.take(
                lookahead[offsets >> 3]
                << (offsets & 7).astype(np.uint32)
                >> unused_bits,
                out=row,
                mode="clip",
            )
            offsets += row & 31
        return entries.T >> 5
