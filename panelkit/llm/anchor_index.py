"""A distributed hash index for looking up the blocks and windows of text chunks.

Hashes are partitioned into buckets, and each chunk packs all data for one destination into a single row. If every
chunk wrote to every bucket, the row count would grow quadratically with the corpus, and a common passage would skew
its bucket with messages from all chunks. Instead, each chunk writes to a bounded number of bucket ranges. In each
range, a relay merges the messages of neighbouring chunks, keeps at most two copies of each hash and forwards them to
narrower ranges. Replies follow the same route in reverse.

A message's ``bucket`` is the first of the ``span`` buckets it covers, and its ``chunk`` identifies the sender.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import find, lengths_to_offsets, pack_arrays, unpack_arrays

_MOST_ADDRESSEES = 1024


@dataclass(frozen=True)
class Exchange(ABC):
    """One level of a request/reply exchange. Each message covers ``span`` buckets, a power of ``fanout``."""

    MESSAGE: ClassVar[str]
    REPLY: ClassVar[str]

    span: int
    fanout: int

    @classmethod
    def over(cls, num_buckets: int) -> Self:
        """Create the top level, which chunks write to, using the fewest levels that cover all buckets."""
        num_levels = 1
        while _MOST_ADDRESSEES**num_levels < num_buckets:
            num_levels += 1
        fanout = math.ceil(num_buckets ** (1 / num_levels))
        return cls(fanout ** (num_levels - 1), fanout)

    def replies(self, messages: DataFrame) -> DataFrame:
        """Return the replies to ``messages``, each addressed to the requesting ``chunk``."""
        if self.span == 1:
            return messages.groupBy("bucket").applyInArrow(
                lambda requests: self._answer(requests), self.REPLY
            )
        # A relay ID has the bucket range in its high 32 bits and the sender group in its low 32 bits.
        relays = messages.withColumn(
            "relay", F.expr(f"bucket << 32 | (chunk % {2**32}) div {self.fanout}")
        )
        relays = relays.groupBy("relay")
        next_level = replace(self, span=self.span // self.fanout)
        relay_replies = next_level.replies(
            relays.applyInArrow(
                lambda requests: self._pass_on(requests, next_level), self.MESSAGE
            )
        )
        cogrouped = relays.cogroup(relay_replies.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda requests, replies: self._hand_back(requests, replies, next_level),
            self.REPLY,
        )

    def _addressed(self, sender: pa.Scalar, buckets: np.ndarray) -> dict:
        """Build the address columns for the messages that cover ``buckets``, which must be sorted ascending."""
        range_ids = buckets // self.span
        range_starts = (
            range_ids[np.flatnonzero(np.diff(range_ids, prepend=-1))] * self.span
        )
        return {"bucket": range_starts, "chunk": pa.repeat(sender, len(range_starts))}

    @abstractmethod
    def _answer(self, requests: pa.Table) -> pa.Table:
        """Compute the replies to a single bucket's requests."""

    @abstractmethod
    def _pass_on(self, requests: pa.Table, next_level: Self) -> pa.Table:
        """Merge a relay's incoming requests into messages for the next level."""

    @abstractmethod
    def _hand_back(
        self, requests: pa.Table, replies: pa.Table, next_level: Self
    ) -> pa.Table:
        """Route the next level's replies back to the senders of a relay's requests."""


def _build_replies(
    requests: pa.Table, counts: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    packed = {
        name: pack_arrays(values, lengths_to_offsets(counts))
        for name, values in arrays.items()
    }
    return pa.table(
        {"chunk": requests["chunk"], "bucket": requests["bucket"], **packed}
    ).filter(counts > 0)


class BlockMatchLookup(Exchange):
    """Finds the blocks and windows of each chunk that match a fixed block occurring more than once.

    A block's code has its bucket in the high bits and 32 bits of its hash in the low bits. Single-bucket messages
    carry only the hash bits.
    """

    MESSAGE = "bucket long, chunk long, anchors binary, probes binary"
    REPLY = "chunk long, bucket long, hits binary"

    @property
    def _sent_type(self) -> type:
        return np.uint32 if self.span == 1 else np.int64

    def messages(
        self, sender: pa.Scalar, anchors: np.ndarray, windows: np.ndarray
    ) -> pa.Table:
        """Build messages with the codes of the fixed blocks in ``windows`` and of all other windows, each deduplicated."""
        anchors, (probes, counts) = np.unique_counts(anchors).values, np.unique_counts(
            windows
        )
        counts[np.searchsorted(probes, anchors)] -= 1
        address = self._addressed(sender, probes >> 32)
        payload = {"anchors": anchors, "probes": probes[counts > 0]}
        bounds = np.append(address["bucket"] << 32, np.iinfo(np.int64).max)
        packed = {
            name: pack_arrays(codes.astype(self._sent_type), codes.searchsorted(bounds))
            for name, codes in payload.items()
        }
        return pa.table(address | packed)

    def hits(self, replies: pa.Table) -> np.ndarray:
        """Return the codes in ``replies``, sorted ascending."""
        codes, offsets = unpack_arrays(replies["hits"], self._sent_type)
        if self.span == 1:
            codes = (
                np.repeat(replies["bucket"].to_numpy(), np.diff(offsets)) << 32 | codes
            )
        return np.sort(codes)

    def _codes(self, requests: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            unpack_arrays(requests[name], self._sent_type)
            for name in ("anchors", "probes")
        ]

    def _answer(self, requests: pa.Table) -> pa.Table:
        (anchors, _), (probes, _) = unpacked = self._codes(requests)
        index = np.unique_all(anchors)
        probe_hits, anchor_indices = find(index.values, probes)
        is_repeated = index.counts > 1
        is_repeated[anchor_indices] = True
        return self._report(
            requests,
            unpacked,
            [np.flatnonzero(is_repeated[index.inverse_indices]), probe_hits],
        )

    def _pass_on(self, requests: pa.Table, next_level: Self) -> pa.Table:
        (anchors, _), (probes, _) = self._codes(requests)
        return next_level.messages(
            requests["relay"][0], anchors, np.concatenate([anchors, probes])
        )

    def _hand_back(
        self, requests: pa.Table, replies: pa.Table, next_level: Self
    ) -> pa.Table:
        hits = next_level.hits(replies)
        unpacked = self._codes(requests)
        return self._report(
            requests, unpacked, [find(hits, codes)[0] for codes, _ in unpacked]
        )

    @staticmethod
    def _report(
        requests: pa.Table,
        unpacked: list[tuple[np.ndarray, np.ndarray]],
        hit_indices: list[np.ndarray],
    ) -> pa.Table:
        """Build replies that return the anchor and probe codes at ``hit_indices`` to their senders."""
        senders = np.concatenate(
            [
                offsets.searchsorted(idx, "right") - 1
                for (_, offsets), idx in zip(unpacked, hit_indices)
            ]
        )
        hits = np.concatenate(
            [codes[idx] for (codes, _), idx in zip(unpacked, hit_indices)]
        )[senders.argsort(kind="stable")]
        return _build_replies(
            requests, np.bincount(senders, minlength=len(requests)), hits=hits
        )


class FirstOccurrenceLookup(Exchange):
    """Finds the windows of each chunk that first occur in an earlier document, along with that document."""

    MESSAGE = "bucket long, chunk long, buckets binary, hashes binary, owners binary"
    REPLY = "chunk long, bucket long, hashes binary, owners binary"

    def messages(
        self,
        sender: pa.Scalar,
        buckets: np.ndarray,
        hashes: np.ndarray,
        doc_ids: np.ndarray,
    ) -> pa.Table:
        """Build messages with only the first and last document of each hash. Inputs must be sorted by ``doc_ids``."""
        is_first_or_last = np.zeros(len(hashes), bool)
        is_first_or_last[np.unique(hashes, return_index=True)[1]] = True
        is_first_or_last[::-1][np.unique(hashes[::-1], return_index=True)[1]] = True
        selected = np.flatnonzero(is_first_or_last)[
            np.argsort(buckets[is_first_or_last], kind="stable")
        ]
        address = self._addressed(sender, buckets[selected])
        offsets = np.append(
            np.searchsorted(buckets[selected], address["bucket"]), len(selected)
        )
        # Only relays need the individual buckets within a message's range.
        packed_buckets = (
            pack_arrays(buckets[selected], offsets)
            if self.span > 1
            else pa.nulls(len(offsets) - 1, pa.binary())
        )
        packed = {
            "hashes": pack_arrays(hashes[selected], offsets),
            "owners": pack_arrays(doc_ids[selected], offsets),
        }
        return pa.table({**address, "buckets": packed_buckets, **packed})

    @staticmethod
    def look_up(replies: pa.Table, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` found in ``replies``, and the first document containing each."""
        reply_hashes = unpack_arrays(replies["hashes"], np.uint64)[0]
        doc_ids = unpack_arrays(replies["owners"], np.int64)[0]
        order = np.argsort(reply_hashes)
        matched, positions = find(reply_hashes[order], hashes)
        return matched, doc_ids[order[positions]]

    def _answer(self, requests: pa.Table) -> pa.Table:
        (hashes, offsets), doc_ids = (
            unpack_arrays(requests["hashes"], np.uint64),
            unpack_arrays(requests["owners"], np.int64)[0],
        )
        unique_hashes, inverse = np.unique_inverse(hashes)
        first_docs = np.full(len(unique_hashes), np.iinfo(np.int64).max)
        np.minimum.at(first_docs, inverse, doc_ids)
        duplicates = np.flatnonzero(doc_ids > first_docs[inverse])
        return _build_replies(
            requests,
            np.diff(duplicates.searchsorted(offsets)),
            hashes=hashes[duplicates],
            owners=first_docs[inverse[duplicates]],
        )

    def _pass_on(self, requests: pa.Table, next_level: Self) -> pa.Table:
        buckets, doc_ids = (
            unpack_arrays(requests[name], np.int64)[0] for name in ("buckets", "owners")
        )
        hashes = unpack_arrays(requests["hashes"], np.uint64)[0]
        order = np.argsort(doc_ids)
        return next_level.messages(
            requests["relay"][0], buckets[order], hashes[order], doc_ids[order]
        )

    def _hand_back(
        self, requests: pa.Table, replies: pa.Table, next_level: Self
    ) -> pa.Table:
        hashes, offsets = unpack_arrays(requests["hashes"], np.uint64)
        matched, doc_ids = next_level.look_up(replies, hashes)
        return _build_replies(
            requests,
            np.diff(matched.searchsorted(offsets)),
            hashes=hashes[matched],
            owners=doc_ids,
        )
