"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from panelkit.llm.batches import lengths_to_offsets

# Each cache entry stores the word and its ids, plus about 120 bytes of overhead.
_CACHE_BYTES, _BYTES_PER_ENTRY = 200 << 20, 120
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_CLOSING_PUNCTUATION = ".,;:!?"

# Step configs in tokenizer file format. These normalisers use no context across whitespace or beyond a Latin letter.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# These pre-tokenizers drop whitespace, keep runs of letters intact and split off trailing punctuation.
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# This pre-tokenizer only maps each piece to its byte-level representation.
_BYTE_LEVEL_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def _flatten_steps(config: dict | None) -> list[dict]:
    """Flatten a normaliser or pre-tokenizer config into an ordered list of steps."""
    if config and config["type"] == "Sequence":
        children = config.get("normalizers", []) + config.get("pretokenizers", [])
        return [step for child in children for step in _flatten_steps(child)]
    return [config] if config else []


def _all_steps_known(steps: list[dict], known_steps: tuple[dict, ...]) -> bool:
    return all(
        any(step | known_step == step for known_step in known_steps) for step in steps
    )


def _is_word_separable(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""
    pre_tokenizers = _flatten_steps(definition["pre_tokenizer"])
    return (
        bool(pre_tokenizers)
        and _all_steps_known(
            _flatten_steps(definition["normalizer"]), _LOCAL_NORMALISERS
        )
        and _all_steps_known(pre_tokenizers[:1], _WORD_PRE_TOKENIZERS)
        and _all_steps_known(pre_tokenizers[1:], _BYTE_LEVEL_PRE_TOKENIZERS)
        and not definition["model"].get("dropout")
        and not any(
            re.search(r"\s", token["content"]) for token in definition["added_tokens"]
        )
    )


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter to its normalised, pre-tokenized form for a word-separable tokenizer.

    The mapping is empty if an added token could match inside a run of letters.
    """
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(token[0].isalpha() for token in added_tokens):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    return {
        ord(letter): pieces[0]
        for letter in _LATIN_LETTERS
        if len(pieces := pre_tokenize(letter)) == 1
    }


class _WordCache(dict):
    """Cache of packed token ids by word, cleared when it exceeds the size limit."""

    def __init__(self, tokenizer: Tokenizer, type_code: str, by_word: bool):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._type_code = type_code
        self._size = 0
        self._spellings = _build_letter_mapping(tokenizer) if by_word else {}
        letters = "".join(map(chr, self._spellings))
        self._plain_word = re.compile(
            f"([{letters}]+)([{_CLOSING_PUNCTUATION}]*)" if letters else "(?!)"
        )

    def __missing__(self, word: bytes) -> bytes:
        if self._size > _CACHE_BYTES:
            self.clear()
            self._size = 0
        # Fast path: pass plain words directly to the model. Normalising and pre-tokenizing takes three times as long.
        plain_match = self._plain_word.fullmatch(word.decode(errors="replace"))
        if not plain_match:
            ids = self.encode_whole(word)
        elif plain_match[2]:
            ids = self[plain_match[1].encode()] + self[plain_match[2].encode()]
        else:
            tokens = self._model.tokenize(plain_match[1].translate(self._spellings))
            ids = array(self._type_code, [token.id for token in tokens]).tobytes()
        self[word] = ids
        self._size += _BYTES_PER_ENTRY + len(word) + len(ids)
        return ids

    def encode_whole(self, text: bytes) -> bytes:
        """Encode a text with the full tokenizer pipeline and return the packed ids."""
        ids = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return array(self._type_code, ids).tobytes()

    def encode_by_word(self, text: bytes) -> bytes:
        """Encode each word through the cache and concatenate the packed ids."""
        return b"".join(map(self.__getitem__, text.split()))


@dataclass(frozen=True)
class Encoder:
    """A tokenizer for use in Spark tasks that appends ``end_id`` to every text.

    The vocabulary is broadcast, so executors need no copy of the file. If every step in the file is known to be
    word-separable, each worker caches the ids of distinct words, which gives the same output several times faster.
    Other tokenizers encode whole texts.
    """

    shared: Broadcast
    end_id: int
    id_limit: int
    by_word: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Encoder:
        """Load a tokenizer file with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        id_limit = max(end_id, *tokenizer.get_vocab().values()) + 1
        definition = tokenizer.to_str()
        broadcast_state = spark.sparkContext.broadcast({"definition": definition})
        return cls(
            broadcast_state,
            end_id,
            id_limit,
            _is_word_separable(json.loads(definition)),
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that fits every token id."""
        return np.dtype(np.uint16 if self.id_limit <= 1 << 16 else np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of UTF-8 texts and each text's start offset, followed by the total length."""
        encode_text = self._on_this_worker()
        end_bytes = np.array(self.end_id, self.id_type).tobytes()
        packed = [encode_text(text) + end_bytes for text in texts.to_pylist()]
        return np.frombuffer(b"".join(packed), self.id_type), lengths_to_offsets(
            [len(ids) // len(end_bytes) for ids in packed]
        )

    def _on_this_worker(self) -> Callable[[bytes], bytes]:
        # Workers reuse broadcast values across tasks, so the parsed tokenizer and its cache are stored there.
        worker_state = self.shared.value
        if "cache" not in worker_state:
            worker_state["cache"] = _WordCache(
                Tokenizer.from_str(worker_state["definition"]),
                self.id_type.char,
                self.by_word,
            )
        return (
            worker_state["cache"].encode_by_word
            if self.by_word
            else worker_state["cache"].encode_whole
        )
