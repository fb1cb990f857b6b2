"""Tests that the encoder returns the same token IDs as the tokenizer across pipeline configurations."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelkit.llm.queries import TOKENIZER_FILENAME
from panelkit.llm.tokens import Encoder, resolve_tokenizer_path

TEXTS = [
    "",
    "The Queen's quiet in new york, isn't it?!",
    "İstanbul: ǅem, straße...\x0bÉté\t1\r\n23 x_y é ΟΔΟΣ.",
]


def _replace_normalizer_config(pattern: str) -> dict:
    return {
        "normalizer": {
            "type": "Replace",
            "pattern": {"String": pattern},
            "content": "k",
        }
    }


def _added_token_config(token: str) -> dict:
    flags = dict.fromkeys(
        ("single_word", "lstrip", "rstrip", "normalized", "special"), False
    )
    return {"added_tokens": [{"id": 49_408, "content": token, **flags}]}


@pytest.mark.parametrize(
    "changes, by_word",
    [
        ({}, True),
        ({"normalizer": None}, True),
        ({"pre_tokenizer": {"type": "Whitespace"}}, True),
        ({"pre_tokenizer": {"type": "BertPreTokenizer"}}, True),
        (_added_token_config("uie"), True),
        ({"pre_tokenizer": None}, False),
        ({"pre_tokenizer": {"type": "CharDelimiterSplit", "delimiter": "q"}}, False),
        (_replace_normalizer_config("qu"), False),
        (_replace_normalizer_config("new york"), False),
        (_added_token_config("new york"), False),
    ],
)
def test_per_word_encoding_is_used_only_for_supported_pipelines(
    spark, tmp_path, changes, by_word
):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(
            json.loads(Path(resolve_tokenizer_path(TOKENIZER_FILENAME)).read_bytes())
            | changes
        )
    )
    encoder = Encoder.load(spark, str(path), end_id=2)
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        token_id
        for text in TEXTS
        for token_id in (*tokenizer.encode(text, add_special_tokens=False).ids, 2)
    ]
    assert (
        encoder.encode(pa.array([text.encode() for text in TEXTS]))[0].tolist()
        == expected
    )
    assert encoder.by_word == by_word
