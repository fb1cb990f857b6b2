"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from panelkit.llm.queries import TOKENIZER_FILENAME
from panelkit.llm.tokens import Encoder, resolve_tokenizer_path

EOS_TOKEN_ID = 2


@pytest.fixture(scope="session")
def encoder(spark) -> Encoder:
    return Encoder.load(spark, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference function that encodes text directly with the tokenizer and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
