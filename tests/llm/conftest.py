"""Shared fixtures for the public tokenizer vocabularies."""

import pytest
import tiktoken

from tillwright.llm import queries
from tillwright.llm.vocabulary import SPLIT_PATTERN, Vocabulary, read_tokenizer_file


@pytest.fixture(scope="session")
def rank_file() -> bytes:
    return read_tokenizer_file(queries.RANK_FILE)


@pytest.fixture(scope="session")
def whole_text_encoder(rank_file) -> tiktoken.Encoding:
    ranks = Vocabulary(rank_file).ranks
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
