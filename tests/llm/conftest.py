"""Shared fixtures for tokenization tests: the BPE vocabulary and a tiktoken reference tokenizer."""

from __future__ import annotations

import pytest
import tiktoken

from larder.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer(vocabulary) -> tiktoken.Encoding:
    ranks = dict(vocabulary.ranks)
    return tiktoken.Encoding(
        "expected", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
