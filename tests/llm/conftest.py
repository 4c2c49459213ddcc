"""Shared fixtures for the tokenizer and the sample corpus."""

import pytest

from ledgerlake.llm.byte_bpe import ByteBpe
from ledgerlake.llm.queries import RANK_FILE
from ledgerlake.llm.vocabulary import resolve_tokenizer_path
from tests.data_folders import get_sample_folder


@pytest.fixture(scope="session")
def codec() -> ByteBpe:
    return ByteBpe.from_rank_file(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_folder("sf0.01")
