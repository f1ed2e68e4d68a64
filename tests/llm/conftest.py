from __future__ import annotations

import os

import pytest

from meterline.llm.corpus import resolve_tokenizer_path
from meterline.llm.queries import BYTE_BPE_FILE, SENTENCEPIECE_FILE


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def byte_pair_file(vocabularies: str) -> str:
    return resolve_tokenizer_path(BYTE_BPE_FILE, vocabularies)


@pytest.fixture(scope="session")
def piece_file(vocabularies: str) -> str:
    return resolve_tokenizer_path(SENTENCEPIECE_FILE, vocabularies)


@pytest.fixture(scope="session")
def generated(data) -> str:
    return str(data / "sf0.01")
