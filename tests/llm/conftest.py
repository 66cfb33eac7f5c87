import base64
import os
from pathlib import Path

import pytest
import tiktoken

from yearbook.llm.queries import RANK_FILE
from yearbook.llm.vocabulary import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(RANK_FILE)


@pytest.fixture(scope="session")
def library_encode():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
