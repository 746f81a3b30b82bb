import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stratamart.llm.tokenizing import DEFAULT_TOKENIZER_FILE


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def shared_texts(corpus) -> dict[int, str]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a reference encoder that maps a full text to token IDs using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
