"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import string
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.sources.scratch import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "count key group row place pool ids size node start end path value hash owner spans kept features probability "
    "shard slot number position segment content payload original host ruling stretch entry turns prompt _slice _origin"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, word_length_range: tuple[int, int] = (3, 7)
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(*word_length_range)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Ünï ünï İ ß 語 😀 a\u00a0b\u2003c \x00 \x1c d\u0085 e",
    "it's  two   spaces \n\n line \u3000 wide <|endoftext|> don't\n",
    "same line\nsame line\n \n \nsame line\r\n",
    "la " * 40,
    "x" * 5000,
    generate_text(-1, 60_000),
]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def compute_crc32(token_ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang, source])`` tuples and add ``CLASHING_COLUMNS``."""
    rows = [
        (doc_id, text, *(metadata or ("en", "web")), text and len(text) or None)
        for doc_id, text, *metadata in records
    ]
    return with_clashing_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA))
