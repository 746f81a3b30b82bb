"""Tests the batch text helpers against per-text reference implementations."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stratamart.llm.tasks import map_slices
from stratamart.llm.tokenizing import SharedTokenizer
from stratamart.llm.words import NOT_ALPHANUMERIC, WHITESPACE, Words
from stratamart.sources.scratch import create_literal_df
from tests.llm.support import lowercase_ascii
from tests.support import rows

CHARACTERS = "aAb1's ,.×ßé語\n\t\r\x00\x1c\x85\xa0\u2003\u3000"
TEXTS = st.lists(st.none() | st.text(CHARACTERS, max_size=30), min_size=1, max_size=6)
PATTERNS = {
    WHITESPACE: r"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


def split_by_offsets(values, offsets):
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


@given(TEXTS, st.sampled_from(list(PATTERNS)))
@settings(deadline=None)
def test_word_splitting_matches_regex(texts, separators):
    words = Words.split(
        pa.array(["skipped", *texts], pa.string())[1:], separators, lower=True
    )
    decoded = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    assert split_by_offsets(decoded, words.offsets) == [
        re.findall(PATTERNS[separators], lowercase_ascii(text)) for text in texts
    ]


@given(st.lists(st.lists(st.sampled_from("ab"), max_size=7), min_size=1, max_size=6))
@settings(deadline=None)
def test_hashes_match_iff_shingles_match(texts):
    hashes, _ = Words.split(pa.array([" ".join(words) for words in texts])).shingles(3)
    shingles = [
        tuple(words[start : start + 3])
        for words in texts
        if words
        for start in range(max(len(words) - 2, 1))
    ]
    assert (
        len(set(zip(hashes, shingles, strict=True)))
        == len(set(hashes))
        == len(set(shingles))
    )


def test_per_word_tokenization_matches_full_text_tokenization(spark, encode):
    tokenizer = SharedTokenizer(spark)

    @given(TEXTS)
    @settings(deadline=None, max_examples=500)
    def assert_token_ids_match(texts):
        assert split_by_offsets(*tokenizer.encode(pa.array(texts, pa.string()), 7)) == [
            [*encode(text), 7] for text in texts
        ]

    assert_token_ids_match()


def test_code_points_below_u3100_match_full_text_tokenization(spark, encode):
    texts = [
        f"a {chr(code_point)}x{chr(code_point)}. x.{chr(code_point)}"
        for code_point in range(0x3100)
    ]
    assert split_by_offsets(*SharedTokenizer(spark).encode(pa.array(texts))) == list(
        map(encode, texts)
    )


def test_incompatible_pre_tokenizer_falls_back_to_full_text(spark, tokenizer_dir):
    tokenizer = SharedTokenizer(spark, str(tokenizer_dir / "word_bpe_49k.json"))
    text = "Some  Words,\nin two lines"
    assert (
        list(tokenizer.encode(pa.array([text]))[0])
        == tokenizer.load().encode(text, add_special_tokens=False).ids
    )


def test_map_slices_limits_bytes_without_splitting_oversized_rows(spark):
    texts_df = create_literal_df(
        spark, [("a" * 4,)] * 4 + [("b" * 50,), (None,)], "text string"
    ).coalesce(1)
    sizes_df = map_slices(
        texts_df, lambda batch: {"rows": [len(batch)]}, "rows long", slice_bytes=10
    )
    assert rows(sizes_df) == [(1,), (1,), (2,), (2,)]
