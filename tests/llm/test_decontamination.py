"""Test phrase and proximity search against a brute-force scan of every position."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stratamart.llm.decontamination import compute_contamination, find_contamination
from stratamart.llm.phrase_index import find_phrases, write_index
from stratamart.llm.queries import benchmark_overlap
from stratamart.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowercase_ascii,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def make_items_df(spark, items):
    return with_clashing_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def compute_expected_contamination(records, items, window, slop=0):
    phrases_by_first_word = defaultdict(list)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            phrases_by_first_word[words[start]].append(
                ("" if item_id is None else str(item_id), words[start : start + window])
            )
    for doc_id, text in records:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                if length := find_match_end(
                    phrase, words[start : start + len(phrase) + slop]
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        )


def find_match_end(phrase, window_words):
    end = 0
    for word in phrase:
        if word not in window_words[end:]:
            return 0
        end = window_words.index(word, end) + 1
    return end


@pytest.fixture(scope="module")
def dense(strained, tmp_path_factory):
    """An indexed corpus with a tiny vocabulary, so phrases occur often, overlap and span document boundaries."""
    rng = random.Random(5)
    texts = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(0, 30)))) for n in range(80)
    ]
    items = [
        (n, "-".join(rng.choices("ABCDE", k=rng.randint(2, 7)))) for n in range(5, 17)
    ]
    index_dir = tmp_path_factory.mktemp("index") / "segments"
    return (
        texts,
        items,
        write_index(
            make_documents_df(strained, texts), str(index_dir), segment_bytes=150
        ),
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_finds_overlapping_phrases_in_multi_segment_index(strained, dense, slop):
    texts, items, index = dense
    assert rows(
        compute_contamination(index, make_items_df(strained, items), 4, slop)
    ) == rows(compute_expected_contamination(texts, items, 4, slop))


def test_matches_are_independent_of_benchmark_block_size(strained, dense):
    _, items, index = dense
    single_block_df, multi_block_df = (
        find_phrases(index, make_items_df(strained, items), 4, block_chars=n)
        for n in (10_000, 50)
    )
    assert rows(multi_block_df) == rows(single_block_df) != []


def test_distinguishes_exact_and_proximity_matches(spark, tmp_path):
    text = "Red fox runs; a red, quick fox runs. Fox red runs"
    index = write_index(make_documents_df(spark, [(1, text)]), str(tmp_path / "index"))
    matches_df = find_phrases(
        index, make_items_df(spark, [(7, "red fox runs")]), window=10, slop=1
    )
    assert rows(matches_df.drop("segment", "slot")) == [
        (1, "7", 0, 3, True),
        (1, "7", 4, 8, False),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = generate_text(1, 12)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (50, passage.upper()),
        (50, passage.upper()),
        (50, "clean"),
    ]
    records += [
        (60, " ".join(passage.split()[:9])),
        (61, " ".join(passage.split()[2:])),
    ]
    items = [
        (10, passage),
        (9, passage),
        (9, "One"),
        (None, "ünï"),
        (3, None),
        (4, "?!"),
        (5, EDGE_CASE_TEXTS[-1][-200:]),
    ]
    result_df = find_contamination(
        make_documents_df(spark, records), make_items_df(spark, items)
    )
    assert rows(result_df) == rows(compute_expected_contamination(records, items, 10))


@pytest.mark.parametrize(
    ("records", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
)
def test_handles_empty_corpus_or_benchmark(spark, records, items):
    result_df = find_contamination(
        make_documents_df(spark, records), make_items_df(spark, items)
    )
    assert rows(result_df) == rows(compute_expected_contamination(records, items, 10))


def test_shared_corpus_contamination_matches_reference(spark, corpus, shared_texts):
    items = rows(pq.read_table(f"{corpus}/benchmark.parquet"))
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            is_hit,
        )
        for doc_id, n_words, n_hit, matched_ids, is_hit in compute_expected_contamination(
            shared_texts.items(), items, 10
        )
    ]
    assert rows(benchmark_overlap(spark, corpus)) == rows(expected)
    assert any(row[-1] for row in expected)
