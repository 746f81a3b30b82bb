"""Test that sequence packing emits every token exactly once and respects the token, segment and loss-token limits."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stratamart.llm.packing import SequenceLimits, pack_bins, pack_examples
from stratamart.llm.queries import packed_pieces
from stratamart.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    compute_crc32,
    make_documents_df,
    generate_text,
)


def validate_and_unpack(sequences, limits):
    """Validate every sequence and count its tokens by ``(doc_id, doc_tokens, position, token_id, is_loss_token)``."""
    token_counts = Counter()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        token_ids, segments = (
            np.frombuffer(sequence.ids, "<u4").tolist(),
            sequence.segments,
        )
        assert [segment.offset for segment in segments] + [len(token_ids)] == [
            0,
            *np.cumsum([segment.length for segment in segments]),
        ]
        assert len(token_ids) <= limits.tokens and len(segments) <= limits.segments
        assert sum(segment.loss_tokens for segment in segments) <= limits.loss_tokens
        for segment in segments:
            for n in range(segment.length):
                is_loss_token = n >= segment.length - segment.loss_tokens
                token_counts[
                    segment.doc_id,
                    segment.doc_tokens,
                    segment.start + n,
                    token_ids[segment.offset + n],
                    is_loss_token,
                ] += 1
    return token_counts


def tokenize_examples(examples, encode):
    token_counts = Counter()
    for doc_id, prompt, text in examples:
        tokens = [(token_id, False) for token_id in encode(prompt)] + [
            (token_id, True) for token_id in [*encode(text), 0]
        ]
        token_counts.update(
            (doc_id, len(tokens), position, *token)
            for position, token in enumerate(tokens)
        )
    return token_counts


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.just(1), st.integers(0, 6)),
        min_size=1,
        max_size=40,
    )
)
@settings(deadline=None)
def test_pack_bins_assigns_each_item_once_within_capacity(items):
    sizes = np.array(items).T
    capacity = np.array([10, 3, 6])
    bins = pack_bins(sizes, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(items))
    )
    assert all(
        (sizes[:, bin_items].sum(axis=1) <= capacity).all() for bin_items in bins
    )


def test_pack_bins_pairs_items_with_complementary_sizes():
    long_prompt, long_answer = (6, 1, 1), (4, 1, 4)
    bins = pack_bins(
        np.array([long_prompt] * 3 + [long_answer] * 3).T, np.array([10, 4, 5])
    )
    assert sorted(map(sorted, bins)) == [[0, 3], [1, 4], [2, 5]]


def test_instruction_packing_respects_limits_regardless_of_partitioning(
    spark, strained, encode
):
    # The prompts and answers are synthetic test data.
    examples = [
        (n, generate_text(n, n % 13), generate_text(-n, n % 17)) for n in range(150)
    ]
    examples += [(200, None, None), (201, "p " * 99, "")]
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=40)

    def pack(session, records):
        df = create_literal_df(
            session, records, "doc_id long, question string, text string"
        )
        return sorted(
            pack_examples(
                df, 0, limits, prompt_column="question", pool_bytes=50_000
            ).collect()
        )

    sequences = pack(spark, examples)
    assert validate_and_unpack(sequences, limits) == tokenize_examples(examples, encode)
    assert sequences == pack(strained, examples[::-1])
    segment_counts = Counter(
        segment.doc_id for sequence in sequences for segment in sequence.segments
    )
    assert all(
        segment_counts[n] == 1
        for n, prompt, text in examples
        if len(encode(prompt)) <= 24 and len(encode(text)) < 40
    )


def test_distributes_pools_evenly_across_partitions_with_one_shuffle(strained):
    docs_df = make_documents_df(strained, [(n, None) for n in range(480)])
    sequences_df = pack_examples(docs_df, end_id=0, pool_bytes=40 * 1024)
    assert (
        sequences_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    pools = set(
        sequences_df.selectExpr(
            "spark_partition_id()", "shiftright(sequence_id, 32)"
        ).collect()
    )
    assert Counter(partition_id for partition_id, _ in pools) == {0: 4, 1: 4, 2: 4}


def test_handles_edge_case_documents_and_empty_input(spark, encode):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    sequences = pack_examples(make_documents_df(spark, records), end_id=0).collect()
    assert validate_and_unpack(sequences, SequenceLimits()) == tokenize_examples(
        [(doc_id, None, text) for doc_id, text in records], encode
    )
    assert pack_examples(make_documents_df(spark, []), end_id=0).collect() == []


def test_shared_corpus_packs_with_minimal_padding(spark, corpus, shared_texts, encode):
    segments = packed_pieces(spark, corpus).collect()
    segments_by_doc = defaultdict(list)
    for segment in sorted(segments):
        segments_by_doc[segment.doc_id].append(segment)
    for doc_id, text in shared_texts.items():
        token_ids, start = [*encode(text), 0], 0
        for segment in segments_by_doc[doc_id]:
            assert segment[1:5] == (
                start,
                segment.length,
                compute_crc32(token_ids[start : start + segment.length]),
                len(token_ids),
            )
            start += segment.length
        assert start == len(token_ids)
    assert sum(segment.length for segment in segments) > 0.99 * 1024 * len(
        {segment.sequence_id for segment in segments}
    )
