"""Test the token-group similarity join against a brute-force pairwise comparison."""

import itertools
import random
import re
from functools import partial

from stratamart.llm import token_groups
from stratamart.llm.near_duplicates import cluster_near_duplicates
from stratamart.llm.queries import near_duplicate_classes
from stratamart.session import run_concurrently
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowercase_ascii,
    generate_text,
)
from tests.support import rows


def cluster_by_brute_force(records, shingle_size, min_percent):
    shingle_sets = {}
    for doc_id, text in sorted(records):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
        shingle_sets[doc_id] = {
            " ".join(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        min_size, max_size = sorted((len(left_shingles), len(right_shingles)))
        if (
            min_size
            and 100 * min_size >= min_percent * max_size
            and clusters[left_id] is not clusters[right_id]
        ):
            intersection_size = len(left_shingles & right_shingles)
            if 100 * intersection_size >= min_percent * (
                min_size + max_size - intersection_size
            ):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_near_duplicate_texts(seed, count):
    """Generate texts by editing earlier ones, producing transitive chains and many pairs around any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + n, num_words).split()
        for n, num_words in enumerate([8, 20, 40, 60, 90])
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 2)] = rng.choices(
                "abcdef", k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(
        zip(rng.sample(range(-count, count), count), map(" ".join, texts), strict=True)
    )


def test_clusters_match_brute_force(spark, strained):
    def assert_clusters_match(session, shingle_size, min_percent, group_size):
        records = generate_near_duplicate_texts(min_percent, 400)
        expected = cluster_by_brute_force(records, shingle_size, min_percent)
        assert (
            rows(
                cluster_near_duplicates(
                    make_documents_df(session, records),
                    shingle_size,
                    min_percent,
                    group_size,
                )
            )
            == expected
        )
        assert 10 < len({row[2] for row in expected}) < 300

    cases = [(strained, 4, 85, 3), (spark, 2, 80, 128), (spark, 5, 55, 2)]
    run_concurrently(spark, *(partial(assert_clusters_match, *case) for case in cases))


def test_handles_edge_case_documents_and_threshold_boundary(spark):
    words = generate_text(7, 24).split()
    records = [*enumerate(EDGE_CASE_TEXTS * 2), (30, EDGE_CASE_TEXTS[-1] + " and more")]
    records += [
        (40, " ".join(words)),
        (41, " ".join(words[:20])),
        (42, " ".join(words[5:])),
    ]
    expected = cluster_by_brute_force([*records, (50, "one")], 5, 80)
    actual = rows(
        cluster_near_duplicates(
            make_documents_df(
                spark, [*records, (None, "one"), (50, "one"), (50, "one"), (50, "a")]
            )
        )
    )
    assert actual == expected
    assert actual[-4:] == [(40, 20, 40), (41, 16, 40), (42, 15, 42), (50, 1, 3)]


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_near_duplicates(make_documents_df(spark, []))) == []


def test_large_cluster_avoids_all_pairs_group_comparison(spark, monkeypatch):
    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_qualifying_queries(pairs_df, *args)

    pair_counts = []
    original_qualifying_queries = token_groups._qualifying_queries
    monkeypatch.setattr(token_groups, "_qualifying_queries", record_pair_count)
    words = generate_text(1, 150).split()
    records = [
        (n, " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]]))
        for n in range(3000)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, records), group_size=16
    )
    assert rows(clusters_df.groupBy("component_id").count()) == [(0, 3000)]
    assert pair_counts[0] < 3000 / 16 * 3


def test_shared_corpus_clusters_match_brute_force(spark, corpus, shared_texts):
    assert rows(near_duplicate_classes(spark, corpus)) == cluster_by_brute_force(
        shared_texts.items(), 4, 85
    )
