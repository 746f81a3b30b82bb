"""Test quality metrics against a pure-Python reference, and adaptive thresholds per language and source."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from stratamart.llm import quantile_sketch
from stratamart.llm.quality import evaluate_quality
from stratamart.llm.queries import quality_verdicts
from stratamart.sources.scratch import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(doc_id, text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_computes_metrics_and_verdicts_for_edge_case_documents(strained):
    boundary_text = f"a b c d e {generate_text(1, 40)} a b c d e"
    records = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                boundary_text,
                boundary_text.replace(" e ", " e", 1),
                "#a <b> $|&*% " * 3,
            ]
        )
    ]
    records += [
        (None, generate_text(2, 10)),
        (50, generate_text(3, 9)),
        (50, generate_text(3, 9)),
    ]
    actual = evaluate_quality(
        make_documents_df(strained, [(*record, None, None) for record in records])
    ).toArrow()
    assert rows(actual.select(BASE_COLUMNS)) == rows(
        compute_base_metrics(*record) for record in records
    )
    verdicts = rows(actual.select(["base_failed", "failed_rules", "kept"]))
    assert all(
        kept == (not base_failed and not failed_rules)
        for base_failed, failed_rules, kept in verdicts
    )
    assert (False, [], True) in verdicts


@pytest.mark.parametrize(
    "records", [[], [(1, None)]], ids=["no rows", "nothing to sketch"]
)
def test_handles_corpus_without_words(spark, records):
    assert rows(evaluate_quality(make_documents_df(spark, records)).select("kept")) == [
        (False,)
    ] * len(records)


def test_thresholds_adapt_to_language_and_source(spark):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 60).replace(" ", " #", 20)

    records = [(n, generate_text(n, 60), "en", "news") for n in range(60)]
    records += [
        (n, generate_symbol_heavy_text(n), "en", "code") for n in range(100, 155)
    ]
    records += [
        (n, generate_text(n, 60, (10, 14)), "de", "news") for n in range(200, 260)
    ]
    outliers = {
        900: (generate_symbol_heavy_text(900), "en", "news", ["symbols"]),
        901: (generate_text(901, 60, (10, 14)), "en", "news", ["word_length"]),
        902: (generate_text(902, 60), "de", "news", ["word_length"]),
        903: (generate_text(903, 60), "de", "small source", ["word_length"]),
        904: (generate_text(904, 60).upper(), "small language", None, ["capitals"]),
    }
    # Duplicates of one low-quality text outnumber the rest of their group and must not skew its thresholds.
    outliers |= {n: outliers[900] for n in range(1000, 1100)}
    records += [(n, *outlier[:3]) for n, outlier in outliers.items()]
    records += [(905, generate_text(905, 60, (10, 14)), "de", "small source")]
    rejected_df = (
        evaluate_quality(make_documents_df(spark, records))
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert rows(rejected_df) == [(n, outlier[3]) for n, outlier in outliers.items()]


def test_merged_sketches_match_single_sketch_and_preserve_error_bound(spark):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    records = [("all", n % 7, value) for n, value in enumerate([*values, None])]
    df = create_literal_df(spark, records, "k string, part int, v double")
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(df, ["k", "part"], "v"), ["k"]
    )
    assert rows(merged_df) == rows(quantile_sketch.build_sketches(df, ["k"], "v"))
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99, "top": 1.0}
    ((_, count, *estimates),) = rows(
        quantile_sketch.estimate_quantiles(merged_df, ["k"], probabilities)
    )
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert count == len(values) and estimates == pytest.approx(
        exact_quantiles, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_shared_corpus_verdicts_match_quality_labels(spark, corpus, shared_texts):
    actual = quality_verdicts(spark, corpus).toArrow()
    assert rows(actual.select(BASE_COLUMNS)) == rows(
        compute_base_metrics(*document) for document in shared_texts.items()
    )
    kept_by_doc_id = dict(rows(actual.select(["doc_id", "kept"])))
    labels = rows(
        pq.read_table(f"{corpus}/labels.parquet", columns=["doc_id", "quality"])
    )
    assert (
        np.mean([kept_by_doc_id[doc_id] for doc_id, is_good in labels if is_good])
        > 0.95
    )
    assert (
        np.mean([kept_by_doc_id[doc_id] for doc_id, is_good in labels if not is_good])
        < 0.05
    )
