"""Tests for secret detection and redaction, including false positives.

All keys and passwords are synthetic, derived from the hash of a counter.
"""

import base64
import hashlib
import re

import numpy as np
import pytest

from stratamart.llm.queries import secret_findings
from stratamart.llm.secret_examples import (
    LABELLED_FINDINGS_SCHEMA,
    generate_synthetic_findings,
)
from stratamart.llm.secret_features import Lexicon, learn_lexicon
from stratamart.llm.secret_scan import redact, scan_secrets, train_model
from stratamart.sources.scratch import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import rows

WORDS = """abstract account balance builder connection customer default document factory handler implementation
    interface manager message national number provider reader service session singleton station window""".split()


def make_fake_secret(seed: int, encoder=base64.b16encode) -> str:
    return encoder(hashlib.sha256(b"%d" % seed).digest()[:24]).decode()


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        generate_synthetic_findings(spark, Lexicon(WORDS)), Lexicon(WORDS)
    )


def test_model_accuracy_on_held_out_findings(spark, model):
    held_out_df = model.score(
        generate_synthetic_findings(spark, Lexicon(WORDS), count=1000, seed=1)
    )
    assert (
        np.mean(
            [(row.probability >= 0.5) == row.is_secret for row in held_out_df.collect()]
        )
        > 0.97
    )


def test_scan_distinguishes_secrets_from_false_positives(spark, model):
    cases = [
        ('😀 export GITLAB_TOKEN="', make_fake_secret(1).lower(), '"', True),
        (
            "curl -H 'Authorization: Bearer ",
            make_fake_secret(2, base64.b64encode),
            "'",
            True,
        ),
        (
            "use ",
            "ghp_" + make_fake_secret(3, base64.b32encode).strip("=").title(),
            " to log in",
            True,
        ),
        (
            "mysql://admin:",
            make_fake_secret(4, base64.b64encode)[:12],
            "@host/shop",
            True,
        ),
        (
            "-----BEGIN RSA PRIVATE KEY-----",
            f"\n{make_fake_secret(5, base64.b64encode) * 2}\n",
            "-----END RSA",
            True,
        ),
        ("fixed in commit ", make_fake_secret(6).lower(), " last week", False),
        ("new ", "AbstractSingletonConnectionFactory", "()", False),
        ('api_key = "', "your_api_key_here", '"', False),
        ("password: ", "xxxxxxxxxxxx", "", False),
        ("parcel ", "00340434161094042557", " has arrived", False),
    ]
    findings_df = scan_secrets(
        make_documents_df(spark, enumerate("".join(case[:3]) for case in cases)), model
    )
    assert rows(findings_df.select("doc_id", "start", "value", "is_secret")) == [
        (n, len(prefix), value, is_secret)
        for n, (prefix, value, _, is_secret) in enumerate(cases)
    ]


def test_model_learns_path_feature_from_custom_labels(spark):
    def make_findings_df(seeds):
        labelled = [
            (
                make_fake_secret(n),
                "token=",
                None,
                "config/.env" if n % 2 else "tests/a.py",
                n % 2 == 1,
            )
            for n in seeds
        ]
        return create_literal_df(
            spark,
            [*labelled, ("unlabelled", None, None, None, None)],
            LABELLED_FINDINGS_SCHEMA,
        )

    custom_model = train_model(
        make_findings_df(range(300)), Lexicon([]), max_findings=100, trees=10, depth=3
    )
    scored_df = custom_model.score(make_findings_df(range(300, 340))).filter(
        "is_secret IS NOT NULL"
    )
    assert all((row.probability >= 0.5) == row.is_secret for row in scored_df.collect())
    with pytest.raises(ValueError, match="Training needs"):
        train_model(make_findings_df([2, 4]), Lexicon([]))


def test_redact_masks_only_secrets_in_edge_case_documents(strained, model):
    def inject_secret(text, secret):
        return f'é token = "{secret}"\n{text}\nsecret: {secret}'

    clean_docs = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (50, "same id, no secret")
    ]
    secret_docs = [
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, EDGE_CASE_TEXTS[-1]),
    ]
    documents_df = make_documents_df(
        strained,
        clean_docs
        + [(n, inject_secret(text, make_fake_secret(1))) for n, text in secret_docs],
    )
    redacted_df = redact(documents_df, scan_secrets(documents_df, model), "***")
    assert redacted_df.columns == documents_df.columns
    expected = [record[:2] for record in clean_docs] + [
        (n, inject_secret(text, "***")) for n, text in secret_docs
    ]
    assert rows(redacted_df.select("doc_id", "text")) == rows(expected)


def test_scan_and_redact_handle_empty_input(spark, model):
    documents_df = make_documents_df(spark, [])
    assert rows(redact(documents_df, scan_secrets(documents_df, model))) == []


def test_lexicon_contains_most_frequent_words_across_documents(spark):
    documents_df = make_documents_df(
        spark,
        [
            (1, "Window, window; STATION of r2d2 r2d2 r2d2"),
            (2, None),
            (3, "zebra station apple"),
        ],
    )
    lexicon = learn_lexicon(documents_df, size=3)
    assert lexicon.words - Lexicon([]).words == {"window", "station", "apple"}
    assert lexicon.coverage("Apple1234Window") == 11 / 15
    assert lexicon.surprise("stationwindow") < lexicon.surprise("qzxjvkqwzj")


def test_detects_exactly_the_token_assignments_in_shared_corpus(
    spark, corpus, shared_texts
):
    expected = [
        (doc_id, *match.span(1))
        for doc_id, text in shared_texts.items()
        for match in re.finditer(r'token = "([0-9a-f]{40})"', text, re.IGNORECASE)
    ]
    secrets_df = (
        secret_findings(spark, corpus)
        .filter("is_secret")
        .select("doc_id", "start", "end")
    )
    assert rows(secrets_df) == rows(expected) != []
