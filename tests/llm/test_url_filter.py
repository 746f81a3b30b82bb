"""Tests URL rules on hand-written cases and score propagation against a matrix reference. All hosts are synthetic."""

import random

import numpy as np
import pytest

from stratamart.llm.link_trust import compute_host_scores
from stratamart.llm.queries import URL_RULES, url_verdicts
from stratamart.llm.url_filter import extract_host_links, classify_urls
from stratamart.sources.scratch import create_literal_df
from tests.llm.support import with_clashing_columns
from tests.support import rows


def make_pages_df(spark, pages):
    return with_clashing_columns(
        create_literal_df(spark, pages, "page_id long, url string, html string")
    )


def compute_random_walk_scores(adjacency, seeds, steps):
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    scores = 0.15 * seeds
    for _ in range(steps):
        scores = 0.15 * seeds + 0.85 * scores @ transition_matrix
    return scores


def test_trust_propagates_forward_and_distrust_backward(strained):
    rng = random.Random(1)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(50)] * 2
    edges += [edge for n in range(30) for edge in ((0, n), (n, 1))]
    host_edges = [(f"h{source:02}", f"h{target:02}") for source, target in edges]
    links_df = create_literal_df(
        strained, [*host_edges, (None, "h05")], "source string, target string"
    )
    weights = [
        ("h00", 1.0, None),
        ("h07", 0.5, 0.25),
        ("h07", 0.5, None),
        ("h01", 0.0, 2.0),
        (None, 1.0, 1.0),
    ]
    seeds_df = create_literal_df(
        strained, weights, "host string, trusted double, blocked double"
    )
    _, trust, distrust = zip(
        *rows(compute_host_scores(links_df, seeds_df, steps=7, edges_per_task=4)),
        strict=True,
    )

    adjacency = np.zeros((30, 30))
    trusted = np.zeros(30)
    blocked = np.zeros(30)
    adjacency[tuple(np.transpose(edges))] = 1
    np.fill_diagonal(adjacency, 0)
    trusted[[0, 7]], blocked[[1, 7]] = 1, [2, 0.25]
    assert trust == pytest.approx(compute_random_walk_scores(adjacency, trusted, 7))
    assert distrust == pytest.approx(
        compute_random_walk_scores(adjacency.T, blocked, 7)
    )


def test_rules_take_precedence_over_link_scores(spark, capsys):
    def make_anchors(*hosts):
        return "".join(f'<a href="https://{host}/x">more</a>' for host in hosts)

    long_path = "/" + "p" * 100_000
    cases = [
        (
            "HTTP://Shop.COM/A?x=/y#z",
            make_anchors("praised.org"),
            "shop.com",
            "/A",
            "com/",
            "allow",
        ),
        (
            "https://m.example.com/en/1",
            make_anchors("slandered.org"),
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://a.www.example.com/en/",
            None,
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", None, "example.com", "/EN/", "com/", "allow"),
        (f"https://com{long_path}", None, "com", long_path, "com/", "allow"),
        ("https://bare.com?u=http://b.net/es/", None, "bare.com", "", None, "allow"),
        ("https://É.com:80/a\nb", None, "É.com:80", "/a\nb", None, "allow"),
        ("https://mixed.net/fr/", None, "mixed.net", "/fr/", "net/fr/", "block"),
        ("https://mixed.net/de/", None, "mixed.net", "/de/", None, "block"),
        (
            "https://farm.org/",
            make_anchors("m.example.com"),
            "farm.org",
            "/",
            None,
            "block",
        ),
        (
            "https://feeder.org/",
            make_anchors("farm.org", "shop.com"),
            "feeder.org",
            "/",
            None,
            "block",
        ),
        (
            "https://praised.org/",
            make_anchors("farm.org"),
            "praised.org",
            "/",
            None,
            "allow",
        ),
        ("https://slandered.org/", None, "slandered.org", "/", None, "allow"),
        *(
            (url, make_anchors("farm.org"), "", "", None, "allow")
            for url in (None, "", "example.com/en/")
        ),
    ]
    indexed_cases = [*enumerate(cases), (None, cases[0]), (1, cases[1])]
    classified_df = classify_urls(
        make_pages_df(spark, [(n, *case[:2]) for n, case in indexed_cases]), URL_RULES
    )
    assert rows(classified_df.drop("trust", "distrust")) == rows(
        (n, *case[2:]) for n, case in indexed_cases
    )
    classified_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_rule_table_lookup_matches_brute_force(spark):
    rng = random.Random(2)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(60)
    ]
    rules += [("allow", "tie", "/"), ("block", "tie", "/")]
    urls = [generate_host_and_path() for _ in range(150)] * 2 + [
        ("tie", "/"),
        ("loud", "/x"),
        ("a." * 50_000 + "tie", "/x"),
    ]
    edge_case_rules = [
        ("block", "LOUD", None),
        ("block", None, "/"),
        (None, "a", "/"),
        ("maybe", "b", "/"),
        *rules[:5],
    ]
    rules_df = with_clashing_columns(
        create_literal_df(
            spark, rules + edge_case_rules, "verdict string, host string, path string"
        )
    )
    pages = [(n, f"http://{host}{path}", None) for n, (host, path) in enumerate(urls)]
    classified_df = classify_urls(
        make_pages_df(spark, [*pages, (None, None, None)]), rules_df
    )

    def find_best_rule(host, path):
        matches = [
            (
                -len(domain + path_prefix),
                verdict != "block",
                domain + path_prefix,
                verdict,
            )
            for verdict, domain, path_prefix in [*rules, ("block", "loud", "/")]
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return min(matches)[2:] if matches else (None, None)

    expected = [
        (None, None, None),
        *((n, *find_best_rule(*url)) for n, url in enumerate(urls)),
    ]
    assert {verdict for _, _, verdict in expected[1:]} == {"allow", "block", None}
    assert rows(
        classified_df.selectExpr("page_id", "rule", "if(rule IS NULL, NULL, verdict)")
    ) == rows(expected)


def test_extracts_links_only_from_anchors_with_host(spark):
    html = """<A class=x HREF='//One.org'> <a href=http://two.org?q> <a href="/own"> <a data-href="http://no.org">
              <img src="http://no.org/i"> <a href="mailto:a@no.org">"""
    links_df = extract_host_links(make_pages_df(spark, [(1, "http://a.org/", html)]))
    assert rows(links_df) == [("a.org", "one.org"), ("a.org", "two.org")]


def test_url_verdicts_handles_empty_input(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert rows(url_verdicts(spark, str(tmp_path))) == []
