"""Allows or blocks pages using URL rules, falling back to link-based host scores when no rule matches."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.llm.link_trust import compute_host_scores
from stratamart.operators.joins import lookup_join
from stratamart.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The host and the path, like ``example.com/en/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    links: DataFrame | None = None,
    max_distrust_share: float = 0.5,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and host ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules take precedence on ties. The rules also seed
    :func:`stratamart.llm.link_trust.compute_host_scores`: a host's trusted and blocked weights are the fractions of
    its pages that the rules allow and block. A page with no matching rule is blocked when its host's distrust exceeds
    ``max_distrust_share`` of the sum of both scores. ``links`` defaults to :func:`extract_host_links` of the pages.

    A list of rules is compiled into one expression, which suits up to a few hundred rules. For more, pass a DataFrame
    of any size with the fields of :class:`UrlRule`. In that case, a null path defaults to ``/``, rows with a null host
    or an invalid verdict are ignored, and hosts are ASCII case-insensitive.

    A null URL, or one without ``://``, has an empty host and path. A host unreachable from any seed has scores of 0
    and is allowed. Every row is classified regardless of length, including rows with null or duplicate ids. Other
    columns are ignored. Empty input produces empty output.
    """
    parsed = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        _extract_url_part("url", 2).alias("path"),
    )
    with_rules = (
        _match_rule_table(parsed, rules)
        if isinstance(rules, DataFrame)
        else _match_rule_list(parsed, rules)
    )
    seeds = with_rules.groupBy("host").agg(
        (F.count_if(F.col("ruling.verdict") == ALLOW) / F.count("*")).alias("trusted"),
        (F.count_if(F.col("ruling.verdict") == BLOCK) / F.count("*")).alias("blocked"),
    )
    scores = compute_host_scores(
        extract_host_links(pages) if links is None else links,
        seeds.filter("trusted + blocked > 0"),
    )
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    link_verdict = F.when(
        distrust > max_distrust_share * (trust + distrust), BLOCK
    ).otherwise(ALLOW)
    return lookup_join(with_rules, scores, "host").select(
        *("page_id", "host", "path", "ruling.rule"),
        F.coalesce("ruling.verdict", link_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the ``source`` and ``target`` hosts for anchors in each page's ``html`` whose href includes a host."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST)))
    )
    links = pages.select(
        extract_host("url").alias("source"), targets.alias("target")
    ).filter("source != ''")
    return links.withColumn("target", _lower_ascii(F.col("target")))


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and any ``/``, ``?`` or ``#``; empty if missing."""
    return _lower_ascii(_extract_url_part(url, 1))


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group_index)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rule_list(parsed: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add a ``ruling`` column: the name and verdict of the best rule matching ``host`` and ``path``, or null."""
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    host, path = F.col("host"), F.col("path")
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best_match = best_match.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    return parsed.withColumn("ruling", best_match)


def _match_rule_table(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Like :func:`_match_rule_list`, but match against a rule table using equi-joins.

    A URL's domains may have millions of rules, so they are not tested one by one. Instead, the URL's path is truncated
    to each distinct path length among those rules, and the resulting prefixes are used as join keys.
    """
    target = F.struct(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("/")).alias("path"),
    )
    valid_rules = rules.filter(
        F.isnotnull("host") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    valid_rules = materialize(
        valid_rules.select(target.alias("target"), "verdict").distinct()
    )
    lengths = valid_rules.groupBy(F.expr("target.host AS domain")).agg(
        F.expr("collect_set(length(target.path)) AS lengths")
    )
    max_labels = (
        valid_rules.selectExpr("max(regexp_count(target.host, '[.]') + 1)").first()[0]
        or 1
    )

    keyed = parsed.withColumn("url", F.struct("host", "path"))
    label_counts_expr = (
        f"sequence(1, least(regexp_count(url.host, '[.]') + 1, {max_labels}))"
    )
    domains_expr = f"explode(transform({label_counts_expr}, n -> substring_index(url.host, '.', -n))) AS domain"
    domain_matches = lookup_join(
        keyed.select("url").distinct().selectExpr("url", domains_expr),
        lengths,
        "domain",
        "inner",
    )
    prefix_lengths_expr = "filter(lengths, n -> n <= length(url.path))"
    targets_expr = f"explode(transform({prefix_lengths_expr}, n -> struct(domain AS host, left(url.path, n) AS path))) AS target"
    rule_matches = lookup_join(
        domain_matches.selectExpr("url", targets_expr), valid_rules, "target", "inner"
    )

    candidates = rule_matches.selectExpr(
        "url", "target.host || target.path AS rule", "verdict"
    )
    best_match_expr = f"min_by(struct(rule, verdict), struct(-length(rule), verdict != '{BLOCK}', rule)) AS ruling"
    return materialize(
        lookup_join(
            keyed, candidates.groupBy("url").agg(F.expr(best_match_expr)), "url"
        ).drop("url")
    )
