"""Document quality rules with adaptive thresholds per language and source.

No fixed threshold suits both German and English word lengths, or both prose and code. Instead, each metric gets a
quantile sketch per language and source, and a document fails when it is an outlier within its own group. There is no
fixed rejection rate: a group without outliers keeps all of its documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.llm import quantile_sketch, ragged
from stratamart.llm.tasks import Columns, map_slices
from stratamart.llm.words import Words
from stratamart.operators.joins import lookup_join
from stratamart.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_non_letters",
)

# Sketch grouping keys in fallback order, finest first. Each key has nulls for the columns that its level rolls up.
_GROUPING_LEVELS = {
    "source": "named_struct('level', 'source', 'lang', lang, 'source', source)",
    "language": "named_struct('level', 'language', 'lang', lang, 'source', string(NULL))",
    "corpus": "named_struct('level', 'corpus', 'lang', string(NULL), 'source', string(NULL))",
}


@dataclass(frozen=True)
class Rule:
    """An outlier check on the ratio of two ``COUNT_COLUMNS``. Rejects high values, and low ones too if ``two_sided``.

    ``min_spread`` is the smallest meaningful difference. It is a floor on the spread for groups in which nearly all
    documents have the same value, typically 0.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio ``count / per``, or null for a document without words."""
        return F.try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.3, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.015),
    Rule("duplicate_lines", "n_dup_lines", "n_words", 0.01),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.03),
    Rule("capitals", "n_capitals", "word_chars", 0.04),
    Rule("non_letters", "n_non_letters", "word_chars", 0.05),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    tolerance: float = 7.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules`` for each document.

    ``base_failed`` flags a text with fewer than ten words, or with over 20% of its words in repeated 5-grams. Such a
    text is always rejected. Any other is kept unless it violates a bound from :func:`compute_outlier_bounds`.

    A null or empty text has no words and fails the base check. Texts are never truncated. A null ``lang`` or ``source``
    forms its own group. Every row is evaluated, including those with null or duplicate ids. Bounds are inclusive.
    Extra columns are ignored. Empty input produces empty output.
    """
    metrics = materialize(compute_quality_metrics(documents))
    bounds = compute_outlier_bounds(metrics, rules, tolerance, min_group_size)
    join_key = F.struct("lang", "source").alias("group")
    joined = lookup_join(
        metrics.select("*", join_key), bounds.select(join_key, "fences"), "group"
    )
    failures = (
        F.when(~_is_within_bounds(rule, F.col("fences")[rule.name]), F.lit(rule.name))
        for rule in rules
    )
    failed_rules = F.array_compact(F.array(*failures))
    passed = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return joined.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passed.alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return each document's id, language, source and text hash with its ``COUNT_COLUMNS`` and ``base_failed``."""
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(lang) AS lang",
        "string(source) AS source",
        "xxhash64(text) AS hash",
        "text",
    )
    schema = ", ".join(
        [
            "doc_id long, lang string, source string, hash long",
            *(f"{name} long" for name in COUNT_COLUMNS),
        ]
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return map_slices(texts, _compute_batch_counts, schema).withColumn(
        "base_failed", F.expr(base_failed)
    )


def compute_outlier_bounds(
    metrics: DataFrame, rules: Sequence[Rule], tolerance: float, min_group_size: int
) -> DataFrame:
    """Compute ``fences``, a map from rule name to ``low`` and ``high`` bounds, per ``lang`` and ``source``.

    The bounds are the median plus or minus ``tolerance`` times the spread. The spread is the distance to the nearer
    quartile, which outliers cannot inflate until they make up half of a group. Documents that pass the base check are
    deduplicated before sketching, so that a heavily recrawled page does not skew the distribution. A group with fewer
    than ``min_group_size`` texts falls back to its language's merged sketch, or if that is too small, to the corpus's.
    """
    ratios = F.create_map(
        *(item for rule in rules for item in (F.lit(rule.name), rule.value))
    )
    distinct_texts = metrics.where("NOT base_failed").drop("doc_id").distinct()
    values = distinct_texts.select(
        "lang", "source", F.explode(ratios).alias("rule", "value")
    )
    sketches = quantile_sketch.build_sketches(
        values, ["lang", "source", "rule"], "value"
    )
    scopes = F.expr(f"array({', '.join(_GROUPING_LEVELS.values())})")
    merged = quantile_sketch.merge_sketches(
        sketches.withColumn("scope", F.explode(scopes)), ["scope", "rule"]
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged, ["scope", "rule"], {"lower": 0.25, "median": 0.5, "upper": 0.75}
    )

    median = F.col("median")
    min_spread = F.create_map(
        *(F.lit(item) for rule in rules for item in (rule.name, rule.min_spread))
    )[F.col("rule")]
    margin = tolerance * F.greatest(
        F.least(median - F.col("lower"), F.col("upper") - median), min_spread
    )
    bounds = F.struct((median - margin).alias("low"), (median + margin).alias("high"))
    bounds_by_scope = (
        quartiles.where(
            (F.col("count") >= min_group_size) | (F.col("scope.level") == "corpus")
        )
        .groupBy("scope")
        .agg(F.collect_list(F.struct("rule", bounds)).alias("entries"))
    )
    groups = (
        metrics.select("lang", "source")
        .distinct()
        .select("*", F.posexplode(scopes).alias("coarseness", "scope"))
    )
    candidates = lookup_join(groups, bounds_by_scope, "scope", "inner")
    return candidates.groupBy("lang", "source").agg(
        F.map_from_entries(F.min_by("entries", "coarseness")).alias("fences")
    )


def _is_within_bounds(rule: Rule, bounds: Column) -> Column:
    return (
        rule.value.between(bounds["low"], bounds["high"])
        if rule.two_sided
        else rule.value <= bounds["high"]
    )


def _compute_batch_counts(batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"])
    vocabulary = words.vocabulary.view(pa.large_string())
    return {
        **{name: batch[name] for name in ("doc_id", "lang", "source", "hash")},
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": _count_duplicate_lines(batch["text"]),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": words.total(pc.count_substring_regex(vocabulary, r"\p{Lu}")),
        "n_non_letters": words.total(
            pc.count_substring_regex(vocabulary, r"[^\pL\pM]")
        ),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.split(texts, b"\n")
    is_non_blank = pc.match_substring_regex(
        lines.vocabulary, r"[^\x20\x09-\x0D]"
    ).to_numpy(zero_copy_only=False)
    is_duplicate = pd.Index((lines.owners << 32) + lines.ids).duplicated()
    return ragged.sum_lists(is_duplicate & is_non_blank[lines.ids], lines.offsets)


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, counts = words.shingles(REPEAT_WINDOW)
    row_indices = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    starts = ragged.concat_ranges(words.offsets[:-1], counts)[
        pd.Index(hashes + row_indices).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[starts + shift] = True
    return ragged.sum_lists(is_repeated, words.offsets)
