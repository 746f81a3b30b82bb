"""Secret detection in text. High-recall regexes find candidates, and a random forest filters out false positives."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from stratamart.llm.secret_examples import generate_synthetic_findings
from stratamart.llm.secret_features import Lexicon, extract_features, learn_lexicon
from stratamart.llm.tasks import Columns, map_slices, ship_package
from stratamart.operators.joins import lookup_join
from stratamart.sources.scratch import materialize, create_temp_folder

MASK = "[SECRET]"

# Each alternative captures one value identified by its context: a private key body, a password in a URL, or a value
# assigned to a credential-like name.
_SECRET_CONTEXT_PATTERN = re.compile(
    r"""PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})-----END"""
    r"""|://[^\s:/@]+:([^\s/@]+)@"""
    r"""|(?i:password|passwd|pwd|secret|token|key)["']?[ \t]*[:=][ \t]*["']?([^\s"'(),;]{6,})""",
    re.ASCII,
)
# Matches any long run of characters commonly used in keys.
_LONG_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{20,})*={0,2}")
_CONTEXT_CHARS = 48
_CONTEXT_COLUMNS = ("value", "before", "after", "path")
_CANDIDATE_SCHEMA = ", ".join(
    [
        "doc_id long, text_hash long, start long, end long",
        *(f"{name} string" for name in _CONTEXT_COLUMNS),
    ]
)


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the broadcast lexicon used to compute its features."""

    forest: RandomForestClassificationModel
    lexicon: Broadcast

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the ``probability`` of being a secret to rows with ``value``, ``before``, ``after`` and ``path``."""
        scored = self.forest.transform(_with_features(findings, self.lexicon))
        return scored.select(
            *findings.columns, vector_to_array("probability")[1].alias("probability")
        )


def train_model(
    labelled: DataFrame,
    lexicon: Lexicon,
    max_findings: int = 50_000,
    trees: int = 40,
    depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on findings (``value``, ``before``, ``after``, ``path``) labelled with ``is_secret``.

    Findings are deduplicated and capped at the ``max_findings`` with the smallest hashes. Unlabelled findings are
    ignored, and nulls in other columns are treated as empty strings. Both classes must be present.
    """
    broadcast_lexicon = labelled.sparkSession.sparkContext.broadcast(lexicon)
    valid = labelled.filter("is_secret IS NOT NULL").select(
        *_CONTEXT_COLUMNS, F.col("is_secret").cast("double").alias("label")
    )
    sample = (
        valid.distinct()
        .orderBy(F.xxhash64(*valid.columns), *valid.columns)
        .limit(max_findings)
    )
    training_data = materialize(
        _with_features(sample, broadcast_lexicon).select("features", "label")
    )
    if training_data.select("label").distinct().count() < 2:
        raise ValueError(
            "Training needs findings that are secrets and findings that are not"
        )
    # Save and reload to drop the training summary, which references the session and cannot be serialised for tasks.
    model_path = f"{create_temp_folder(labelled.sparkSession, 'model')}/forest"
    RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
        training_data
    ).save(model_path)
    return SecretModel(
        RandomForestClassificationModel.load(model_path), broadcast_lexicon
    )


def train_baseline_model(documents: DataFrame) -> SecretModel:
    """Train a model for a corpus with no labelled findings yet, using its own lexicon and synthetic findings."""
    lexicon = learn_lexicon(documents)
    return train_model(
        generate_synthetic_findings(documents.sparkSession, lexicon), lexicon
    )


def find_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Return each candidate ``value`` with its same-line context (``before``, ``after``) and document ``path``.

    ``start`` (inclusive) and ``end`` (exclusive) are zero-based code point offsets into the text identified by
    ``doc_id`` and ``text_hash``. Once labelled with ``is_secret``, these rows can be used as training data.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.make_valid_utf8("text").alias("text"),
        F.col(path_column).cast("string").alias("path"),
    )
    return map_slices(texts, _extract_candidates, _CANDIDATE_SCHEMA)


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    min_probability: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Score the output of :func:`find_candidates`, setting ``is_secret`` where ``probability >= min_probability``.

    A null or empty text has no candidates, and texts are never truncated. A null path is treated as empty. Every row is
    scanned, including those with null or duplicate ids. Extra columns are ignored. Empty input produces empty output.
    """
    # Materialize the small candidate set so that tasks do not need a second Python worker for feature extraction.
    scored = model.score(materialize(find_candidates(documents, path_column)))
    return scored.withColumn("is_secret", F.col("probability") >= min_probability)


def redact(documents: DataFrame, findings: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` found in the documents with ``mask``.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    ship_package(documents.sparkSession)
    secrets = materialize(
        findings.select(
            F.struct("doc_id", "text_hash").alias("owner"), "start", "end", "is_secret"
        )
    )
    by_document = secrets.filter("is_secret").groupBy("owner")
    spans = by_document.agg(
        F.expr("sort_array(collect_set(array(start, end))) AS spans")
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    joined = lookup_join(
        documents.select(join_key.alias("owner"), F.struct("*").alias("row")),
        spans,
        "owner",
    )

    @F.arrow_udf("string")
    def mask_secrets(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), batch_spans.to_pylist(), strict=True)
        return pa.array(
            [
                text and _mask_spans(text, text_spans, mask)
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    # Only texts that contain a secret are sent to the Python worker.
    text_to_mask = F.when(F.isnotnull("spans"), F.make_valid_utf8("row.text"))
    text = F.coalesce(mask_secrets(text_to_mask, "spans"), "row.text")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _mask_spans(text: str, spans: list[list[int]], mask: str) -> str:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return mask.join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )


def _extract_candidates(batch: pa.RecordBatch) -> Columns:
    matched = batch.filter(
        pc.match_substring_regex(
            batch["text"],
            f"{_SECRET_CONTEXT_PATTERN.pattern}|{_LONG_TOKEN_PATTERN.pattern}",
        )
    )
    row_indices = []
    columns = {name: [] for name in ("start", "end", "value", "before", "after")}
    for row_index, text in enumerate(matched["text"].to_pylist()):
        for start, end in _find_candidate_spans(text):
            before = text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2]
            after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
            row_indices.append(row_index)
            for column, value in zip(
                columns.values(),
                (start, end, text[start:end], before, after),
                strict=True,
            ):
                column.append(value)
    metadata = matched.drop_columns("text").take(pa.array(row_indices, pa.int64()))
    return {
        **dict(zip(metadata.column_names, metadata.columns, strict=True)),
        **columns,
    }


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping spans of context-matched values and of long tokens outside those matches."""
    position = 0
    for context_match in _SECRET_CONTEXT_PATTERN.finditer(text):
        yield from (
            token.span()
            for token in _LONG_TOKEN_PATTERN.finditer(
                text, position, context_match.start()
            )
        )
        yield context_match.span(context_match.lastindex)
        position = context_match.end()
    yield from (token.span() for token in _LONG_TOKEN_PATTERN.finditer(text, position))


def _with_features(findings: DataFrame, lexicon: Broadcast) -> DataFrame:
    schema = StructType(
        [*findings.schema, StructField("features", ArrayType(DoubleType()))]
    )
    features = map_slices(findings, partial(_extract_batch_features, lexicon), schema)
    return features.withColumn("features", array_to_vector(F.col("features")))


def _extract_batch_features(lexicon: Broadcast, batch: pa.RecordBatch) -> Columns:
    contexts = zip(
        *(batch[name].fill_null("").to_pylist() for name in _CONTEXT_COLUMNS),
        strict=True,
    )
    features = [
        list(map(float, extract_features(lexicon.value, *context).values()))
        for context in contexts
    ]
    return {
        **dict(zip(batch.column_names, batch.columns, strict=True)),
        "features": features,
    }
