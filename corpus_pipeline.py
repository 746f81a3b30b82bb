"""Corpus preparation pipeline: quality filtering, near-deduplication, decontamination, secret redaction and packing.

Each stage takes a Spark session, the previous stage's output and the corpus table directory. All but the last return
only the columns of ``documents``; any extra columns are dropped, regardless of name. Texts are processed without
truncation, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.llm.decontamination import find_contamination
from stratamart.llm.identity import deduplicate_by_id
from stratamart.llm.near_duplicates import cluster_near_duplicates
from stratamart.llm.packing import explode_segments, pack_examples
from stratamart.llm.quality import evaluate_quality
from stratamart.llm.queries import read_table
from stratamart.llm.secret_scan import MASK, redact, scan_secrets, train_baseline_model
from stratamart.operators.joins import lookup_join
from stratamart.sources.scratch import superseding

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    If one row fails, all rows with the same id are dropped. Null ids are treated as equal.
    """
    return _exclude_documents(docs, evaluate_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id in each cluster.

    Texts with no words never match and are kept. Null ids are dropped, and duplicate ids resolve to the greatest row.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS), "doc_id")
    return _exclude_documents(
        docs, cluster_near_duplicates(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept. If one row is contaminated, all rows with the same id (including null) are dropped.
    """
    return _exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for masked texts. All rows are kept, including those with nulls."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    masked = redact(docs, scan_secrets(docs, train_baseline_model(docs)))
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into sequences of up to 1024 tokens (EOS id 0) and return the segments. Null text counts as empty."""
    return explode_segments(pack_examples(docs, end_id=0))


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = superseding(docs, stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("key")
    return lookup_join(
        docs.select(*DOCUMENT_COLUMNS, join_key),
        excluded_docs.select(join_key),
        "key",
        "anti",
    ).drop("key")
