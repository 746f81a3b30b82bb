"""Query entry points that run the corpus operators on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Each query runs one operator over a full table
and summarises its output with sizes and digests. Output files remain in the shared folder until the application ends.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.llm import chat
from stratamart.llm.decontamination import find_contamination
from stratamart.llm.near_duplicates import cluster_near_duplicates
from stratamart.llm.packing import explode_segments, pack_examples
from stratamart.llm.quality import evaluate_quality
from stratamart.llm.secret_scan import scan_secrets, train_baseline_model
from stratamart.llm.sharding import assign_shards, write_shards
from stratamart.llm.token_files import read_token_files, write_token_files
from stratamart.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from stratamart.llm.warc_reader import read_archives, resolve_revisits
from stratamart.llm.warc_writer import PAGE_ID_FIELD, write_archives
from stratamart.queries.context import run_time
from stratamart.sources.scratch import materialize, create_temp_folder

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return every candidate secret with its prediction. Values are reported as digests, never in plaintext."""
    documents = read_table(spark, folder, "documents")
    findings = scan_secrets(documents, train_baseline_model(documents))
    return findings.selectExpr(
        "doc_id",
        "start",
        "end",
        "sha2(value, 256) AS value_sha256",
        "probability",
        "is_secret",
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files with EOS id 2, and return each one's offset, token count and checksum."""
    output_folder = create_temp_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), output_folder, end_id=2)
    return read_token_files(spark, output_folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents with EOS id 0 into sequences of at most 1024 tokens, and return each segment's position."""
    return explode_segments(
        pack_examples(read_table(spark, folder, "documents"), end_id=0)
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 10-grams, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share at least 85% of their four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4, min_percent=85
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the host link graph when no rule matches."""
    return classify_urls(read_table(spark, folder, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and summarise the records."""
    output_folder = create_temp_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), output_folder, run_time(spark))
    records = read_archives(spark, output_folder).select(
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to"),
    )
    return resolve_revisits(materialize(records)).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle and write all documents to 16 shards balanced by row count, and return each document's shard and slot."""
    order_by = ["doc_id", F.xxhash64("text")]
    sharded = assign_shards(read_table(spark, folder, "documents"), order_by, shards=16)
    return write_shards(
        sharded, f"{create_temp_folder(spark, 'shards')}/documents"
    ).selectExpr(
        "doc_id",
        "zeroifnull(octet_length(text)) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`conversation_digests` on the ``conversations`` table."""
    return conversation_digests(read_table(spark, folder, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Render conversations, then return sizes and digests of the turns and loss text parsed back from the output."""
    parsed = chat.render(turns).select(
        "*",
        chat.parse_turns(F.col("text")).alias("turns"),
        chat.loss_text(F.col("segments")).alias("loss"),
    )
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(transcript, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "first_bad_turn",
        "complete",
    )
