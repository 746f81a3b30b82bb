"""Writes web pages to WARC archives, deduplicating identical payloads."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.llm.identity import deduplicate_by_id
from stratamart.llm.storage import create_output_folder, create_in_task
from stratamart.llm.tasks import Columns, map_partitions
from stratamart.llm.warc_records import digest, format_record
from stratamart.operators.joins import lookup_join
from stratamart.sources.scratch import materialize

PAGE_ID_FIELD = "Page-ID"

# Profile URI defined by the WARC standard for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new or empty folder; return the files written.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the highest ID is written as a response and
    the rest as revisits of it. All other pages are responses. Files roll over once they reach ``file_bytes``.

    The payload is the untruncated HTML in UTF-8; null is treated as empty. A null or empty URL is written as
    ``about:blank``, and invalid URI characters are percent-encoded. Rows without an ID are dropped, and the rest are
    deduplicated by ID, keeping the greatest ``html``. Other columns are ignored. Empty input produces no files.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    pages = deduplicate_by_id(
        pages.select(F.col("page_id").cast("long"), "html", "url"), "page_id"
    )
    pages = pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
    pages = pages.withColumn("content", F.sha2("payload", 256))
    originals = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    records = lookup_join(pages, originals, "content")
    records = records.selectExpr(
        "page_id", "url", "payload", "content", "nullif(original, page_id) AS original"
    )
    date = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    write = partial(
        _write_files, folder, f"{date:%Y-%m-%dT%H:%M:%SZ}", compressed, file_bytes
    )
    return materialize(
        map_partitions(records, write, "path string, n_records long, n_bytes long")
    )


def _write_files(
    folder: str,
    date: str,
    compressed: bool,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    records = (
        _record(date, compressed, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    for file_index, first_record in zip(count(), records):
        name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc{'.gz' if compressed else ''}"
        n_records = n_bytes = 0
        with create_in_task(folder, name) as stream:
            for record in chain([first_record], records):
                stream.write(record)
                n_records, n_bytes = n_records + 1, n_bytes + len(record)
                if n_bytes >= file_bytes:
                    break
        yield {
            "path": [f"{folder}/{name}"],
            "n_records": [n_records],
            "n_bytes": [n_bytes],
        }


def _record(
    date: str,
    compressed: bool,
    page_id: int,
    url: str | None,
    payload: bytes,
    content: str,
    original: int | None,
) -> bytes:
    is_revisit = original is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page_id, content),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URI_PUNCTUATION) if url else "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(date, original, content) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields,
        _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload),
        compressed,
    )


def _record_id(date: str, page_id: int, content_hash: str) -> str:
    """Build an ID that is stable across tasks and retries, so a revisit can reference another task's response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {content_hash}').urn}>"
