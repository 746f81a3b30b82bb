"""Reads WARC archives in parallel byte-range splits, without an index or relying on magic bytes alone.

A payload can contain arbitrary bytes, even a nested archive, so a magic-byte match may be a false positive. Valid
records are those on the chain that starts at offset 0 and links each record to the next. Each task lists the candidate
records in its splits with their next offsets. Pointer jumping then resolves the chain: first within each split, then
across splits, using O(log n) joins, where n is the number of splits in the largest file.
"""

import io
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.llm import warc_records
from stratamart.llm.storage import open_in_task
from stratamart.llm.tasks import Columns, map_partitions, repartition_evenly
from stratamart.llm.warc_records import CorruptRecordError
from stratamart.operators.joins import lookup_join
from stratamart.sources.scratch import materialize, observe_metrics, superseding

_RECORD_COLUMNS = {
    "path": "string",
    "offset": "long",
    "record_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "url": "string",
    "fields": "map<string, string>",
    "payload": "binary",
    "payload_digest": "string",
}


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` (a file, directory or glob) into one row per record.

    The columns are the record's ``path`` and ``offset``; its ``record_type``, ``record_id``, ``refers_to`` and ``url``;
    all header ``fields`` keyed by lowercase name; the stored ``payload``; and its computed ``payload_digest``.

    A record may span any number of splits. Empty files and directories yield no rows. A corrupt record fails the job
    if ``strict`` is set; otherwise only the records that precede it in that file are returned.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    archives, max_size = observe_metrics(
        files.select("path", "length").filter("length > 0"), length=F.max("length")
    )
    archives = materialize(archives)
    splits = archives.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS offset"
    )
    scan = partial(_scan_splits, split_bytes)
    candidates = map_partitions(
        repartition_evenly(splits, "path", "offset"),
        scan,
        "path string, offset long, exit long",
    )

    max_hops = ((max_size.get["length"] or 1) - 1) // split_bytes
    entries = _find_split_entry_offsets(
        materialize(candidates), archives.selectExpr("path", "0L AS offset"), max_hops
    )
    read = partial(_read_splits, split_bytes, strict)
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _RECORD_COLUMNS.items()
    )
    return map_partitions(repartition_evenly(entries, "path", "offset"), read, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the record each revisit refers to; null for non-revisits and missing originals.

    ``records`` must have ``record_id`` and ``refers_to``. It is scanned repeatedly, so prune and materialize it first.
    """
    referenced_ids = records.select("refers_to").distinct()
    candidates = records.select(
        F.col("record_id").alias("refers_to"),
        F.struct(*records.columns).alias("original"),
    )
    originals = candidates.join(referenced_ids, "refers_to", "semi").dropDuplicates(
        ["refers_to"]
    )
    revisits = lookup_join(
        records.filter("refers_to IS NOT NULL"), originals, "refers_to"
    )
    return records.filter("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _find_split_entry_offsets(
    candidates: DataFrame, start_offsets: DataFrame, max_hops: int
) -> DataFrame:
    """Return the ``path`` and ``offset`` where the record chain enters each split. Each pass doubles the hop length."""
    join_keys = ["path", "offset"]
    targets = (
        candidates.selectExpr("path", "exit AS offset").distinct().union(start_offsets)
    )
    hops = superseding(candidates, candidates.join(targets, join_keys, "semi"))
    reachable, hop_length = start_offsets, 1
    while True:
        reachable = superseding(
            reachable,
            reachable.union(reachable.join(hops, join_keys).select("path", "exit")),
        )
        hop_length *= 2
        if hop_length > max_hops:
            return reachable
        next_hops = hops.selectExpr("path", "offset AS exit", "exit AS further")
        hops = superseding(
            hops,
            hops.join(next_hops, ["path", "exit"]).selectExpr(
                *join_keys, "further AS exit"
            ),
        )


def _scan_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each candidate whose chain leaves its split, with the chain's first offset past the split as ``exit``."""
    for path, start in _iter_path_offsets(batches):
        offsets, exits = (
            np.array(list(_find_candidate_records(path, start, split_bytes)), np.int64)
            .reshape(-1, 2)
            .T.copy()
        )
        while (unresolved := np.flatnonzero(np.isin(exits, offsets))).size:
            exits[unresolved] = exits[np.searchsorted(offsets, exits[unresolved])]
        leaves_split = exits >= start + split_bytes
        yield {
            "path": [path] * leaves_split.sum(),
            "offset": offsets[leaves_split],
            "exit": exits[leaves_split],
        }


def _find_candidate_records(
    path: str, start: int, split_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, next_offset)`` for each position in a split that looks like the start of a record."""
    compressed = warc_records.is_compressed(path)
    magic = warc_records.magic_bytes(compressed)
    with open_in_task(path) as stream:
        file_size = stream.seek(0, io.SEEK_END)
        stream.seek(start)
        content = stream.read(split_bytes + len(magic) - 1)
        match_pos = -1
        while (match_pos := content.find(magic, match_pos + 1)) >= 0:
            stream.seek(start + match_pos)
            with suppress(CorruptRecordError):
                if (
                    next_offset := warc_records.skip_record(stream, compressed)
                ) <= file_size:
                    yield start + match_pos, next_offset


def _read_splits(
    split_bytes: int, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for path, entry_offset in _iter_path_offsets(batches):
        if records := list(
            _read_records(
                path,
                entry_offset,
                (entry_offset // split_bytes + 1) * split_bytes,
                strict,
            )
        ):
            yield dict(zip(_RECORD_COLUMNS, zip(*records, strict=True), strict=True))


def _read_records(path: str, start: int, end: int, strict: bool) -> Iterator[tuple]:
    with open_in_task(path) as stream:
        end = min(end, stream.seek(0, io.SEEK_END))
        stream.seek(start)
        while (offset := stream.tell()) < end:
            try:
                fields, block = warc_records.read_record(
                    stream, warc_records.is_compressed(path)
                )
            except CorruptRecordError as error:
                if strict:
                    raise CorruptRecordError(
                        f"{path} is damaged at byte {offset}: {error}"
                    ) from error
                return
            payload = warc_records.extract_payload(fields, block)
            header_values = map(
                fields.get,
                ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri"),
            )
            yield path, offset, *header_values, list(
                fields.items()
            ), payload, warc_records.digest(payload)


def _iter_path_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
    return (
        (row["path"], row["offset"]) for batch in batches for row in batch.to_pylist()
    )
