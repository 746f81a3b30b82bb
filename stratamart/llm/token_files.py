"""Binary token files: token ids are replaced by their frequency rank in the corpus, so most fit in one byte.

A token file folder contains:

- ``ids_by_rank.bin``: the observed token ids, most frequent first, as little-endian unsigned 32-bit integers.
- ``tokens-*.bin``: the documents, in ascending ``doc_id`` order when the files are sorted by name. Each file is a
  sequence of blocks. A block contains a header (see ``_HEADER``), the ``doc_id`` values followed by the token counts
  as little-endian 64-bit integers, and the ranks encoded with :mod:`stratamart.llm.varbyte`.
- ``index``: a Parquet table with each ``file``, its ``n_tokens``, and its ``start`` offset (the total token count of
  all earlier files). It is written last, so a folder without it is incomplete.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.llm import ragged, varbyte
from stratamart.llm.storage import (
    create_output_folder,
    create_in_task,
    open_in_task,
    stage,
)
from stratamart.llm.tasks import Columns, map_partitions, map_slices, repartition_evenly
from stratamart.llm.tokenizing import SharedTokenizer
from stratamart.operators.ordering import running_sum, with_running_aggregates
from stratamart.sources import files
from stratamart.sources.scratch import release_materialized, materialize

RANK_FILE = "ids_by_rank.bin"
INDEX = "index"

# Block header: magic bytes, document count, body size in bytes, and CRC-32 of the body.
_HEADER = struct.Struct("<4sIQI")
_MAGIC = b"TOK1"
_NO_ID = np.iinfo(np.int64).min


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    block_tokens: int = 1 << 19,
) -> None:
    """Tokenize each document's ``text``, append ``end_id``, and write the token ids to a new or empty folder.

    Texts are shuffled once, to range-partition by ``doc_id``, and tokenized once. Ranks are based on corpus-wide token
    counts, with ties broken by ascending token id. Only those counts, one per token id, are collected to the driver.

    A null or empty text produces only ``end_id``. A document is never split across blocks, regardless of length.
    Every row is written: null ``doc_id`` values sort first, and duplicates are ordered by text. Other columns are
    ignored. Empty input produces no token files and reads back as an empty table.
    """
    spark = documents.sparkSession
    folder = create_output_folder(spark, folder)
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    id_count = max(end_id, *tokenizer.load().get_vocab().values()) + 1
    id_type = np.min_scalar_type(id_count - 1)

    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("place", F.monotonically_increasing_id())
    )
    tokenize = partial(_tokenize, tokenizer, end_id, id_type)
    tokenized = stage(
        map_slices(ordered, tokenize, "place long, doc_id long, ids binary")
    )

    counts = map_partitions(
        tokenized.select("ids"),
        partial(_count_ids, id_count, id_type),
        "id long, uses long",
    )
    totals = counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    ids_by_rank = (
        totals.sort_by([("uses", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )
    files.write_bytes_atomically(spark, folder, RANK_FILE, ids_by_rank.tobytes())
    ranks = np.zeros(id_count, np.uint32)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))

    write = partial(_write_files, folder, ranks, id_type)
    block_bytes = block_tokens * id_type.itemsize
    file_stats = materialize(
        map_partitions(tokenized, write, "file string, n_tokens long", block_bytes)
    )
    release_materialized(tokenized)
    with_running_aggregates(
        file_stats, [], ["file"], {"start": running_sum("n_tokens")}
    ).write.parquet(f"{folder}/{INDEX}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. A corrupt or truncated file fails the job.
    """
    folder = files.qualify_path(spark, folder)
    ids_by_rank = np.frombuffer(files.read_bytes(spark, f"{folder}/{RANK_FILE}"), "<u4")
    index = repartition_evenly(spark.read.parquet(f"{folder}/{INDEX}"), "file")
    read = partial(_read_files, folder, ids_by_rank)
    return map_partitions(
        index, read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(
    tokenizer: SharedTokenizer, end_id: int, id_type: np.dtype, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = tokenizer.encode(batch["text"], end_id)
    return {
        "place": batch["place"],
        "doc_id": batch["doc_id"],
        "ids": ragged.to_binary(ids.astype(id_type), offsets),
    }


def _count_ids(
    id_count: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(id_count, np.int64)
    for batch in batches:
        counts += np.bincount(
            ragged.from_binary(batch["ids"], id_type)[0], minlength=id_count
        )
    yield {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}


def _write_files(
    folder: str, ranks: np.ndarray, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for run_start, blocks in groupby(_iter_contiguous_runs(batches), itemgetter(0)):
        file_name = f"tokens-{run_start:019d}.bin"
        n_tokens = 0
        with create_in_task(folder, file_name) as stream:
            for _, block in blocks:
                ids, offsets = ragged.from_binary(block["ids"], id_type)
                doc_metadata = np.concatenate(
                    [block["doc_id"].fill_null(_NO_ID), np.diff(offsets)]
                ).astype("<i8")
                body = doc_metadata.tobytes() + varbyte.encode(ranks.take(ids))
                stream.write(
                    _HEADER.pack(_MAGIC, len(block), len(body), zlib.crc32(body)) + body
                )
                n_tokens += len(ids)
        yield {"file": [file_name], "n_tokens": [n_tokens]}


def _iter_contiguous_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(run_start, slice)`` pairs for runs of consecutive ``place`` values. A task may read several runs."""
    run_start, last_position = 0, -2
    for batch in batches:
        positions = batch["place"].to_numpy()
        for run in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(positions) != 1) + 1
        ):
            if positions[run[0]] != last_position + 1:
                run_start = int(positions[run[0]])
            last_position = positions[run[-1]]
            yield run_start, batch.slice(run[0], len(run))


def _read_files(
    folder: str, ids_by_rank: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        path = f"{folder}/{entry['file']}"
        start = entry["start"]
        for doc_ids, lengths, ranks in _read_blocks(path):
            offsets = ragged.lengths_to_offsets(lengths)
            yield {
                "doc_id": pa.array(doc_ids, mask=doc_ids == _NO_ID),
                "start": start + offsets[:-1],
                "n_tokens": lengths,
                "ids": ragged.to_binary(ids_by_rank.take(ranks), offsets),
            }
            start += len(ranks)
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(f"{path} is damaged: it lacks tokens that the index lists")


def _read_blocks(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    with open_in_task(path) as stream:
        while len(header := stream.read(_HEADER.size)) == _HEADER.size:
            magic, n_documents, body_size, checksum = _HEADER.unpack(header)
            if (
                magic != _MAGIC
                or zlib.crc32(body := stream.read(body_size)) != checksum
            ):
                raise ValueError(
                    f"{path} is damaged: a block does not match its checksum"
                )
            doc_ids, lengths = np.frombuffer(body, "<i8", 2 * n_documents).reshape(
                2, -1
            )
            yield doc_ids, lengths, varbyte.decode(
                body[16 * n_documents :], int(lengths.sum())
            )
