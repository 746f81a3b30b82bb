"""Pack examples into training sequences using vector bin packing.

An example has a size in three dimensions: tokens, segments (always one) and loss tokens. A sequence has a limit in
each. It is filled greedily by repeatedly adding the example that fits and whose size has the largest dot product with
the remaining capacity. See Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.llm import ragged
from stratamart.llm.tasks import ship_package
from stratamart.llm.tokenizing import SharedTokenizer
from stratamart.llm.worker_memory import end_task

_SEGMENT_TYPE = "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long, loss_tokens: long>"
_SEQUENCE_SCHEMA = f"sequence_id long, ids binary, segments array<{_SEGMENT_TYPE}>"
# Fixed overhead added to each example's size, which caps the examples per pool even when they are very short.
_BYTES_PER_EXAMPLE = 1024
_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    tokenizer_file: str | None = None,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack examples into one row per sequence: ``sequence_id``, unpadded ``ids`` and ordered ``segments``.

    An example consists of its prompt tokens, which are masked from the loss, then its ``text`` tokens and ``end_id``,
    which are not. It is split only if it exceeds a limit on its own, into segments as long as the limits allow. Each
    segment has its ``doc_id``, its ``start`` within the example's ``doc_tokens``, its ``length``, its ``offset`` in the
    sequence, and its number of trailing ``loss_tokens``. ``ids`` is a binary column of little-endian uint32 values.

    Examples are hash-partitioned into pools of about ``pool_bytes`` that are packed independently, so the result does
    not depend on the input's row order or partitioning. Sequence ids are unique but not contiguous across pools.

    A null text or prompt is treated as empty; an example with neither is just its end id. Every row is packed, even
    with a null or duplicate id. Other columns are ignored. Empty input gives empty output.
    """
    spark = examples.sparkSession
    ship_package(spark)
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    prompt = (
        F.lit("") if prompt_column is None else F.coalesce(prompt_column, F.lit(""))
    )
    text = F.coalesce("text", F.lit(""))
    examples = examples.select(
        F.col("doc_id").cast("long"), prompt.alias("prompt"), text.alias("text")
    )
    n_bytes = examples.select(
        F.sum(F.octet_length("prompt") + F.octet_length("text") + _BYTES_PER_EXAMPLE)
    ).first()[0]
    n_pools, min_partitions = (
        math.ceil((n_bytes or 1) / target_size)
        for target_size in (pool_bytes, _BYTES_PER_TASK)
    )
    n_partitions = min(
        n_pools,
        max(min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    pooled = examples.withColumn(
        "pool", F.pmod(F.xxhash64(*examples.columns), F.lit(n_pools)).cast("int")
    )

    def pack(pool: pa.Table) -> pa.Table:
        sequences = _pack_pool(pool, tokenizer, end_id, limits)
        end_task()
        return sequences

    # Assign pools to partitions round-robin. Hash partitioning on so few keys would cause heavy skew.
    return (
        pooled.repartitionById(n_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack, _SEQUENCE_SCHEMA)
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with the CRC-32 of the segment's packed token ids."""
    checksums = "transform(segments, piece -> crc32(substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))))"
    exploded = sequences.selectExpr(
        "sequence_id",
        f"inline(arrays_zip(segments, {checksums})) AS (piece, ids_crc32)",
    )
    return exploded.select(
        *(
            "piece.doc_id",
            "piece.start",
            "piece.length",
            "ids_crc32",
            "piece.doc_tokens",
        ),
        *("sequence_id", "piece.offset", "piece.loss_tokens"),
    )


def pack_bins(sizes: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Pack items into bins and return the item indices of each bin.

    ``sizes`` has one row per dimension and one column per item; every item must fit in an empty bin. Dimensions are
    normalized by capacity and weighted by total demand, so the most constrained one counts most. Ties go to the first
    item.
    """
    demand = sizes / capacity[:, None]
    weighted_demand = demand * (demand.sum(axis=1) / capacity)[:, None]
    needs_own_bin = (sizes + sizes.min(axis=1, keepdims=True) > capacity[:, None]).any(
        axis=0
    )
    bins = [[item] for item in np.flatnonzero(needs_own_bin)]
    unassigned = ~needs_own_bin
    while unassigned.any():
        remaining_capacity = capacity.copy()
        candidates = unassigned.copy()
        items = []
        while candidates.any():
            item = np.where(
                candidates, remaining_capacity @ weighted_demand, -1
            ).argmax()
            items.append(item)
            remaining_capacity -= sizes[:, item]
            unassigned[item] = candidates[item] = False
            candidates &= (sizes <= remaining_capacity[:, None]).all(axis=0)
        bins.append(items)
    return bins


def _pack_pool(
    pool: pa.Table, tokenizer: SharedTokenizer, end_id: int, limits: SequenceLimits
) -> pa.Table:
    pool = pool.sort_by([(name, "ascending") for name in ("doc_id", "prompt", "text")])
    prompt_ids, prompt_offsets = tokenizer.encode(pool["prompt"].combine_chunks())
    text_ids, text_offsets = tokenizer.encode(pool["text"].combine_chunks(), end_id)
    ids = np.insert(
        text_ids, np.repeat(text_offsets[:-1], np.diff(prompt_offsets)), prompt_ids
    )
    offsets = prompt_offsets + text_offsets

    splits = np.array(
        list(
            _split_examples(
                np.diff(prompt_offsets).tolist(), np.diff(offsets).tolist(), limits
            )
        )
    ).T
    _, _, length, loss_tokens = splits
    bins = pack_bins(
        np.stack([length, np.ones_like(length), loss_tokens]), np.array(astuple(limits))
    )
    example_idx, start, length, loss_tokens = np.ascontiguousarray(
        splits[:, np.concatenate(bins)]
    )

    bin_offsets = ragged.lengths_to_offsets(np.array([len(items) for items in bins]))
    segment_offsets = ragged.lengths_to_offsets(length)
    sequence_offsets = segment_offsets[bin_offsets]
    segments = {
        "doc_id": pool["doc_id"].combine_chunks().take(example_idx),
        "start": start,
        "length": length,
        "doc_tokens": np.diff(offsets)[example_idx],
        "offset": segment_offsets[:-1]
        - np.repeat(sequence_offsets[:-1], np.diff(bin_offsets)),
        "loss_tokens": loss_tokens,
    }
    packed_ids = ids[ragged.concat_ranges(offsets[example_idx] + start, length)].astype(
        "<u4", copy=False
    )
    return pa.table(
        {
            "sequence_id": (pool["pool"][0].as_py() << 32) + np.arange(len(bins)),
            "ids": ragged.to_binary(packed_ids, sequence_offsets).cast(pa.binary()),
            "segments": ragged.to_lists(
                pa.record_batch(segments).to_struct_array(), bin_offsets
            ),
        }
    )


def _split_examples(
    prompt_lengths: list[int], lengths: list[int], limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Split examples to fit the limits, yielding each segment's example index, start, length and loss token count."""
    for example_idx, (prompt_length, length) in enumerate(
        zip(prompt_lengths, lengths, strict=True)
    ):
        start = 0
        while start < length:
            loss_start = max(start, prompt_length)
            end = min(length, start + limits.tokens, loss_start + limits.loss_tokens)
            yield example_idx, start, end - start, max(0, end - loss_start)
            start = end
