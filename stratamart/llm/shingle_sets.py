"""Builds document shingle sets and prunes them for a similarity join without dropping any matches.

Shingles are compared by 64-bit hashes and whole sets by 128-bit fingerprints.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.llm import ragged
from stratamart.llm.storage import stage
from stratamart.llm.tasks import Columns, map_slices
from stratamart.llm.words import Words
from stratamart.operators.joins import salted_join
from stratamart.sources.scratch import release_materialized

# The sampling rate, as a multiple of the largest fraction of unique shingles a document can have and still match.
_SAMPLE_MARGIN = 1.5


def summarize_shingles(
    documents: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Materialize each document's set ``size``, ``fingerprint`` and sampled ``shingles`` for :func:`find_candidate_ids`."""
    return stage(
        _build_shingle_sets(
            documents, shingle_words, _SAMPLE_MARGIN * (100 - min_percent) / 100
        )
    )


def find_candidate_ids(summaries: DataFrame, min_percent: int) -> DataFrame:
    """Return each ``doc_id`` in ``summaries``, excluding documents that provably have no near duplicate.

    A document cannot have a match if more than ``100 - min_percent`` percent of its shingles are unique to it.
    Most documents exceed that limit within a small hash range alone, so only that range is counted across the
    corpus. Documents that cannot be ruled out this way proceed to the full comparison.
    """
    by_shingle = summaries.select(
        "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.count("*").alias("owners"), F.min("doc_id").alias("doc_id")
    ).filter("owners = 1")
    unique_counts = summaries.select("doc_id", "size").join(
        unique_shingles.groupBy("doc_id").count(), "doc_id", "left"
    )
    return stage(
        unique_counts.filter(
            f"100 * (size - zeroifnull(count)) >= {min_percent} * size"
        ).select("doc_id")
    )


def find_shared_shingles(
    documents: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Materialize the documents that share enough shingles with other documents to have a possible match.

    Each row has the ``doc_id``, the set ``size``, the ``shared`` shingles that also occur in another document (rarest
    first), and a ``rarity`` score, which is lowest for long documents made up of common shingles.
    """
    shingle_sets = stage(_build_shingle_sets(documents, shingle_words, 1.0))
    exploded = shingle_sets.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = stage(exploded.groupBy("shingle").count().filter("count > 1"))
    ranked = (
        salted_join(exploded, frequencies, "shingle", "inner")
        .groupBy("doc_id", "size")
        .agg(F.expr("sort_array(collect_list(struct(count, shingle))) AS ranked"))
        .filter(f"100L * size(ranked) >= {min_percent} * size")
    )
    weight = "aggregate(ranked, double(size - size(ranked)), (total, entry) -> total + 1 / entry.count)"
    shared = stage(
        ranked.selectExpr(
            "doc_id",
            "size",
            "ranked.shingle AS shared",
            f"{weight} / size / size AS rarity",
        )
    )
    release_materialized(shingle_sets)
    release_materialized(frequencies)
    return shared


def _build_shingle_sets(
    documents: DataFrame, shingle_words: int, hash_share: float
) -> DataFrame:
    schema = "doc_id long, size long, fingerprint string, shingles array<long>"
    return map_slices(
        documents, partial(_hash_shingle_sets, shingle_words, hash_share), schema
    )


def _hash_shingle_sets(
    shingle_words: int, hash_share: float, batch: pa.RecordBatch
) -> Columns:
    hashes, counts = Words.split(batch["text"], lower=True).shingles(shingle_words)
    shingle_sets = [
        ragged.sorted_distinct(shingles)
        for shingles in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    flat_hashes = np.concatenate(shingle_sets)
    is_sampled = flat_hashes <= np.uint64(min(int(hash_share * 2**64), 2**64 - 1))
    sampled_offsets = ragged.lengths_to_offsets(is_sampled)[
        ragged.lengths_to_offsets(sizes)
    ]
    return {
        "doc_id": batch["doc_id"],
        "size": sizes,
        "fingerprint": [
            xxhash.xxh3_128_hexdigest(shingles) for shingles in shingle_sets
        ],
        "shingles": ragged.to_lists(
            flat_hashes[is_sampled].view(np.int64), sampled_offsets
        ),
    }
