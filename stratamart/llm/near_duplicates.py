"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.llm import shingle_sets
from stratamart.llm.identity import deduplicate_by_id
from stratamart.llm.token_groups import find_similarity_edges
from stratamart.operators.components import find_connected_components
from stratamart.operators.joins import Lookup, lookup_join
from stratamart.sources.scratch import release_materialized, materialize


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    group_size: int = 128,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's shingle set holds its distinct
    n-grams of ``shingle_words`` words; a shorter document forms a single shingle. Two documents share an edge when
    their Jaccard similarity is at least ``min_percent`` percent. No edge is missed: ``group_size``, the typical number
    of sets per group in the token-group matrix, affects only performance. Identical sets are compared only once.

    A document with null text or no words has an empty set and forms a singleton cluster. Text is compared without
    truncation. Rows with a null id are dropped, and rows that share an id are deduplicated to the one with the maximum
    text. Other columns are ignored. Empty input gives empty output.
    """
    if shingle_words < 1 or group_size < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles and groups cannot be empty, and the similarity must be from 1 to 100 percent"
        )
    documents = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    )
    summaries = shingle_sets.summarize_shingles(documents, shingle_words, min_percent)
    canonical_ids = materialize(_with_canonical_id(summaries))

    duplicate_ids = canonical_ids.filter("doc_id != node").select("doc_id")
    candidate_ids = shingle_sets.find_candidate_ids(
        lookup_join(summaries.filter("size > 0"), duplicate_ids, "doc_id", "anti"),
        min_percent,
    )
    release_materialized(summaries)
    sets = shingle_sets.find_shared_shingles(
        Lookup(candidate_ids, "doc_id").join(documents, "semi"),
        shingle_words,
        min_percent,
    )

    components = find_connected_components(
        find_similarity_edges(sets, min_percent, group_size), "one", "other"
    )
    clustered = lookup_join(canonical_ids, components, "node")
    return clustered.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(root, node) AS component_id"
    )


def _with_canonical_id(summaries: DataFrame) -> DataFrame:
    """Map each document to a canonical ``node``: the lowest id with the same set, or its own id if the set is empty."""
    grouped = summaries.filter("size > 0").groupBy("fingerprint")
    duplicate_sets = grouped.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = lookup_join(
        summaries.select("doc_id", "size", "fingerprint"), duplicate_sets, "fingerprint"
    )
    return joined.selectExpr("doc_id", "size", "coalesce(first, doc_id) AS node")
