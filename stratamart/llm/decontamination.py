"""Measure benchmark contamination as the n-gram overlap between each training document and a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.llm.phrase_index import find_phrases, indexed_documents, write_index
from stratamart.sources.scratch import create_temp_folder

WINDOW_WORDS = 10


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Index the documents in the shared scratch folder and run :func:`compute_contamination` on the index.

    To check one corpus against several benchmarks, reuse an index from :func:`stratamart.llm.phrase_index.write_index`.
    """
    index = write_index(
        documents, f"{create_temp_folder(documents.sparkSession, 'index')}/segments"
    )
    return compute_contamination(index, benchmark, window, slop)


def compute_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each indexed document.

    ``n_hit`` counts the words covered by any match of a benchmark n-gram, as defined by
    :func:`stratamart.llm.phrase_index.find_phrases`. ``item_ids`` lists the ids of the matching benchmark items as
    sorted strings. A document is contaminated if at least one of its words is covered.

    Null or empty text has no words: such a document is clean, and such an item matches nothing. Text is indexed without
    truncation. Every document row gets its own result, even with a null or duplicate id. Item ids are deduplicated, and
    a null item id is listed as the empty string. Other columns are ignored. With an empty benchmark all documents are
    clean, and an empty index gives empty output.
    """
    doc_keys = ["segment", "slot"]
    preceding = (
        Window.partitionBy(*doc_keys)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding)), F.lit(0)
    )
    hits = (
        find_phrases(index, benchmark, window, slop)
        .withColumn("newly_hit", newly_covered)
        .groupBy(*doc_keys)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.expr("sort_array(collect_set(coalesce(item_id, ''))) AS item_ids"),
        )
    )
    joined = indexed_documents(index).join(hits, doc_keys, "left")
    return joined.selectExpr(
        "doc_id",
        "n_words",
        "zeroifnull(n_hit) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "zeroifnull(n_hit) > 0 AS contaminated",
    )
