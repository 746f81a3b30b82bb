"""Test that deduplication keeps one row per ID without shuffling rows whose IDs are already unique."""

import pytest
from pyspark.sql import functions as F

from stratamart.llm.identity import deduplicate_by_id
from stratamart.sources.scratch import create_literal_df
from tests.support import rows


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_keeps_max_row_per_id(request, session):
    records = [
        (None, "x"),
        (1, None),
        (2, "a"),
        (2, None),
        (2, "b"),
        *[(3, "c")] * 20,
        (4, "d"),
    ]
    df = create_literal_df(
        request.getfixturevalue(session), records, "doc_id long, text string"
    )
    assert rows(deduplicate_by_id(df, "doc_id")) == [
        (1, None),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]


def test_shuffles_only_rows_with_duplicate_ids(spark):
    df = spark.range(100, numPartitions=4).selectExpr(
        "greatest(id, 1) AS doc_id", "id div 25 AS home"
    )
    deduplicated_df = deduplicate_by_id(df, "doc_id").withColumn(
        "moved", F.spark_partition_id() != F.col("home")
    )
    assert [doc_id for doc_id, _, moved in rows(deduplicated_df) if moved] == [1]
