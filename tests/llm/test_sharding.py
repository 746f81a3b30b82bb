"""Tests that the row permutation is invertible and that shards are balanced, with contiguous slots."""

import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stratamart.llm.queries import document_shards
from stratamart.llm.sharding import Permutation, assign_shards, write_shards
from stratamart.session import run_concurrently
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=3)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutation_is_uncorrelated_varies_by_seed_and_scales_to_trillions_of_rows():
    indices = np.arange(10_000)
    first = Permutation(10_000, 0).forward(indices)
    second = Permutation(10_000, 1).forward(indices)
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.04
    )
    large_permutation = Permutation(3 * 10**12)
    assert list(large_permutation.backward(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError):
        Permutation(5).forward(np.array([-1]))


def test_shard_and_slot_depend_only_on_row_number(strained, tmp_path):
    records = [(100 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)] + [
        (None, "no id"),
        (5, "x"),
        (5, "x"),
    ]
    documents_df = make_documents_df(strained, records)
    written_df = write_shards(
        assign_shards(documents_df, ["doc_id", "text"], shards=4, seed=9),
        str(tmp_path / "shards"),
    )

    positions = Permutation(len(records), 9).forward(np.arange(len(records))).tolist()
    expected = [
        (pos % 4, pos // 4, *record)
        for pos, record in zip(positions, rows(records), strict=True)
    ]
    assert rows(written_df.select("shard", "slot", "doc_id", "text")) == rows(expected)
    assert sorted(written_df.columns) == sorted(documents_df.columns)
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(6))


def test_shard_assignment_is_independent_of_partitioning_and_source(spark, tmp_path):
    documents_df = make_documents_df(
        spark, [(i // 2, f"text {i // 4}") for i in range(40)]
    )
    documents_df.coalesce(1).write.parquet(str(tmp_path / "one"))
    documents_df.repartition(5).write.parquet(str(tmp_path / "five"))
    documents_df.distinct().write.parquet(str(tmp_path / "half"))
    documents_df.write.json(str(tmp_path / "json"))
    deduplicated_path = str(tmp_path / "half")
    source_dfs = [
        spark.read.parquet(str(tmp_path / "one")),
        spark.read.parquet(str(tmp_path / "five")),
        spark.read.parquet(deduplicated_path, deduplicated_path),
        spark.read.parquet(deduplicated_path).withColumn(
            "count", F.expr("explode(array(1, 2))")
        ),
        spark.read.json(str(tmp_path / "json")),
    ]

    def collect_assignments(df):
        return rows(
            assign_shards(df.filter("doc_id != 3"), ["doc_id"], 4).select(
                "doc_id", "text", "shard", "slot"
            )
        )

    expected, *actual = run_concurrently(
        spark, *(partial(collect_assignments, df) for df in (documents_df, *source_dfs))
    )
    assert len(set(expected)) == 38
    assert actual == [expected] * len(source_dfs)


def test_parquet_rows_are_assigned_without_shuffle_and_addressable_by_slot(
    spark, tmp_path
):
    num_rows = 70_000
    spark.range(num_rows, numPartitions=1).selectExpr(
        f"{num_rows - 1} - id AS n"
    ).write.parquet(str(tmp_path / "rows"))
    assigned_df = assign_shards(
        spark.read.parquet(str(tmp_path / "rows")), ["n"], shards=2
    )
    assert "Exchange" not in assigned_df._jdf.queryExecution().executedPlan().toString()

    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=10_000)
    tables = [
        pq.ParquetFile(file).read()
        for file in sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    ]
    assert [len(table) for table in tables] == [10_000, 10_000, 10_000, 5_000]
    row_numbers = Permutation(num_rows).backward(np.arange(1, num_rows, 2))
    assert [
        n for table in tables for n in table["n"].to_pylist()
    ] == row_numbers.tolist()


def test_sharding_handles_empty_input(spark, tmp_path):
    assert (
        rows(
            write_shards(
                assign_shards(make_documents_df(spark, []), ["doc_id"], 4),
                str(tmp_path / "shards"),
            )
        )
        == []
    )


def test_document_shards_on_shared_corpus(spark, corpus, shared_texts):
    actual = rows(document_shards(spark, corpus))
    texts = {doc_id: text.encode() for doc_id, text in sorted(shared_texts.items())}
    assert [row[:4] for row in actual] == [
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in texts.items()
    ]
    assert sorted(slot * 16 + shard for *_, shard, slot, _ in actual) == list(
        range(len(actual))
    )
    assert set(Counter(row[4] for row in actual).values()) == {62, 63}
