"""Tests for warehouse tables, batch tables and the shared checkpoint folder."""

from types import SimpleNamespace

import pytest

from stratamart.sources import batch_table, files, keyed_table
from stratamart.sources.batch_table import BatchTable, get_pending_batches
from stratamart.sources.keyed_table import KeyedTable
from stratamart.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_folder,
    create_literal_df,
    superseding,
)
from stratamart.sources.warehouse import BRONZE, Warehouse
from tests.support import rows


def make_numbers_df(spark, *values):
    return create_literal_df(spark, zip(values), "n int")


def test_replace_matches_columns_by_name_and_casts_to_declared_types(spark, warehouse):
    warehouse.declare(BRONZE, "things", {"id": "bigint", "label": "string"})
    for label in ("old", "new"):
        counts = warehouse.replace(
            BRONZE,
            "things",
            create_literal_df(spark, [(label, 1)], "label string, id int"),
        )
    assert counts == {"rows_loaded": 1}
    assert warehouse.read(BRONZE, "things").dtypes == [
        ("id", "bigint"),
        ("label", "string"),
    ]
    assert rows(warehouse.read(BRONZE, "things")) == [(1, "new")]


def test_two_roots_cannot_share_schema_names(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one root"), prefix="taken_").declare(
        BRONZE, "things", {"id": "int"}
    )
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path / "other"), prefix="taken_").declare(
            BRONZE, "things", {"id": "int"}
        )


def test_materialize_writes_to_checkpoint_folder(spark):
    assert all(
        get_checkpoint_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_batches_overwrite_clear_and_append_to_partitions_exactly_once(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), partition_by="n % 3")
    table.replace(make_numbers_df(spark, 0, 1, 2, None))
    table.replace(make_numbers_df(spark, 3), batch_no=1, partitions=["0", "1"])
    table.append(make_numbers_df(spark, 5), batch_no=2)

    reopened = BatchTable(spark, str(tmp_path), partition_by="n % 7")
    reopened.append(make_numbers_df(spark, 5), batch_no=2)
    assert reopened.partition_by == "n % 3"
    assert reopened.applied_batches == [1, 2]
    assert rows(reopened.read()) == [(None,), (2,), (3,), (5,)]
    assert rows(reopened.read(["2"], after_batch=1)) == [(2,)]
    assert rows(reopened.written_by(2)) == [(5,)]
    assert sorted(folder[-6:] for folder in reopened.unused_folders()) == [
        "part=0",
        "part=1",
    ]


def test_compaction_preserves_rows_and_applied_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), partition_by="n % 2")
    for batch_no in range(3):
        table.append(make_numbers_df(spark, 2 * batch_no), batch_no)
    table.compact()
    assert rows(table.read()) == [(0,), (2,), (4,)]
    assert len(table.read().inputFiles()) == 1
    assert table.applied_batches == [0, 1, 2]


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = BatchTable(spark, str(tmp_path))
    second_writer = BatchTable(spark, str(tmp_path))
    first_writer.append(make_numbers_df(spark, 1), batch_no=1)
    with pytest.raises(FileExistsError):
        second_writer.append(make_numbers_df(spark, 2), batch_no=2)
    assert rows(BatchTable(spark, str(tmp_path)).read()) == [(1,)]
    assert files.list_visible_names(spark, str(tmp_path / "ledger")) == [
        "00000000.json"
    ]


def test_out_of_order_batch_is_rejected(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(make_numbers_df(spark), batch_no=2)
    assert get_pending_batches(
        table, make_numbers_df(spark, 9, 2, 3, 9).toDF("batch_no")
    ) == [3, 9]
    with pytest.raises(ValueError, match="Batch 1 arrived after batch 2"):
        get_pending_batches(table, make_numbers_df(spark, 1).toDF("batch_no"))


def test_repeated_appends_and_upserts_trigger_auto_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batch_table, "MAX_FOLDERS", 3)
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 3)
    append_table = warehouse.batch_table(BRONZE, "appended")
    upsert_table = KeyedTable(warehouse, BRONZE, "keyed", "key")
    append_table.replace(spark.range(100, 50_000).selectExpr("int(id) AS n"))
    large_files = append_table.read().inputFiles()
    upsert_table.replace(
        create_literal_df(spark, [(0, -1), (0, -2), (7, -1), (8, -1)], "key int, n int")
    )
    for batch_no in range(8):
        append_table.append(make_numbers_df(spark, batch_no), batch_no)
        updates_df = make_numbers_df(spark, batch_no).selectExpr("n % 2 AS key", "n")
        upsert_table.upsert(
            updates_df,
            batch_no,
            cleared=make_numbers_df(spark, 7).toDF("key") if batch_no == 6 else None,
        )

    assert rows(append_table.read().filter("n < 100")) == [(n,) for n in range(8)]
    assert append_table.folder_count(batch_table.NULL_PARTITION) <= 3
    assert set(large_files) < set(append_table.read().inputFiles())
    assert rows(upsert_table.read()) == [(0, 6), (1, 7), (8, -1)]
    assert rows(upsert_table.read(after_batch=0)) == [(0, 0), (7, -1), (8, -1)]
    assert upsert_table.batches.read().count() < 8


def test_declared_schema_change_applies_and_undeclared_column_is_rejected(
    spark, warehouse
):
    extra_column_df = create_literal_df(spark, [(2, "new")], "n int, label string")
    warehouse.store(BRONZE, "things", make_numbers_df(spark, 1))
    for write in (warehouse.store, Warehouse(spark, warehouse.root).append):
        with pytest.raises(ValueError, match="no column label"):
            write(BRONZE, "things", extra_column_df)
    reopened = Warehouse(spark, warehouse.root)
    reopened.declare(BRONZE, "things", dict(extra_column_df.dtypes))
    assert rows(reopened.append(BRONZE, "things", extra_column_df)) == [
        (1, None),
        (2, "new"),
    ]


def test_superseding_deletes_previous_checkpoint_but_preserves_input(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    first_df = superseding(
        input_df := spark.read.parquet(str(tmp_path / "input")), input_df
    )
    superseded_files = first_df.inputFiles()
    assert (
        rows(superseding(first_df, first_df.filter("id > 0")))
        == rows(input_df)[1:]
        == [(1,), (2,)]
    )
    assert not any(files.exists(spark, file) for file in superseded_files)
