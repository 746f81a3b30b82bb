"""Incremental jobs and streams end with the same table however they are cut, stopped and resumed."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stratamart.feeds import CUSTOMERS, PRODUCTS, SALES
from stratamart.incremental.customers import assign_stable_keys, merge_customers
from stratamart.incremental.history import update_history
from stratamart.incremental.products import NULL_ID_VERSIONS_TABLE, merge_products
from stratamart.incremental.retention import RollingFact
from stratamart.incremental.sales import update_monthly_totals, merge_sales
from stratamart.incremental.star import IncrementalStar
from stratamart.plans.layers import Layers
from stratamart.queries import plain_sql, upkeep
from stratamart.sources import files
from stratamart.sources.csv_feeds import Landing
from stratamart.sources.extracts import UPDATE_TABLES, LINE_ARCHIVE, Extracts
from stratamart.sources.scratch import create_literal_df
from stratamart.sources.warehouse import BRONZE, QUARANTINE, Warehouse
from stratamart.streaming import customers as customer_streams
from stratamart.streaming import sales as sales_streams
from tests.awkward import generate_edge_case_tables
from tests.support import (
    RUN_TIME,
    Crash,
    make_row,
    query_duckdb,
    assert_same_table,
    list_parquet_files,
    make_raw_layers,
    make_raw_df,
    rows,
    write_extracts,
)


def read_feed_and_deliveries(extracts, feed):
    return extracts.feed(feed), extracts.deliveries(feed)


MERGES = {
    "merge_customer_updates": lambda mart, at_rest: merge_customers(
        mart, *read_feed_and_deliveries(at_rest, CUSTOMERS)
    ).read(),
    "merge_product_versions": lambda mart, at_rest: (
        merge_products(mart, *read_feed_and_deliveries(at_rest, PRODUCTS))
        .read()
        .select(*PRODUCTS.cleansed_columns)
    ),
    "customer_history": lambda mart, at_rest: update_history(
        mart, *read_feed_and_deliveries(at_rest, CUSTOMERS)
    ),
    "merge_sales_orders": lambda mart, at_rest: merge_sales(
        mart, *read_feed_and_deliveries(at_rest, SALES)
    ).read(),
    "report_sales_monthly_upkeep": lambda mart, at_rest: update_monthly_totals(
        mart, *read_feed_and_deliveries(at_rest, SALES)
    ).read(),
    "customer_stable_keys": lambda mart, at_rest: assign_stable_keys(
        mart, *read_feed_and_deliveries(at_rest, CUSTOMERS)
    ).read(),
}

STREAMS = {
    "stream_daily_sales": lambda mart, arriving, _: sales_streams.aggregate_daily_sales(
        mart, arriving.feed(SALES)
    ),
    "stream_sales_dedup": lambda mart, arriving, _: sales_streams.deduplicate_lines(
        mart, arriving.deliveries(SALES)
    ),
    "stream_quality_alerts": lambda mart, arriving, _: sales_streams.monitor_data_quality(
        mart, arriving.deliveries(SALES)
    ),
    "stream_fact_sales": lambda mart, arriving, at_rest: sales_streams.append_facts(
        mart, arriving.deliveries(SALES), Layers.from_raw(at_rest.feed, RUN_TIME).star
    ),
    "stream_latest_customer": lambda mart, arriving, _: customer_streams.upsert_latest_customers(
        mart, arriving.deliveries(CUSTOMERS)
    ),
    "stream_orders_awaiting_customer": lambda mart, arriving, at_rest: customer_streams.match_orders(
        mart,
        arriving.deliveries(SALES),
        arriving.deliveries(CUSTOMERS),
        at_rest.feed(CUSTOMERS),
    ),
}


@pytest.mark.parametrize("name", MERGES)
def test_a_merge_survives_a_crash_and_takes_later_batches(
    spark, tmp_path, crash_at, name
):
    def run():
        return MERGES[name](
            Warehouse(spark, str(tmp_path / "mart")), Extracts(spark, str(tmp_path))
        ).toArrow()

    tables = generate_edge_case_tables(seed=2)
    later = {}
    for table in UPDATE_TABLES.values():
        later[table] = [row for row in tables[table] if row[-2] == 7]
        tables[table] = [row for row in tables[table] if row[-2] != 7]
    write_extracts(tmp_path, tables)
    crash_at(3)
    with pytest.raises(Crash):
        run()
    write_extracts(tmp_path, later, part="later")
    crash_at(2)
    with pytest.raises(Crash):
        run()
    expected = query_duckdb(tmp_path, plain_sql.statement(name))
    assert_same_table(run(), expected)
    crash_at(1)
    assert_same_table(run(), expected)


@pytest.mark.parametrize("name", STREAMS)
def test_a_stream_survives_a_crash_and_a_repeated_micro_batch(
    spark, tmp_path, crash_at, name
):
    def run():
        arriving = Extracts(spark, str(tmp_path), streaming=True, bytes_per_trigger=1)
        mart = Warehouse(spark, str(tmp_path / "mart"))
        return STREAMS[name](mart, arriving, Extracts(spark, str(tmp_path))).finish()

    tables = generate_edge_case_tables(seed=3)
    streamed = {
        table: tables.pop(table) for table in (SALES.name, *UPDATE_TABLES.values())
    }
    for table in streamed.values():
        random.Random(4).shuffle(table)
    thirds = [
        {table: records[start::3] for table, records in streamed.items()}
        for start in range(3)
    ]

    write_extracts(tmp_path, tables | thirds[0], part="first")
    run()
    delete_last_commit(tmp_path / "mart")
    write_extracts(tmp_path, thirds[1], part="second")
    crash_at(1)
    with pytest.raises(StreamingQueryException, match="Crash"):
        run()
    write_extracts(tmp_path, thirds[2], part="third")
    assert_same_table(
        run().toArrow(), query_duckdb(tmp_path, plain_sql.statement(name))
    )


def delete_last_commit(root: Path) -> None:
    """Leave things as if the application had died after writing the first micro-batch, before Spark noted that."""
    notes = list(root.glob("*/*/_progress/commits/*0*"))
    assert notes
    for note in notes:
        note.unlink()


def test_each_landed_file_is_loaded_once(spark, tmp_path, crash_at):
    # The lines, bad ones included, are made up for the test.
    def land_and_run(order):
        folder.joinpath(f"{order}.csv").write_text(
            "header\n" + f"{order},P,1,20240105,0,,,2,5\r\n" * 2 + "bad\n \n"
        )
        landing = Landing(spark, str(tmp_path), streaming=True)
        return sales_streams.ingest_files(Warehouse(spark, root), landing).finish()

    root = str(tmp_path / "mart")
    folder = tmp_path / SALES.file_stem
    folder.mkdir(parents=True)
    land_and_run("O1")
    delete_last_commit(Path(root))
    crash_at(3)
    with pytest.raises(StreamingQueryException, match="Crash"):
        land_and_run("O2")
    silver = land_and_run("O3").select("sls_ord_num", "sls_order_dt", "sls_sales")
    assert rows(silver) == rows(
        [(order, date(2024, 1, 5), 10) for order in ("O1", "O2", "O3")] * 2
    )
    for layer in (BRONZE, QUARANTINE):
        assert (
            Warehouse(spark, root)
            .batch_table(layer, sales_streams.STREAMED_SALES)
            .read()
            .count()
            == 6
        )


def test_a_stream_with_an_interval_keeps_running(spark, warehouse, tmp_path):
    line = ("O1", "P", 1, 20240105, None, None, 10, 2, 5)
    write_extracts(tmp_path, {})
    job = sales_streams.aggregate_daily_sales(
        warehouse,
        Extracts(spark, str(tmp_path), streaming=True).feed(SALES),
        "1 second",
    )
    try:
        for count in (1, 2):
            lines = create_literal_df(spark, [line], make_raw_df(spark, SALES).schema)
            lines.write.mode("append").parquet(str(tmp_path / f"{SALES.name}.parquet"))
            job.query.processAllAvailable()
            assert rows(job.read()) == [
                (date(2024, 1, 5), count, 2 * count, 10 * count)
            ]
    finally:
        job.query.stop()


def test_a_sales_batch_rewrites_only_the_months_that_it_touches(spark, warehouse):
    def line(order, day, **more):
        return {"sls_ord_num": order, "sls_order_dt": day, **more}

    raw = make_raw_df(spark, SALES, line("stays", 20240105), line("moves", 20240205))
    deliveries = make_raw_df(
        spark,
        SALES,
        line("moves", 20240305, batch_no=1),
        line("moves", 20240405, batch_no=2),
    )
    january = (
        merge_sales(warehouse, raw, deliveries.limit(0))
        .read(["2024-01-01"])
        .inputFiles()
    )
    table = merge_sales(warehouse, raw, deliveries)
    assert table.changed_by(1) == ["2024-02-01", "2024-03-01"]
    assert table.changed_by(2) == ["2024-03-01", "2024-04-01"]
    assert table.partitions == ["2024-01-01", "2024-04-01"]
    assert table.read(["2024-01-01"]).inputFiles() == january


def test_product_updates_without_an_id_are_set_aside(spark, warehouse):
    deliveries = make_raw_df(
        spark,
        PRODUCTS,
        {"prd_nm": "nameless", "batch_no": 1},
        {"prd_id": 1, "batch_no": 1},
    )
    assert (
        merge_products(warehouse, make_raw_df(spark, PRODUCTS), deliveries)
        .read()
        .count()
        == 1
    )
    assert rows(
        warehouse.batch_table(QUARANTINE, NULL_ID_VERSIONS_TABLE)
        .read()
        .select("prd_nm")
    ) == [("nameless",)]


@pytest.mark.parametrize(
    "entry", [1, 2], ids=["before archiving", "between the tables"]
)
def test_expiring_months_survives_a_crash_and_leaves_kept_months_unwritten(
    spark, warehouse, crash_at, entry
):
    days = [
        date(2021, 12, 31),
        date(2021, 12, 31),
        date(2022, 1, 1),
        date(2062, 1, 1),
        None,
    ]
    RollingFact(warehouse).load(create_literal_df(spark, zip(days), "order_date date"))
    kept = (
        RollingFact(warehouse)
        .live.read(["2022-01-01", "2062-01-01", "none"])
        .inputFiles()
    )
    crash_at(entry)
    with pytest.raises(Crash):
        RollingFact(warehouse).expire(RUN_TIME.date())
    fact = RollingFact(warehouse)
    assert fact.expire(RUN_TIME.date()) == ["2021-12-01"]
    assert fact.expire(RUN_TIME.date()) == []
    assert rows(fact.archive.read()) == rows(zip(days[:2]))
    assert sorted(fact.live.read().inputFiles()) == sorted(kept)


def test_a_second_upkeep_of_the_rolling_window_writes_nothing_and_keeps_the_archive(
    in_warehouse, warehouse, tmp_path
):
    old, recent = (
        make_row(SALES, sls_order_dt=day, sls_quantity=1, sls_price=5)
        for day in (20200105, 20240105)
    )
    expected = [
        (date(2020, 1, 1), "archive", 1, 1, 5),
        (date(2024, 1, 1), "live", 1, 1, 5),
    ]
    written = []
    for name, lines in {"whole": [old, recent], "without old orders": [recent]}.items():
        folder = write_extracts(tmp_path / name, {SALES.name: lines})
        assert (
            rows(upkeep.fact_sales_rolling_window(in_warehouse, str(folder)))
            == expected
        )
        written.append(list_parquet_files(warehouse.root))
    assert written[0] == written[1]


def test_the_file_stream_query_resumes_in_its_warehouse(
    in_warehouse, warehouse, tmp_path
):
    def run(*file_ids):
        lines = [
            (n, SALES.name, 1 + place, text)
            for n in file_ids
            for place, text in enumerate(["", f"O{n},,,,,,,,"])
        ]
        folder = write_extracts(tmp_path / f"files {file_ids}", {LINE_ARCHIVE: lines})
        return rows(
            upkeep.stream_sales_files_to_silver(in_warehouse, str(folder)).select(
                "sls_ord_num", "file_id"
            )
        )

    assert run(1, 2) == [("O1", 1), ("O2", 2)]
    assert run(2, 3) == run(3) == [("O1", 1), ("O2", 2), ("O3", 3)]


@pytest.mark.parametrize(
    "query",
    [
        upkeep.merge_customer_updates,
        upkeep.merge_product_versions,
        upkeep.stream_latest_customer,
        upkeep.stream_orders_awaiting_customer,
    ],
    ids=lambda query: query.__name__,
)
def test_a_batch_of_one_percent_of_the_ids_writes_one_percent_of_the_rows(
    in_warehouse, warehouse, tmp_path, query
):
    def deliver_and_count_written(batch_no, ids):
        def of(feed, **values):
            return *make_row(feed, **values), batch_no, RUN_TIME

        tables = {
            UPDATE_TABLES[CUSTOMERS]: [of(CUSTOMERS, cst_id=n) for n in ids],
            UPDATE_TABLES[PRODUCTS]: [
                of(PRODUCTS, prd_id=n, prd_key=f"AA-BB-{n}") for n in ids
            ],
            UPDATE_TABLES[SALES]: [
                of(SALES, sls_ord_num=f"O{n}", sls_cust_id=n) for n in ids
            ],
        }
        before = list_parquet_files(warehouse.root)
        assert (
            query(
                in_warehouse, str(write_extracts(tmp_path, tables, part=str(batch_no)))
            ).count()
            == 2000
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(warehouse.root) - before
        )

    at_first = deliver_and_count_written(1, range(2000))
    assert 0 < deliver_and_count_written(2, range(0, 2000, 100)) <= at_first / 100


def test_the_stored_star_relinks_old_lines_keeps_keys_and_never_shows_half_a_batch(
    spark, warehouse, monkeypatch
):
    def refresh(last_batch):
        def deliveries(feed):
            return make_raw_df(spark, feed, *delivered[feed]).filter(
                f"batch_no <= {last_batch}"
            )

        IncrementalStar(warehouse).refresh(make_raw_layers(spark, extracts), deliveries)

    def stored():
        fact, customers, products = IncrementalStar(warehouse).read()
        ids = dict(rows(customers.select("customer_key", "customer_id")))
        numbers = dict(rows(products.select("product_key", "product_number")))
        links = rows(fact.select("order_number", "customer_key", "product_key"))
        return [
            (order, ids[who] if who else None, numbers[what] if what else None)
            for order, who, what in links
        ], ids

    def publish_but_not_the_batch(spark, folder, *others):
        if "incremental_batches" in folder:
            raise Crash
        publish(spark, folder, *others)

    extracts = {
        CUSTOMERS: [{"cst_id": 5}],
        PRODUCTS: [{"prd_id": 1, "prd_key": "AA-BB-OLD"}],
        SALES: [
            {"sls_ord_num": "known", "sls_cust_id": 5, "sls_prd_key": "OLD"},
            {"sls_ord_num": None, "sls_cust_id": 2, "sls_prd_key": "new"},
        ],
    }
    delivered = {
        CUSTOMERS: [{"cst_id": 2, "batch_no": 1}, {"cst_id": 5, "batch_no": 1}],
        PRODUCTS: [{"prd_id": 1, "prd_key": "AA-BB-NEW", "batch_no": 1}],
        SALES: [{"sls_ord_num": "later", "batch_no": 9}],
    }
    refresh(last_batch=0)
    before, publish = stored(), files.publish_text
    assert before[0] == [(None, None, None), ("known", 5, "OLD")]
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(files, "publish_text", publish_but_not_the_batch)
        refresh(last_batch=1)
    assert stored() == before
    refresh(last_batch=1)
    links, ids = stored()
    assert links == [(None, 2, "NEW"), ("known", 5, None)]
    assert before[1].items() < ids.items()
