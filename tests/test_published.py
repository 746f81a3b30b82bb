"""Tests for the gold views and snapshot tables of a loaded warehouse, and their data quality checks."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from stratamart.feeds import FEEDS, SALES
from stratamart.plans import views
from stratamart.plans.layers import Layers
from stratamart.plans.silver import create_silver_tables, load_tables
from stratamart.queries import checks, loads
from stratamart.sources.extracts import Extracts
from stratamart.sources.warehouse import GOLD, MONTH_COLUMN, SILVER, Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import RUN_TIME, rows, write_extracts


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("published")
    extracts = Extracts(
        spark, str(write_extracts(base_dir, generate_edge_case_tables()))
    )
    warehouse = Warehouse(spark, str(base_dir / "mart"))
    load_tables(warehouse, {feed: extracts.feed(feed) for feed in FEEDS}, RUN_TIME)
    return warehouse


@pytest.fixture
def snapshot(loaded) -> views.GoldTables:
    return views.write_snapshot(loaded, Layers.from_warehouse(loaded, RUN_TIME).star)


def test_views_match_snapshot_tables(loaded, snapshot):
    views.publish_views(loaded)
    for view in views.OBJECTS:
        assert (
            rows(loaded.read(GOLD, view))
            == rows(loaded.read(GOLD, f"{view}_snapshot"))
            != []
        )


def test_failed_snapshot_write_preserves_all_previous_tables(spark, loaded, snapshot):
    rows_before = list(map(rows, snapshot))
    failing_df = snapshot.products.withColumn(
        "cost", F.raise_error("disk lost").cast("int")
    )
    with pytest.raises(Exception, match="disk lost"):
        views.write_snapshot(
            loaded,
            views.GoldTables(
                snapshot.fact.limit(1), snapshot.customers.limit(1), failing_df
            ),
        )
    assert (
        list(
            map(
                rows,
                views.read_snapshot(
                    Warehouse(spark, loaded.root, prefix="after_failure_")
                ),
            )
        )
        == rows_before
    )


def test_checks_detect_duplicate_key_in_snapshot(spark, loaded, snapshot):
    with_duplicate_df = snapshot.customers.union(
        snapshot.customers.filter("customer_key = 3")
    )
    views.write_snapshot(loaded, snapshot._replace(customers=with_duplicate_df))
    assert rows(checks.qa_dim_customer_key_unique(spark, loaded.root)) == [
        ("snapshot", 3, 2)
    ]
    failed_checks_df = checks.qa_gold_suite(spark, loaded.root).filter(
        "NOT passed AND check_name LIKE '%unique'"
    )
    assert rows(failed_checks_df.select("check_name", "violations")) == [
        ("snapshot_dim_customer_key_unique", 1)
    ]
    mismatches_df = (
        loads.qa_published_gold(spark, loaded.root)
        .filter("differing_rows > 0")
        .drop("rows_checked")
    )
    assert rows(mismatches_df) == [("snapshot", views.DIM_CUSTOMERS, 1, 1, 0)]


def test_date_range_read_prunes_month_partitions_in_new_catalog(
    spark, loaded, snapshot, capsys
):
    reopened = Warehouse(spark, loaded.root, prefix="by_month_")
    date_range = (date(2023, 1, 7), date(2023, 2, 28))
    create_silver_tables(reopened)
    views.read_snapshot(reopened)
    for layer, table, column in [
        (SILVER, SALES.name, "sls_order_dt"),
        (GOLD, "fact_sales_snapshot", "order_date"),
    ]:
        filtered_df = reopened.read(layer, table, date_range)
        assert (
            rows(filtered_df)
            == rows(
                loaded.read(layer, table).filter(F.col(column).between(*date_range))
            )
            != []
        )
        filtered_df.explain("formatted")
        assert re.search(
            rf"PartitionFilters: .*{MONTH_COLUMN}#\d+ >= 2023-01-01",
            capsys.readouterr().out,
        )
