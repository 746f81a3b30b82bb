"""Tests for the rows upserted and the join strategy used by an incremental star schema refresh."""

import re

from stratamart.feeds import CUSTOMERS, PRODUCTS, SALES
from stratamart.incremental.star import IncrementalStar
from stratamart.sources.keyed_table import KeyedTable
from stratamart.sources.warehouse import Warehouse
from tests.support import make_raw_layers, make_raw_df, rows


def test_batch_upserts_only_affected_facts_without_broadcasting_large_dimension(
    spark, tmp_path, monkeypatch, capsys
):
    def upsert_spy(table, changes, *args, **kwargs):
        if "order_number" in changes.columns:
            changes.explain()
            upserted_rows.extend(rows(changes.select("order_number", "quantity")))
        original_upsert(table, changes, *args, **kwargs)

    def make_order_line(order_number, product_key, quantity):
        return {
            "sls_ord_num": order_number,
            "sls_cust_id": 1,
            "sls_prd_key": product_key,
            "sls_quantity": quantity,
        }

    session = spark.newSession()
    upserted_rows = []
    original_upsert = KeyedTable.upsert
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 2000)
    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    extracts = {
        CUSTOMERS: [{"cst_id": customer_id} for customer_id in range(500)],
        PRODUCTS: [{"prd_id": 1, "prd_key": "AA-BB-OLD"}],
        SALES: [
            make_order_line("mixed", "OLD", 1),
            make_order_line("mixed", "NEW", 2),
            make_order_line("restated", "OLD", 3),
            make_order_line(None, None, 4),
        ],
    }
    batch_records = {
        CUSTOMERS: {"cst_id": 500},
        PRODUCTS: {"prd_id": 2, "prd_key": "AA-BB-NEW"},
        SALES: make_order_line("restated", "NEW", 5),
    }
    star = IncrementalStar(Warehouse(session, str(tmp_path)))
    star.refresh(
        make_raw_layers(session, extracts),
        lambda feed: make_raw_df(session, feed, {**batch_records[feed], "batch_no": 1}),
    )
    assert upserted_rows == [("mixed", 2), ("restated", 5)]
    assert re.search(r"SortMergeJoin \[sls_cust_id", capsys.readouterr().out)
    fact_rows = rows(
        star.read().fact.selectExpr(
            "order_number", "quantity", "product_key IS NOT NULL"
        )
    )
    assert fact_rows == [
        (None, 4, False),
        ("mixed", 1, True),
        ("mixed", 2, True),
        ("restated", 5, True),
    ]
