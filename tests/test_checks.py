"""Tests that every data quality check can fail, including those the layers' own output never triggers."""

from datetime import date

import pytest

from stratamart.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    to_ddl,
)
from stratamart.quality.sales import quarantine_sales
from tests.support import make_raw_layers, rows

EARLY, LATE = date(2024, 1, 1), date(2024, 2, 1)


def test_accepted_and_quarantined_rows_reconcile_with_silver_after_rerun(
    spark, warehouse
):
    valid_line = {
        "sls_ord_num": "O",
        "sls_prd_key": "x1 ",
        "sls_cust_id": 1,
        "sls_order_dt": 20240105,
    }
    valid_line |= {"sls_quantity": 1, "sls_price": 5}
    master_data = {
        CUSTOMERS: [{"cst_id": 1}] * 2,
        PRODUCTS: [{"prd_key": "AA-BB-X1"}] * 2,
    }
    layers = make_raw_layers(
        spark,
        master_data
        | {SALES: [valid_line, valid_line, valid_line | {"sls_ship_dt": 20240104}, {}]},
    )
    for _ in range(2):
        accepted_df, quarantined_df = quarantine_sales(warehouse, layers)
    assert rows(accepted_df.union(quarantined_df.drop("reasons"))) == rows(
        layers.silver(SALES)
    )
    assert rows(quarantined_df.select("reasons")) == [
        ("date_order",),
        ("missing_order,bad_amount,unknown_customer,unknown_product",),
    ]
