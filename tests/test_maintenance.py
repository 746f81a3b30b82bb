"""Tests that migrations, remediations and code mapping updates are minimal, restartable and idempotent."""

from datetime import date
from decimal import Decimal

import pytest

from stratamart.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from stratamart.maintenance.mappings import (
    BUILT_IN_LABELS,
    CodeMappings,
    build_mapping_rows,
)
from stratamart.plans.audit import DataQualityError
from stratamart.plans.layers import Layers
from stratamart.plans.silver import create_silver_tables
from stratamart.queries import loads
from stratamart.queries.maintenance import migrate_silver_tables, remediate_silver
from stratamart.sources.warehouse import SILVER
from tests.awkward import INT_MAX, INT_MIN
from tests.support import (
    RUN_TIME,
    Crash,
    make_row,
    list_parquet_files,
    make_raw_layers,
    rows,
    write_extracts,
)


def test_migration_recovers_from_crash_rejects_overflow_and_persists_after_reload(
    in_warehouse, warehouse, tmp_path, crash_at
):
    order_lines = [
        make_row(SALES, sls_order_dt=20240105, sls_quantity=2, sls_price=5)
    ] * 2
    order_lines.append(make_row(SALES, sls_quantity=INT_MAX, sls_price=INT_MAX))
    input_dir = str(write_extracts(tmp_path, {SALES.name: order_lines}))
    crash_at(5)
    with pytest.raises(Crash):
        migrate_silver_tables(in_warehouse, input_dir)
    report = rows(migrate_silver_tables(in_warehouse, input_dir))
    assert (
        SALES.name,
        "sls_sales",
        7,
        "decimal(18,2)",
        "retyped",
        2,
        1,
        0,
        Decimal(20),
    ) in report
    assert (SALES.name, "batch_id", 13, "bigint", "added", 2, 1, 2, None) in report

    files_before_rerun = list_parquet_files(warehouse.root)
    assert rows(migrate_silver_tables(in_warehouse, input_dir)) == report
    assert list_parquet_files(warehouse.root) == files_before_rerun

    reloaded_df = loads.silver_crm_sales_details(
        in_warehouse, str(write_extracts(tmp_path, {SALES.name: order_lines[:1]}))
    )
    assert rows(reloaded_df.select("sls_sales", "batch_id")) == [(Decimal(10), None)]
    assert Layers.from_warehouse(warehouse, RUN_TIME).silver(SALES).dtypes == list(
        SALES.cleansed_columns.items()
    )


def test_remediations_are_persisted_and_logged_once_after_crash(
    in_warehouse, warehouse, tmp_path, crash_at
):
    tables = {
        CUSTOMERS.name: [make_row(CUSTOMERS, cst_id=1, cst_key="K")],
        PRODUCTS.name: [
            make_row(PRODUCTS, prd_id=1, prd_nm="  ", prd_cost=-3),
            make_row(PRODUCTS, prd_cost=INT_MIN),
        ],
        DEMOGRAPHICS.name: [("K", date(1923, 12, 31), None)] * 2
        + [("L", date(1924, 1, 1), None)],
        CATEGORIES.name: [(None, "\tShelter", "Tents ", " YES")],
    }
    input_dir = str(write_extracts(tmp_path, tables))
    crash_at(3)
    with pytest.raises(Crash):
        remediate_silver(in_warehouse, input_dir)
    assert (
        rows(remediate_silver(in_warehouse, input_dir))
        == rows(remediate_silver(in_warehouse, input_dir))
        == [
            (PRODUCTS.name, "1", "prd_cost", "-3", "3"),
            (PRODUCTS.name, "1", "prd_nm", "  ", ""),
            *[(DEMOGRAPHICS.name, "K", "bdate", "1923-12-31", None)] * 2,
            (CATEGORIES.name, None, "maintenance", " YES", "Yes"),
            (CATEGORIES.name, None, "subcat", "Tents ", "Tents"),
        ]
    )
    create_silver_tables(warehouse)
    assert rows(warehouse.read(SILVER, PRODUCTS.name).select("prd_cost")) == [
        (INT_MIN,),
        (3,),
    ]
    assert (
        warehouse.path(SILVER, CUSTOMERS.name)
        == f"{warehouse.root}/{SILVER}/{CUSTOMERS.name}"
    )


def test_new_code_needs_only_a_mapping_row_and_reloads_only_affected_table(
    spark, warehouse
):
    mappings = CodeMappings(
        warehouse,
        make_raw_layers(spark, {LOCATIONS: [{"country": " es"}, {"country": "US"}]}),
    )
    mappings.store(1, build_mapping_rows(spark, BUILT_IN_LABELS))
    mappings.store(
        2, build_mapping_rows(spark, BUILT_IN_LABELS, {"country": {"ES": "Spain"}})
    )
    assert mappings.load_silver(2, since=1) == [LOCATIONS]
    assert rows(warehouse.read(SILVER, LOCATIONS.name).select("country")) == [
        ("Spain",),
        ("USA",),
    ]
    assert not warehouse.is_written(SILVER, CUSTOMERS.name)
    with pytest.raises(DataQualityError, match="'US' of country several labels"):
        mappings.store(
            3,
            build_mapping_rows(spark, BUILT_IN_LABELS, {"country": {"us": "America"}}),
        )
