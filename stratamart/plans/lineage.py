"""Row-level lineage: records each row's source file and batch, and traces fact rows back to their source files."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    FILE_ID,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from stratamart.functions.dates import timestamp_ntz_literal
from stratamart.operators.joins import union_with_label, lookup_join
from stratamart.operators.salting import with_origin
from stratamart.operators.versions import filter_current_versions
from stratamart.plans.audit import new_load_id
from stratamart.plans.bronze import create_bronze_tables, load_bronze
from stratamart.plans.gold import enrich, build_text_lookup
from stratamart.plans.silver import create_silver_tables, load_silver
from stratamart.sources.csv_feeds import Landing
from stratamart.sources.warehouse import AUDIT, BRONZE, SILVER, Warehouse

LOADED_FILES = "loaded_files"
LINEAGE_COLUMNS = {FILE_ID: "bigint", "batch_id": "bigint"}

# Name of each feed's file ID column in the fact lineage output.
_FILE_COLUMNS = {
    SALES: "sales_file_id",
    CUSTOMERS: "customer_file_id",
    DEMOGRAPHICS: "demographics_file_id",
    LOCATIONS: "location_file_id",
    PRODUCTS: "product_file_id",
    CATEGORIES: "category_file_id",
}


def load_with_lineage(
    warehouse: Warehouse, landing: Landing, file_id: Column, run_time: datetime
) -> None:
    """Refresh bronze and silver, populating ``LINEAGE_COLUMNS``.

    ``file_id`` is an expression that maps ``source_file`` to a numeric ID. The load is assigned the next ``batch_id``,
    which is recorded in ``audit.loaded_files`` with the run time and source files.
    """
    create_bronze_tables(warehouse)
    create_silver_tables(warehouse)
    for feed in FEEDS:
        for layer in (BRONZE, SILVER):
            warehouse.extend(layer, feed.name, LINEAGE_COLUMNS)

    loaded_files = warehouse.batch_table(AUDIT, LOADED_FILES)
    load_id = new_load_id()
    batch_id = max(loaded_files.applied_batches, default=0) + 1
    lineage = {FILE_ID: file_id, "batch_id": F.lit(batch_id).cast("bigint")}
    source_files = union_with_label(
        "feed", {feed.name: landing.source_files(feed) for feed in FEEDS}
    )
    audit_columns = {
        **lineage,
        "load_id": F.lit(load_id),
        "run_time": timestamp_ntz_literal(run_time),
    }
    loaded_files.append(source_files.withColumns(audit_columns), batch_id)

    load_bronze(warehouse, landing, load_id=load_id, lineage=lineage)
    load_silver(
        warehouse,
        lambda feed: warehouse.read(BRONZE, feed.name),
        run_time,
        load_id=load_id,
    )


def build_fact_lineage(warehouse: Warehouse) -> DataFrame:
    """Return one row per fact row with the source file ID of each joined silver row, or null if unmatched."""
    read_silver = partial(_read_silver_with_file_id, warehouse)
    erp_lookups = {
        feed: build_text_lookup(
            read_silver(feed), next(iter(feed.columns)), [_FILE_COLUMNS[feed]]
        )
        for feed in (DEMOGRAPHICS, LOCATIONS, CATEGORIES)
    }
    customers = enrich(
        read_silver(CUSTOMERS),
        "cst_key",
        erp_lookups[DEMOGRAPHICS],
        erp_lookups[LOCATIONS],
    ).selectExpr(
        "cst_id AS sls_cust_id",
        "cst_id AS customer_id",
        "customer_file_id",
        "demographics_file_id",
        "location_file_id",
    )
    products = enrich(
        filter_current_versions(read_silver(PRODUCTS), "prd_end_dt"),
        "prd_cat_id",
        erp_lookups[CATEGORIES],
    )
    product_lookup = build_text_lookup(
        products, "prd_key", ["prd_key", "product_file_id", "category_file_id"]
    )
    joined = lookup_join(
        enrich(with_origin(read_silver(SALES)), "sls_prd_key", product_lookup),
        customers,
        "sls_cust_id",
    )
    return joined.selectExpr(
        *(
            "sls_ord_num AS order_number",
            "sls_order_dt AS order_date",
            "bigint(sls_sales) AS sales_amount",
        ),
        *(
            "customer_id",
            "prd_key AS product_number",
            *_FILE_COLUMNS.values(),
            "batch_id",
        ),
    )


def _read_silver_with_file_id(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return warehouse.read(SILVER, feed.name).withColumnRenamed(
        FILE_ID, _FILE_COLUMNS[feed]
    )
