"""Publishes the star schema as views over the current silver tables or as a materialized snapshot."""

import json
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from stratamart.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from stratamart.operators.joins import union_with_label
from stratamart.operators.ordering import build_row_number_sql
from stratamart.plans import gold
from stratamart.plans.silver import create_silver_tables
from stratamart.session import run_concurrently
from stratamart.sources import files
from stratamart.sources.warehouse import GOLD, SILVER, Warehouse, write_folder

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"
# Gold objects in GoldTables field order, mapped to the date column (if any) that partitions their snapshot by month.
OBJECTS = {FACT_SALES: "order_date", DIM_CUSTOMERS: None, DIM_PRODUCTS: None}

VIEW, SNAPSHOT = "view", "snapshot"
_COLUMNS_FILE = "columns.json"


class GoldTables(NamedTuple):
    """A fact table and the dimension tables it references."""

    fact: DataFrame
    customers: DataFrame
    products: DataFrame


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the three gold views. They return the same rows and keys as :class:`gold.StarSchema`."""
    create_silver_tables(warehouse)
    silver_tables = {feed: warehouse.name(SILVER, feed.name) for feed in FEEDS}
    customers_sql = f"""
        SELECT {", ".join(gold.build_select_list(gold.CUSTOMER_COLUMNS))}
        FROM {silver_tables[CUSTOMERS]}
        LEFT JOIN {silver_tables[DEMOGRAPHICS]} AS demographics ON {_key_match_sql("cst_key", "demographics.cid")}
        LEFT JOIN {silver_tables[LOCATIONS]} AS locations ON {_key_match_sql("cst_key", "locations.cid")}"""
    products_sql = f"""
        SELECT {", ".join(gold.build_select_list(gold.PRODUCT_COLUMNS))}
        FROM {silver_tables[PRODUCTS]}
        LEFT JOIN {silver_tables[CATEGORIES]} ON {_key_match_sql("prd_cat_id", "id")}
        WHERE prd_end_dt IS NULL"""
    fact_sql = f"""
        SELECT {", ".join(gold.build_select_list(gold.FACT_COLUMNS))}
        FROM {silver_tables[SALES]}
        LEFT JOIN {warehouse.name(GOLD, DIM_PRODUCTS)} ON {_key_match_sql("sls_prd_key", "product_number")}
        LEFT JOIN {warehouse.name(GOLD, DIM_CUSTOMERS)} ON sls_cust_id = customer_id"""
    views = {
        DIM_CUSTOMERS: build_row_number_sql(
            customers_sql,
            list(gold.CUSTOMER_COLUMNS),
            gold.CUSTOMER_ORDER,
            "customer_key",
        ),
        DIM_PRODUCTS: build_row_number_sql(
            products_sql, list(gold.PRODUCT_COLUMNS), gold.PRODUCT_ORDER, "product_key"
        ),
        FACT_SALES: fact_sql,
    }
    for view, query in views.items():
        warehouse.publish_view(GOLD, view, query)


def read_views(warehouse: Warehouse) -> GoldTables:
    """Read the gold views, publishing them first if any is missing from the session catalog."""
    if not all(
        warehouse.spark.catalog.tableExists(warehouse.name(GOLD, view))
        for view in OBJECTS
    ):
        publish_views(warehouse)
    return GoldTables(*(warehouse.read(GOLD, view) for view in OBJECTS))


def write_snapshot(
    warehouse: Warehouse, star: gold.StarSchema | GoldTables
) -> GoldTables:
    """Materialize a star schema as ``<view>_snapshot`` tables and read them back.

    The views recompute surrogate keys on every query, so dashboards on a large warehouse should read the snapshot.
    All three tables are written to a new directory and swapped in atomically; a failure keeps the previous snapshot.
    """
    tables = dict(zip(OBJECTS, (star.fact, star.customers, star.products), strict=True))
    with warehouse.new_version(GOLD, SNAPSHOT) as folder:
        write_tasks = (
            partial(write_folder, df, f"{folder}/{view}", OBJECTS[view])
            for view, df in tables.items()
        )
        run_concurrently(warehouse.spark, *write_tasks)
        schemas = {view: dict(df.dtypes) for view, df in tables.items()}
        files.publish_text(warehouse.spark, folder, _COLUMNS_FILE, json.dumps(schemas))
    return read_snapshot(warehouse)


def read_snapshot(warehouse: Warehouse) -> GoldTables | None:
    """Register and read the current snapshot tables. Return ``None`` if no snapshot exists."""
    folder = warehouse.path(GOLD, SNAPSHOT)
    if not files.exists(warehouse.spark, f"{folder}/{_COLUMNS_FILE}"):
        return None
    for view, schema in json.loads(
        files.read_text(warehouse.spark, f"{folder}/{_COLUMNS_FILE}")
    ).items():
        warehouse.declare(
            GOLD, f"{view}_{SNAPSHOT}", schema, OBJECTS[view], f"{folder}/{view}"
        )
    return GoldTables(*(warehouse.read(GOLD, f"{view}_{SNAPSHOT}") for view in OBJECTS))


def read_published_stores(warehouse: Warehouse) -> dict[str, GoldTables]:
    """Return the published gold stores by name: ``view``, plus ``snapshot`` if one exists."""
    snapshot = read_snapshot(warehouse)
    return {VIEW: read_views(warehouse)} | ({SNAPSHOT: snapshot} if snapshot else {})


def count_view_rows(warehouse: Warehouse) -> DataFrame:
    """Count the total rows and the rows with an unmatched join key in each published view."""
    unmatched_predicates = {
        DIM_CUSTOMERS: "country IS NULL",
        DIM_PRODUCTS: "category IS NULL",
        FACT_SALES: "product_key IS NULL OR customer_key IS NULL",
    }
    counts = {
        view: warehouse.read(GOLD, view).selectExpr(
            "count(*) AS row_count", f"count_if({predicate}) AS unmatched_rows"
        )
        for view, predicate in unmatched_predicates.items()
    }
    return union_with_label("view_name", counts)


def _key_match_sql(left_key: str, right_key: str) -> str:
    return f"upper(rtrim({left_key})) = upper(rtrim({right_key}))"
