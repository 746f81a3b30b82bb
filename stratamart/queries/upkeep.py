"""Incremental batch and streaming loads. If the session configures a warehouse, each resumes where it left off."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stratamart.feeds import CUSTOMERS, PRODUCTS, SALES, Feed
from stratamart.incremental.customers import (
    assign_stable_keys,
    merge_customers,
    refresh_diff,
)
from stratamart.incremental.history import update_history
from stratamart.incremental.products import merge_products
from stratamart.incremental.retention import RollingFact
from stratamart.incremental.sales import update_monthly_totals, merge_sales
from stratamart.incremental.star import IncrementalStar
from stratamart.quality.links import with_dimension_rows
from stratamart.queries.context import open_layers, open_warehouse
from stratamart.sources.extracts import Extracts
from stratamart.sources.scratch import materialize
from stratamart.sources.line_archive import archived_file_id, restore_new_files
from stratamart.streaming import customers as customer_streams
from stratamart.streaming import sales as sales_streams


def merge_customer_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all customer updates into silver; return the customers with each row's source batch."""
    return merge_customers(
        open_warehouse(spark), *_read_feed_and_updates(spark, folder, CUSTOMERS)
    ).read()


def merge_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all product updates into silver and recompute the affected validity ranges; return the history."""
    merged = merge_products(
        open_warehouse(spark), *_read_feed_and_updates(spark, folder, PRODUCTS)
    )
    return merged.read().select(*PRODUCTS.cleansed_columns)


def merge_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all new and restated orders into silver; return the order lines with each row's source batch."""
    return merge_sales(
        open_warehouse(spark), *_read_feed_and_updates(spark, folder, SALES)
    ).read()


def incremental_refresh_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate all updates through silver to a stored star schema; return the fact with dimension attributes."""
    star = IncrementalStar(open_warehouse(spark))
    star.refresh(open_layers(spark, folder), Extracts(spark, folder).deliveries)
    fact, customers, products = star.read()
    return with_dimension_rows(
        materialize(fact),
        customer_key=customers.select(
            "customer_key", "customer_id", "marital_status", "country"
        ),
        product_key=products.select(
            "product_key", "product_number", "category", "cost"
        ),
    ).drop("dim_customer_key", "dim_product_key")


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all updates into the customer history; return each version with its validity range."""
    return update_history(
        open_warehouse(spark), *_read_feed_and_updates(spark, folder, CUSTOMERS)
    )


def report_sales_monthly_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored monthly totals; return the totals as of each order batch."""
    return update_monthly_totals(
        open_warehouse(spark), *_read_feed_and_updates(spark, folder, SALES)
    ).read()


def customer_stable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign customer surrogate keys that remain stable as updates add new customers."""
    return assign_stable_keys(
        open_warehouse(spark), *_read_feed_and_updates(spark, folder, CUSTOMERS)
    ).read()


def customer_refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes that a full refresh including the updates would make to the silver customers."""
    return refresh_diff(*_read_feed_and_updates(spark, folder, CUSTOMERS))


def fact_sales_rolling_window(spark: SparkSession, folder: str) -> DataFrame:
    """Archive fact table months older than three years; return each month's totals and storage location."""
    layers = open_layers(spark, folder)
    fact = RollingFact(open_warehouse(spark))
    if not fact.live.exists:
        fact.load(layers.star.fact)
    fact.expire(layers.run_date)
    return fact.monthly_totals()


def stream_sales_files_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archived order line files through bronze into silver; return the lines with their file ids."""
    warehouse = open_warehouse(spark)
    landing = restore_new_files(
        Extracts(spark, folder).line_archive(), SALES, f"{warehouse.root}/landing"
    )
    job = sales_streams.ingest_files(warehouse, replace(landing, streaming=True))
    return job.finish().select(*SALES.columns, archived_file_id())


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream incoming order lines into a fact table."""
    star = open_layers(spark, folder).star
    return sales_streams.append_facts(
        open_warehouse(spark), _stream_updates(spark, folder, SALES), star
    ).finish()


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the extract's order lines into a table of totals by order date."""
    lines = Extracts(spark, folder, streaming=True).feed(SALES)
    return sales_streams.aggregate_daily_sales(open_warehouse(spark), lines).finish()


def stream_sales_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream incoming order lines into a table, deduplicating within each source batch."""
    return sales_streams.deduplicate_lines(
        open_warehouse(spark), _stream_updates(spark, folder, SALES)
    ).finish()


def stream_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream incoming order lines and store data quality violation counts and alerts by arrival date."""
    return sales_streams.monitor_data_quality(
        open_warehouse(spark), _stream_updates(spark, folder, SALES)
    ).finish()


def stream_latest_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Stream customer updates into a table, upserting the latest record for each customer."""
    return customer_streams.upsert_latest_customers(
        open_warehouse(spark), _stream_updates(spark, folder, CUSTOMERS)
    ).finish()


def stream_orders_awaiting_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders with unknown customers into a table that records when the customer record arrived, if at all."""
    orders = _stream_updates(spark, folder, SALES)
    customers = _stream_updates(spark, folder, CUSTOMERS)
    known_customers = Extracts(spark, folder).feed(CUSTOMERS)
    return customer_streams.match_orders(
        open_warehouse(spark), orders, customers, known_customers
    ).finish()


def _read_feed_and_updates(
    spark: SparkSession, folder: str, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    extracts = Extracts(spark, folder)
    return extracts.feed(feed), extracts.deliveries(feed)


def _stream_updates(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return Extracts(spark, folder, streaming=True).deliveries(feed)
