"""Load entire layers or individual tables. The CSV files are restored from the folder's line archive."""

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stratamart import feeds
from stratamart.feeds import FEEDS, Feed
from stratamart.operators.joins import union_with_label
from stratamart.plans import bronze, gold, lineage, silver, views
from stratamart.plans.audit import (
    FAILED,
    DataQualityError,
    read_load_history,
    new_load_id,
)
from stratamart.plans.layers import Layers
from stratamart.plans.refresh import full_refresh
from stratamart.quality.published import STORE_COMPARISONS, compare_stores
from stratamart.quality.suites import record_results
from stratamart.queries.context import open_warehouse, run_time
from stratamart.session import run_concurrently
from stratamart.sources.csv_feeds import Landing
from stratamart.sources.extracts import Extracts
from stratamart.sources.line_archive import archived_file_id, restore_files
from stratamart.sources.scratch import checkpoint, create_literal_df
from stratamart.sources.warehouse import GOLD, QUARANTINE, SILVER, Warehouse

# Maximum bad lines allowed per file on the first attempt of a restarted load.
STRICT_MAX_BAD_LINES = 5


def full_refresh_files_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all layers from CSV; return the fact with dimension attributes, or no rows if a file is rejected."""
    customer_cols = ["customer_id", "country", "gender"]
    product_cols = ["product_number", "category"]
    try:
        layers = full_refresh(
            open_warehouse(spark), _restore_landing(spark, folder), run_time(spark)
        ).layers
    except DataQualityError:
        layers = Layers.from_raw(
            lambda feed: create_literal_df(spark, [], feeds.to_ddl(feed.columns)),
            run_time(spark),
        )
    fact = layers.star.fact_with(
        ["customer_key", *customer_cols], ["product_key", *product_cols]
    )
    return fact.select(*gold.FACT_COLUMNS, *customer_cols, *product_cols)


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the six bronze tables; return each step's outcome and counts from the audit table."""
    warehouse = open_warehouse(spark)
    load_id = new_load_id()
    with suppress(DataQualityError):
        bronze.load_bronze(warehouse, _restore_landing(spark, folder), load_id=load_id)
    return _read_load_steps(warehouse, load_id).select(
        "step_no", "table_name", "outcome", "file_count", "rows_loaded", "rows_rejected"
    )


def load_bronze_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze with a strict bad-line threshold, then resume with the default; return both attempts."""
    warehouse = open_warehouse(spark)
    load_id = new_load_id()
    landing = _restore_landing(spark, folder)
    for max_bad_lines in (STRICT_MAX_BAD_LINES, bronze.MAX_BAD_LINES):
        with suppress(DataQualityError):
            bronze.load_bronze(warehouse, landing, max_bad_lines, load_id)
    return _read_load_attempts(warehouse, load_id)


def fact_sales_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV files with lineage; return each fact row's source files, or no rows if a file is rejected."""
    warehouse = open_warehouse(spark)
    try:
        lineage.load_with_lineage(
            warehouse,
            _restore_landing(spark, folder),
            archived_file_id(),
            run_time(spark),
        )
    except DataQualityError:
        return lineage.build_fact_lineage(warehouse).filter("false")
    return warehouse.store(
        GOLD, "fact_sales_lineage", lineage.build_fact_lineage(warehouse)
    )


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the six silver tables; return each step's counts from the audit table."""
    warehouse = open_warehouse(spark)
    load_id = new_load_id()
    silver.load_silver(
        warehouse, Extracts(spark, folder).feed, run_time(spark), load_id=load_id
    )
    return _read_load_steps(warehouse, load_id).select(
        "step_no", "table_name", "rows_read", "rows_loaded", "null_values"
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the six silver tables; return each step's outcome, duration and error, if any."""
    warehouse = open_warehouse(spark)
    load_id = new_load_id()
    try:
        silver.load_silver(
            warehouse, Extracts(spark, folder).feed, run_time(spark), load_id=load_id
        )
    except Exception:
        if (
            _read_load_steps(warehouse, load_id)
            .filter(f"outcome = '{FAILED}'")
            .isEmpty()
        ):
            raise
    return _read_load_steps(warehouse, load_id).select(
        "layer", "table_name", "rows_loaded", "outcome", "error", "seconds"
    )


def load_silver_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver with strict sales date validation, then resume without it; return both attempts."""
    warehouse = open_warehouse(spark)
    load_id = new_load_id()
    for strict_dates in (True, False):
        with suppress(DataQualityError):
            silver.load_silver(
                warehouse,
                Extracts(spark, folder).feed,
                run_time(spark),
                strict_dates,
                load_id,
            )
    return _read_load_attempts(warehouse, load_id)


def view_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver and publish the gold views; return the sales fact view."""
    return _published(spark, folder).read(GOLD, views.FACT_SALES)


def publish_gold_views(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the gold views before and after reloading customers and products with their updates."""
    warehouse = _published(spark, folder)
    before = checkpoint(views.count_view_rows(warehouse))
    _reload_with_updates(warehouse, folder)
    after = views.count_view_rows(warehouse)
    return before.selectExpr("1 AS stage_no", "*").union(
        after.selectExpr("2 AS stage_no", "*")
    )


def qa_published_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and compare a warehouse's gold views and snapshot.

    If the folder holds raw extracts, first create both, then reload silver with the updates.
    """
    if silver.has_silver(spark, folder):
        warehouse = Warehouse(spark, folder)
    else:
        warehouse = _published(spark, folder)
        views.write_snapshot(warehouse, views.read_views(warehouse))
        _reload_with_updates(warehouse, folder)
    return record_results(
        warehouse, compare_stores(warehouse), run_time(spark), STORE_COMPARISONS
    )


def csv_typed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid lines of the sales CSV files into typed rows with source file ids. No table is written."""
    rows = _restore_landing(spark, folder, [feeds.SALES]).delivery(feeds.SALES).rows
    return rows.select(*feeds.SALES.columns, archived_file_id())


def bronze_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the bad lines from all feeds and return them with their source files and rejection reasons."""
    landing = _restore_landing(spark, folder)
    deliveries = zip(
        FEEDS,
        run_concurrently(spark, *(partial(landing.delivery, feed) for feed in FEEDS)),
        strict=True,
    )
    rejected = union_with_label(
        "feed", {feed.name: delivery.bad_lines for feed, delivery in deliveries}
    )
    quarantined = open_warehouse(spark).store(
        QUARANTINE, "rejected_lines", rejected.hint("rebalance")
    )
    return quarantined.select(
        "feed", archived_file_id(), "line_text", "reason", "column_name"
    )


def bronze_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer files into their bronze table and read it back."""
    return _load_bronze_table(spark, folder, feeds.CUSTOMERS)


def bronze_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product files into their bronze table and read it back."""
    return _load_bronze_table(spark, folder, feeds.PRODUCTS)


def bronze_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order line files into their bronze table and read it back."""
    return _load_bronze_table(spark, folder, feeds.SALES)


def bronze_erp_cust_az12(spark: SparkSession, folder: str) -> DataFrame:
    """Load the demographics files into their bronze table and read it back."""
    return _load_bronze_table(spark, folder, feeds.DEMOGRAPHICS)


def bronze_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    """Load the location files into their bronze table and read it back."""
    return _load_bronze_table(spark, folder, feeds.LOCATIONS)


def bronze_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    """Load the category files into their bronze table and read it back."""
    return _load_bronze_table(spark, folder, feeds.CATEGORIES)


def silver_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest cleansed record for each customer into silver and read it back."""
    return _load_silver_table(spark, folder, feeds.CUSTOMERS)


def silver_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product versions, with split keys and derived validity ranges, into silver and read them back."""
    return _load_silver_table(spark, folder, feeds.PRODUCTS)


def silver_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order lines, with parsed dates and repaired amounts, into silver and read them back."""
    return _load_silver_table(spark, folder, feeds.SALES)


def silver_erp_cust_az12(spark: SparkSession, folder: str) -> DataFrame:
    """Load the conformed demographics into silver and read them back."""
    return _load_silver_table(spark, folder, feeds.DEMOGRAPHICS)


def silver_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    """Load the conformed locations into silver and read them back."""
    return _load_silver_table(spark, folder, feeds.LOCATIONS)


def silver_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    """Load the category lookup into silver and read it back."""
    return _load_silver_table(spark, folder, feeds.CATEGORIES)


def _restore_landing(
    spark: SparkSession, folder: str, wanted: Sequence[Feed] = FEEDS
) -> Landing:
    return restore_files(Extracts(spark, folder).line_archive(), wanted)


def _load_bronze_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return bronze.load_feed(
        open_warehouse(spark), _restore_landing(spark, folder, [feed]), feed
    )


def _load_silver_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = open_warehouse(spark)
    silver.load_table(
        warehouse, feed, Extracts(spark, folder).feed(feed), run_time(spark)
    )
    return warehouse.read(SILVER, feed.name)


def _published(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = open_warehouse(spark)
    silver.load_tables(
        warehouse,
        {feed: Extracts(spark, folder).feed(feed) for feed in FEEDS},
        run_time(spark),
    )
    views.publish_views(warehouse)
    return warehouse


def _reload_with_updates(warehouse: Warehouse, folder: str) -> None:
    extracts = Extracts(warehouse.spark, folder)
    raw_by_feed = {
        feed: extracts.feed(feed).union(extracts.deliveries(feed).select(*feed.columns))
        for feed in (feeds.CUSTOMERS, feeds.PRODUCTS)
    }
    silver.load_tables(warehouse, raw_by_feed, run_time(warehouse.spark))


def _read_load_steps(warehouse: Warehouse, load_id: str) -> DataFrame:
    return read_load_history(warehouse, load_id).filter("step_no IS NOT NULL")


def _read_load_attempts(warehouse: Warehouse, load_id: str) -> DataFrame:
    return _read_load_steps(warehouse, load_id).selectExpr(
        "attempt_no", "step_no", "table_name", "outcome", "rows_loaded AS rows_in_table"
    )
