"""Loads the cleansed silver tables from bronze."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.feeds import FEEDS, SALES, SALES_DATES, Feed
from stratamart.functions.dates import is_impossible_date
from stratamart.plans.audit import DataQualityError, LoadAttempt
from stratamart.plans.cleansing import clean_feed, with_load_timestamp
from stratamart.session import run_concurrently
from stratamart.sources import files
from stratamart.sources.warehouse import SILVER, Warehouse


def create_silver_tables(warehouse: Warehouse) -> None:
    """Create the silver layer and its six typed tables if they do not exist."""
    for feed in FEEDS:
        warehouse.declare(SILVER, feed.name, feed.silver_columns, feed.dated_by)


def has_silver(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` is a warehouse directory containing all six silver tables."""
    return {feed.name for feed in FEEDS} <= set(
        files.list_visible_names(spark, f"{root}/{SILVER}")
    )


def validate_sales_dates(raw_sales: DataFrame) -> None:
    """Raise ``DataQualityError`` if a sales date has eight digits but is not a valid calendar date, e.g. 20230231."""
    invalid_date = F.coalesce(
        *(F.when(is_impossible_date(column), F.col(column)) for column in SALES_DATES)
    )
    invalid_row = (
        raw_sales.select("sls_ord_num", invalid_date.alias("value"))
        .filter("value IS NOT NULL")
        .first()
    )
    if invalid_row:
        raise DataQualityError(
            f"Order {invalid_row.sls_ord_num} has the impossible date {invalid_row.value}"
        )


def load_table(
    warehouse: Warehouse, feed: Feed, raw: DataFrame, run_time: datetime
) -> dict[str, int]:
    """Cleanse ``raw``, add the load timestamp and overwrite the feed's silver table. Return row and null counts."""
    return write_cleansed_table(
        warehouse, feed, clean_feed(feed, raw, run_time.date()), run_time
    )


def write_cleansed_table(
    warehouse: Warehouse, feed: Feed, cleansed: DataFrame, run_time: datetime
) -> dict[str, int]:
    """Overwrite a silver table like :func:`load_table`, but with already cleansed rows."""
    warehouse.declare(SILVER, feed.name, feed.silver_columns, feed.dated_by)
    null_count = F.expr(
        " + ".join(f"count_if(`{name}` IS NULL)" for name in feed.silver_columns)
    )
    return warehouse.replace(
        SILVER,
        feed.name,
        with_load_timestamp(cleansed, run_time),
        null_values=null_count,
    )


def load_tables(
    warehouse: Warehouse, raw: Mapping[Feed, DataFrame], run_time: datetime
) -> None:
    """Overwrite the given feeds' silver tables concurrently, without audit logging."""
    if raw:
        run_concurrently(
            warehouse.spark,
            *(
                partial(load_table, warehouse, *table, run_time)
                for table in raw.items()
            ),
        )


def load_silver(
    warehouse: Warehouse,
    read_bronze: Callable[[Feed], DataFrame],
    run_time: datetime,
    strict_dates: bool = False,
    load_id: str | None = None,
) -> None:
    """Refresh all six silver tables with audit logging, stopping at the first failure.

    ``read_bronze`` returns a feed's raw rows. Invalid calendar dates in sales become null; with ``strict_dates``, they
    fail the load before the sales table is modified. Pass an existing ``load_id`` to resume that load.
    """

    def load_feed(feed: Feed) -> dict[str, int]:
        raw = read_bronze(feed)
        if strict_dates and feed is SALES:
            validate_sales_dates(raw)
        metrics, rows_read = run_concurrently(
            warehouse.spark,
            lambda: load_table(warehouse, feed, raw, run_time),
            raw.count,
        )
        return {**metrics, "rows_read": rows_read}

    create_silver_tables(warehouse)
    LoadAttempt(warehouse, SILVER, load_id).run(load_feed)
