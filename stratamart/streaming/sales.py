"""Structured Streaming jobs for sales order lines.

Order lines can arrive months late and some have outlier dates, so a watermark would drop valid rows. Each job either
keeps state bounded by the number of calendar days, or keeps no state other than its target table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import SALES, to_ddl
from stratamart.functions.amounts import total
from stratamart.plans.cleansing import clean_sales
from stratamart.plans.gold import FACT_COLUMNS, StarSchema
from stratamart.quality.silver import has_inconsistent_amount, has_invalid_date_order
from stratamart.session import run_concurrently
from stratamart.sources.batch_table import BatchTable
from stratamart.sources.csv_feeds import BAD_LINES_SCHEMA, Landing, parse_and_validate
from stratamart.sources.scratch import release_materialized, create_literal_df
from stratamart.sources.warehouse import (
    AUDIT,
    BRONZE,
    GOLD,
    QUARANTINE,
    SILVER,
    Warehouse,
)
from stratamart.streaming.runner import StreamJob, write_micro_batches, write_aggregates

STREAMED_SALES = "streamed_sales"


def ingest_files(
    warehouse: Warehouse, landing: Landing, interval: str | None = None
) -> StreamJob:
    """Ingest each new sales file in the landing directory exactly once into bronze, silver and quarantine.

    Rows retain their ``source_file``. The returned job's target is the silver table.
    """
    bronze, quarantine, silver = (
        warehouse.batch_table(layer, STREAMED_SALES)
        for layer in (BRONZE, QUARANTINE, SILVER)
    )
    empty_df = create_literal_df(
        warehouse.spark, [], to_ddl({**SALES.columns, "source_file": "string"})
    )
    bronze.declare(like=empty_df)
    quarantine.declare(like=create_literal_df(warehouse.spark, [], BAD_LINES_SCHEMA))
    silver.declare(like=clean_sales(empty_df))

    def process_batch(target: BatchTable, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_and_validate(batch_df, SALES.columns)
        run_concurrently(
            warehouse.spark,
            lambda: bronze.append(parsed.rows, batch_id),
            lambda: quarantine.append(parsed.bad_lines, batch_id),
        )
        release_materialized(parsed.staged)
        target.append(clean_sales(bronze.written_by(batch_id)), batch_id)

    return write_micro_batches(landing.lines(SALES), silver, process_batch, interval)


def append_facts(
    warehouse: Warehouse,
    sales_stream: DataFrame,
    star_schema: StarSchema,
    interval: str | None = None,
) -> StreamJob:
    """Clean incoming order lines, look up their keys in static dimensions and append them to the fact table."""
    add_dimension_keys = star_schema.linker(["customer_key"], ["product_key"])

    def build_facts(sales_df: DataFrame) -> DataFrame:
        return add_dimension_keys(clean_sales(sales_df)).select(
            *FACT_COLUMNS, "batch_no"
        )

    table = warehouse.batch_table(GOLD, "streamed_fact_sales")
    table.declare(
        like=build_facts(create_literal_df(warehouse.spark, [], sales_stream.schema))
    )
    return write_micro_batches(
        sales_stream,
        table,
        lambda target, df, batch_id: target.append(build_facts(df), batch_id),
        interval,
    )


def deduplicate_lines(
    warehouse: Warehouse, sales_stream: DataFrame, interval: str | None = None
) -> StreamJob:
    """Deduplicate raw order lines within each ``batch_no``, regardless of how late the duplicates arrive.

    The target table serves as the deduplication state. Each micro-batch is compared only with its own ``batch_no``
    partitions, so no state accumulates on the executors and other partitions are not scanned.
    """
    stream = sales_stream.select(*SALES.columns, "batch_no")
    table = warehouse.batch_table(BRONZE, "distinct_sales", partition_by="batch_no")
    table.declare(like=stream)

    def append_new_rows(target: BatchTable, batch_df: DataFrame, batch_id: int) -> None:
        target.append(
            batch_df.distinct().exceptAll(target.read(target.partitions_of(batch_df))),
            batch_id,
        )

    return write_micro_batches(stream, table, append_new_rows, interval)


def aggregate_daily_sales(
    warehouse: Warehouse, sales_stream: DataFrame, interval: str | None = None
) -> StreamJob:
    """Maintain the line count, total quantity and total sales per order date. The state is one row per day."""
    cleaned_df = clean_sales(sales_stream).filter("sls_order_dt IS NOT NULL")
    daily_df = cleaned_df.groupBy(F.expr("sls_order_dt AS order_date")).agg(
        F.expr("count(*) AS line_count"),
        total("sls_quantity").alias("total_quantity"),
        total("sls_sales").alias("total_sales"),
    )
    return write_aggregates(
        daily_df, warehouse.batch_table(GOLD, "daily_sales"), interval
    )


def monitor_data_quality(
    warehouse: Warehouse,
    sales_stream: DataFrame,
    max_failed_percent: int = 10,
    interval: str | None = None,
) -> StreamJob:
    """Count invalid amounts and dates per arrival date, setting ``alert`` when the failure rate exceeds the limit."""
    failure_flags = {
        "bad_amount": has_inconsistent_amount(),
        "bad_date": F.isnull("sls_order_dt") | has_invalid_date_order(),
    }
    daily_df = (
        clean_sales(sales_stream)
        .withColumns(failure_flags)
        .groupBy(F.expr("date(received_at) AS arrival_date"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(bad_amount) AS bad_amount_lines"),
            F.expr("count_if(bad_date) AS bad_date_lines"),
            F.expr("count_if(bad_amount OR bad_date) AS failed_lines"),
        )
        .selectExpr(
            "*", f"failed_lines * 100 > line_count * {max_failed_percent} AS alert"
        )
    )
    return write_aggregates(
        daily_df, warehouse.batch_table(AUDIT, "sales_alerts"), interval
    )
