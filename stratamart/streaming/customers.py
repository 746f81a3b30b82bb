"""Streaming jobs for customer records. All state is kept in tables, and only changed customers are written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import CUSTOMERS
from stratamart.operators.joins import Lookup, lookup_join
from stratamart.operators.ordering import running_min, with_running_aggregates
from stratamart.operators.versions import drop_null_keys, first_per_key
from stratamart.plans.cleansing import customer_rules, customer_dedup_order
from stratamart.sources.batch_table import BatchTable
from stratamart.sources.keyed_table import KeyedTable
from stratamart.sources.scratch import checkpoint
from stratamart.sources.warehouse import SILVER, Warehouse
from stratamart.streaming.runner import StreamJob, write_micro_batches

MATCH_WINDOW_HOURS = 168


def upsert_latest_customers(
    warehouse: Warehouse, updates_df: DataFrame, interval: str | None = None
) -> StreamJob:
    """Upsert the latest cleansed row per customer id, by creation date then arrival time, with a ``rows_seen`` count.

    The table also stores the selected row's raw values, because ties are broken on raw values. This makes the result
    independent of micro-batch boundaries.
    """
    columns = [*CUSTOMERS.columns, "received_at"]

    def deduplicate_and_cleanse(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("cst_id").agg(F.expr("sum(rows_seen) AS rows_seen"))
        latest_df = first_per_key(
            df.select(*columns), ["cst_id"], customer_dedup_order(F.desc("received_at"))
        )
        return latest_df.join(counts_df, "cst_id").withColumns(
            {"raw": F.struct(*columns), **customer_rules()}
        )

    def upsert_batch(_: BatchTable, batch_df: DataFrame, batch_no: int) -> None:
        existing_df = lookup_join(
            table.read(), batch_df.select("cst_id").distinct(), "cst_id", "semi"
        )
        table.upsert(
            deduplicate_and_cleanse(
                existing_df.select("raw.*", "rows_seen").union(batch_df)
            ),
            batch_no,
        )

    stream_df = drop_null_keys(updates_df, "cst_id").selectExpr(
        *columns, "1L AS rows_seen"
    )
    table = KeyedTable(warehouse, SILVER, "latest_customers", "cst_id")
    table.declare(like=deduplicate_and_cleanse(stream_df))
    return StreamJob(
        write_micro_batches(stream_df, table.batches, upsert_batch, interval).query,
        lambda: table.read().drop("raw"),
    )


def match_orders(
    warehouse: Warehouse,
    sales_updates_df: DataFrame,
    customer_updates_df: DataFrame,
    known_customers_df: DataFrame,
    hours: int = MATCH_WINDOW_HOURS,
    interval: str | None = None,
) -> StreamJob:
    """Match each order from an unknown customer to that customer's first arrival within ``hours`` before or after it.

    An order is written immediately, with a null ``customer_received_at`` while unmatched, and is rematched whenever
    new rows arrive for its customer. A stream-stream join would require a watermark and would drop late data.
    """
    known_ids = Lookup(
        known_customers_df.selectExpr("cst_id AS customer_id").distinct(), "customer_id"
    )
    orders_df = sales_updates_df.filter("sls_ord_num IS NOT NULL").selectExpr(
        "sls_ord_num AS order_number",
        "sls_cust_id AS customer_id",
        "received_at AS order_received_at",
    )
    customers_df = customer_updates_df.selectExpr(
        "cst_id AS customer_id", "received_at AS customer_received_at"
    )
    stream_df = drop_null_keys(
        orders_df.unionByName(customers_df, allowMissingColumns=True), "customer_id"
    )
    table = KeyedTable(warehouse, SILVER, "awaiting_orders", "customer_id")
    table.declare(like=stream_df)
    arrivals_table = warehouse.batch_table(SILVER, "customer_arrivals")

    def rematch_orders(_: BatchTable, batch_df: DataFrame, batch_no: int) -> None:
        batch_df = checkpoint(known_ids.join(batch_df, "anti").distinct())
        affected_ids = Lookup(batch_df.select("customer_id").distinct(), "customer_id")
        arrivals_table.append(
            batch_df.filter("order_number IS NULL").select(*customers_df.columns),
            batch_no,
        )
        affected_df = affected_ids.join(table.read(), "semi").unionByName(
            batch_df.filter("order_number IS NOT NULL")
        )
        affected_df = affected_df.select(*orders_df.columns).distinct()
        table.upsert(
            _with_first_arrival(
                affected_df, affected_ids.join(arrivals_table.read(), "semi"), hours
            ),
            batch_no,
        )

    return StreamJob(
        write_micro_batches(stream_df, table.batches, rematch_orders, interval).query,
        table.read,
    )


def _with_first_arrival(
    orders_df: DataFrame, arrivals_df: DataFrame, hours: int
) -> DataFrame:
    """As-of join each order to the earliest arrival within ``hours``, using a running minimum in reverse time order."""
    tolerance = f"INTERVAL {hours} HOURS"
    events_df = orders_df.unionByName(arrivals_df, allowMissingColumns=True).withColumn(
        "moment",
        F.expr(f"coalesce(customer_received_at, order_received_at - {tolerance})"),
    )
    latest_first = [F.desc("moment"), F.asc_nulls_first("order_number")]
    running_min_df = with_running_aggregates(
        events_df,
        ["customer_id"],
        latest_first,
        {"earliest": running_min("customer_received_at")},
    )
    return running_min_df.filter("order_number IS NOT NULL").selectExpr(
        *orders_df.columns,
        f"CASE WHEN earliest <= order_received_at + {tolerance} THEN earliest END AS customer_received_at",
    )
