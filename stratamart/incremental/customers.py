"""Incremental loads for the customer tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import CUSTOMERS
from stratamart.operators.joins import lookup_join
from stratamart.operators.ordering import with_row_number
from stratamart.operators.versions import diff_column_values, first_per_key
from stratamart.plans.cleansing import clean_customers
from stratamart.sources.batch_table import (
    BatchTable,
    filter_batches,
    get_pending_batches,
)
from stratamart.sources.keyed_table import KeyedTable
from stratamart.sources.warehouse import GOLD, SILVER, Warehouse


def merge_customers(
    warehouse: Warehouse, raw: DataFrame, deliveries: DataFrame
) -> KeyedTable:
    """Upsert pending batches into the customer table, initializing it from ``raw`` if needed.

    A customer's latest row in a batch replaces the existing row, unless its creation date is earlier. Only inserted
    and updated rows are written.
    """
    table = KeyedTable(warehouse, SILVER, "merged_customers", "cst_id")
    if not table.batches.exists:
        table.replace(clean_customers(raw).selectExpr("*", "int(NULL) AS source_batch"))
    newest_first = [
        F.desc_nulls_last("cst_create_date"),
        F.desc_nulls_last("source_batch"),
    ]
    for batch_no in get_pending_batches(table.batches, deliveries):
        batch = filter_batches(deliveries, batch_no)
        incoming = clean_customers(
            batch.selectExpr(*CUSTOMERS.columns, "batch_no AS source_batch")
        )
        existing = lookup_join(table.read(), batch.select("cst_id"), "cst_id", "semi")
        latest = first_per_key(existing.unionByName(incoming), ["cst_id"], newest_first)
        table.upsert(latest.filter(f"source_batch = {batch_no}"), batch_no)
    return table


def assign_stable_keys(
    warehouse: Warehouse, raw: DataFrame, deliveries: DataFrame
) -> BatchTable:
    """Assign each customer id a dense, immutable surrogate key so that existing fact rows stay valid.

    Ids in ``raw`` are numbered first, followed by the new ids in each batch. The key table is append-only, and
    existing keys are looked up once regardless of the number of pending batches.
    """
    table = warehouse.batch_table(GOLD, "customer_keys")
    if not table.exists:
        ids = (
            raw.filter("cst_id IS NOT NULL")
            .selectExpr("cst_id AS customer_id")
            .distinct()
        )
        keys = with_row_number(ids, ["customer_id"], "customer_key")
        table.append(
            keys.selectExpr("customer_id", "customer_key", "int(NULL) AS first_batch")
        )
    if pending := get_pending_batches(table, deliveries):
        existing = table.read()
        incoming = filter_batches(deliveries, *pending).filter("cst_id IS NOT NULL")
        ids = incoming.groupBy(F.expr("cst_id AS customer_id")).agg(
            F.expr("min(batch_no) AS first_batch")
        )
        new_ids = ids.join(existing, "customer_id", "anti")
        keys = with_row_number(
            new_ids,
            ["first_batch", "customer_id"],
            "customer_key",
            first=existing.count() + 1,
        )
        for batch_no in pending:
            table.append(
                keys.filter(f"first_batch = {batch_no}").select(*existing.columns),
                batch_no,
            )
    return table


def refresh_diff(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the column-level changes that a full refresh including ``deliveries`` would make to silver customers.

    Only customers present in ``deliveries`` can change, so only their versions are cleansed.
    """
    incoming = deliveries.select(*CUSTOMERS.columns)
    affected = lookup_join(raw, incoming.select("cst_id").distinct(), "cst_id", "semi")
    return diff_column_values(
        clean_customers(affected),
        clean_customers(affected.unionByName(incoming)),
        "cst_id",
    )
