"""Incremental merge of new, backdated and corrected product versions into the product history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import PRODUCTS
from stratamart.functions.text import match_key
from stratamart.operators.joins import Lookup
from stratamart.plans.cleansing import clean_products
from stratamart.sources.batch_table import filter_batches, get_pending_batches
from stratamart.sources.keyed_table import KeyedTable
from stratamart.sources.warehouse import QUARANTINE, SILVER, Warehouse

NULL_ID_VERSIONS_TABLE = "product_updates_without_id"


def merge_products(
    warehouse: Warehouse, raw: DataFrame, deliveries: DataFrame
) -> KeyedTable:
    """Merge pending batches into the product history, initializing it from ``raw`` if needed.

    A batch's rows replace all existing rows with the same version id; rows with a null id are quarantined. Validity
    ranges are recomputed and written only for products that gain or lose a version. Each version's raw row is stored
    alongside the silver columns, because version ordering depends on values that cleansing discards.
    """
    table = KeyedTable(warehouse, SILVER, "merged_products", "product")
    if not table.batches.exists:
        table.replace(clean_products(_with_raw(raw)))
    pending = get_pending_batches(table.batches, deliveries)
    if pending:
        quarantine = warehouse.batch_table(
            QUARANTINE, NULL_ID_VERSIONS_TABLE, partition_by="batch_no"
        )
        quarantine.replace(
            filter_batches(deliveries, *pending).filter("prd_id IS NULL"),
            partitions=list(map(str, pending)),
        )
    for batch_no in pending:
        _merge_batch(
            table,
            filter_batches(deliveries, batch_no).filter("prd_id IS NOT NULL"),
            batch_no,
        )
    return table


def _merge_batch(table: KeyedTable, batch: DataFrame, batch_no: int) -> None:
    existing = table.read()
    incoming = batch.select(*PRODUCTS.columns)
    ids = Lookup(incoming.select("prd_id"), "prd_id")
    affected_keys = (
        ids.join(existing, "semi")
        .select("product")
        .union(_with_raw(incoming).select("product"))
    )
    products = Lookup(affected_keys.distinct(), "product", store=True)
    versions = (
        ids.join(products.join(existing, "semi"), "anti")
        .select("raw.*")
        .unionByName(incoming.distinct())
    )
    table.upsert(clean_products(_with_raw(versions)), batch_no, cleared=products.table)


def _with_raw(versions: DataFrame) -> DataFrame:
    """Add the ``raw`` struct and a non-null ``product`` key, so versions with a null ``prd_key`` form one group."""
    product = F.concat_ws(":", F.lit("key"), match_key("prd_key"))
    return versions.withColumns(
        {"raw": F.struct(*PRODUCTS.columns), "product": product}
    )
