"""Incremental star schema refresh that propagates each batch through silver to gold, writing only affected rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from stratamart.functions.text import match_key
from stratamart.incremental.customers import merge_customers
from stratamart.incremental.products import merge_products
from stratamart.incremental.sales import merge_sales
from stratamart.operators.joins import Lookup, lookup_join
from stratamart.operators.salting import with_origin
from stratamart.operators.versions import filter_current_versions
from stratamart.plans import gold
from stratamart.plans.layers import Layers
from stratamart.plans.views import GoldTables
from stratamart.session import run_concurrently
from stratamart.sources.batch_table import (
    NO_BATCH_SENTINEL,
    BatchTable,
    get_pending_batches,
)
from stratamart.sources.keyed_table import KeyedTable
from stratamart.sources.scratch import (
    release_materialized,
    materialize,
    create_literal_df,
)
from stratamart.sources.warehouse import GOLD, Warehouse

_MERGE_FUNCTIONS = {
    CUSTOMERS: merge_customers,
    PRODUCTS: merge_products,
    SALES: merge_sales,
}
# Fact upsert key. Lines that share it are always inserted, deleted and rekeyed together.
_LINE_KEY = "struct(sls_ord_num, sls_cust_id, sls_prd_key, source_batch) AS line_key"


class IncrementalStar:
    """The three gold tables and a commit log of the batches applied to all of them.

    Surrogate keys are not contiguous. In exchange, a dimension row's key is stable as long as the row is unchanged.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._customers = KeyedTable(
            warehouse, GOLD, "incremental_dim_customers", "customer_id"
        )
        self._products = KeyedTable(
            warehouse, GOLD, "incremental_dim_products", "product"
        )
        self._fact = KeyedTable(warehouse, GOLD, "incremental_fact_sales", "line_key")
        self._published = warehouse.batch_table(GOLD, "incremental_batches")

    def read(self) -> GoldTables:
        """Return a consistent snapshot as of the last published batch, even while a later one is being applied."""
        if not self._published.exists:
            raise FileNotFoundError(
                f"No refresh has been completed in {self._warehouse.root}"
            )
        batch_no = max(self._published.applied_batches, default=NO_BATCH_SENTINEL)
        fact, customers, products = (
            table.read(batch_no)
            for table in (self._fact, self._customers, self._products)
        )
        return GoldTables(
            fact.drop("line_key"),
            customers.drop("copy_no"),
            products.drop("copy_no", "product"),
        )

    def refresh(
        self, layers: Layers, get_deliveries: Callable[[Feed], DataFrame]
    ) -> None:
        """Run the initial load from ``layers`` if needed, then apply the pending batches of all three CRM feeds.

        Each table applies a batch at most once, so an interrupted batch is safe to retry.
        """
        erp = {
            feed: layers.star.erp_lookup(feed).recurring()
            for feed in (DEMOGRAPHICS, LOCATIONS, CATEGORIES)
        }
        batch_numbers = [
            get_deliveries(feed).select("batch_no") for feed in _MERGE_FUNCTIONS
        ]
        pending = get_pending_batches(
            self._published,
            batch_numbers[0].union(batch_numbers[1]).union(batch_numbers[2]),
        )
        for batch_no in (
            pending if self._published.exists else [NO_BATCH_SENTINEL, *pending]
        ):
            batch_filter, update = F.col("batch_no") <= batch_no, partial(
                _update_dimension, batch_no=batch_no
            )
            merge_tasks = (
                partial(
                    merge,
                    self._warehouse,
                    layers.bronze(feed),
                    get_deliveries(feed).filter(batch_filter),
                )
                for feed, merge in _MERGE_FUNCTIONS.items()
            )
            customers, products, sales = run_concurrently(
                self._warehouse.spark, *merge_tasks
            )
            changed_customers, changed_products = run_concurrently(
                self._warehouse.spark,
                partial(
                    update,
                    self._customers,
                    "customer_key",
                    customers,
                    partial(_customer_rows, erp),
                ),
                partial(
                    update,
                    self._products,
                    "product_key",
                    products,
                    partial(_build_product_rows, erp),
                ),
            )
            self._relink(sales, changed_customers, changed_products, batch_no)
            commit_record = create_literal_df(
                self._warehouse.spark, [(batch_no,)], "batch_no bigint"
            )
            if batch_no == NO_BATCH_SENTINEL:
                self._published.declare(like=commit_record)
            else:
                self._published.append(commit_record, batch_no)

    def _relink(
        self,
        sales: BatchTable,
        customers: DataFrame,
        products: DataFrame,
        batch_no: int,
    ) -> None:
        """Upsert a batch's orders into the fact table and refresh foreign keys to changed dimension rows."""
        lines = sales.read(after_batch=batch_no)
        if batch_no == NO_BATCH_SENTINEL:
            self._fact.replace(self._linked(lines, batch_no))
            return
        customer_ids = customers.selectExpr(
            "customer_id AS sls_cust_id", "true AS by_customer"
        ).distinct()
        product_numbers = products.select(
            match_key("product_number").alias("number"), F.expr("true AS by_product")
        ).distinct()
        flagged = lookup_join(
            with_origin(lines), customer_ids, "sls_cust_id"
        ).withColumn("number", match_key("sls_prd_key"))
        flagged = lookup_join(flagged, product_numbers, "number")
        is_in_batch = f"source_batch = {batch_no}"
        affected = materialize(
            flagged.filter(f"{is_in_batch} OR by_customer OR by_product").select(
                *lines.columns
            )
        )
        orders = lines.filter(is_in_batch).select("sls_ord_num").distinct()
        replaced_lines = lookup_join(
            sales.read(after_batch=batch_no - 1), orders, "sls_ord_num", "semi"
        )
        self._fact.upsert(
            self._linked(affected, batch_no),
            batch_no,
            cleared=replaced_lines.selectExpr(_LINE_KEY),
        )
        release_materialized(affected)

    def _linked(self, lines: DataFrame, batch_no: int) -> DataFrame:
        product_lookup = gold.build_text_lookup(
            self._products.read(batch_no), "product_number", ["product_key"]
        ).recurring()
        customers = self._customers.read(batch_no).selectExpr(
            "customer_id AS sls_cust_id", "customer_key"
        )
        customer_lookup = Lookup(customers, "sls_cust_id").recurring()
        joined = customer_lookup.join(
            gold.enrich(with_origin(lines), "sls_prd_key", product_lookup),
            keys_like=lines,
        )
        return joined.selectExpr(
            *gold.build_select_list(gold.FACT_COLUMNS), "source_batch", _LINE_KEY
        )


def _update_dimension(
    dimension: KeyedTable,
    key: str,
    silver: KeyedTable,
    build: Callable[[DataFrame], DataFrame],
    batch_no: int,
) -> DataFrame:
    """Rebuild the dimension rows for the silver keys that a batch changed. Return the inserted and deleted rows."""
    if batch_no == NO_BATCH_SENTINEL:
        dimension.replace(
            _assign_surrogate_keys(
                _number_duplicates(build(silver.read(batch_no))), key, 0
            )
        )
        return dimension.read()

    changed_keys = Lookup(silver.keys_of(batch_no), silver.key, store=True)
    keys_to_replace = changed_keys.table.toDF(dimension.key)
    previous = dimension.read(batch_no - 1)
    old_rows = materialize(
        lookup_join(previous, keys_to_replace, dimension.key, "semi")
    )
    rebuilt = _number_duplicates(
        build(changed_keys.join(silver.read(batch_no), "semi"))
    )
    content = F.struct(*rebuilt.columns).alias("content")
    matched = rebuilt.select(content).join(
        old_rows.select(content, F.col(key).alias("kept_key")), "content", "left"
    )
    keyed = _assign_surrogate_keys(
        matched, key, previous.agg(F.max(key)).first()[0] or 0
    )
    dimension.upsert(
        keyed.select(F.coalesce("kept_key", key).alias(key), "content.*"),
        batch_no,
        keys_to_replace,
    )

    new_rows = dimension.written_by(batch_no)
    return old_rows.join(new_rows, key, "anti").unionByName(
        new_rows.join(old_rows, key, "anti")
    )


def _customer_rows(erp: dict[Feed, Lookup], customers: DataFrame) -> DataFrame:
    enriched = gold.enrich(customers, "cst_key", erp[DEMOGRAPHICS], erp[LOCATIONS])
    return enriched.selectExpr(*gold.build_select_list(gold.CUSTOMER_COLUMNS))


def _build_product_rows(erp: dict[Feed, Lookup], versions: DataFrame) -> DataFrame:
    enriched = gold.enrich(
        filter_current_versions(versions, "prd_end_dt"), "prd_cat_id", erp[CATEGORIES]
    )
    return enriched.selectExpr(*gold.build_select_list(gold.PRODUCT_COLUMNS), "product")


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number duplicate rows with ``copy_no`` so that they join one-to-one with existing rows."""
    return (
        df.groupBy(*df.columns)
        .count()
        .selectExpr(*df.columns, "explode(sequence(1, count)) AS copy_no")
    )


def _assign_surrogate_keys(df: DataFrame, key: str, max_existing_key: int) -> DataFrame:
    return df.select(
        (F.monotonically_increasing_id() + max_existing_key + 1).alias(key), "*"
    )
