"""The star schema: a customer dimension, a dimension of current products, and the sales fact that references both.

All joins are left joins on keys with no uniqueness constraint. Unmatched rows are kept with nulls, and duplicate
lookup keys cause fan-out; :mod:`stratamart.quality.links` reports both.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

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
from stratamart.functions.text import NOT_AVAILABLE, match_key
from stratamart.operators.joins import Lookup
from stratamart.operators.ordering import with_row_number
from stratamart.operators.salting import ORIGIN_COLUMN, with_origin
from stratamart.operators.versions import filter_current_versions
from stratamart.session import run_concurrently

# Gold columns as SQL expressions over the joined silver rows, and the sort orders for assigning surrogate keys. The
# published views are generated from the same definitions. Each order has enough columns that only identical rows tie.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "country",
    "marital_status": "cst_marital_status",
    "gender": f"coalesce(nullif(cst_gndr, '{NOT_AVAILABLE}'), gen, '{NOT_AVAILABLE}')",
    "birth_date": "bdate",
    "create_date": "cst_create_date",
}
CUSTOMER_ORDER = ("customer_id", "country", "gender", "birth_date")

PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "prd_cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
PRODUCT_ORDER = (
    "start_date",
    "upper(rtrim(product_number))",
    *(name for name in PRODUCT_COLUMNS if name != "start_date"),
)

FACT_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "price": "sls_price",
    "quantity": "sls_quantity",
    "sales_amount": "sls_sales",
}

# Substitutes for the surrogate keys where only row identity matters. They are also unique, but require no sort.
ROW_IDS = ("customer_row", "product_row")


def build_select_list(columns: Mapping[str, str]) -> list[str]:
    """Convert column definitions to SQL select list items."""
    return [f"{expr} AS {name}" for name, expr in columns.items()]


def build_text_lookup(df: DataFrame, key: str, columns: Sequence[str]) -> Lookup:
    """Build a lookup of ``columns`` on a string join key, ignoring case and trailing spaces."""
    return _build_left_lookup(
        df.withColumn("_match", match_key(key)), "_match", columns
    )


def _build_left_lookup(df: DataFrame, key: str, columns: Sequence[str]) -> Lookup:
    if not columns:
        # A left join that adds no columns can only cause fan-out, so it needs only the few duplicate keys.
        df = (
            df.groupBy(key)
            .count()
            .filter("count > 1")
            .selectExpr(key, "explode(sequence(1, count))")
        )
    row_ids = {
        name: F.monotonically_increasing_id() for name in columns if name in ROW_IDS
    }
    return Lookup(
        df.withColumns(row_ids).select(key, *columns), key, store=bool(row_ids)
    )


def enrich(df: DataFrame, key: str, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup from :func:`build_text_lookup` on the string column ``key``, keeping every match."""
    enriched_df = keyed_df = df.withColumn("_match", match_key(key))
    for lookup in lookups:
        enriched_df = lookup.join(enriched_df, keys_like=keyed_df)
    return enriched_df.drop("_match")


class StarSchema:
    """The gold tables for one snapshot of the silver layer, which ``silver`` returns per feed.

    Surrogate keys are consecutive and shift when the data changes. Each dimension's keys are therefore assigned once,
    on first use, so all DataFrames from the same instance have consistent keys.
    """

    def __init__(self, silver: Callable[[Feed], DataFrame]):
        self._silver = silver

    @cached_property
    def lines(self) -> DataFrame:
        """The silver order lines that the fact table is built from."""
        return self._silver(SALES)

    @cached_property
    def customers(self) -> DataFrame:
        """CRM customers enriched with ERP country and birth date. A missing CRM gender falls back to the ERP value."""
        return with_row_number(
            self._customer_rows(),
            [F.expr(expr) for expr in CUSTOMER_ORDER],
            "customer_key",
        )

    @cached_property
    def products(self) -> DataFrame:
        """The current version of each product, with its category."""
        return with_row_number(
            self.product_rows(), [F.expr(expr) for expr in PRODUCT_ORDER], "product_key"
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The order lines with surrogate keys. Each references the current product version, regardless of order date."""
        return self.fact_with(["customer_key"], ["product_key"]).select(*FACT_COLUMNS)

    def fact_with(
        self, customer: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        """Return the fact rows with the requested columns, surrogate keys or ``ROW_IDS`` of the two dimensions.

        This lets a report avoid joining the dimensions again or generating surrogate keys it does not use.
        """
        return self.linker(customer, product)(self.lines)

    def linker(
        self, customer: Sequence[str], product: Sequence[str]
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that converts silver order lines to fact rows, using dimension lookups prepared once."""
        customer_lookup, product_lookup = run_concurrently(
            self._silver(CUSTOMERS).sparkSession,
            partial(self.customer_lookup, customer),
            partial(self.product_lookup, product),
        )

        def join_dimensions(sales_df: DataFrame) -> DataFrame:
            prepared_df = (
                sales_df if customer_lookup.is_broadcast else with_origin(sales_df)
            )
            joined_df = customer_lookup.join(
                enrich(prepared_df, "sls_prd_key", product_lookup), keys_like=sales_df
            ).drop(ORIGIN_COLUMN)
            return joined_df.withColumnsRenamed(
                {source: name for name, source in FACT_COLUMNS.items()}
            )

        return join_dimensions

    def customer_lookup(self, columns: Sequence[str]) -> Lookup:
        """Build a lookup of customer dimension columns, keyed by the order line's customer id."""
        customers_df = (
            self.customers if "customer_key" in columns else self._customer_rows()
        )
        return _build_left_lookup(
            customers_df.selectExpr("*", "customer_id AS sls_cust_id"),
            "sls_cust_id",
            columns,
        )

    def product_lookup(self, columns: Sequence[str]) -> Lookup:
        """Build a lookup of product dimension columns, keyed by product number, for use with :func:`enrich`."""
        products_df = self.products if "product_key" in columns else self.product_rows()
        return build_text_lookup(products_df, "product_number", columns)

    def product_rows(self) -> DataFrame:
        """Return the product dimension without surrogate keys."""
        current_df = filter_current_versions(self._silver(PRODUCTS), "prd_end_dt")
        return enrich(current_df, "prd_cat_id", self.erp_lookup(CATEGORIES)).selectExpr(
            *build_select_list(PRODUCT_COLUMNS)
        )

    def erp_lookup(self, feed: Feed) -> Lookup:
        """Build a lookup from a silver ERP table, keyed by its first column, for use with :func:`enrich`."""
        key, *columns = feed.columns
        return build_text_lookup(self._silver(feed), key, columns)

    def _customer_rows(self) -> DataFrame:
        customers_df = self._silver(CUSTOMERS)
        erp_lookups = run_concurrently(
            customers_df.sparkSession,
            partial(self.erp_lookup, DEMOGRAPHICS),
            partial(self.erp_lookup, LOCATIONS),
        )
        return enrich(customers_df, "cst_key", *erp_lookups).selectExpr(
            *build_select_list(CUSTOMER_COLUMNS)
        )
