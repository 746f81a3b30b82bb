"""Data quality controls for order lines: duplicate detection, cleansing audit and quarantine of invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import CUSTOMERS, PRODUCTS, SALES, SALES_DATES
from stratamart.functions.text import match_key
from stratamart.operators.checks import count_duplicate_rows
from stratamart.operators.joins import Lookup
from stratamart.plans.cleansing import sales_rules
from stratamart.plans.layers import Layers
from stratamart.quality.silver import has_inconsistent_amount, has_invalid_date_order
from stratamart.session import run_concurrently
from stratamart.sources.scratch import materialize
from stratamart.sources.warehouse import QUARANTINE, SILVER, Warehouse

ACCEPTED_SALES = "accepted_sales"
FAULTY_SALES = "faulty_sales"


def find_duplicate_lines(layers: Layers) -> DataFrame:
    """Return duplicate (order, product) keys in the raw order lines.

    A ``variant_count`` of 1 means exact duplicates; a higher count means conflicting rows.
    """
    lines = layers.bronze(SALES).withColumn("sls_prd_key", match_key("sls_prd_key"))
    key_aliases = {"sls_ord_num": "order_number", "sls_prd_key": "product_number"}
    return count_duplicate_rows(
        lines.withColumnsRenamed(key_aliases), list(key_aliases.values())
    )


def find_order_conflicts(layers: Layers) -> DataFrame:
    """Return orders whose silver lines have conflicting customer IDs or order dates, with the min and max of each.

    Reports that count orders per customer or per month count these orders more than once. Nulls are ignored.
    """
    lines = layers.silver(SALES).filter("sls_ord_num IS NOT NULL")
    orders = lines.groupBy(F.expr("sls_ord_num AS order_number")).agg(
        F.expr("count(*) AS line_count"),
        F.expr("min(sls_cust_id) AS least_customer_id"),
        F.expr("max(sls_cust_id) AS greatest_customer_id"),
        F.expr("min(sls_order_dt) AS first_order_date"),
        F.expr("max(sls_order_dt) AS last_order_date"),
    )
    return orders.filter(
        "least_customer_id < greatest_customer_id OR first_order_date < last_order_date"
    )


def audit_repairs(layers: Layers) -> DataFrame:
    """Return one row per raw order line and value changed by cleansing: a corrected amount or price, or nulled date."""
    # Parseable dates keep their raw integer value so that all columns can be compared the same way.
    cleansed_columns = {
        f"new_{column}": (
            F.when(F.isnotnull(rule), F.col(column)) if column in SALES_DATES else rule
        )
        for column, rule in sales_rules().items()
    }
    columns = [name.removeprefix("new_") for name in cleansed_columns]
    stack_args = ", ".join(
        f"'{column}', bigint({column}), bigint(new_{column})" for column in columns
    )
    unpivot_sql = (
        f"stack({len(columns)}, {stack_args}) AS (column_name, raw_value, new_value)"
    )
    changes = (
        layers.bronze(SALES)
        .withColumns(cleansed_columns)
        .selectExpr("sls_ord_num", "sls_prd_key", unpivot_sql)
    )
    return changes.filter("NOT raw_value <=> new_value")


def quarantine_sales(
    warehouse: Warehouse, layers: Layers
) -> tuple[DataFrame, DataFrame]:
    """Split all order lines into accepted and quarantined, overwrite both tables and read them back."""
    lines = _with_rejection_reasons(layers)
    accepted, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(
            SILVER, ACCEPTED_SALES, lines.filter("reasons = ''").drop("reasons")
        ),
        lambda: warehouse.store(
            QUARANTINE, FAULTY_SALES, lines.filter("reasons != ''")
        ),
    )
    return accepted, quarantined


def _with_rejection_reasons(layers: Layers) -> DataFrame:
    """Return all silver order lines with their comma-separated rejection ``reasons``, empty for valid lines."""
    lines = layers.silver(SALES).withColumn("product", match_key("sls_prd_key"))
    customer_ids = layers.bronze(CUSTOMERS).selectExpr(
        "cst_id AS sls_cust_id", "true AS is_customer"
    )
    product_keys = layers.silver(PRODUCTS).select(
        match_key("prd_key").alias("product"), F.expr("true AS is_product")
    )
    customer_lookup, product_lookup = run_concurrently(
        lines.sparkSession,
        lambda: Lookup(customer_ids.distinct(), "sls_cust_id"),
        lambda: Lookup(product_keys.distinct(), "product"),
    )
    rejection_rules = {
        "missing_order": F.expr("sls_ord_num IS NULL OR sls_order_dt IS NULL"),
        "date_order": has_invalid_date_order(),
        "bad_amount": has_inconsistent_amount(),
        "unknown_customer": F.isnull("is_customer"),
        "unknown_product": F.isnull("is_product"),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(predicate, reason) for reason, predicate in rejection_rules.items()),
    )
    joined = customer_lookup.join(product_lookup.join(lines), keys_like=lines)
    flagged = joined.select(*SALES.cleansed_columns, reasons.alias("reasons"))
    # Both output tables read these rows. Repeating a scan is cheaper than materializing; repeating a shuffle is not.
    return (
        flagged
        if customer_lookup.is_broadcast and product_lookup.is_broadcast
        else materialize(flagged)
    )
