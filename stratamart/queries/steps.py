"""Individual bronze-to-gold transformations, for tracing an unexpected value to the rule that produced it.

Each query applies the same rule as the loads. Column rule queries return each distinct input with its ``result`` and
``row_count``, which helps assess the impact of changing the rule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_MEASURES,
    Feed,
)
from stratamart.operators import checks, versions
from stratamart.operators.ordering import with_row_number
from stratamart.plans import cleansing, gold
from stratamart.queries.context import open_layers, open_warehouse, run_time
from stratamart.sources.extracts import Extracts
from stratamart.sources.warehouse import BRONZE


def trim_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the first and last names of every raw customer version."""
    rules = cleansing.customer_rules()
    trimmed_names = (
        rules[name].alias(name) for name in ("cst_firstname", "cst_lastname")
    )
    return _read_bronze(spark, folder, CUSTOMERS).select("cst_id", *trimmed_names)


def decode_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Map each marital status code to its label."""
    rule = cleansing.customer_rules()["cst_marital_status"]
    return _summarize_rule(
        _read_bronze(spark, folder, CUSTOMERS), ["cst_marital_status"], rule
    )


def decode_crm_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Map each CRM gender code to its label."""
    return _summarize_rule(
        _read_bronze(spark, folder, CUSTOMERS),
        ["cst_gndr"],
        cleansing.customer_rules()["cst_gndr"],
    )


def derive_category_id(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the category id from each raw product key."""
    return _summarize_rule(
        _read_bronze(spark, folder, PRODUCTS),
        ["prd_key"],
        cleansing.product_rules()["prd_cat_id"],
    )


def derive_product_number(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the product number from each raw product key."""
    return _summarize_rule(
        _read_bronze(spark, folder, PRODUCTS),
        ["prd_key"],
        cleansing.product_rules()["prd_key"],
    )


def default_null_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleansed value of each product cost, with nulls replaced by the default."""
    return _summarize_rule(
        _read_bronze(spark, folder, PRODUCTS),
        ["prd_cost"],
        cleansing.product_rules()["prd_cost"],
    )


def decode_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Map each product line code to its label."""
    return _summarize_rule(
        _read_bronze(spark, folder, PRODUCTS),
        ["prd_line"],
        cleansing.product_rules()["prd_line"],
    )


def timestamp_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each product start timestamp to a date."""
    return _summarize_rule(
        _read_bronze(spark, folder, PRODUCTS),
        ["prd_start_dt"],
        cleansing.product_rules()["prd_start_dt"],
    )


def int_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each integer-encoded order date."""
    return _summarize_rule(
        _read_bronze(spark, folder, SALES),
        ["sls_order_dt"],
        cleansing.sales_rules()["sls_order_dt"],
    )


def repair_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repaired amount for each raw combination of amount, quantity and price."""
    return _summarize_rule(
        _read_bronze(spark, folder, SALES),
        SALES_MEASURES,
        cleansing.sales_rules()["sls_sales"],
    )


def repair_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repaired price for each raw combination of amount, quantity and price."""
    return _summarize_rule(
        _read_bronze(spark, folder, SALES),
        SALES_MEASURES,
        cleansing.sales_rules()["sls_price"],
    )


def strip_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the prefix from each ERP demographics id to get the customer number."""
    return _summarize_demographics_rule(spark, folder, "cid")


def null_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleansed value of each birth date, with future dates set to null."""
    return _summarize_demographics_rule(spark, folder, "bdate")


def normalize_erp_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each raw ERP gender value."""
    return _summarize_demographics_rule(spark, folder, "gen")


def strip_key_separators(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the separators from each ERP location id to get the customer number."""
    return _summarize_rule(
        _read_bronze(spark, folder, LOCATIONS),
        ["cid"],
        cleansing.location_rules()["cid"],
    )


def normalize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each raw country value."""
    return _summarize_rule(
        _read_bronze(spark, folder, LOCATIONS),
        ["country"],
        cleansing.location_rules()["country"],
    )


def resolve_gender_precedence(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the customer dimension's gender for each combination of CRM and ERP values."""
    rule = F.expr(gold.CUSTOMER_COLUMNS["gender"])
    return _summarize_rule(
        enrich_customer_demographics(spark, folder), ["cst_gndr", "gen"], rule
    )


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw customer versions with a non-null id."""
    return versions.drop_null_keys(_read_bronze(spark, folder, CUSTOMERS), "cst_id")


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest raw record for each customer."""
    return cleansing.deduplicate_customers(_read_bronze(spark, folder, CUSTOMERS))


def derive_validity_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw product versions with their derived end dates."""
    return cleansing.with_product_validity(_read_bronze(spark, folder, PRODUCTS))


def current_version_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current product versions from silver."""
    return versions.filter_current_versions(
        open_layers(spark, folder).silver(PRODUCTS), "prd_end_dt"
    )


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Select the fact columns that come directly from silver, aliased to their business names."""
    column_mapping = {
        name: source
        for name, source in gold.FACT_COLUMNS.items()
        if source in SALES.columns
    }
    return (
        open_layers(spark, folder)
        .silver(SALES)
        .selectExpr(*gold.build_select_list(column_mapping))
    )


def enrich_customer_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Join silver customers to every matching ERP birth date and gender."""
    layers = open_layers(spark, folder)
    return gold.enrich(
        layers.silver(CUSTOMERS), "cst_key", layers.star.erp_lookup(DEMOGRAPHICS)
    )


def enrich_customer_location(spark: SparkSession, folder: str) -> DataFrame:
    """Join silver customers to every matching ERP country."""
    layers = open_layers(spark, folder)
    return gold.enrich(
        layers.silver(CUSTOMERS), "cst_key", layers.star.erp_lookup(LOCATIONS)
    )


def enrich_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Join silver product versions to their category labels."""
    layers = open_layers(spark, folder)
    return gold.enrich(
        layers.silver(PRODUCTS), "prd_cat_id", layers.star.erp_lookup(CATEGORIES)
    )


def lookup_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Join silver order lines to the surrogate key of every current product with a matching product number."""
    star = open_layers(spark, folder).star
    return gold.enrich(star.lines, "sls_prd_key", star.product_lookup(["product_key"]))


def lookup_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Join silver order lines to every matching customer surrogate key."""
    star = open_layers(spark, folder).star
    return (
        star.customer_lookup(["customer_key"])
        .join(star.lines)
        .select(*SALES.columns, "customer_key")
    )


def surrogate_key_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer id for each surrogate key."""
    return open_layers(spark, folder).star.customers.select(
        "customer_key", "customer_id"
    )


def surrogate_key_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start date and product number for each surrogate key."""
    return open_layers(spark, folder).star.products.select(
        "product_key", "start_date", "product_number"
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and null raw customer ids, which cleansing will deduplicate or drop."""
    return checks.find_duplicate_keys(
        _read_bronze(spark, folder, CUSTOMERS), "cst_id", flag_null=True
    )


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count silver product versions by category and product line."""
    return checks.count_by_values(
        open_layers(spark, folder).silver(PRODUCTS), ["prd_cat_id", "prd_line"]
    )


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Add row numbers to the silver locations, ordered by country and then customer number, nulls first."""
    return with_row_number(
        open_layers(spark, folder).silver(LOCATIONS),
        ["country", "cid"],
        "sort_position",
    )


def audit_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Add the load timestamp to the raw locations."""
    return cleansing.with_load_timestamp(
        _read_bronze(spark, folder, LOCATIONS), run_time(spark)
    )


def typed_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Create the typed bronze product table, load it from the Parquet extract instead of CSV, and read it back."""
    return _extract_to_bronze(spark, folder, PRODUCTS)


def full_refresh_write(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the bronze order line table with the Parquet extract and read it back."""
    return _extract_to_bronze(spark, folder, SALES)


def _read_bronze(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return open_layers(spark, folder).bronze(feed)


def _summarize_rule(
    rows: DataFrame, input_cols: Sequence[str], rule: Column
) -> DataFrame:
    return rows.groupBy(*input_cols).agg(
        rule.alias("result"), F.expr("count(*) AS row_count")
    )


def _summarize_demographics_rule(
    spark: SparkSession, folder: str, column: str
) -> DataFrame:
    layers = open_layers(spark, folder)
    return _summarize_rule(
        layers.bronze(DEMOGRAPHICS),
        [column],
        cleansing.demographics_rules(layers.run_date)[column],
    )


def _extract_to_bronze(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = open_warehouse(spark)
    warehouse.declare(BRONZE, feed.name, feed.columns)
    warehouse.replace(BRONZE, feed.name, Extracts(spark, folder).feed(feed))
    return warehouse.read(BRONZE, feed.name)
