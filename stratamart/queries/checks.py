"""Data quality queries that run the check suites or return the results of individual checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.feeds import CATEGORIES, CUSTOMERS, PRODUCTS, SALES, SALES_MEASURES
from stratamart.operators.checks import find_duplicate_keys
from stratamart.operators.joins import union_with_label
from stratamart.operators.ordering import with_row_number
from stratamart.quality import bronze, links, sales, silver, suites
from stratamart.queries.context import open_layers, open_warehouse
from stratamart.sources.extracts import Extracts
from stratamart.sources.line_archive import read_archived_headers
from stratamart.sources.warehouse import AUDIT


def qa_silver_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sixteen silver checks and record the results."""
    layers = open_layers(spark, folder)
    results = suites.record_results(
        open_warehouse(spark), suites.silver_suite(layers), layers.run_time
    )
    return results.drop("rows_checked")


def qa_gold_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run and record the three star schema checks. For a warehouse, check its views and any snapshot."""
    layers = open_layers(spark, folder)
    return suites.record_results(
        open_warehouse(spark), suites.gold_suite(layers), layers.run_time
    )


def qa_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver and gold suites and record the results."""
    return suites.run_all_checks(
        open_warehouse(spark), open_layers(spark, folder)
    ).drop("rows_checked")


def qa_feed_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each archived file's header matches the columns its fields are mapped to."""
    return bronze.detect_header_drift(
        read_archived_headers(Extracts(spark, folder).line_archive())
    )


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness, distinct values and string lengths of every raw column."""
    return bronze.profile_feeds(open_layers(spark, folder))


def qa_unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw codes that are missing from the mappings."""
    return bronze.find_unmapped_codes(open_layers(spark, folder))


def qa_raw_dates_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw order, ship and due dates outside the plausible range."""
    return bronze.find_out_of_range_raw_dates(open_layers(spark, folder))


def qa_raw_due_date_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw due dates outside the plausible range."""
    violations = bronze.find_out_of_range_raw_dates(
        open_layers(spark, folder), ["sls_due_dt"]
    )
    return violations.selectExpr("raw_value AS sls_due_dt")


def qa_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and null customer and product ids, before and after cleansing."""
    return silver.find_duplicate_ids(open_layers(spark, folder))


def qa_customer_id_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and null customer ids in silver."""
    return silver.find_duplicate_customer_ids(open_layers(spark, folder))


def qa_product_id_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and null product version ids in silver."""
    return silver.find_duplicate_product_ids(open_layers(spark, folder))


def qa_untrimmed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Find silver keys, names and category labels with leading or trailing spaces."""
    return silver.find_untrimmed_text(open_layers(spark, folder))


def qa_customer_key_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer numbers with leading spaces, which break joins to the ERP data."""
    return silver.find_leading_spaces(open_layers(spark, folder), CUSTOMERS).select(
        "cst_key"
    )


def qa_product_name_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Find product names with leading spaces."""
    return silver.find_leading_spaces(open_layers(spark, folder), PRODUCTS).select(
        "prd_nm"
    )


def qa_category_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return category rows, including ids, whose labels have leading spaces that break grouping."""
    return silver.find_leading_spaces(open_layers(spark, folder), CATEGORIES)


def qa_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the five coded silver columns, flagging whether each value is in its allowed domain."""
    return silver.profile_all_domains(open_layers(spark, folder))


def qa_marital_status_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the marital status values in silver."""
    return silver.profile_domain(open_layers(spark, folder), "cst_marital_status")


def qa_product_line_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the product line values in silver."""
    return silver.profile_domain(open_layers(spark, folder), "prd_line")


def qa_gender_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the ERP gender values in silver."""
    return silver.profile_domain(open_layers(spark, folder), "gen")


def qa_country_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the country values in silver, sorted by country."""
    return silver.profile_domain(open_layers(spark, folder), "country").orderBy(
        "country"
    )


def qa_product_cost_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions with a negative or missing cost."""
    return silver.find_invalid_costs(open_layers(spark, folder))


def qa_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions whose derived end date is before their start date."""
    return silver.find_reversed_validity(open_layers(spark, folder))


def qa_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines whose order date is after their ship or due date."""
    return silver.late_orders(open_layers(spark, folder))


def qa_sales_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Find amount, quantity and price combinations that are invalid after repair, numbered in ascending order."""
    return with_row_number(
        silver.find_inconsistent_amounts(open_layers(spark, folder)),
        SALES_MEASURES,
        "sort_position",
    )


def sort_sales_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Number all cleansed order lines by descending quantity so that outliers come first."""
    return with_row_number(
        open_layers(spark, folder).silver(SALES),
        [F.desc_nulls_last("sls_quantity")],
        "sort_position",
    )


def qa_birthdate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find implausible birth dates that remain in silver."""
    return silver.find_implausible_birth_dates(open_layers(spark, folder))


def qa_repeated_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that list a product more than once, as exact duplicates or conflicting lines."""
    return sales.find_duplicate_lines(open_layers(spark, folder))


def qa_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose lines have conflicting customers or order dates."""
    return sales.find_order_conflicts(open_layers(spark, folder))


def sales_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an audit of every order line date, amount and price changed by cleansing."""
    return open_warehouse(spark).store(
        AUDIT, "sales_repairs", sales.audit_repairs(open_layers(spark, folder))
    )


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid order lines separately, and return the invalid ones with their rejection reasons."""
    _, invalid_lines = sales.quarantine_sales(
        open_warehouse(spark), open_layers(spark, folder)
    )
    return invalid_lines


def qa_dim_customer_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate surrogate keys in the customer dimension. For a warehouse, check its view and any snapshot."""
    stores = open_layers(spark, folder).gold_stores().items()
    return union_with_label(
        "store_name",
        {
            name: find_duplicate_keys(star.customers, "customer_key")
            for name, star in stores
        },
    )


def qa_dim_product_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate surrogate keys in the product dimension. For a warehouse, check its view and any snapshot."""
    stores = open_layers(spark, folder).gold_stores().items()
    return union_with_label(
        "store_name",
        {
            name: find_duplicate_keys(star.products, "product_key")
            for name, star in stores
        },
    )


def qa_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact rows missing a customer or product, with the attributes of any dimension that does match."""
    star = next(iter(open_layers(spark, folder).gold_stores().values()))
    return links.fact_orphans(
        star.fact, customer_key=star.customers, product_key=star.products
    )


def qa_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate lookup keys and the join fan-out they cause in the star schema."""
    return links.join_fanout(open_layers(spark, folder))


def qa_source_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer and category keys that exist in only one source system."""
    return links.key_coverage(open_layers(spark, folder))


def qa_gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose gender differs between the CRM and the ERP."""
    return links.gender_conflicts(open_layers(spark, folder))


def qa_layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly line counts and amounts across bronze, silver and gold."""
    return links.layer_reconciliation(open_layers(spark, folder))
