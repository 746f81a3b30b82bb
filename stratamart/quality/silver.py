"""Single-table data quality checks for silver. Each check returns its violations, so an empty result is a pass."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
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
from stratamart.functions.amounts import is_inconsistent
from stratamart.functions.text import NOT_AVAILABLE, has_leading_space, has_outer_space
from stratamart.operators.checks import (
    find_duplicate_keys,
    is_allowed_value,
    check_value_domain,
)
from stratamart.operators.joins import union_with_label
from stratamart.plans.cleansing import (
    COUNTRIES,
    ERP_GENDERS,
    MARITAL_STATUSES,
    PRODUCT_LINES,
)
from stratamart.plans.layers import Layers

EARLIEST_BIRTH_DATE = date(1924, 1, 1)

# Categorical silver columns, mapped to their feed and allowed values.
DOMAINS: dict[str, tuple[Feed, set[str]]] = {
    "cst_marital_status": (CUSTOMERS, {*MARITAL_STATUSES.values(), NOT_AVAILABLE}),
    "prd_line": (PRODUCTS, {*PRODUCT_LINES.values(), NOT_AVAILABLE}),
    "gen": (DEMOGRAPHICS, {*ERP_GENDERS.values(), NOT_AVAILABLE}),
    "country": (LOCATIONS, {*COUNTRIES.values(), NOT_AVAILABLE}),
    "maintenance": (CATEGORIES, {"Yes", "No"}),
}

# String columns that cleansing passes through unchanged.
UNTRIMMED_COLUMNS: dict[Feed, Sequence[str]] = {
    CUSTOMERS: ["cst_key"],
    PRODUCTS: ["prd_nm"],
    CATEGORIES: ["cat", "subcat", "maintenance"],
}


def has_invalid_date_order() -> Column:
    """Return whether a line's order date is after its ship date or due date. Null dates are not violations."""
    return F.expr("(sls_order_dt > least(sls_ship_dt, sls_due_dt)) IS TRUE")


def has_inconsistent_amount() -> Column:
    """Return whether an order line's amount, quantity and price are still inconsistent after cleansing."""
    return is_inconsistent(*SALES_MEASURES)


def has_leading_spaces(feed: Feed) -> Column:
    """Return whether any untrimmed column in a silver row has leading spaces that would break matching."""
    return F.array_contains(
        F.array(*(has_leading_space(column) for column in UNTRIMMED_COLUMNS[feed])),
        True,
    )


def is_outside_domain(column: str) -> Column:
    """Return whether a categorical column's value is outside its allowed set."""
    return ~is_allowed_value(column, DOMAINS[column][1])


def has_invalid_cost() -> Column:
    """Return whether a product version's cost is negative or null."""
    return F.expr("prd_cost < 0 OR prd_cost IS NULL")


def has_reversed_validity() -> Column:
    """Return whether a product version ends before it starts, which happens when two versions share a start date."""
    return F.expr("prd_end_dt < prd_start_dt")


def has_implausible_birth_date(run_date: date) -> Column:
    """Return whether a birth date is before ``EARLIEST_BIRTH_DATE`` or after the run date."""
    return ~F.col("bdate").between(EARLIEST_BIRTH_DATE, run_date)


def find_duplicate_customer_ids(layers: Layers) -> DataFrame:
    """Return duplicate or null customer IDs in silver."""
    return find_duplicate_keys(layers.silver(CUSTOMERS), "cst_id", flag_null=True)


def find_duplicate_product_ids(layers: Layers) -> DataFrame:
    """Return duplicate or null product version IDs in silver."""
    return find_duplicate_keys(layers.silver(PRODUCTS), "prd_id", flag_null=True)


def find_duplicate_ids(layers: Layers) -> DataFrame:
    """Return duplicate or null IDs for customers (bronze and silver) and products (silver) in one DataFrame."""

    def union_violations(**violations: DataFrame) -> DataFrame:
        renamed = {
            column: df.withColumnRenamed(column, "id_value")
            for column, df in violations.items()
        }
        return union_with_label("column_name", renamed)

    bronze = union_violations(
        cst_id=find_duplicate_keys(layers.bronze(CUSTOMERS), "cst_id", flag_null=True)
    )
    silver = union_violations(
        cst_id=find_duplicate_customer_ids(layers),
        prd_id=find_duplicate_product_ids(layers),
    )
    return union_with_label("layer", {"bronze": bronze, "silver": silver})


def find_leading_spaces(layers: Layers, feed: Feed) -> DataFrame:
    """Return a feed's silver rows where an untrimmed column has leading spaces that would break matching."""
    return layers.silver(feed).filter(has_leading_spaces(feed))


def find_untrimmed_text(layers: Layers) -> DataFrame:
    """Return values in ``UNTRIMMED_COLUMNS`` with leading or trailing spaces. Leading spaces set ``breaks_match``."""
    values_by_feed = {
        feed.name: layers.silver(feed).unpivot(
            [], list(columns), "column_name", "found_value"
        )
        for feed, columns in UNTRIMMED_COLUMNS.items()
    }
    untrimmed = union_with_label("feed", values_by_feed).filter(
        has_outer_space("found_value")
    )
    return untrimmed.select(
        "column_name",
        "found_value",
        has_leading_space("found_value").alias("breaks_match"),
    )


def profile_domain(layers: Layers, column: str) -> DataFrame:
    """Return each distinct value of a categorical column with its ``row_count`` and ``is_allowed`` flag."""
    feed, allowed_values = DOMAINS[column]
    return check_value_domain(layers.silver(feed), column, sorted(allowed_values))


def profile_all_domains(layers: Layers) -> DataFrame:
    """Run :func:`profile_domain` on every column in ``DOMAINS`` and union the results."""
    profiles = {
        column: profile_domain(layers, column).withColumnRenamed(column, "found_value")
        for column in DOMAINS
    }
    return union_with_label("column_name", profiles)


def find_invalid_costs(layers: Layers) -> DataFrame:
    """Return product versions with a negative or null cost."""
    return (
        layers.silver(PRODUCTS)
        .filter(has_invalid_cost())
        .select("prd_id", "prd_key", "prd_cost")
    )


def find_reversed_validity(layers: Layers) -> DataFrame:
    """Return product versions that end before they start, which happens when two versions share a start date."""
    return layers.silver(PRODUCTS).filter(has_reversed_validity())


def late_orders(layers: Layers) -> DataFrame:
    """Return order lines whose order date is after their ship date or due date."""
    return layers.silver(SALES).filter(has_invalid_date_order())


def find_inconsistent_amounts(layers: Layers) -> DataFrame:
    """Return the distinct combinations of amount, quantity and price that cleansing could not correct."""
    return (
        layers.silver(SALES)
        .filter(has_inconsistent_amount())
        .select(*SALES_MEASURES)
        .distinct()
    )


def find_implausible_birth_dates(layers: Layers) -> DataFrame:
    """Return birth dates before ``EARLIEST_BIRTH_DATE`` or after the run date, each with its ``row_count``."""
    implausible = layers.silver(DEMOGRAPHICS).filter(
        has_implausible_birth_date(layers.run_date)
    )
    return implausible.groupBy("bdate").agg(F.expr("count(*) AS row_count"))
