"""Cleansing rules that transform raw feed rows into silver rows.

Each feed has a mapping of column rules and a function that applies it. All rules in a mapping read the raw values, and
columns outside the feed's schema pass through, so batch loads, merges and streams share the same functions.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart import feeds
from stratamart.feeds import (
    FILE_ID,
    LOAD_TIMESTAMP_COLUMN,
    PRODUCTS,
    SALES_DATES,
    SALES_MEASURES,
    Feed,
)
from stratamart.functions.amounts import repair_amount, repair_price
from stratamart.functions.dates import (
    date_from_int,
    null_if_after,
    timestamp_ntz_literal,
)
from stratamart.functions.text import (
    decode,
    loose_key,
    match_key,
    remove_text,
    strip_prefix,
)
from stratamart.operators.ordering import SortOrder
from stratamart.operators.versions import (
    drop_null_keys,
    first_per_key,
    with_validity_end,
)

# Upper-case source system codes mapped to their labels. Any other code becomes N/A.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"M": "Male", "F": "Female"}
ERP_GENDERS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "USA": "USA",
    "US": "USA",
    "UNITED STATES": "USA",
    "DE": "Germany",
    "GERMANY": "Germany",
    "FRANCE": "France",
    "CANADA": "Canada",
    "UNITED KINGDOM": "UK",
    "AUSTRALIA": "Australia",
}

# Prefix on customer numbers in the ERP demographics feed.
ERP_ID_PREFIX = "NAS"

# Raw columns, sorted ascending, that break ties between customer versions with the same create date.
CUSTOMER_TIEBREAKERS = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)

Rules = dict[str, Column]


def customer_rules() -> Rules:
    """Return rules that trim names and decode marital status and gender."""
    return {
        "cst_firstname": F.trim("cst_firstname"),
        "cst_lastname": F.trim("cst_lastname"),
        "cst_marital_status": decode(match_key("cst_marital_status"), MARITAL_STATUSES),
        "cst_gndr": decode(match_key("cst_gndr"), CRM_GENDERS),
    }


def product_rules() -> Rules:
    """Return rules that split the product key, default null costs to 0, decode the line and cast the start date.

    A key like ``FW-SN-G0-7000`` splits into category ``FW_SN`` and product number ``G0-7000``.
    """
    return {
        "prd_cat_id": F.translate(F.substring("prd_key", 1, 5), "-", "_"),
        "prd_key": F.substr("prd_key", F.lit(7)),
        "prd_cost": F.zeroifnull("prd_cost"),
        "prd_line": decode(loose_key("prd_line"), PRODUCT_LINES),
        "prd_start_dt": F.to_date("prd_start_dt"),
    }


def sales_rules() -> Rules:
    """Return rules that parse integer dates and repair the amount and price from each other."""
    return {
        **{column: date_from_int(column) for column in SALES_DATES},
        "sls_sales": repair_amount(*SALES_MEASURES),
        "sls_price": repair_price(*SALES_MEASURES),
    }


def demographics_rules(run_date: date) -> Rules:
    """Return rules that convert the id to a CRM customer number, null future birth dates and standardise gender."""
    return {
        "cid": strip_prefix("cid", ERP_ID_PREFIX),
        "bdate": null_if_after("bdate", run_date),
        "gen": decode(loose_key("gen"), ERP_GENDERS),
    }


def location_rules() -> Rules:
    """Return rules that convert the id to a CRM customer number and standardise country names."""
    return {
        "cid": remove_text("cid", "-"),
        "country": decode(loose_key("country"), COUNTRIES),
    }


def customer_dedup_order(*priority_tiebreakers: Column) -> SortOrder:
    """Return the sort order for deduplicating raw customers. It covers every column, so the result is deterministic."""
    return [
        F.desc_nulls_last("cst_create_date"),
        *priority_tiebreakers,
        *CUSTOMER_TIEBREAKERS,
    ]


def deduplicate_customers(raw_df: DataFrame) -> DataFrame:
    """Return the latest raw record for each non-null customer id."""
    return first_per_key(
        drop_null_keys(raw_df, "cst_id"),
        ["cst_id"],
        [*customer_dedup_order(), *_get_lineage_tiebreakers(raw_df)],
    )


def with_product_validity(raw_df: DataFrame) -> DataFrame:
    """Recompute the unreliable raw end date. Versions are grouped by the full raw key, including the category."""
    tiebreakers = [
        name for name in PRODUCTS.columns if name != "prd_start_dt"
    ] + _get_lineage_tiebreakers(raw_df)
    return with_validity_end(
        raw_df, match_key("prd_key"), "prd_start_dt", tiebreakers, "prd_end_dt"
    )


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Return one cleansed row per customer id."""
    return deduplicate_customers(raw_df).withColumns(customer_rules())


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Cleanse every product version and recompute its validity period."""
    extra_cols = [name for name in raw_df.columns if name not in PRODUCTS.columns]
    return (
        with_product_validity(raw_df)
        .withColumns(product_rules())
        .select(*PRODUCTS.cleansed_columns, *extra_cols)
    )


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Cleanse every order line. Requires no shuffle."""
    return raw_df.withColumns(sales_rules())


def clean_feed(feed: Feed, raw_df: DataFrame, run_date: date) -> DataFrame:
    """Return the silver rows for any feed, without the load timestamp."""
    match feed:
        case feeds.CUSTOMERS:
            return clean_customers(raw_df)
        case feeds.PRODUCTS:
            return clean_products(raw_df)
        case feeds.SALES:
            return clean_sales(raw_df)
        case feeds.DEMOGRAPHICS:
            return raw_df.withColumns(demographics_rules(run_date))
        case feeds.LOCATIONS:
            return raw_df.withColumns(location_rules())
        case feeds.CATEGORIES:
            return raw_df
    raise ValueError(f"There are no cleansing rules for {feed.name}")


def with_load_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the load timestamp column, set to ``run_time``."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, timestamp_ntz_literal(run_time))


def _get_lineage_tiebreakers(raw_df: DataFrame) -> list[str]:
    """Return the file id column, if present, so otherwise identical rows sort with the earliest file first."""
    return [FILE_ID] if FILE_ID in raw_df.columns else []
