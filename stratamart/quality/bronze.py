"""Data quality checks on raw feeds, covering issues that cleansing would mask."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import (
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
)
from stratamart.functions.text import NOT_AVAILABLE
from stratamart.operators.checks import profile_columns
from stratamart.operators.joins import union_with_label
from stratamart.plans import cleansing
from stratamart.plans.layers import Layers

# Inclusive bounds for a plausible raw yyyyMMdd sales date.
EARLIEST_RAW_DATE = 19000101
LATEST_RAW_DATE = 20500101


def is_out_of_range(column: str) -> Column:
    """Return whether a raw date is non-null and outside the plausible range."""
    return ~F.col(column).between(EARLIEST_RAW_DATE, LATEST_RAW_DATE)


def find_out_of_range_raw_dates(
    layers: Layers, columns: Sequence[str] = SALES_DATES
) -> DataFrame:
    """Return one row per order line and out-of-range date column. The missing-date sentinel 0 is reported as null."""
    invalid_lines = layers.bronze(SALES).filter(
        reduce(or_, map(is_out_of_range, columns))
    )
    dates = invalid_lines.unpivot(
        "sls_ord_num", list(columns), "column_name", "raw_value"
    )
    return dates.filter(is_out_of_range("raw_value")).withColumn(
        "raw_value", F.nullifzero("raw_value")
    )


def find_unmapped_codes(layers: Layers) -> DataFrame:
    """Return the raw codes that cleansing maps to N/A, with their ``row_count`` and share of the table's rows."""
    customer_rules = cleansing.customer_rules()
    categorical_columns = {
        "cst_marital_status": (CUSTOMERS, customer_rules),
        "cst_gndr": (CUSTOMERS, customer_rules),
        "prd_line": (PRODUCTS, cleansing.product_rules()),
        "gen": (DEMOGRAPHICS, cleansing.demographics_rules(layers.run_date)),
        "country": (LOCATIONS, cleansing.location_rules()),
    }
    unmapped, all_rows = {}, {}
    for column, (feed, rules) in categorical_columns.items():
        raw = layers.bronze(feed)
        unmapped[column] = raw.filter(rules[column] == NOT_AVAILABLE).selectExpr(
            f"{column} AS raw_value"
        )
        all_rows[column] = raw.select()
    counts = (
        union_with_label("column_name", unmapped)
        .groupBy("column_name", "raw_value")
        .count()
    )
    column_totals = (
        union_with_label("column_name", all_rows)
        .groupBy("column_name")
        .agg(F.expr("count(*) AS of_all"))
    )
    return counts.join(F.broadcast(column_totals), "column_name").selectExpr(
        "column_name", "raw_value", "count AS row_count", "count / of_all AS row_share"
    )


def profile_feeds(layers: Layers) -> DataFrame:
    """Run :func:`profile_columns` on all six raw feeds."""
    return profile_columns({feed.name: layers.bronze(feed) for feed in FEEDS})


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Compare each file's ``header`` with the schema of its ``feed``. The other input columns identify the file.

    Loads map columns by position and ignore the header, so a swapped or renamed column would go undetected. ``verdict``
    is match, reordered, different or missing. The comparison ignores case, surrounding spaces and a byte order mark.
    """
    expected_sql = ", ".join(
        f"'{feed.name}', split('{','.join(feed.columns).upper()}', ',')"
        for feed in FEEDS
    )
    actual_sql = r"transform(split(regexp_replace(header, r'\A\x{FEFF}', ''), ','), name -> upper(trim(name)))"
    return headers.selectExpr(
        "*", f"{actual_sql} AS found", f"map({expected_sql})[feed] AS expected"
    ).selectExpr(
        *(name for name in headers.columns if name != "header"),
        "array_size(found) AS field_count",
        """CASE WHEN found IS NULL THEN 'missing'
                WHEN found = expected THEN 'match'
                WHEN sort_array(found) = sort_array(expected) THEN 'reordered'
                ELSE 'different' END AS verdict""",
        "int(nullifzero(array_position(zip_with(found, expected, (a, b) -> a <=> b), false))) AS first_mismatch",
    )
