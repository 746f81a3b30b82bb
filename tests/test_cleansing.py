"""Tests the silver-layer cleansing rules against manually computed values."""

from datetime import date, datetime

import pytest

from stratamart.feeds import (
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_MEASURES,
)
from stratamart.functions.dates import (
    completed_years,
    date_from_int,
    is_impossible_date,
    shift_month,
)
from stratamart.plans.cleansing import (
    clean_feed,
    clean_customers,
    clean_products,
    clean_sales,
    with_load_timestamp,
)
from stratamart.quality.silver import has_inconsistent_amount
from stratamart.sources.scratch import create_literal_df
from tests.support import RUN_TIME, make_raw_df, rows

# Each case is (feed, column, {raw value: expected cleansed value}).
SINGLE_COLUMN_CASES = [
    (
        CUSTOMERS,
        "cst_firstname",
        {" Ana ": "Ana", "\tAna ": "\tAna ", " ": "", None: None},
    ),
    (CUSTOMERS, "cst_key", {" k1 ": " k1 "}),
    (
        CUSTOMERS,
        "cst_marital_status",
        {"s": "Single", "M ": "Married", " S": "N/A", "Single": "N/A", None: "N/A"},
    ),
    (
        CUSTOMERS,
        "cst_gndr",
        {"M": "Male", "f": "Female", " F": "N/A", "Male": "N/A", "": "N/A"},
    ),
    (PRODUCTS, "prd_key", {"AA-BB-XY-1 ": "XY-1 ", "AB": "", None: None}),
    (PRODUCTS, "prd_cost", {None: 0, 0: 0, -5: -5}),
    (
        PRODUCTS,
        "prd_line",
        {
            "R ": "Road",
            " m": "Mountain",
            "S": "Other Sales",
            "T": "Touring",
            "X": "N/A",
        },
    ),
    (
        DEMOGRAPHICS,
        "cid",
        {
            "nasK1": "K1",
            "NASNAS1": "NAS1",
            "NAS": "",
            " NAS1": " NAS1",
            "K1": "K1",
            None: None,
        },
    ),
    (
        DEMOGRAPHICS,
        "bdate",
        {date(2025, 1, 2): None, date(2025, 1, 1): date(2025, 1, 1), None: None},
    ),
    (
        DEMOGRAPHICS,
        "gen",
        {" male ": "Male", "F ": "Female", "FEMALE": "Female", "": "N/A", None: "N/A"},
    ),
    (LOCATIONS, "cid", {"K-00-1": "K001", "K–1": "K–1", None: None}),
    (
        LOCATIONS,
        "country",
        {
            "us": "USA",
            " United States": "USA",
            "DE": "Germany",
            " ": "N/A",
            None: "N/A",
        },
    ),
    (
        LOCATIONS,
        "country",
        {"United Kingdom": "UK", "UK": "N/A", "france": "France", "FR": "N/A"},
    ),
]

# Each case is (raw amount, raw quantity, raw price, repaired amount, repaired price, still inconsistent).
REPAIR_CASES = [
    (50, 2, 25, 50, 25, False),
    (None, 2, 25, 50, 25, False),
    (-50, 2, 25, 50, 25, False),
    (40, 2, 25, 50, 25, False),
    (50, 2, -25, 50, 25, False),
    (50, 2, None, 50, 25, False),
    (7, 2, None, 7, 3, True),
    (-7, 2, None, None, -3, True),
    (None, 2, None, None, None, True),
    (50, 2, 0, 0, 0, True),
    (50, 0, None, 50, None, True),
    (50, 0, 25, 0, 25, True),
    (50, None, 25, 50, 25, True),
    (50, -2, 25, -50, 25, True),
    (1, 2**31 - 1, -(2**31), (2**31 - 1) * 2**31, 2**31, False),
    (-(2**31), -1, None, None, 2**31, True),
]


@pytest.mark.parametrize(
    ("feed", "column", "expected"),
    SINGLE_COLUMN_CASES,
    ids=lambda value: getattr(value, "name", None),
)
def test_single_column_cleansing_rules(spark, feed, column, expected):
    records = [
        {column: raw_value} | ({"cst_id": n} if feed is CUSTOMERS else {})
        for n, raw_value in enumerate(expected)
    ]
    raw_df = make_raw_df(spark, feed, *records).selectExpr("*", f"{column} AS before")
    assert (
        dict(rows(clean_feed(feed, raw_df, RUN_TIME.date()).select("before", column)))
        == expected
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cleansed_output_matches_silver_schema(spark, feed):
    silver_df = with_load_timestamp(
        clean_feed(feed, make_raw_df(spark, feed), RUN_TIME.date()), RUN_TIME
    )
    assert silver_df.dtypes == list(feed.silver_columns.items())


def test_amount_and_price_are_repaired_from_raw_values(spark):
    raw_df = make_raw_df(
        spark,
        SALES,
        *(dict(zip(SALES_MEASURES, case[:3], strict=True)) for case in REPAIR_CASES),
    )
    repaired_df = clean_sales(
        raw_df.selectExpr("*", f"struct({', '.join(SALES_MEASURES)}) AS raw")
    )
    assert rows(
        repaired_df.select(
            "raw.*", "sls_sales", "sls_price", has_inconsistent_amount()
        ).collect()
    ) == rows(REPAIR_CASES)


@pytest.mark.parametrize("ansi", [True, False])
def test_integer_date_parsing_matches_python_dates(spark, ansi):
    def parse_date(value):
        try:
            return (
                date(value // 10000, value // 100 % 100, value % 100)
                if len(str(value)) == 8
                else None
            )
        except ValueError:
            return None

    date_ints = [
        year * 10000 + mmdd
        for year in (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999)
        for mmdd in range(1400)
    ]
    date_ints += [0, -1, -1234567, -20230101, 20239999, 202301011, -(2**31), 2**31 - 1]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    parsed_df = create_literal_df(session, zip(date_ints), "n int").select(
        "n", date_from_int("n"), is_impossible_date("n")
    )
    assert rows(parsed_df) == rows(
        (n, parse_date(n), len(str(n)) == 8 and not parse_date(n)) for n in date_ints
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    birth_date = date(2000, 2, 29)
    expected_ages = {
        date(2000, 2, 28): None,
        birth_date: 0,
        date(2010, 2, 28): 9,
        date(2010, 3, 1): 10,
        date(2020, 2, 29): 20,
    }
    dates_df = create_literal_df(
        spark, [(birth_date, day) for day in expected_ages], "born date, day date"
    )
    assert (
        dict(rows(dates_df.select("day", completed_years("born", "day"))))
        == expected_ages
    )


def test_shift_month_crosses_year_boundaries():
    assert shift_month(date(2025, 1, 31), -36) == date(2022, 1, 1)
    assert shift_month(date(2024, 12, 5), 1) == date(2025, 1, 1)


def test_customer_deduplication_keeps_latest_record_and_breaks_ties_on_raw_values(
    spark,
):
    raw_df = make_raw_df(
        spark,
        CUSTOMERS,
        {"cst_id": 1, "cst_firstname": "undated"},
        {"cst_id": 1, "cst_firstname": "old", "cst_create_date": date(2020, 1, 1)},
        {"cst_id": 1, "cst_firstname": "new", "cst_create_date": date(2020, 2, 1)},
        {"cst_id": 2, "cst_firstname": "a"},
        {"cst_id": 2, "cst_firstname": " z"},
        {"cst_firstname": "without id"},
    )
    assert rows(clean_customers(raw_df).select("cst_id", "cst_firstname")) == [
        (1, "new"),
        (2, "z"),
    ]


def test_product_end_date_is_derived_per_full_raw_key_and_ignores_raw_end_date(spark):
    raw_df = make_raw_df(
        spark,
        PRODUCTS,
        {"prd_id": 1, "prd_key": "AA-BB-X", "prd_start_dt": datetime(2019, 3, 1)},
        {"prd_id": 2, "prd_key": "aa-bb-x ", "prd_start_dt": datetime(2020, 3, 1)},
        {
            "prd_id": 3,
            "prd_key": "AA-BB-X",
            "prd_start_dt": datetime(2020, 3, 1),
            "prd_end_dt": datetime(2020, 4, 1),
        },
        {"prd_id": 4, "prd_key": "CC-DD-X", "prd_start_dt": datetime(2018, 1, 1)},
    )
    assert rows(
        clean_products(raw_df).select("prd_id", "prd_cat_id", "prd_end_dt")
    ) == [
        (1, "AA_BB", date(2020, 2, 29)),
        (2, "aa_bb", date(2020, 2, 29)),
        (3, "AA_BB", None),
        (4, "CC_DD", None),
    ]
