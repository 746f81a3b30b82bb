"""Check each report against hand-calculated values for a small sample dataset. All customer data is synthetic."""

from datetime import date, datetime

import pytest

from stratamart.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from stratamart.queries import analytics
from tests.support import make_row, rows, write_extracts

JAN_23 = date(2023, 1, 1)
JAN_24 = date(2024, 1, 1)
FEB_24 = date(2024, 2, 1)
FIRST_DAY = date(2023, 1, 10)
SECOND_DAY = date(2024, 1, 30)
THIRD_DAY = date(2024, 2, 2)

SAMPLE_TABLES = {
    CUSTOMERS.name: [
        (1, "K1", "Ana", "Berg", "S", "F", date(2020, 1, 1)),
        (2, "K2", "Bo", "Lund", "M", "M", date(2020, 1, 1)),
        (3, "K3", "Ane", "Berg", None, None, date(2021, 1, 1)),
        (3, "k2 ", "Ane", "Old", "M", None, date(2020, 1, 1)),
    ],
    DEMOGRAPHICS.name: [("K1", date(1993, 6, 1), None), ("K3", date(1993, 6, 1), None)],
    LOCATIONS.name: [("K1", "DE"), ("K2", "DE")],
    # The tent's cost rises from 6 to 8 in 2024. The boot has a single version, and the cap has no sales.
    PRODUCTS.name: [
        (1, "AA-BB-TENT", "Tent", 6, "M", datetime(2020, 1, 1), None),
        (2, "AA-BB-TENT", "Tent", 8, "M", datetime(2024, 1, 1), None),
        (3, "AA-BB-BOOT", "Boot", 1, "R", datetime(2023, 6, 1), None),
        (4, "AA-BB-CAP", "Cap", 1, "R", datetime(2024, 6, 1), None),
    ],
    CATEGORIES.name: [("AA_BB", "Gear", "Camping", "No")],
    SALES.name: [
        ("O1", "TENT", 1, 20230110, 20230112, 20230120, 20, 2, 10),
        ("O1", "BOOT", 1, 20230110, 20230116, 20230115, 5, 1, 5),
        ("O2", "TENT", 1, 20240130, 20240202, 20240210, 50, 5, 10),
        ("O3", "TENT", 2, 20240202, None, None, 10, 1, 10),
        ("O4", "ROPE", 9, 20240202, 20240202, None, 15, 3, 5),
    ],
}

EXPECTED_REPORTS = {
    analytics.report_key_metrics: [
        (2023, 1, 1, 2, 1, 25, 4 + 4, 25),
        (2024, 3, 2, 1, 1, 75, 10 + 2, 25),
    ],
    analytics.report_sales_monthly: [
        (JAN_23, 1, 1, 3, 25, 25, None, None),
        (JAN_24, 1, 1, 5, 50, 50, None, 2),
        (FEB_24, 2, 2, 4, 25, 75, -25, None),
    ],
    analytics.sales_by_demographics: [
        ("Germany", "Female", "Single", 20, 1, 2, 25, 25 / 85),
        ("Germany", "Female", "Single", 30, 1, 1, 50, 50 / 85),
        ("Germany", "Male", "Married", None, 1, 1, 10, 10 / 85),
    ],
    analytics.shipping_lead_times: [
        (None, FEB_24, 1, 0, 0, 0, 0),
        ("Germany", JAN_23, 2, 4, 2, 6, 1),
        ("Germany", JAN_24, 1, 3, 3, 3, 0),
    ],
    analytics.open_order_backlog: [
        (FIRST_DAY, 2, 0, 2, 25),
        (date(2023, 1, 12), 0, 1, 1, 5),
        (date(2023, 1, 16), 0, 1, 0, 0),
        (SECOND_DAY, 1, 0, 1, 50),
        (THIRD_DAY, 2, 2, 1, 10),
    ],
    analytics.report_products: [
        (1, "BOOT", "Boot", "Gear", "Camping", 1, 1, 1, 5, 4, FIRST_DAY, FIRST_DAY, 5),
        (
            2,
            "TENT",
            "Tent",
            "Gear",
            "Camping",
            3,
            2,
            8,
            80,
            16,
            FIRST_DAY,
            THIRD_DAY,
            10,
        ),
        (3, "CAP", "Cap", "Gear", "Camping", 0, 0, 0, 0, 0, None, None, None),
    ],
    analytics.top_products_per_subcategory: [
        ("CAMPING", 2023, 1, 2, "TENT", 20, 0.8),
        ("CAMPING", 2023, 2, 1, "BOOT", 5, 0.2),
        ("CAMPING", 2024, 1, 2, "TENT", 60, 1),
    ],
    analytics.sales_moving_average: [
        ("BOOT", FIRST_DAY, 5, 5 / 7, 5 / 28),
        ("ROPE", THIRD_DAY, 15, 15 / 7, 15 / 28),
        ("TENT", FIRST_DAY, 20, 20 / 7, 20 / 28),
        ("TENT", SECOND_DAY, 50, 50 / 7, 50 / 28),
        ("TENT", THIRD_DAY, 10, 60 / 7, 60 / 28),
    ],
    analytics.product_yearly_performance: [
        ("BOOT", 2023, 5, 5, "equal", None),
        ("ROPE", 2024, 15, 15, "equal", None),
        ("TENT", 2023, 20, 40, "below", None),
        ("TENT", 2024, 60, 40, "above", 40),
    ],
    analytics.product_abc_classes: [
        ("BOOT", 5, 3, 1, "C"),
        ("ROPE", 15, 2, 0.95, "B"),
        ("TENT", 80, 1, 0.8, "A"),
    ],
    analytics.margin_at_historic_cost: [
        ("BOOT", 2023, 1, 1, 0, 0, 0),
        ("ROPE", 2024, 1, 1, 0, 0, 0),
        ("TENT", 2023, 1, 0, 20, 2 * 6, 8),
        ("TENT", 2024, 2, 0, 60, 6 * 8, 12),
    ],
    analytics.report_customers: [
        (1, 1, "Ana", "Berg", "Germany", 2, 2, 8, 75, FIRST_DAY, SECOND_DAY, 337, 37.5),
        (2, 2, "Bo", "Lund", "Germany", 1, 1, 1, 10, THIRD_DAY, THIRD_DAY, 334, 10),
        (3, 3, "Ane", "Berg", None, 0, 0, 0, 0, None, None, None, None),
    ],
    analytics.customer_rfm_scores: [
        (1, 337, 2, 75, 1, 4, 4),
        (2, 334, 1, 10, 2, 1, 1),
        (9, 334, 1, 15, 2, 1, 2),
    ],
    analytics.customer_cohort_retention: [
        (JAN_23, 0, 1, 1, 1, 25),
        (JAN_23, 12, 1, 1, 1, 50),
        (FEB_24, 0, 2, 2, 1, 25),
    ],
    analytics.customer_order_sequence: [
        (1, "O1", FIRST_DAY, 25, 1, None, 25),
        (1, "O2", SECOND_DAY, 50, 2, 385, 75),
        (2, "O3", THIRD_DAY, 10, 1, None, 10),
        (9, "O4", THIRD_DAY, 15, 1, None, 15),
    ],
    analytics.rolling_active_customers: [
        (FIRST_DAY, 1, 1, 1),
        (SECOND_DAY, 1, 1, 1),
        (THIRD_DAY, 2, 3, 3),
    ],
    analytics.customer_duplicate_candidates: [(1, 3, date(1993, 6, 1), 1)],
    analytics.customer_identity_clusters: [(1, 1, 1), (2, 2, 2), (3, 2, 2)],
    analytics.customer_best_record: [
        (1, "K1", "Ana", "Berg", "Single", "Female", date(2020, 1, 1), 0),
        (2, "K2", "Bo", "Lund", "Married", "Male", date(2020, 1, 1), 0),
        (3, "K3", "Ane", "Berg", "Married", "N/A", date(2021, 1, 1), 1),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return str(write_extracts(tmp_path_factory.mktemp("shop"), SAMPLE_TABLES))


@pytest.mark.parametrize("report", EXPECTED_REPORTS, ids=lambda report: report.__name__)
def test_report_matches_expected_values(spark, shop, report):
    assert rows(report(spark, shop)) == EXPECTED_REPORTS[report]


def test_sales_cube_counts_distinct_customers_per_grouping_set(spark, shop):
    assert rows(
        analytics.sales_cube(spark, shop).filter("rollup_mask IN (7, 14, 15)")
    ) == [
        (7, 2023, None, None, None, 2, 3, 25, 1),
        (7, 2024, None, None, None, 3, 9, 75, 2),
        (14, None, None, None, None, 1, 3, 15, 0),
        (14, None, None, None, "Mountain", 3, 8, 80, 2),
        (14, None, None, None, "Road", 1, 1, 5, 1),
        (15, None, None, None, None, 5, 12, 100, 2),
    ]


def test_price_outliers_differ_from_median_by_more_than_factor_of_three(
    spark, tmp_path
):
    lines = [
        make_row(SALES, sls_prd_key="tent", sls_price=price)
        for price in (3, 4, 12, 12, 36, 37)
    ]
    outliers_df = analytics.price_outliers(
        spark, str(write_extracts(tmp_path, {SALES.name: lines}))
    )
    assert rows(outliers_df) == [
        (None, "TENT", None, 3, 12),
        (None, "TENT", None, 37, 12),
    ]
