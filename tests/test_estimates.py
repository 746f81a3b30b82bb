"""Tests for approximate and non-deterministic queries against their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from stratamart.queries import analytics, checks, plain_sql
from tests.awkward import generate_edge_case_tables
from tests.support import query_duckdb, rows, write_extracts


@pytest.fixture(scope="module", params=["shared", "awkward"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def folder(tables, data_dir, tmp_path_factory):
    if tables == "shared":
        return data_dir / "sf0.1"
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture
def session(tables, spark, strained):
    return spark if tables == "shared" else strained


def lines(folder, *columns):
    not_null_filter = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    sql = f"SELECT {', '.join(columns)} FROM ({plain_sql.statement('named_lines')}) WHERE {not_null_filter}"
    return list(zip(*query_duckdb(folder, sql).to_pydict().values(), strict=True))


def test_approx_distinct_buyers_is_within_five_percent(session, folder):
    purchases = lines(folder, "order_date", "customer_id")
    first_day = min(purchases)[0]
    buyers_by_period = defaultdict(list)
    for day, customer_id in purchases:
        period_starts = {
            "day": day,
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
            "all": first_day,
        }
        for period in period_starts.items():
            buyers_by_period[period].append(customer_id)
    actual = rows(analytics.approx_distinct_buyers(session, str(folder)))
    assert [row[:3] for row in actual] == rows(
        (*period, len(ids)) for period, ids in buyers_by_period.items()
    )
    for grain, start, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(buyers_by_period[grain, start])), rel=0.05, abs=2
        )


def test_order_value_quantile_rank_error_is_within_half_a_percent(session, folder):
    lines_by_order = defaultdict(list)
    values_by_month = defaultdict(list)
    for order, *line in lines(folder, "order_number", "order_date", "sales_amount"):
        lines_by_order[order].append(line)
    for order in lines_by_order.values():
        bisect.insort(
            values_by_month[min(order)[0].replace(day=1)],
            sum(amount for _, amount in order),
        )
    actual = rows(analytics.approx_order_value_quantiles(session, str(folder)))
    assert [row[:3] for row in actual] == rows(
        (m, p, len(values_by_month[m]))
        for m in values_by_month
        for p in (25, 50, 75, 90, 99)
    )
    for month, percentile, count, estimate in actual:
        rank = math.ceil(percentile * count / 100)
        tolerance = math.ceil(count / 200)
        assert (
            estimate
            in values_by_month[month][max(rank - tolerance - 1, 0) : rank + tolerance]
        )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_a_percent(
    session, folder
):
    row_count = query_duckdb(folder, "SELECT count(*) FROM crm_sales_details")[0][
        0
    ].as_py()
    key_counts = Counter(
        ("sls_cust_id", str(key)) for (key,) in lines(folder, "customer_id")
    )
    key_counts += Counter(
        ("sls_prd_key", key) for (key,) in lines(folder, "product_number")
    )
    actual = rows(analytics.approx_hot_keys(session, str(folder)))
    assert (
        {row[:2] for row in actual}
        >= {key for key, count in key_counts.items() if count >= row_count / 100}
        != set()
    )
    for column, key, estimate, total_rows in actual:
        assert total_rows == row_count
        assert key_counts[column, key] >= row_count / 200
        assert abs(estimate - key_counts[column, key]) <= row_count / 400


def test_sorted_sales_match_silver_rows_in_descending_quantity_order(session, folder):
    actual = (
        checks.sort_sales_by_quantity(session, str(folder))
        .toArrow()
        .sort_by("sort_position")
    )
    silver = query_duckdb(
        folder, plain_sql.statement("silver_crm_sales_details")
    ).drop_columns("dwh_create_date")
    sort_keys = [(name, "ascending") for name in silver.column_names]
    assert actual["sort_position"].to_pylist() == list(range(1, silver.num_rows + 1))
    assert (
        actual["sls_quantity"]
        == silver.sort_by([("sls_quantity", "descending")])["sls_quantity"]
    )
    assert (
        actual.drop_columns("sort_position").sort_by(sort_keys).columns
        == silver.sort_by(sort_keys).columns
    )
