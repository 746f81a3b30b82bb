"""Tests for the physical query plan properties that the library relies on at scale."""

import re

import pytest

from stratamart.feeds import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES
from stratamart.quality import bronze, silver
from stratamart.queries.context import WAREHOUSE_SETTING, open_layers
from stratamart.queries.loads import view_publish
from stratamart.reports import customers, products, sales

# The JVM does not JIT-compile methods larger than this many bytes, so they run ten times slower.
JIT_METHOD_LIMIT = 8000


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return open_layers(session, str(data_dir / "sf0.001"))


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "feed", [SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES], ids=lambda feed: feed.name
)
def test_row_wise_cleansing_does_not_shuffle(layers, plan, feed):
    assert "Exchange" not in plan(layers.silver(feed))


def test_customer_deduplication_pushes_down_filter_and_limits_groups_before_shuffle(
    layers, plan
):
    plan_text = plan(layers.silver(CUSTOMERS))
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan_text
    assert plan_text.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan_text, re.DOTALL)


def test_fact_broadcasts_small_dimensions_without_shuffle(layers, plan):
    plan_text = plan(layers.star.fact)
    assert plan_text.count("BroadcastHashJoin") == 2
    assert not re.search(r"\bExchange", plan_text)


def test_report_prunes_unused_columns(layers, plan):
    assert "ReadSchema: struct<sls_cust_id:bigint,sls_order_dt:int>" in plan(
        customers.count_rolling_active_customers(layers)
    )


def test_raw_date_check_pushes_down_filter(layers, plan):
    assert "LessThan(sls_due_dt,19000101)" in plan(
        bronze.find_out_of_range_raw_dates(layers)
    )


@pytest.mark.parametrize(
    "report",
    [
        lambda layers: layers.star.fact,
        sales.cube,
        sales.lead_times,
        silver.late_orders,
        products.historic_margins,
        products.top_sellers,
        customers.order_sequence,
        customers.lifetime_behaviour,
    ],
    ids=lambda report: report.__name__,
)
def test_reports_stay_parallel_and_within_jit_method_limit(layers, plan, report):
    report_df = report(layers)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan(report_df))
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(report_df, "codegen")))
        )
        < JIT_METHOD_LIMIT
    )


def test_global_running_sum_shuffles_one_row_per_slice_to_single_partition(
    layers, plan
):
    single_partition_exchanges = re.findall(
        r"SinglePartition.*\n.*", plan(products.assign_abc_classes(layers))
    )
    assert len(single_partition_exchanges) == 1
    assert re.search(
        r"HashAggregate\(keys=\[_slice#\d+]", single_partition_exchanges[0]
    )


def test_fact_view_uses_aqe_skew_join_for_walk_in_customer(
    spark, data_dir, tmp_path, plan
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.maxRecordsPerFile", 500)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.2")
    session.conf.set(WAREHOUSE_SETTING, str(tmp_path))
    fact_df = view_publish(session, str(data_dir / "sf0.001"))
    fact_df.collect()
    assert re.search(r"Join\(skew=true\) \[sls_cust_id", plan(fact_df))


def test_salted_fact_prunes_unused_columns(strained, data_dir, plan):
    plan_text = plan(
        open_layers(strained, str(data_dir / "sf0.001")).star.fact.select("quantity"),
        "formatted",
    )
    assert "_left" in plan_text
    # The row index is generated by the reader, not read from the file.
    assert re.search(
        r"struct<sls_prd_key:string,sls_cust_id:bigint,sls_quantity:int,\w+row_index:bigint>",
        plan_text,
    )


def test_salted_fact_pushes_down_filter(strained, data_dir, plan):
    plan_text = plan(
        open_layers(strained, str(data_dir / "sf0.001")).star.fact.filter(
            "quantity = 7"
        ),
        "formatted",
    )
    assert "_left" in plan_text
    assert re.search(r"PushedFilters: .*EqualTo\(sls_quantity,7\)", plan_text)
