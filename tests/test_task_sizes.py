"""Test that jobs with mostly single-row groups scale their task count with input size without changing results."""

from datetime import datetime
from uuid import uuid4

import pytest

from stratamart.feeds import CUSTOMERS, PRODUCTS, SALES
from stratamart.operators.spreading import ROWS_PER_TASK_SETTING
from stratamart.queries import analytics
from tests.support import make_row, rows, write_extracts

LINES, PER_TASK = 240, 10


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_line(number):
        keys = {
            "sls_ord_num": f"O{number // 2}",
            "sls_prd_key": f"P{number % 17}",
            "sls_cust_id": number // 8,
        }
        return make_row(
            SALES,
            **keys,
            sls_order_dt=20220101 + number % 3 * 10000,
            sls_quantity=2,
            sls_price=number,
        )

    start = datetime(2020, 1, 1)
    tables = {
        CUSTOMERS.name: [make_row(CUSTOMERS, cst_id=number) for number in range(25)],
        PRODUCTS.name: [
            make_row(PRODUCTS, prd_id=n, prd_key=f"AA-BB-P{n}", prd_start_dt=start)
            for n in range(15)
        ],
        SALES.name: [make_line(number) for number in range(LINES)],
    }
    return str(write_extracts(tmp_path_factory.mktemp("sizes"), tables))


@pytest.mark.parametrize(
    "query",
    [
        analytics.product_recommendations,
        analytics.sales_cube,
        analytics.report_customers,
        analytics.report_products,
    ],
    ids=lambda query: query.__name__,
)
def test_task_count_scales_with_row_count(spark, folder, query):
    session = spark.newSession()
    job_group = uuid4().hex
    tracker = spark.sparkContext.statusTracker()
    session.conf.set(ROWS_PER_TASK_SETTING, PER_TASK)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        actual = rows(query(session, folder))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert actual == rows(query(spark, folder)) != []
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= LINES / PER_TASK
    )
