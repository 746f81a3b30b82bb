"""Incremental loads for the order lines, partitioned by order month, and their monthly totals."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import SALES
from stratamart.functions.amounts import total
from stratamart.functions.dates import month_of
from stratamart.operators.joins import union_with_label, lookup_join
from stratamart.plans.cleansing import clean_sales
from stratamart.sources.batch_table import (
    BatchTable,
    filter_batches,
    partition_label,
    get_pending_batches,
)
from stratamart.sources.warehouse import GOLD, SILVER, Warehouse

_BY_MONTH = "trunc(sls_order_dt, 'month')"


def merge_sales(
    warehouse: Warehouse,
    raw: DataFrame,
    deliveries: DataFrame,
    after_batch: Callable[[BatchTable], None] = lambda table: None,
) -> BatchTable:
    """Merge pending batches into the order lines table, initializing it from ``raw`` if needed.

    A batch contains complete orders and replaces their existing lines across all partitions. Lines with a null order
    number are append-only. Unaffected partitions are not rewritten.
    """
    table = warehouse.batch_table(SILVER, "merged_sales", _BY_MONTH)
    if not table.exists:
        table.replace(clean_sales(raw).selectExpr("*", "int(NULL) AS source_batch"))
    pending = get_pending_batches(table, deliveries)
    pending_lines = clean_sales(
        filter_batches(deliveries, *pending).selectExpr(
            *SALES.columns, "batch_no AS source_batch"
        )
    )
    affected_months = (
        _find_affected_months(table.read(), pending_lines) if pending else {}
    )
    for batch_no in pending:
        incoming = pending_lines.filter(f"source_batch = {batch_no}")
        unchanged = lookup_join(
            table.read(affected_months[batch_no]),
            incoming.select("sls_ord_num"),
            "sls_ord_num",
            "anti",
        )
        table.replace(
            incoming.unionByName(unchanged), batch_no, affected_months[batch_no]
        )
        after_batch(table)
    return table


def _find_affected_months(
    existing: DataFrame, pending_lines: DataFrame
) -> dict[int, list[str]]:
    """Map each pending batch to the month partitions it inserts into or deletes from, using one table scan.

    An existing or pending line is deleted by the next batch that contains its order number.
    """
    batches_by_order = pending_lines.groupBy("sls_ord_num").agg(
        F.expr("collect_set(source_batch) AS named_by")
    )
    lines = union_with_label("origin", {"stored": existing, "delivered": pending_lines})
    lines = lines.select(
        "sls_ord_num",
        "origin",
        "source_batch",
        partition_label(_BY_MONTH).alias("month"),
    )
    insert_batch = "if(origin = 'delivered', source_batch, NULL)"
    delete_batch = "array_min(filter(named_by, later -> origin = 'stored' OR later > source_batch))"
    changes = (
        lookup_join(lines, batches_by_order, "sls_ord_num")
        .filter("origin = 'delivered' OR named_by IS NOT NULL")
        .selectExpr(
            f"explode(array_compact(array({insert_batch}, {delete_batch}))) AS batch_no",
            "month",
        )
    )
    return dict(changes.groupBy("batch_no").agg(F.collect_set("month")).collect())


def update_monthly_totals(
    warehouse: Warehouse, raw: DataFrame, deliveries: DataFrame
) -> BatchTable:
    """Merge ``deliveries`` with :func:`merge_sales` and write a snapshot of all monthly totals after each batch.

    Only the months that a batch changed are recomputed. The totals track the batches committed to the order lines
    table, so a run interrupted between the two writes catches up on retry.
    """
    totals = warehouse.batch_table(GOLD, "monthly_totals", partition_by="batch_no")
    totals.declare(
        like=_aggregate_monthly_totals(clean_sales(raw)).selectExpr(
            "0 AS batch_no", "*"
        )
    )

    def sync_totals(sales: BatchTable) -> None:
        for batch_no in sales.applied_batches[len(totals.applied_batches) :]:
            if totals.applied_batches:
                changed_months = sales.changed_by(batch_no)
                previous = totals.read([str(totals.applied_batches[-1])]).drop(
                    "batch_no"
                )
                snapshot = _aggregate_monthly_totals(
                    sales.read(changed_months, after_batch=batch_no)
                )
                snapshot = snapshot.unionByName(
                    previous.filter(
                        ~partition_label("order_month").isin(changed_months)
                    )
                )
            else:
                snapshot = _aggregate_monthly_totals(sales.read(after_batch=batch_no))
            totals.append(
                snapshot.selectExpr(f"int({batch_no}) AS batch_no", "*"), batch_no
            )

    sync_totals(merge_sales(warehouse, raw, deliveries, after_batch=sync_totals))
    return totals


def _aggregate_monthly_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(month_of("sls_order_dt").alias("order_month")).agg(
        F.expr("count(*) AS line_count"),
        total("sls_quantity").alias("total_quantity"),
        total("sls_sales").alias("total_sales"),
    )
