"""Rolling retention for the sales fact table: recent months stay in the live table and older months are archived."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.functions.amounts import total
from stratamart.functions.dates import month_of, shift_month
from stratamart.operators.joins import union_with_label
from stratamart.sources.batch_table import NULL_PARTITION
from stratamart.sources.warehouse import GOLD, Warehouse

LIVE_MONTHS = 36
_BY_MONTH = "trunc(order_date, 'month')"


class RollingFact:
    """Live and archive sales fact tables, both partitioned by order month."""

    def __init__(self, warehouse: Warehouse):
        self.live = warehouse.batch_table(GOLD, "fact_sales_live", _BY_MONTH)
        self.archive = warehouse.batch_table(GOLD, "fact_sales_archive", _BY_MONTH)

    def load(self, fact: DataFrame) -> None:
        """Overwrite the live table with ``fact`` and truncate the archive, whose keys may no longer match."""
        self.archive.declare(like=fact)
        self.live.replace(fact)
        if self.archive.partitions:
            self.archive.drop(self.archive.partitions)

    def expire(self, run_date: date, retention_months: int = LIVE_MONTHS) -> list[str]:
        """Archive and return the partitions older than the retention window. Null and future dates stay live.

        Each partition is overwritten in the archive before it is dropped from the live table, so an interrupted run
        is safe to retry. Retained partitions are neither read nor written.
        """
        cutoff_month = shift_month(run_date, -retention_months).isoformat()
        expired = [
            month
            for month in self.live.partitions
            if month != NULL_PARTITION and month < cutoff_month
        ]
        if expired:
            self.archive.replace(self.live.read(expired), partitions=expired)
            self.live.drop(expired)
        return expired

    def monthly_totals(self) -> DataFrame:
        """Return the line count, quantity and sales per month for each of the two tables."""
        combined = union_with_label(
            "store_name", {"live": self.live.read(), "archive": self.archive.read()}
        )
        return combined.groupBy(
            month_of("order_date").alias("order_month"), "store_name"
        ).agg(
            F.expr("count(*) AS line_count"),
            total("quantity").alias("total_quantity"),
            total("sales_amount").alias("total_sales"),
        )
