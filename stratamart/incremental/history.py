"""SCD Type 2 customer history with validity ranges, for point-in-time joins between sales and customer attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.feeds import CUSTOMERS
from stratamart.operators.joins import lookup_join
from stratamart.operators.versions import drop_null_keys, first_per_key
from stratamart.plans.cleansing import CUSTOMER_TIEBREAKERS, customer_rules
from stratamart.sources.batch_table import filter_batches, get_pending_batches
from stratamart.sources.keyed_table import KeyedTable
from stratamart.sources.warehouse import SILVER, Warehouse

_DAILY_KEY = ["cst_id", "cst_create_date"]


def update_history(
    warehouse: Warehouse, raw: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Merge pending batches into the history table, initializing it from ``raw`` if needed, and return its versions.

    Records are deduplicated by customer and creation date, preferring the latest batch. A changed record starts a new
    version. Unchanged records are also stored, because a late-arriving record may fall between two identical ones.
    """
    table = KeyedTable(warehouse, SILVER, "customer_history", "cst_id")
    if not table.batches.exists:
        table.replace(_with_versions(_deduplicate_daily_records(raw)))
    for batch_no in get_pending_batches(table.batches, deliveries):
        batch = filter_batches(deliveries, batch_no)
        existing = lookup_join(table.read(), batch.select("cst_id"), "cst_id", "semi")
        incoming = _deduplicate_daily_records(batch).withColumn(
            "is_stored", F.lit(False)
        )
        records = incoming.union(existing.select(*CUSTOMERS.columns, F.lit(True)))
        table.upsert(
            _with_versions(
                first_per_key(records, _DAILY_KEY, ["is_stored"]).drop("is_stored")
            ),
            batch_no,
        )
    return (
        table.read()
        .filter("opens")
        .selectExpr(
            *("cst_id", "version_no", *CUSTOMER_TIEBREAKERS),
            *(
                "cst_create_date AS valid_from",
                "valid_to",
                "valid_to IS NULL AS is_current",
            ),
        )
    )


def _deduplicate_daily_records(raw: DataFrame) -> DataFrame:
    records = drop_null_keys(raw.select(*CUSTOMERS.columns), "cst_id")
    return first_per_key(records, _DAILY_KEY, CUSTOMER_TIEBREAKERS).withColumns(
        customer_rules()
    )


def _with_versions(records: DataFrame) -> DataFrame:
    """Add the SCD Type 2 columns. Input is deduplicated, so a customer's window has at most one record per day."""
    customer_window = Window.partitionBy("cst_id")
    attributes = F.struct(*CUSTOMER_TIEBREAKERS)
    running_window = customer_window.orderBy("cst_create_date")
    lookahead_window = customer_window.orderBy(
        F.desc_nulls_last("cst_create_date")
    ).rowsBetween(Window.unboundedPreceding, -1)
    next_valid_from = F.min(F.when(F.col("opens"), F.col("cst_create_date"))).over(
        lookahead_window
    )
    flagged = records.withColumn(
        "opens", ~F.lag(attributes).over(running_window).eqNullSafe(attributes)
    )
    return flagged.withColumns(
        {
            "version_no": F.count_if("opens").over(running_window).cast("int"),
            "valid_to": F.date_sub(next_valid_from, 1),
        }
    )
