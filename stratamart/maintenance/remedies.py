"""Applies known fixes for data quality issues to the stored silver tables, and logs each change."""

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, PRODUCTS, Feed
from stratamart.functions.text import loose_key
from stratamart.plans.cleansing import Rules
from stratamart.plans.layers import Layers
from stratamart.quality.silver import EARLIEST_BIRTH_DATE
from stratamart.quality.suites import record_results, silver_suite
from stratamart.sources.warehouse import AUDIT, SILVER, Warehouse

CHANGE_LOG_TABLE = "silver_remedies"


def get_remediation_rules() -> dict[Feed, Rules]:
    """Return the remediation expression for each fixable column, keyed by feed. All rules are idempotent."""
    flag = loose_key("maintenance")
    return {
        CUSTOMERS: {"cst_key": F.trim("cst_key")},
        PRODUCTS: {
            "prd_nm": F.trim("prd_nm"),
            "prd_cost": F.expr(
                f"if(prd_cost < 0 AND prd_cost > {-(2**31)}, -prd_cost, prd_cost)"
            ),
        },
        DEMOGRAPHICS: {
            "bdate": F.when(F.col("bdate") >= EARLIEST_BIRTH_DATE, F.col("bdate"))
        },
        CATEGORIES: {
            "cat": F.trim("cat"),
            "subcat": F.trim("subcat"),
            "maintenance": F.when(flag.isin("YES", "NO"), F.initcap(flag)).otherwise(
                F.trim("maintenance")
            ),
        },
    }


def remediate(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Apply :func:`get_remediation_rules`, record the silver checks before and after, and return the full change log.

    Changes are logged before each table is swapped, partitioned by a hash of its input file paths. If a run fails
    between the two steps, the retry sees the same files and overwrites its log entries instead of duplicating them.
    """
    layers = Layers.from_warehouse(warehouse, run_time)
    log = warehouse.batch_table(AUDIT, CHANGE_LOG_TABLE, "found_in")
    record_results(warehouse, silver_suite(layers), run_time)
    for feed, rules in get_remediation_rules().items():
        df = warehouse.read(SILVER, feed.name)
        input_files_hash = hashlib.sha256(
            "\n".join(sorted(df.inputFiles())).encode()
        ).hexdigest()
        changes = _changes(feed, df, rules).withColumn(
            "found_in", F.lit(input_files_hash)
        )
        log.declare(like=changes)
        if not changes.isEmpty():
            log.replace(changes, partitions=[input_files_hash])
            warehouse.rewrite(SILVER, feed.name, df.withColumns(rules))
    record_results(warehouse, silver_suite(layers), run_time)
    return log.read().drop("found_in")


def _changes(feed: Feed, df: DataFrame, rules: Rules) -> DataFrame:
    change_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("old_value"),
            new_value.cast("string").alias("new_value"),
        )
        for name, new_value in rules.items()
    )
    record_id = F.col(df.columns[0]).cast("string").alias("record_id")
    comparison = df.select(
        F.lit(feed.name).alias("table_name"),
        record_id,
        F.inline(F.array(*change_structs)),
    )
    return comparison.filter("NOT old_value <=> new_value")
