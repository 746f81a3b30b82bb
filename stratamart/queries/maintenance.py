"""Maintenance jobs for silver tables. Tables missing from the session's warehouse are first loaded from the folder."""

from pyspark.sql import DataFrame, SparkSession

from stratamart.feeds import FEEDS
from stratamart.maintenance.mappings import (
    BUILT_IN_LABELS,
    ADDITIONAL_LABELS,
    CodeMappings,
    build_mapping_rows,
)
from stratamart.maintenance.migration import (
    DECIMAL_MONEY_TYPES,
    PROVENANCE_COLUMNS,
    Migration,
)
from stratamart.maintenance.remedies import remediate
from stratamart.plans.silver import load_tables
from stratamart.queries.context import open_layers, open_warehouse, run_time
from stratamart.sources.extracts import Extracts
from stratamart.sources.warehouse import SILVER, Warehouse


def migrate_silver_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate silver monetary columns to decimal and add lineage columns; return a per-column change report."""
    migration = Migration(
        _open_warehouse_with_silver(spark, folder),
        "money_and_provenance",
        DECIMAL_MONEY_TYPES,
        PROVENANCE_COLUMNS,
    )
    migration.run()
    return migration.report()


def remediate_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Fix untrimmed text, negative costs and implausibly old birth dates in silver; return the change log."""
    return remediate(_open_warehouse_with_silver(spark, folder), run_time(spark))


def reprocess_code_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver using stored code mappings, then extend the mappings and reload; return the label changes."""
    mappings = CodeMappings(open_warehouse(spark), open_layers(spark, folder))
    mappings.store(1, build_mapping_rows(spark, BUILT_IN_LABELS))
    mappings.load_silver(1)
    mappings.store(2, build_mapping_rows(spark, BUILT_IN_LABELS, ADDITIONAL_LABELS))
    mappings.load_silver(2, since=1)
    return mappings.compare(1, 2)


def _open_warehouse_with_silver(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = open_warehouse(spark)
    missing = [feed for feed in FEEDS if not warehouse.is_written(SILVER, feed.name)]
    load_tables(
        warehouse,
        {feed: Extracts(spark, folder).feed(feed) for feed in missing},
        run_time(spark),
    )
    return warehouse
