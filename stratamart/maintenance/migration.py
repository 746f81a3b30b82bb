"""Migrates stored silver tables to new schemas by rewriting their existing rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import FEEDS, Columns, Feed
from stratamart.operators.joins import union_with_label
from stratamart.plans.silver import create_silver_tables
from stratamart.session import run_concurrently
from stratamart.sources.scratch import create_literal_df
from stratamart.sources.warehouse import AUDIT, QUARANTINE, SILVER, Warehouse

# Monetary columns to convert to two decimal places, and provenance columns to add.
DECIMAL_MONEY_TYPES = dict.fromkeys(
    ("prd_cost", "sls_sales", "sls_price"), "decimal(18,2)"
)
PROVENANCE_COLUMNS = {
    "dwh_loaded_by": "string",
    "source_file_name": "string",
    "batch_id": "bigint",
}

_CHANGE_LOG_SCHEMA = "table_name string, column_name string, change_type string, old_type string, new_type string"


class Migration:
    """Applies ``type_overrides`` to matching columns in any silver table, and appends ``new_columns`` to every table.

    Schema changes are logged to ``audit.<name>``, and rows that fail to cast go to ``quarantine.<name>_<table>``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        type_overrides: Columns,
        new_columns: Columns,
    ):
        self._warehouse = warehouse
        self._name = name
        self._retyped = type_overrides
        self._added = new_columns
        self._changes = warehouse.batch_table(AUDIT, name, partition_by="table_name")

    def run(self) -> None:
        """Migrate tables with outdated schemas. Each table swap happens last, so a failed run is safe to retry."""
        create_silver_tables(self._warehouse)
        schemas = {
            feed: dict(self._warehouse.read(SILVER, feed.name).dtypes) for feed in FEEDS
        }
        outdated_feeds = [
            feed
            for feed, columns in schemas.items()
            if self._definition(columns) != columns
        ]
        changes = [
            (
                feed.name,
                name,
                "retyped" if name in schemas[feed] else "added",
                schemas[feed].get(name),
                sql_type,
            )
            for feed in outdated_feeds
            for name, sql_type in self._definition(schemas[feed]).items()
            if schemas[feed].get(name) != sql_type
        ]
        changes_df = create_literal_df(
            self._warehouse.spark, changes, _CHANGE_LOG_SCHEMA
        )
        self._changes.declare(like=changes_df)
        if outdated_feeds:
            self._changes.replace(
                changes_df, partitions=[feed.name for feed in outdated_feeds]
            )
            run_concurrently(
                self._warehouse.spark,
                *(partial(self._migrate, feed) for feed in outdated_feeds),
            )

    def report(self) -> DataFrame:
        """Report each stored column's position, type, change type and null count, plus its sum if it was retyped."""
        changes = {
            (row.table_name, row.column_name): row.change_type
            for row in self._changes.read().collect()
        }
        return union_with_label(
            "table_name", {feed.name: self._describe(feed, changes) for feed in FEEDS}
        )

    def _definition(self, current_schema: Columns) -> Columns:
        return {
            **{
                name: self._retyped.get(name, sql_type)
                for name, sql_type in current_schema.items()
            },
            **self._added,
        }

    def _migrate(self, feed: Feed) -> None:
        df = self._warehouse.read(SILVER, feed.name)
        casts = {
            name: (F.col(name) if name in df.columns else F.lit(None)).try_cast(
                sql_type
            )
            for name, sql_type in self._definition(dict(df.dtypes)).items()
        }
        if cast_failures := [
            F.isnotnull(name) & F.isnull(casts[name])
            for name in df.columns
            if name in self._retyped
        ]:
            has_cast_failure = F.array_contains(F.array(*cast_failures), True)
            self._warehouse.store(
                QUARANTINE, self._misfits(feed), df.filter(has_cast_failure)
            )
            df = df.filter(~has_cast_failure)
        self._warehouse.rewrite(SILVER, feed.name, df.withColumns(casts))

    def _misfits(self, feed: Feed) -> str:
        return f"{self._name}_{feed.name}"

    def _describe(
        self, feed: Feed, changes: Mapping[tuple[str, str], str]
    ) -> DataFrame:
        warehouse, quarantined_count = self._warehouse, 0
        if warehouse.is_written(QUARANTINE, self._misfits(feed)):
            quarantined_count = warehouse.spark.read.parquet(
                warehouse.path(QUARANTINE, self._misfits(feed))
            ).count()
        df = warehouse.read(SILVER, feed.name)
        stats_exprs = []
        for position, (name, sql_type) in enumerate(df.dtypes, start=1):
            change = changes.get((feed.name, name), "kept")
            total = (
                f"zeroifnull(sum(CAST({name} AS decimal(38,2))))"
                if change == "retyped"
                else "NULL"
            )
            stats_exprs.append(
                f"""struct('{name}' AS column_name, {position} AS column_position, '{sql_type}' AS column_type,
                           '{change}' AS change_type, count(*) AS row_count, {quarantined_count}L AS rows_set_aside,
                           count_if({name} IS NULL) AS null_count, CAST({total} AS decimal(38,2)) AS money_total)"""
            )
        return df.selectExpr(f"inline(array({', '.join(stats_exprs)}))")
