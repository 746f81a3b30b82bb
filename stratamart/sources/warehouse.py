"""The warehouse: Parquet tables under one root folder, registered in the session's catalog by layer."""

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.feeds import Columns, to_ddl
from stratamart.functions.dates import month_of
from stratamart.sources import files
from stratamart.sources.batch_table import BatchTable
from stratamart.sources.scratch import new_scratch_path, observe_metrics

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
AUDIT = "audit"
MODELS = "models"

# The partition column of tables partitioned by month. Filter on it in SQL to enable partition pruning.
MONTH_COLUMN = "order_month"

_VERSIONS = "versions"


@dataclass(frozen=True)
class _TableDefinition:
    columns: Columns
    path: str
    dated_by: str | None


class Warehouse:
    """Manages tables stored in ``<root>/<layer>/<table>`` and named ``<prefix><layer>.<table>`` in SQL.

    ``root`` defaults to a new folder in the shared checkpoint folder. The default ``prefix`` is derived from the
    root, so that several warehouses can share a catalog; pass ``""`` for plain names such as ``gold.fact_sales``.
    All state is persisted in files, so a new session sees existing rows as soon as it declares the table. A table
    rewritten from its own rows is stored under ``<root>/versions`` instead; :meth:`path` returns its location.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, prefix: str | None = None
    ):
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or new_scratch_path(spark, "warehouse")
        )
        self._prefix = (
            f"mart_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}_"
            if prefix is None
            else prefix
        )
        self._layers: set[str] = set()
        self._declared: dict[str, _TableDefinition] = {}

    def name(self, layer: str, table: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{self._prefix}{layer}.{table}"

    def path(self, layer: str, table: str) -> str:
        """Return a table's current storage location."""
        return f"{self.root}/{self._version(layer, table).get('folder', f'{layer}/{table}')}"

    def is_written(self, layer: str, table: str) -> bool:
        """Return whether the last write to a table completed, even if it wrote no rows."""
        return files.exists(self.spark, f"{self.path(layer, table)}/_SUCCESS")

    def declare(
        self,
        layer: str,
        table: str,
        columns: Columns,
        dated_by: str | None = None,
        path: str | None = None,
    ) -> None:
        """Create the layer and the table. A table with a different definition is re-created, keeping its files.

        If ``dated_by`` names a date column, the table is partitioned by its month (``MONTH_COLUMN``). A schema set by
        :meth:`extend` or :meth:`rewrite` is persisted with the table and takes precedence over ``columns``.
        """
        name = self.name(layer, table)
        columns = self._version(layer, table).get("columns") or dict(columns)
        definition = _TableDefinition(
            columns, path or self.path(layer, table), dated_by
        )
        if self._declared.get(name) != definition:
            self._create_layer(layer)
            self._create_table(name, definition)
            self._declared[name] = definition

    def declare_stored(self) -> None:
        """Declare any undeclared tables written by earlier sessions, inferring their schemas from the files."""
        for layer in files.list_visible_names(self.spark, self.root):
            for table in files.list_visible_names(self.spark, f"{self.root}/{layer}"):
                self._declare_as_stored(layer, table)

    def read(
        self, layer: str, table: str, date_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Read a declared table or a published view.

        For a table partitioned by month, ``date_range`` filters to an inclusive range and prunes other partitions.
        """
        name = self.name(layer, table)
        df = self.spark.table(name)
        dated_by = name in self._declared and self._declared[name].dated_by
        if date_range:
            if not dated_by:
                raise ValueError(f"{name} is not divided by month")
            df = df.filter(
                F.col(MONTH_COLUMN).between(date_range[0].replace(day=1), date_range[1])
                & F.col(dated_by).between(*date_range)
            )
        return df.drop(MONTH_COLUMN) if dated_by else df

    def replace(
        self, layer: str, table: str, rows: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Overwrite a table, matching columns by name and casting them to the declared types.

        An undeclared table takes its schema from ``rows``. A column that is not in the table's schema raises an error.
        Returns ``rows_loaded`` and any additional ``metrics``, collected during the write.
        """
        rows, observation = observe_metrics(
            self._conformed(layer, table, rows), rows_loaded=F.count("*"), **metrics
        )
        self._insert(layer, table, rows, overwrite=True)
        return observation.get

    def store(self, layer: str, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table like :meth:`replace`, then read it back."""
        self._insert(layer, table, self._conformed(layer, table, rows), overwrite=True)
        return self.read(layer, table)

    def append(self, layer: str, table: str, rows: DataFrame) -> DataFrame:
        """Like :meth:`store`, but append instead of overwriting."""
        self._declare_as_stored(layer, table)
        self._insert(layer, table, self._conformed(layer, table, rows), overwrite=False)
        return self.read(layer, table)

    def extend(self, layer: str, table: str, columns: Columns) -> None:
        """Permanently add columns to a declared table. They are null in existing rows and new rows that omit them."""
        definition = self._declared[self.name(layer, table)]
        if (merged_columns := {**definition.columns, **columns}) != definition.columns:
            self._switch(layer, table, definition.path, merged_columns)
            self.declare(layer, table, merged_columns, definition.dated_by)

    def rewrite(self, layer: str, table: str, rows: DataFrame) -> None:
        """Atomically replace a declared table's data and schema with ``rows``, which may be read from that table."""
        dated_by = self._declared[self.name(layer, table)].dated_by
        with self.new_version(layer, table, dict(rows.dtypes)) as folder:
            write_folder(rows, folder, dated_by)
        self.declare(layer, table, dict(rows.dtypes), dated_by)

    @contextmanager
    def new_version(
        self, layer: str, table: str, columns: Columns | None = None
    ) -> Iterator[str]:
        """Yield a new folder that becomes the table's :meth:`path` on success. The previous version is retained."""
        folder = f"{self._versions(layer, table)}/{uuid4().hex}"
        yield folder
        self._switch(layer, table, folder, columns)

    def publish_view(self, layer: str, view: str, query: str) -> None:
        """Create or replace a named view."""
        self._create_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {query}")

    def batch_table(
        self, layer: str, table: str, partition_by: str | None = None
    ) -> BatchTable:
        """Open a table that is updated incrementally in batches instead of being overwritten."""
        return BatchTable(self.spark, self.path(layer, table), partition_by)

    def _declare_as_stored(self, layer: str, table: str) -> None:
        if self.name(layer, table) not in self._declared and self.is_written(
            layer, table
        ):
            self.declare(
                layer,
                table,
                dict(self.spark.read.parquet(self.path(layer, table)).dtypes),
            )

    def _conformed(self, layer: str, table: str, rows: DataFrame) -> DataFrame:
        """Align ``rows`` with the table's columns and partitioning."""
        name = self.name(layer, table)
        if name not in self._declared:
            self.declare(layer, table, dict(rows.dtypes))
        definition = self._declared[name]
        if unknown_columns := [
            column for column in rows.columns if column not in definition.columns
        ]:
            raise ValueError(
                f"{name} has no column {unknown_columns[0]}; declare the table anew to add it"
            )
        if self._version(layer, table):
            rows = rows.withColumns(
                {
                    column: F.lit(None)
                    for column in definition.columns
                    if column not in rows.columns
                }
            )
        return _with_month_partition(
            rows.select(*definition.columns), definition.dated_by
        )

    def _insert(
        self, layer: str, table: str, conformed_df: DataFrame, overwrite: bool
    ) -> None:
        name = self.name(layer, table)
        conformed_df.write.insertInto(name, overwrite)
        # The DataFrame may belong to another session, as in streaming, leaving this session's cached metadata stale.
        self.spark.catalog.refreshTable(name)

    def _create_table(self, name: str, definition: _TableDefinition) -> None:
        catalog = self.spark.catalog
        definition_hash = hashlib.sha256(repr(definition).encode()).hexdigest()
        if catalog.tableExists(name):
            existing_table = catalog.getTable(name)
            if existing_table.description == definition_hash:
                return
            # Only external tables can be dropped without deleting their files.
            if existing_table.tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and does not belong to this warehouse")
            self.spark.sql(f"DROP TABLE {name}")
        files.create_folder(self.spark, definition.path)
        ddl = f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(definition.columns)}) USING parquet"
        if definition.dated_by:
            ddl += f" OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY ({MONTH_COLUMN} date)"
        self.spark.sql(
            f"{ddl} COMMENT '{definition_hash}' LOCATION :path",
            {"path": definition.path},
        )
        if definition.dated_by and files.list_visible_names(
            self.spark, definition.path
        ):
            catalog.recoverPartitions(name)

    def _versions(self, layer: str, table: str) -> str:
        return f"{self.root}/{_VERSIONS}/{layer}.{table}"

    def _version(self, layer: str, table: str) -> dict[str, Any]:
        """Return the ``folder`` and ``columns`` of the table's latest committed version; empty if it is unversioned."""
        log_dir = f"{self._versions(layer, table)}/switches"
        log_files = files.list_visible_names(self.spark, log_dir)
        return (
            json.loads(files.read_text(self.spark, f"{log_dir}/{log_files[-1]}"))
            if log_files
            else {}
        )

    def _switch(
        self, layer: str, table: str, folder: str, columns: Columns | None
    ) -> None:
        log_dir = f"{self._versions(layer, table)}/switches"
        log_entry = json.dumps(
            {"folder": folder.removeprefix(f"{self.root}/"), "columns": columns}
        )
        files.publish_text(
            self.spark,
            log_dir,
            f"{len(files.list_visible_names(self.spark, log_dir)):08d}.json",
            log_entry,
        )

    def _create_layer(self, layer: str) -> None:
        if layer in self._layers:
            return
        schema = f"{self._prefix}{layer}"
        path = f"{self.root}/{layer}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :path", {"path": path}
        )
        actual_location = unquote(self.spark.catalog.getDatabase(schema).locationUri)
        if files.qualify_path(self.spark, actual_location) != path:
            raise ValueError(
                f"The schema {schema} belongs to {actual_location}, not to {path}; choose another prefix"
            )
        self._layers.add(layer)


def write_folder(rows: DataFrame, folder: str, dated_by: str | None = None) -> None:
    """Write ``rows`` to a new folder in the warehouse table layout, partitioned by month if ``dated_by`` is given."""
    _with_month_partition(rows, dated_by).write.parquet(
        folder, partitionBy=MONTH_COLUMN if dated_by else None
    )


def _with_month_partition(rows: DataFrame, dated_by: str | None) -> DataFrame:
    # Rebalance to avoid small files while still splitting a large month across multiple tasks.
    return (
        rows.withColumn(MONTH_COLUMN, month_of(dated_by)).hint(
            "rebalance", MONTH_COLUMN
        )
        if dated_by
        else rows
    )
