"""A merge-on-read table whose upserts write only the rows of the affected keys.

The keys in a typical batch are spread across the table, so rewriting their files would rewrite everything. Instead,
each batch appends its rows as changes, readers resolve each key to its latest change, and accumulated changes are
compacted into the base.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators.joins import Lookup
from stratamart.sources.batch_table import MAX_FOLDERS, BatchTable
from stratamart.sources.scratch import estimate_size_bytes
from stratamart.sources.warehouse import Warehouse

_BASE, _CHANGES = "base", "changes"
# Minimum size of the changes, as a fraction of the base size, before they are compacted into it.
_COMPACTION_RATIO = 0.25


class KeyedTable:
    """A table upserted by a non-null key that need not be unique. ``batches`` tracks the applied batches."""

    def __init__(self, warehouse: Warehouse, layer: str, table: str, key: str):
        self.key = key
        self.batches: BatchTable = warehouse.batch_table(
            layer, table, f"if(_change = 0, '{_BASE}', '{_CHANGES}')"
        )

    def declare(self, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like`` if it does not exist."""
        self.batches.declare(_with_change_metadata(like, 0))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.batches.replace(_with_change_metadata(rows, 0), rebalance=False)

    def upsert(
        self, rows: DataFrame, batch_no: int, cleared: DataFrame | None = None
    ) -> None:
        """Write ``rows``, replacing existing rows with the same or a ``cleared`` key. Skips already applied batches."""
        if self.batches.folder_count(_CHANGES) >= MAX_FOLDERS:
            base_size, changes_size = (
                estimate_size_bytes(self.batches.read([part]))
                for part in (_BASE, _CHANGES)
            )
            if changes_size >= _COMPACTION_RATIO * base_size:
                self.replace(self.read())
        next_version = self.batches.version + 1
        changes_df = _with_change_metadata(rows, next_version)
        if cleared is not None:
            tombstones_df = _with_change_metadata(
                cleared.select(self.key), next_version, is_row=False
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.batches.append(changes_df, batch_no)

    def read(self, after_batch: int | None = None) -> DataFrame:
        """Read the current rows, or the snapshot from before any batch later than ``after_batch``."""
        base_df, changes_df = (
            self.batches.read([part], after_batch) for part in (_BASE, _CHANGES)
        )
        columns = base_df.drop("_change", "_is_row").columns
        latest = Lookup(
            changes_df.groupBy(self.key).agg(F.max("_change").alias("_latest")),
            self.key,
        )
        # Use one join for both partitions, so that the changed keys are broadcast only once.
        return (
            latest.join(base_df.union(changes_df))
            .filter("_is_row AND _change = zeroifnull(_latest)")
            .select(*columns)
        )

    def written_by(self, batch_no: int) -> DataFrame:
        """Return the rows written by an applied batch."""
        return (
            self.batches.written_by(batch_no)
            .filter("_is_row")
            .drop("_change", "_is_row")
        )

    def keys_of(self, batch_no: int) -> DataFrame:
        """Return the keys that a batch upserted or deleted; empty if the batch has not been applied."""
        is_applied = batch_no in self.batches.applied_batches
        return (
            (self.batches.written_by(batch_no) if is_applied else self.batches.read([]))
            .select(self.key)
            .distinct()
        )


def _with_change_metadata(
    rows: DataFrame, version: int, is_row: bool = True
) -> DataFrame:
    return rows.withColumns({"_change": F.lit(version), "_is_row": F.lit(is_row)})
