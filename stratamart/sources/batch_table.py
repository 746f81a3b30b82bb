"""A Parquet table that applies numbered batches exactly once.

Spark cannot overwrite files that the same job reads, and an interrupted overwrite loses data. Each batch therefore
writes its changed partitions to a new folder, then appends a small entry to the commit log (``ledger/``) with the
batch number and the table's active folders. Until that entry exists, readers and reruns see the previous snapshot.
"""

import json
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.feeds import to_ddl
from stratamart.sources import files
from stratamart.sources.scratch import create_literal_df

NULL_PARTITION = "none"
# When a partition has more folders than this, its most recent small folders are compacted.
MAX_FOLDERS = 16
# Sorts before every batch number, so that a table can be read as it was before its first batch.
NO_BATCH_SENTINEL = -(2**63)


@dataclass(frozen=True)
class _CommitEntry:
    """Table snapshot after a commit. ``batch_no`` is the commit's batch, if any; ``last_batch`` is the highest yet."""

    partition_by: str | None
    version: int = -1
    schema: str | None = None
    batch_no: int | None = None
    last_batch: int = NO_BATCH_SENTINEL
    folders: dict[str, list[str]] = field(default_factory=dict)
    changed: list[str] = field(default_factory=list)


def partition_label(value: str | None) -> Column:
    """Convert the SQL expression ``value`` to a partition name, using ``NULL_PARTITION`` for nulls."""
    return F.expr(f"coalesce(string({value or 'NULL'}), '{NULL_PARTITION}')")


class BatchTable:
    """A versioned Parquet table backed by a commit log.

    ``partition_by`` is a low-cardinality SQL expression, such as a month. An existing table keeps its partitioning.
    The table assumes a single writer and increasing batch numbers. Files are never deleted; :meth:`unused_folders`
    lists the folders that can be cleaned up.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        num_commits = len(files.list_visible_names(spark, f"{path}/ledger"))
        self._current = (
            self._entry(num_commits - 1) if num_commits else _CommitEntry(partition_by)
        )

    @property
    def exists(self) -> bool:
        """Whether the table has been created, even if it is empty."""
        return self._current.schema is not None

    @property
    def version(self) -> int:
        """The table version, which starts at 0 and increments with each commit."""
        return self._current.version

    @property
    def partition_by(self) -> str | None:
        """The table's partition expression."""
        return self._current.partition_by

    @property
    def applied_batches(self) -> list[int]:
        """The applied batch numbers, in commit order."""
        return sorted(
            entry.batch_no
            for entry in self._newest_first()
            if entry.batch_no is not None
        )

    @property
    def partitions(self) -> list[str]:
        """The names of the non-empty partitions."""
        return sorted(self._current.folders)

    def folder_count(self, partition: str) -> int:
        """Return the number of active folders in a partition."""
        return len(self._current.folders.get(partition, []))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition names for ``rows``."""
        if self.partition_by is None:
            return [NULL_PARTITION]
        return [
            row[0]
            for row in rows.select(partition_label(self.partition_by))
            .distinct()
            .collect()
        ]

    def changed_by(self, batch_no: int) -> list[str]:
        """Return the partitions written or emptied by an applied batch."""
        return self._after(batch_no).changed

    def read(
        self, partitions: Collection[str] | None = None, after_batch: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions from the latest snapshot with no batch later than ``after_batch``, if set."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        eligible = (
            entry
            for entry in self._newest_first()
            if after_batch is None or entry.last_batch <= after_batch
        )
        entry = next(
            eligible, _CommitEntry(self.partition_by, schema=self._current.schema)
        )
        selected = entry.folders if partitions is None else set(partitions)
        return self._load(
            entry.schema,
            [folder for part in selected for folder in entry.folders.get(part, [])],
        )

    def written_by(self, batch_no: int) -> DataFrame:
        """Return the rows written by an applied batch."""
        entry = self._after(batch_no)
        return self._load(
            entry.schema,
            [
                entry.folders[part][-1]
                for part in entry.changed
                if part in entry.folders
            ],
        )

    def declare(self, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like`` if the table does not exist."""
        if not self.exists:
            self._record(None, to_ddl(dict(like.dtypes)), {}, ())

    def append(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Append rows, then compact the newest folders of any partition that exceeds ``MAX_FOLDERS``."""
        self.replace(rows, batch_no, partitions=())
        for partition in self.partitions:
            if self.folder_count(partition) > MAX_FOLDERS:
                self._merge_newest(partition)

    def replace(
        self,
        rows: DataFrame,
        batch_no: int | None = None,
        partitions: Collection[str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite all or selected partitions with ``rows``. Replaying an applied batch is a no-op.

        Pass ``rebalance=False`` to skip the shuffle when all rows belong to one partition.
        """
        if batch_no is None or batch_no > self._current.last_batch:
            replaced = self.partitions if partitions is None else partitions
            self._record(
                batch_no,
                to_ddl(dict(rows.dtypes)),
                self._write(rows, rebalance),
                replaced,
            )

    def drop(self, partitions: Collection[str]) -> None:
        """Drop the given partitions from the table."""
        self._record(None, self._current.schema, {}, partitions)

    def compact(self) -> None:
        """Compact each fragmented partition into a single folder."""
        fragmented = [
            partition
            for partition, folders in self._current.folders.items()
            if len(folders) > 1
        ]
        if fragmented:
            self.replace(self.read(fragmented), partitions=fragmented)

    def unused_folders(self) -> list[str]:
        """List folders the current snapshot does not reference, left by superseded partitions or interrupted writes."""
        referenced = {
            folder for folders in self._current.folders.values() for folder in folders
        }
        write_ids = files.list_visible_names(self.spark, f"{self.path}/data")
        all_folders = (
            folder
            for write_id in write_ids
            for folder in self._folders_in(f"data/{write_id}").values()
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _merge_newest(self, partition: str) -> None:
        """Compact a partition's newest folders.

        To limit write amplification, older folders are skipped as long as each is larger than all later ones combined.
        """
        folders = self._current.folders[partition]
        sizes = [files.size(self.spark, f"{self.path}/{folder}") for folder in folders]
        start = next(
            (i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        merged = self._write(self._load(self._current.schema, folders[start:]))
        self._record(None, self._current.schema, merged, (), superseded=folders[start:])

    def _load(self, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(self, rows: DataFrame, rebalance: bool = True) -> dict[str, str]:
        folder = f"data/{self.version + 1:08d}-{uuid4().hex}"
        output_df = rows.withColumn("part", partition_label(self.partition_by))
        if self.partition_by and rebalance:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        return self._folders_in(folder)

    def _folders_in(self, folder: str) -> dict[str, str]:
        names = files.list_visible_names(self.spark, f"{self.path}/{folder}")
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names}

    def _record(
        self,
        batch_no: int | None,
        schema: str,
        written: dict[str, str],
        replaced: Collection[str],
        superseded: Collection[str] = (),
    ) -> None:
        prev, removed = self._current, set(replaced)
        folders = {
            partition: paths
            for partition, paths in prev.folders.items()
            if partition not in removed
        }
        for partition, folder in written.items():
            folders[partition] = [
                *(
                    path
                    for path in folders.get(partition, [])
                    if path not in superseded
                ),
                folder,
            ]
        last_batch = prev.last_batch if batch_no is None else batch_no
        changed = sorted({*removed, *written})
        entry = _CommitEntry(
            prev.partition_by,
            prev.version + 1,
            schema,
            batch_no,
            last_batch,
            folders,
            changed,
        )
        files.publish_text(
            self.spark,
            f"{self.path}/ledger",
            f"{entry.version:08d}.json",
            json.dumps(asdict(entry)),
        )
        self._current = entry

    def _after(self, batch_no: int) -> _CommitEntry:
        for entry in self._newest_first():
            if entry.batch_no == batch_no:
                return entry
        raise ValueError(f"Batch {batch_no} has not been applied to {self.path}")

    def _newest_first(self) -> Iterator[_CommitEntry]:
        yield self._current
        yield from map(self._entry, reversed(range(self.version)))

    def _entry(self, version: int) -> _CommitEntry:
        return _CommitEntry(
            **json.loads(
                files.read_text(self.spark, f"{self.path}/ledger/{version:08d}.json")
            )
        )


def get_pending_batches(table: BatchTable, source_df: DataFrame) -> list[int]:
    """Return the batch numbers in ``source_df`` that have not been applied to the table, in ascending order."""
    applied = table.applied_batches
    pending = sorted(
        {row.batch_no for row in source_df.select("batch_no").distinct().collect()}
        - set(applied)
    )
    if pending and applied and pending[0] < max(applied):
        raise ValueError(
            f"Batch {pending[0]} arrived after batch {max(applied)} was applied to {table.path}"
        )
    return pending


def filter_batches(source_df: DataFrame, *batch_numbers: int) -> DataFrame:
    """Return the rows that belong to the given batches."""
    return source_df.filter(F.col("batch_no").isin(*batch_numbers))
