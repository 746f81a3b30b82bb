"""Read a folder of Parquet extracts, with one ``<table>.parquet`` file or folder per feed and per update table."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratamart.feeds import CUSTOMERS, PRODUCTS, SALES, Columns, Feed, to_ddl
from stratamart.sources import files

UPDATE_TABLES = {
    CUSTOMERS: "crm_cust_updates",
    PRODUCTS: "crm_prd_updates",
    SALES: "crm_sales_updates",
}
UPDATE_COLUMNS = {"batch_no": "int", "received_at": "timestamp_ntz"}

LINE_ARCHIVE = "feed_file_lines"
LINE_ARCHIVE_COLUMNS = {
    "file_id": "bigint",
    "feed": "string",
    "line_no": "bigint",
    "line_text": "string",
}


@dataclass(frozen=True)
class Extracts:
    """Reads extract tables with their declared schemas, in batch mode or, with ``streaming``, as streams."""

    spark: SparkSession
    folder: str
    streaming: bool = False
    bytes_per_trigger: int = 64 << 30

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed's typed, uncleansed rows."""
        return self._read(feed.name, feed.columns)

    def deliveries(self, feed: Feed) -> DataFrame:
        """Read a CRM feed's incremental updates, including their batch number and arrival time."""
        return self._read(UPDATE_TABLES[feed], {**feed.columns, **UPDATE_COLUMNS})

    def line_archive(self) -> DataFrame:
        """Read the archive of delivered CSV files, stored as one row per line."""
        return self._read(LINE_ARCHIVE, LINE_ARCHIVE_COLUMNS)

    def _read(self, table: str, columns: Columns) -> DataFrame:
        escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(self.folder))
        if not self.streaming:
            return self.spark.read.schema(to_ddl(columns)).parquet(
                f"{escaped_folder}/{table}.parquet"
            )
        # A file stream requires a folder or a glob. The braces form a glob that also matches a single file.
        reader = files.stream_reader(self.spark).option(
            "maxBytesPerTrigger", self.bytes_per_trigger
        )
        return reader.schema(to_ddl(columns)).parquet(
            f"{escaped_folder}/{{{table}.parquet}}"
        )
