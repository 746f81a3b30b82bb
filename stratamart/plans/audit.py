"""Runs a layer's load steps in order and records their outcomes in an audit table so that loads can resume."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stratamart.feeds import FEEDS, Feed, to_ddl
from stratamart.session import background
from stratamart.sources.scratch import create_literal_df
from stratamart.sources.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)

LOAD_STEPS = "load_steps"
# A row with null step_no and table_name summarises the whole attempt. recorded_at is in UTC.
LOAD_STEP_COLUMNS = {
    "load_id": "string",
    "layer": "string",
    "attempt_no": "int",
    "step_no": "int",
    "table_name": "string",
    "outcome": "string",
    "file_count": "bigint",
    "rows_read": "bigint",
    "rows_loaded": "bigint",
    "rows_rejected": "bigint",
    "null_values": "bigint",
    "seconds": "double",
    "error": "string",
    "recorded_at": "timestamp_ntz",
}

LOADED = "loaded"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"


class DataQualityError(Exception):
    """Raised when a step's input fails data quality checks. The target table is left unchanged."""


def new_load_id() -> str:
    """Generate a unique id for a new load."""
    return uuid4().hex


def read_load_history(warehouse: Warehouse, load_id: str | None = None) -> DataFrame:
    """Return the audit records, optionally filtered by ``load_id``."""
    warehouse.declare(AUDIT, LOAD_STEPS, LOAD_STEP_COLUMNS)
    history_df = warehouse.read(AUDIT, LOAD_STEPS)
    return (
        history_df
        if load_id is None
        else history_df.filter(F.col("load_id") == load_id)
    )


class LoadAttempt:
    """A single attempt to load a layer. Tables recorded as loaded under the same ``load_id`` are not reloaded."""

    def __init__(self, warehouse: Warehouse, layer: str, load_id: str | None = None):
        self._warehouse = warehouse
        self._layer = layer
        self._load_id = load_id or new_load_id()
        tables = self._audited_tables()
        self._number = 1 + max((table.attempts or 0 for table in tables), default=0)
        self._kept_rows = {
            table.table_name: table.rows_loaded
            for table in tables
            if table.load_id == self._load_id and table.outcome == LOADED
        }

    @property
    def unfinished(self) -> list[Feed]:
        """The feeds that have not been loaded yet."""
        return [feed for feed in FEEDS if feed.name not in self._kept_rows]

    def run(self, load_fn: Callable[[Feed], Mapping[str, int]]) -> None:
        """Call ``load_fn`` for each unfinished feed in order, and record the counts it returns.

        On the first error, record it, mark the remaining steps as skipped and re-raise it. Each step's audit record
        is written while the next step runs; if the record is lost, the step is simply rerun on resume.
        """
        start_time = time.monotonic()
        failure: Exception | None = None
        pending_records: list[dict[str, Any]] = []
        write_futures = []
        with background(self._warehouse.spark, threads=1) as submit:
            for step_no, feed in enumerate(FEEDS, start=1):
                if failure:
                    step = {"outcome": SKIPPED}
                elif feed.name in self._kept_rows:
                    step = {"outcome": KEPT, "rows_loaded": self._kept_rows[feed.name]}
                else:
                    write_futures.append(submit(self._record, pending_records))
                    pending_records = []
                    step, failure = _run_timed_step(load_fn, feed)
                log.info(
                    "%s.%s %s, rows: %s",
                    self._layer,
                    feed.name,
                    step["outcome"],
                    step.get("rows_loaded", "-"),
                )
                pending_records.append(
                    {"step_no": step_no, "table_name": feed.name, **step}
                )
            summary = (
                {"outcome": FAILED, "error": str(failure)}
                if failure
                else {"outcome": LOADED}
            )
            write_futures.append(
                submit(
                    self._record,
                    [
                        *pending_records,
                        {**summary, "seconds": time.monotonic() - start_time},
                    ],
                )
            )
        if failure:
            raise failure
        for future in write_futures:
            future.result()

    def _record(self, steps: list[dict[str, Any]]) -> None:
        if not steps:
            return
        now = datetime.now(UTC).replace(tzinfo=None)
        common_fields = {
            "load_id": self._load_id,
            "layer": self._layer,
            "attempt_no": self._number,
            "recorded_at": now,
        }
        rows = [
            [(common_fields | step).get(name) for name in LOAD_STEP_COLUMNS]
            for step in steps
        ]
        audit_df = create_literal_df(
            self._warehouse.spark, rows, to_ddl(LOAD_STEP_COLUMNS)
        )
        self._warehouse.append(AUDIT, LOAD_STEPS, audit_df.coalesce(1))

    def _audited_tables(self) -> list[Row]:
        """Return, for each table in the layer, this load's attempt count and the latest write by any load."""
        history_df = read_load_history(self._warehouse)
        if not history_df.inputFiles():
            return []
        written_at = F.when(F.col("outcome").isin(LOADED, FAILED), F.col("recorded_at"))
        return (
            history_df.filter(F.col("layer") == self._layer)
            .groupBy("table_name")
            .agg(
                F.max(
                    F.when(F.col("load_id") == self._load_id, F.col("attempt_no"))
                ).alias("attempts"),
                F.max_by(
                    F.struct("load_id", "outcome", "rows_loaded"), written_at
                ).alias("last_write"),
            )
            .select("table_name", "attempts", "last_write.*")
            .collect()
        )


def _run_timed_step(
    load_fn: Callable[[Feed], Mapping[str, int]], feed: Feed
) -> tuple[dict[str, Any], Exception | None]:
    """Run and time one step, returning its audit fields and the exception if it failed."""
    start_time = time.monotonic()
    try:
        audit_fields, failure = {**load_fn(feed), "outcome": LOADED}, None
    except Exception as error:
        audit_fields, failure = {"outcome": FAILED, "error": str(error)}, error
    return {**audit_fields, "seconds": time.monotonic() - start_time}, failure
