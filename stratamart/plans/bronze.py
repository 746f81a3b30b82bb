"""Loads the CSV feeds into typed bronze tables without cleansing them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame

from stratamart.feeds import FEEDS, Feed
from stratamart.plans.audit import DataQualityError, LoadAttempt
from stratamart.session import background, run_concurrently
from stratamart.sources.csv_feeds import ParsedFeed, Landing
from stratamart.sources.scratch import release_materialized
from stratamart.sources.warehouse import BRONZE, QUARANTINE, Warehouse

# Maximum number of malformed lines allowed in one file before its feed is rejected.
MAX_BAD_LINES = 10


def create_bronze_tables(warehouse: Warehouse) -> None:
    """Create the bronze layer and its six typed tables if they do not exist."""
    for feed in FEEDS:
        warehouse.declare(BRONZE, feed.name, feed.columns)


def load_feed(warehouse: Warehouse, landing: Landing, feed: Feed) -> DataFrame:
    """Overwrite a feed's bronze and quarantine tables, with no malformed line limit, and return the bronze table."""
    warehouse.declare(BRONZE, feed.name, feed.columns)
    _write_feed_tables(warehouse, feed, landing.delivery(feed), None, {})
    return warehouse.read(BRONZE, feed.name)


def load_bronze(
    warehouse: Warehouse,
    landing: Landing,
    max_bad_lines: int | None = MAX_BAD_LINES,
    load_id: str | None = None,
    lineage: Mapping[str, Column] | None = None,
) -> None:
    """Run an audited refresh of all six bronze tables, stopping at the first failure. Reuse a ``load_id`` to resume.

    All feeds are parsed and validated concurrently, but a feed's tables are written only in its own step. A rejected
    feed overwrites only its quarantine table, and a skipped step writes nothing. ``lineage`` supplies expressions for
    columns added to the table schemas; they may reference a row's ``source_file``.
    """
    create_bronze_tables(warehouse)
    attempt = LoadAttempt(warehouse, BRONZE, load_id)
    with background(warehouse.spark, len(FEEDS)) as submit:
        parse_futures = {
            feed: submit(landing.delivery, feed) for feed in attempt.unfinished
        }
        attempt.run(
            lambda feed: _write_feed_tables(
                warehouse,
                feed,
                parse_futures[feed].result(),
                max_bad_lines,
                lineage or {},
            )
        )


def _write_feed_tables(
    warehouse: Warehouse,
    feed: Feed,
    parsed_feed: ParsedFeed,
    max_bad_lines: int | None,
    lineage: Mapping[str, Column],
) -> dict[str, int]:
    write_quarantine = partial(
        warehouse.replace, QUARANTINE, feed.name, parsed_feed.bad_lines
    )
    if max_bad_lines is not None and parsed_feed.most_bad_lines > max_bad_lines:
        write_quarantine()
        reason = f"{parsed_feed.worst_file} has {parsed_feed.most_bad_lines} bad lines"
        raise DataQualityError(f"{reason}; at most {max_bad_lines} are allowed")
    valid_df = parsed_feed.rows.withColumns(dict(lineage)).drop("source_file")
    write_metrics = run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, BRONZE, feed.name, valid_df),
        write_quarantine,
    )
    release_materialized(parsed_feed.staged)
    loaded_count, rejected_count = (metrics["rows_loaded"] for metrics in write_metrics)
    return {
        "file_count": parsed_feed.file_count,
        "rows_read": loaded_count + rejected_count,
        "rows_loaded": loaded_count,
        "rows_rejected": rejected_count,
    }
