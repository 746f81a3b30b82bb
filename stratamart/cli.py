"""Command-line interface to refresh, validate and query a warehouse, or run a single job."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stratamart.feeds import FEEDS
from stratamart.operators.joins import union_with_label
from stratamart.plans.audit import DataQualityError, new_load_id
from stratamart.plans.bronze import MAX_BAD_LINES
from stratamart.plans.layers import Layers
from stratamart.plans.refresh import full_refresh
from stratamart.plans.silver import has_silver
from stratamart.plans.views import publish_views, read_snapshot
from stratamart.quality.bronze import detect_header_drift
from stratamart.quality.suites import run_all_checks
from stratamart.queries.catalog import all_queries
from stratamart.queries.context import RUN_TIME_SETTING, WAREHOUSE_SETTING
from stratamart.session import build_session
from stratamart.sources.csv_feeds import Landing
from stratamart.sources.scratch import checkpoint
from stratamart.sources.warehouse import Warehouse

OK, REFUSED, CHECKS_FAILED = 0, 1, 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34}{query.__doc__}")
        return OK
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.action(spark or build_session(options.master), options)
    except (DataQualityError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return REFUSED


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, options.warehouse, options.prefix)
    landing = Landing(spark, options.landing)
    load_id = options.load_id or new_load_id()
    try:
        result = full_refresh(
            warehouse,
            landing,
            options.run_time,
            options.max_bad_lines,
            options.strict_dates,
            load_id,
        )
    except Exception:
        print(
            f"The refresh stopped. Pass --load-id {load_id} to keep the tables that it finished.",
            file=sys.stderr,
        )
        raise
    _show_checks(result.check_results)
    return OK


def _run_checks(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(spark, options)
    results = run_all_checks(
        warehouse, Layers.from_warehouse(warehouse, options.run_time)
    )
    _show_checks(results)
    return OK if results.filter("NOT passed").isEmpty() else CHECKS_FAILED


def _check_headers(spark: SparkSession, options: argparse.Namespace) -> int:
    landing = Landing(spark, options.landing)
    headers = union_with_label(
        "feed", {feed.name: landing.headers(feed) for feed in FEEDS}
    )
    mismatched_headers = checkpoint(
        detect_header_drift(headers).filter("verdict != 'match'")
    )
    _output_result(mismatched_headers, options)
    return OK if mismatched_headers.isEmpty() else CHECKS_FAILED


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(spark, options)
    publish_views(warehouse)
    read_snapshot(warehouse)
    warehouse.declare_stored()
    return _output_result(spark.sql(options.statement), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    spark.conf.set(RUN_TIME_SETTING, options.run_time.isoformat())
    if options.warehouse:
        spark.conf.set(WAREHOUSE_SETTING, options.warehouse)
    return _output_result(all_queries()[options.query](spark, options.folder), options)


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if not has_silver(spark, options.warehouse):
        raise FileNotFoundError(f"{options.warehouse} holds no warehouse")
    return Warehouse(spark, options.warehouse, options.prefix)


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    return OK


def _show_checks(results: DataFrame) -> None:
    results.orderBy("passed", "check_name").show(100, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master",
        help="Spark master, unless spark-submit or Spark's defaults name one",
    )
    session_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )

    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    warehouse_parser.add_argument("warehouse", help="root folder of the warehouse")
    warehouse_parser.add_argument(
        "--prefix",
        default="",
        help="put before the layers' schema names in the catalog",
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="stratamart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    refresh = commands.add_parser(
        "refresh",
        parents=[warehouse_parser],
        help="load CSV files through to gold and check them",
    )
    refresh.add_argument("landing", help="folder with source_crm/ and source_erp/")
    refresh.add_argument(
        "--max-bad-lines", type=int, default=MAX_BAD_LINES, help="allowed per file"
    )
    refresh.add_argument(
        "--strict-dates", action="store_true", help="stop at an impossible sales date"
    )
    refresh.add_argument("--load-id", help="resume the stopped load of this id")
    refresh.set_defaults(action=_run_refresh)

    check = commands.add_parser(
        "check",
        parents=[warehouse_parser],
        help=f"run all checks; exit {CHECKS_FAILED} if one fails",
    )
    check.set_defaults(action=_run_checks)

    headers = commands.add_parser(
        "headers",
        parents=[session_parser, output_parser],
        help="list CSV files with unexpected headers",
    )
    headers.add_argument("landing", help="folder with source_crm/ and source_erp/")
    headers.set_defaults(action=_check_headers)

    sql = commands.add_parser(
        "sql",
        parents=[warehouse_parser, output_parser],
        help="query the tables and gold views",
    )
    sql.add_argument("statement")
    sql.set_defaults(action=_run_sql)

    run = commands.add_parser(
        "run", parents=[session_parser, output_parser], help="run one query"
    )
    run.add_argument("query", choices=all_queries(), metavar="query")
    run.add_argument(
        "folder", help="folder of Parquet extracts, or the root of a loaded warehouse"
    )
    run.add_argument(
        "--warehouse",
        help="where the query stores its tables and resumes; default: a new folder",
    )
    run.set_defaults(action=_run_query)
    return parser
