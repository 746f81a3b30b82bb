"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stratamart.feeds import FEEDS, Columns, Feed, to_ddl
from stratamart.plans.layers import Layers
from stratamart.sources.extracts import (
    UPDATE_COLUMNS,
    UPDATE_TABLES,
    LINE_ARCHIVE,
    LINE_ARCHIVE_COLUMNS,
)
from stratamart.sources.scratch import create_literal_df

RUN_TIME = datetime(2025, 1, 1)

EXTRACT_TABLES: dict[str, Columns] = {
    **{feed.name: feed.columns for feed in FEEDS},
    **{
        name: {**feed.columns, **UPDATE_COLUMNS} for feed, name in UPDATE_TABLES.items()
    },
    LINE_ARCHIVE: LINE_ARCHIVE_COLUMNS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Crash(Exception):
    """Raised to simulate an application crash."""


def make_raw_df(spark: SparkSession, feed: Feed, *records: Mapping) -> DataFrame:
    """Build a raw feed DataFrame with nulls for missing fields. Add update columns if any record has ``batch_no``."""
    columns = (
        {**feed.columns, **UPDATE_COLUMNS}
        if any("batch_no" in record for record in records)
        else feed.columns
    )
    assert all(name in columns for record in records for name in record)
    return create_literal_df(
        spark,
        [[record.get(name) for name in columns] for record in records],
        to_ddl(columns),
    )


def make_raw_layers(
    spark: SparkSession, records_by_feed: Mapping[Feed, Sequence[Mapping]]
) -> Layers:
    return Layers.from_raw(
        lambda feed: make_raw_df(spark, feed, *records_by_feed.get(feed, [])), RUN_TIME
    )


def write_parquet(path: Path, columns: Columns, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_extracts(
    extracts_dir: Path, tables: Mapping[str, Sequence[Sequence]], part: str = "all"
) -> Path:
    """Write one Parquet part file per extract table. Tables missing from ``tables`` get a file with no rows."""
    for name, columns in EXTRACT_TABLES.items():
        write_parquet(
            extracts_dir / f"{name}.parquet" / f"{part}.parquet",
            columns,
            tables.get(name, []),
        )
    return extracts_dir


def make_row(feed: Feed, **values) -> tuple:
    """Build a feed row for :func:`write_extracts`, with nulls for unspecified columns."""
    assert set(values) <= set(feed.columns)
    return tuple(map(values.get, feed.columns))


def list_parquet_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files under a warehouse directory."""
    return set(Path(directory.removeprefix("file:")).rglob("*.parquet"))


def query_duckdb(extracts_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in EXTRACT_TABLES:
            path = extracts_dir / f"{name}.parquet"
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        map(tuple, table), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted
