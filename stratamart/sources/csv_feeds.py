"""Discover, parse and validate the feeds' CSV files, reporting a reason for each rejected line.

The format is strict and simple. A file has one header. Fields are comma-separated and mapped by position; quotes
are ordinary characters; an empty field is null. Spark's own casts are more lenient (they accept ``+5`` or a date
with trailing characters), so lines are read as raw text and then parsed with the rules in this module.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.feeds import MAX_TEXT_LENGTH, Columns, Feed
from stratamart.functions.text import strip_carriage_return
from stratamart.operators.joins import lookup_join
from stratamart.sources import files
from stratamart.sources.scratch import (
    checkpoint,
    materialize,
    observe_metrics,
    create_literal_df,
)

LINES_SCHEMA = "path string, line_text string, in_first_split boolean"
BAD_LINES_SCHEMA = (
    "source_file string, line_text string, reason string, column_name string"
)

_SOURCE_FILE_EXPR = "substring_index(path, '/piece=', 1) AS source_file"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_ALWAYS_VALID_DATE_PATTERN = "[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"


@dataclass(frozen=True)
class _FieldFormat:
    """``shape`` matches all valid values, ``surely_valid`` only valid or empty ones; ``reason`` is the error code."""

    shape: str
    surely_valid: str
    reason: str


_TEXT_PATTERN = f"[^,]{{0,{MAX_TEXT_LENGTH}}}+"
_FORMATS = {
    "string": _FieldFormat(_TEXT_PATTERN, _TEXT_PATTERN, "too_long"),
    "int": _FieldFormat("-?[0-9]+", "(?:[0-9]{0,9}+|-[0-9]{1,9}+)", "bad_integer"),
    "bigint": _FieldFormat("-?[0-9]+", "(?:[0-9]{0,18}+|-[0-9]{1,18}+)", "bad_integer"),
    "date": _FieldFormat(
        _DATE_PATTERN, f"(?:{_ALWAYS_VALID_DATE_PATTERN})?", "bad_date"
    ),
    "timestamp_ntz": _FieldFormat(
        _DATE_PATTERN + _TIME_PATTERN,
        f"(?:{_ALWAYS_VALID_DATE_PATTERN}{_TIME_PATTERN})?",
        "bad_date",
    ),
}


@dataclass(frozen=True)
class ParsedFeed:
    """The result of parsing a feed's files: the typed ``rows`` and the ``bad_lines``, each with its ``source_file``.

    Both are read from ``staged``, which can be released once they are written. ``file_count`` excludes zero-byte
    files. ``worst_file`` is the file with the ``most_bad_lines``, with ties broken by path.
    """

    rows: DataFrame
    bad_lines: DataFrame
    staged: DataFrame
    file_count: int
    worst_file: str | None
    most_bad_lines: int


@dataclass(frozen=True)
class Landing:
    """The landing folder that the source systems deliver files to.

    A feed is one file, such as ``source_crm/cust_info.csv``, or any number of files under the folder
    ``source_crm/cust_info/``; ``stem`` overrides this naming. Files in ``piece=<n>`` folders are treated as chunks of
    a single source file. With ``streaming``, the feed's folder is monitored for new files.

    Unless ``may_lack_feeds`` is set, a missing feed raises an error, since loading it would truncate its table.
    """

    spark: SparkSession
    folder: str
    stem: Callable[[Feed], str] = attrgetter("file_stem")
    may_lack_feeds: bool = False
    streaming: bool = False
    files_per_trigger: int = 10_000

    def delivery(self, feed: Feed) -> ParsedFeed:
        """Parse and validate the feed's current files."""
        return parse_and_validate(self.lines(feed), feed.columns)

    def lines(self, feed: Feed) -> DataFrame:
        """Read the feed's raw lines in file order, with columns ``path``, ``line_text`` and ``in_first_split``."""
        if self.streaming:
            source = f"{self.folder}/{self.stem(feed)}"
            files.create_folder(self.spark, source)
            reader = files.stream_reader(self.spark).option(
                "maxFilesPerTrigger", self.files_per_trigger
            )
        elif source := self._paths(feed):
            reader = self.spark.read
        else:
            return create_literal_df(self.spark, [], LINES_SCHEMA)
        return reader.load(
            source, format="text", lineSep="\n", recursiveFileLookup=True
        ).select(
            F.expr("_metadata.file_path AS path"),
            strip_carriage_return("value").alias("line_text"),
            F.expr("_metadata.file_block_start = 0 AS in_first_split"),
        )

    def headers(self, feed: Feed) -> DataFrame:
        """Return each non-empty ``source_file`` with its first line as the ``header``."""
        indexed_df = (
            self.lines(feed)
            .filter("in_first_split")
            .withColumn("place", F.monotonically_increasing_id())
        )
        return indexed_df.groupBy(F.expr(_SOURCE_FILE_EXPR)).agg(
            F.expr("min_by(line_text, place) AS header")
        )

    def source_files(self, feed: Feed) -> DataFrame:
        """List each delivered ``source_file`` without reading its contents."""
        if not (paths := self._paths(feed)):
            return create_literal_df(self.spark, [], "source_file string")
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        return files_df.selectExpr(_SOURCE_FILE_EXPR).distinct()

    def _paths(self, feed: Feed) -> list[str]:
        stem = f"{self.folder}/{self.stem(feed)}"
        paths = [
            path for path in (f"{stem}.csv", stem) if files.exists(self.spark, path)
        ]
        if not paths and not self.may_lack_feeds:
            raise FileNotFoundError(
                f"There is neither a file {stem}.csv nor a folder {stem}"
            )
        return paths


def parse_and_validate(lines_df: DataFrame, columns: Columns) -> ParsedFeed:
    """Parse and validate the output of :meth:`Landing.lines` in one pass, staging it in the checkpoint folder.

    A bad line gets the ``reason`` and ``column_name`` of its leftmost error. Empty lines are skipped, as is the first
    line of each file, regardless of its content. A scan does not expose line numbers, so every line is staged with
    its position, and the first line of each file is filtered out afterwards.
    """
    cast_exprs = [
        f"try_cast(nullif(get(fields, {index}), '') AS {sql_type}) AS `{name}`"
        for index, (name, sql_type) in enumerate(columns.items())
    ]
    error_expr = (
        f"CASE WHEN line_text != '' THEN {_first_error_sql(columns)} END AS fault"
    )
    staged_df = materialize(
        lines_df.selectExpr("*", "monotonically_increasing_id() AS place", error_expr)
        .selectExpr(
            "*",
            "CASE WHEN line_text != '' AND fault IS NULL THEN split(line_text, ',') END AS fields",
        )
        .selectExpr(
            *(
                "path",
                "place",
                "in_first_split",
                "fields IS NOT NULL AS is_good",
                *cast_exprs,
            ),
            *(
                "if(fault IS NULL, NULL, line_text) AS line_text",
                "fault.reason",
                "fault.column_name",
            ),
        )
    )
    first_split_position = "if(in_first_split, place, NULL)"
    path_stats_df = staged_df.groupBy("path").agg(
        F.expr(f"min({first_split_position}) AS header"),
        F.expr(
            f"count(reason) - int(min_by(reason IS NOT NULL, {first_split_position})) AS bad"
        ),
    )
    grouped_by_file = path_stats_df.groupBy(F.expr(_SOURCE_FILE_EXPR))
    file_stats_df, observation = observe_metrics(
        grouped_by_file.agg(
            F.expr("collect_list(header) AS headers"), F.expr("sum(bad) AS bad")
        ),
        file_count=F.count("*"),
        worst_file=F.expr("min_by(source_file, struct(-bad, source_file))"),
        most_bad_lines=F.expr("zeroifnull(max(bad))"),
    )
    data_df = lookup_join(
        staged_df,
        checkpoint(file_stats_df).selectExpr("explode(headers) AS place"),
        "place",
        "anti",
    )
    valid_df = data_df.filter("is_good").selectExpr(*columns, _SOURCE_FILE_EXPR)
    invalid_df = data_df.filter("reason IS NOT NULL").selectExpr(
        _SOURCE_FILE_EXPR, "line_text", "reason", "column_name"
    )
    return ParsedFeed(valid_df, invalid_df, staged_df, **observation.get)


def _first_error_sql(columns: Columns) -> str:
    """Build SQL for the first error in ``line_text``, or null. A fast-path regex avoids splitting most lines."""
    valid_line_pattern = ",".join(
        _FORMATS[sql_type].surely_valid for sql_type in columns.values()
    )
    column_specs = ", ".join(
        f"struct('{name}' AS name, '{sql_type}' AS type)"
        for name, sql_type in columns.items()
    )
    when_clauses = " ".join(
        f"""WHEN place.type = '{sql_type}'
                 AND NOT ({_full_match_sql("field", field_format.shape)} AND try_cast(field AS {sql_type}) IS NOT NULL)
            THEN '{field_format.reason}'"""
        for sql_type, field_format in _FORMATS.items()
        if sql_type in columns.values()
    )
    check_expr = f"struct(CASE WHEN field = '' THEN NULL {when_clauses} END AS reason, place.name AS column_name)"
    results_expr = f"zip_with(split(line_text, ','), array({column_specs}), (field, place) -> {check_expr})"
    return f"""
        CASE WHEN {_full_match_sql("line_text", valid_line_pattern)} THEN NULL
             WHEN size(split(line_text, ',')) != {len(columns)}
             THEN struct('field_count' AS reason, string(NULL) AS column_name)
             ELSE get(filter({results_expr}, verdict -> verdict.reason IS NOT NULL), 0) END"""


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"
