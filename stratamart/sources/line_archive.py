"""Restore CSV files that were archived as one row per line, so that they can be reloaded."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.feeds import FEEDS, Feed
from stratamart.functions.text import strip_carriage_return
from stratamart.operators.joins import lookup_join
from stratamart.sources import files
from stratamart.sources.csv_feeds import Landing
from stratamart.sources.scratch import create_temp_folder

LINES_PER_PIECE = 250_000


def restore_files(
    archive_df: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    lines_per_piece: int = LINES_PER_PIECE,
) -> Landing:
    """Restore the archived files of ``feeds`` to a temporary landing folder that is deleted on application exit."""
    folder = create_temp_folder(archive_df.sparkSession, "landing")
    _write_pieces(archive_df, feeds, lines_per_piece, folder)
    return _build_landing(archive_df.sparkSession, folder)


def restore_new_files(archive_df: DataFrame, feed: Feed, folder: str) -> Landing:
    """Restore a feed's archived files that are missing from a persistent landing folder, in one atomic commit."""
    spark = archive_df.sparkSession
    landing = _build_landing(spark, folder)
    existing_ids_df = landing.source_files(feed).select(archived_file_id())
    new_lines_df = lookup_join(
        archive_df.filter(F.col("feed") == feed.name),
        existing_ids_df,
        "file_id",
        "anti",
    )
    if not new_lines_df.isEmpty():
        with files.publishing(
            spark, f"{folder}/{landing.stem(feed)}", uuid4().hex
        ) as staging_path:
            _write_pieces(new_lines_df, [feed], LINES_PER_PIECE, staging_path)
    return landing


def read_archived_headers(archive_df: DataFrame) -> DataFrame:
    """Return ``feed``, ``file_id`` and ``header`` (null if line 1 is missing) per archived file of the known feeds."""
    lines_df = archive_df.filter(F.col("feed").isin([feed.name for feed in FEEDS]))
    first_lines_df = lines_df.selectExpr(
        "feed", "file_id", "if(line_no = 1, line_text, NULL) AS header"
    ).distinct()
    headers_df = first_lines_df.groupBy("feed", "file_id").agg(
        F.expr("max(header) AS header")
    )
    return headers_df.withColumn("header", strip_carriage_return("header"))


def archived_file_id(path_column: str = "source_file") -> Column:
    """Extract the archive's ``file_id`` from the path of a restored file."""
    return F.expr(
        f"bigint(substring_index(`{path_column}`, '/file_id=', -1)) AS file_id"
    )


def _build_landing(spark: SparkSession, folder: str) -> Landing:
    return Landing(
        spark, folder, stem=lambda feed: f"feed={feed.name}", may_lack_feeds=True
    )


def _write_pieces(
    archive_df: DataFrame, feeds: Sequence[Feed], lines_per_piece: int, folder: str
) -> None:
    """Write archived files in chunks, so that a large file is not written by a single task.

    A chunk that does not start with the original header gets one built from the feed's column names, since a loader
    would otherwise treat its first data line as the header.
    """
    headers = ", ".join(f"'{feed.name}', '{','.join(feed.columns)}'" for feed in feeds)
    row_number = "row_number() OVER (PARTITION BY feed, file_id, piece ORDER BY line_no != 1, line_no)"
    line_expr = rf"if(line_no != 1 AND {row_number} = 1, concat(map({headers})[feed], '\n', line_text), line_text) AS value"
    (
        archive_df.filter(F.col("feed").isin([feed.name for feed in feeds]))
        .selectExpr("*", f"line_no div {lines_per_piece} AS piece")
        .selectExpr("feed", "file_id", "piece", line_expr)
        .write.partitionBy("feed", "file_id", "piece")
        .mode("append")
        .text(folder)
    )
