"""Staging for large rows, and task-side file I/O on a file system shared by all executors."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from stratamart.sources import files
from stratamart.sources.scratch import materialize

# Parquet options for rows up to several megabytes in size: small row groups limit writer and reader memory usage.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_AHEAD_BYTES = 1 << 20


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a large intermediate result in the shared folder and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, **LARGE_ROW_WRITE_OPTIONS)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path for use in tasks. It must be new or empty."""
    if files.list_visible_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.create_folder(spark, folder)
    return files.qualify_path(spark, folder)


@contextmanager
def create_in_task(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write a file atomically. A retried task overwrites the same file."""
    filesystem, location = _resolve_filesystem(folder)
    temp_path = f"{location}/_{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_AHEAD_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{location}/{name}")


def open_in_task(path: str) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    filesystem, location = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(location), _READ_AHEAD_BYTES)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
