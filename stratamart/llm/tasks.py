"""Runs NumPy and Arrow code inside Spark tasks, a few megabytes of rows at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratamart.llm.worker_memory import end_task
from stratamart.sources import files
from stratamart.sources.scratch import create_temp_folder

SLICE_BYTES = 2 << 20

Columns = Mapping[str, Any]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each partition's slices. It must yield mappings of names to Arrow-convertible columns.

    A slice holds up to ``slice_bytes`` of string and binary data, plus at most one more row, and never spans Spark's
    Arrow batches. If the session has no batch size limit configured, it is set to ``SLICE_BYTES``: a task holds
    several off-heap copies of a batch, and by default each can reach 64 MB.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.mapInArrow(
        partial(
            _apply_transform, transform, to_arrow_schema(spark_schema), slice_bytes
        ),
        spark_schema,
    )


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`map_partitions`, but call ``transform`` once per slice."""
    return map_partitions(df, partial(map, transform), schema, slice_bytes)


def repartition_evenly(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition small but expensive materialized rows evenly, so Spark does not coalesce them by size."""
    return df.repartitionByRange(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order_by
    )


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = files.qualify_path(spark, create_temp_folder(spark, "code"))
    zip_name = f"{folder.rpartition('/')[2]}.zip"
    files.write_bytes_atomically(spark, folder, zip_name, zip_buffer.getvalue())
    context.addPyFile(f"{folder}/{zip_name}")
    _shipped_app_ids.add(context.applicationId)


def _apply_transform(
    transform: Callable,
    schema: pa.Schema,
    slice_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for columns in transform(
        batch_slice
        for batch in batches
        for batch_slice in _slice_batch(batch, slice_bytes)
    ):
        yield pa.RecordBatch.from_pydict(columns, schema)
    end_task()


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.ones(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    _, starts, lengths = np.unique(
        (row_sizes.cumsum() - row_sizes) // slice_bytes,
        return_index=True,
        return_counts=True,
    )
    return (
        batch.slice(start, length)
        for start, length in zip(starts, lengths, strict=True)
    )
