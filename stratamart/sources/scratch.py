"""Store intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

import re
import tempfile
from collections.abc import Iterable, Sequence
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratamart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="stratamart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return (
        f"{get_checkpoint_folder(spark).rstrip('/')}/stratamart-{purpose}-{uuid4().hex}"
    )


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder at a :func:`new_scratch_path` that is deleted recursively on application exit."""
    temp_folder = new_scratch_path(spark, purpose)
    fs, hadoop_path = files.get_fs_and_path(spark, temp_folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_folder


def materialize(rows: DataFrame, **write_options: str) -> DataFrame:
    """Write ``rows`` as Parquet to a folder from :func:`create_temp_folder` and read them back.

    Unlike a :func:`checkpoint`, the result supports column pruning and gives the optimiser accurate size statistics.
    """
    spark = rows.sparkSession
    temp_folder = create_temp_folder(spark, "rows")
    rows.write.options(**write_options).parquet(temp_folder, mode="append")
    materialized_df = spark.read.schema(rows.schema).parquet(temp_folder)
    _materialized_folders[materialized_df] = temp_folder
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the files of a :func:`materialize` result that is no longer needed. No-op for any other DataFrame."""
    temp_folder = _materialized_folders.pop(df, None)
    if temp_folder is not None:
        fs, hadoop_path = files.get_fs_and_path(df.sparkSession, temp_folder)
        fs.delete(hadoop_path, True)


def superseding(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next state of a loop, then free the previous state with :func:`release_materialized`."""
    next_df = materialize(rows)
    release_materialized(previous_df)
    return next_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Faster than :func:`materialize` for narrow DataFrames that are read in full.

    Avoid in loops: a checkpoint keeps the optimiser's size estimate, which joins multiply on every iteration.
    """
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` with an ``Observation`` whose aggregate metrics are collected when the rows are written."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for a DataFrame, derived from file sizes. Does not trigger a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows as a local relation, which can be read without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
