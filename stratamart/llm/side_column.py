"""Attaches values computed on a narrow table to their large source rows without a join.

A join would shuffle the large rows. Instead, they stay in their files: each row is addressed by a block of its file
and a line within that block. Values are written per block, and each task looks up the values for the rows it reads.
"""

from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.llm.storage import create_in_task, open_in_task, stage
from stratamart.llm.tasks import ship_package
from stratamart.sources import files
from stratamart.sources.scratch import create_temp_folder

_BLOCK_BITS = 16
_PASSTHROUGH_PLAN_NODES = ("Project", "Filter", "SubqueryAlias")


def with_row_address(df: DataFrame) -> DataFrame:
    """Add ``block`` and ``line`` columns that identify each row consistently across reads and tasks.

    The input is materialized first unless it is a Parquet scan with only projections and filters.
    """
    if _is_simple_file_scan(df):
        with suppress(AnalysisException):
            return _add_address_columns(df)
    return _add_address_columns(stage(df))


def side_column(values_df: DataFrame, column_name: str) -> Column:
    """Store the bigint column ``column_name`` by row address and return a column that looks it up by that address."""
    spark = values_df.sparkSession
    ship_package(spark)
    folder = files.qualify_path(spark, create_temp_folder(spark, "column"))

    def write_block(block: pa.Table) -> pa.Table:
        lines = block["line"].to_numpy()
        values_by_line = np.zeros(lines.max() + 1, "<i8")
        values_by_line[lines] = block[column_name].to_numpy()
        with create_in_task(folder, f"block{block['block'][0].as_py()}") as stream:
            stream.write(values_by_line.tobytes())
        return block.select(["block"]).slice(0, 1)

    @F.arrow_udf("long")
    def fetch(blocks: pa.Array, lines: pa.Array) -> pa.Array:
        blocks = blocks.to_numpy()
        lines = lines.to_numpy()
        values = np.zeros(len(lines), np.int64)
        for block in np.unique(blocks):
            with open_in_task(f"{folder}/block{block}") as stream:
                values[blocks == block] = np.frombuffer(stream.read(), "<i8")[
                    lines[blocks == block]
                ]
        return pa.array(values)

    values_df.select("block", "line", column_name).groupBy("block").applyInArrow(
        write_block, "block long"
    ).count()
    return fetch("block", "line")


def _add_address_columns(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    block = F.xxhash64(
        metadata["file_path"], F.shiftright(metadata["row_index"], _BLOCK_BITS)
    )
    return df.withColumns(
        {
            "block": block,
            "line": (metadata["row_index"] % (1 << _BLOCK_BITS)).cast("int"),
        }
    )


def _is_simple_file_scan(df: DataFrame) -> bool:
    """Return whether the plan is a deterministic file scan that yields each source row at most once."""
    plan = node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _PASSTHROUGH_PLAN_NODES:
        node = node.children().head()
    distinct_file_count = len(df._jdf.inputFiles())
    reads_files = node.nodeName() == "LogicalRelation" and distinct_file_count > 0
    return (
        reads_files
        and plan.deterministic()
        and len(node.relation().inputFiles()) == distinct_file_count
    )
