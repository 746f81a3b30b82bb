"""Keeps per-task memory constant by scaling the partition count with the row count.

Spark sizes partitions by compressed bytes, before a join or an ``explode`` multiplies the rows. When most groups have
a single row, partial aggregation then builds a hash table with millions of entries that barely reduces the shuffle.
"""

import math

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK_SETTING = "spark.stratamart.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys``, sized for ``row_count`` rows. Grouping by the same keys needs no further shuffle.

    ``row_count`` estimates the current rows, or the rows after expansion in those tasks. It affects only load balancing.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
        ),
        *keys,
    )
