"""Mergeable quantile sketches of non-negative values, stored as rows of bucket counts.

Buckets grow geometrically, so each estimate is within ``RELATIVE_ERROR`` of the true quantile. Merging sums counts and
is lossless, so results do not depend on partitioning. See Masson, Rim and Lee, "DDSketch", VLDB 2019.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Smaller values are treated as 0. About 3,500 buckets cover the range from this value to 1e9.
MIN_POSITIVE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a sketch per key as ``bucket`` and ``count`` rows. Zeros go in the null bucket; null values are ignored."""
    bucket = F.when(
        F.col(value_column) >= MIN_POSITIVE_VALUE,
        F.ceil(F.ln(value_column) / math.log(_BUCKET_GROWTH_FACTOR)),
    )
    return (
        df.filter(F.isnotnull(value_column))
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches, such as those of finer-grained groups or separate batches, into one per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's ``count`` and, per named quantile, the smallest value whose cumulative fraction reaches it."""
    key_window = Window.partitionBy(*keys)
    cdf = sketches.withColumns(
        {
            "value": F.coalesce(
                F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR),
                F.lit(0.0),
            ),
            "share": F.sum("count").over(key_window.orderBy("bucket"))
            / F.sum("count").over(key_window),
        }
    )
    estimates = (
        F.min(F.when(F.col("share") >= q, F.col("value"))).alias(name)
        for name, q in quantiles.items()
    )
    return cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
