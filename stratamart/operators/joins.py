"""Join and union operators. The joins stay parallel when either side is skewed on the join key."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.operators.salting import assign_salt, hot_keys, replicate_for_salts
from stratamart.session import run_concurrently
from stratamart.sources.scratch import checkpoint, estimate_size_bytes, observe_metrics

# Spark compares its broadcast threshold with compressed file size. In-memory rows can be larger by this factor.
MEMORY_PER_FILE_BYTE = 12


class Lookup:
    """A lookup table prepared once for joins on ``key``, a column present on both sides.

    A table whose file size is within ``spark.sql.autoBroadcastJoinThreshold`` needs no preparation, as Spark
    broadcasts it automatically. Any other table is checkpointed and measured in one pass, because Spark greatly
    overestimates the size of joins and aggregations. It is broadcast if the measured size is within the threshold;
    otherwise, or if broadcasting is disabled, the join uses :func:`salted_join`. Null keys never match.

    ``store`` forces a checkpoint even for a small table. Use it when the table is expensive to compute and reused.
    """

    def __init__(self, table: DataFrame, key: str, store: bool = False):
        threshold = (
            table.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        self._threshold = max(threshold, 0)
        self.key = key
        self.table = table.filter(F.isnotnull(key))
        self.measured_bytes: int | None = None
        self.is_broadcast = True
        if store or estimate_size_bytes(self.table) > threshold:
            observed_df, observation = observe_metrics(
                self.table, size=F.sum(_estimate_row_bytes(table))
            )
            self.table = checkpoint(observed_df)
            self.measured_bytes = observation.get["size"] or 0
            self.is_broadcast = (
                self.measured_bytes <= self._threshold * MEMORY_PER_FILE_BYTE
            )

    def recurring(self) -> Self:
        """Return a lookup for joins repeated on every batch, where each broadcast would go through the driver again.

        The table is always measured, and is broadcast only if its in-memory size is within the unscaled threshold.
        """
        lookup = (
            type(self)(self.table, self.key, store=True)
            if self.measured_bytes is None
            else copy(self)
        )
        lookup.is_broadcast = lookup.measured_bytes <= self._threshold
        return lookup

    def join(
        self, rows: DataFrame, how: str = "left", keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` (the left side) to the lookup table. ``keys_like`` is forwarded to :func:`salted_join`."""
        if not self.is_broadcast:
            return salted_join(rows, self.table, self.key, how, keys_like)
        return rows.join(
            self.table if self.measured_bytes is None else F.broadcast(self.table),
            self.key,
            how,
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into matched and unmatched rows, by whether their key is in the lookup table."""
        return self.join(rows, "semi").select(*rows.columns), self.join(
            rows, "anti"
        ).select(*rows.columns)


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` through a single-use :class:`Lookup`."""
    return Lookup(table, key).join(rows, how)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``semi`` or ``anti`` shuffle join, salting hot keys to spread them across tasks.

    When a key is hot on one side, its rows are distributed across salts and its rows on the other side are replicated
    for every salt, so each pair still matches exactly once. Hot keys are detected by sampling, which affects only load
    balancing. ``keys_like`` is an optional DataFrame with roughly the keys of ``left_df`` that is cheaper to sample.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}")
    right_df = right_df.filter(F.isnotnull(key))
    if how in ("semi", "anti"):
        right_df = right_df.select(key).distinct()
    left_hot_keys, right_hot_keys = run_concurrently(
        left_df.sparkSession,
        partial(hot_keys, keys_like or left_df, key),
        partial(hot_keys, right_df, key),
    )

    salt_cols = []
    if left_hot_keys is not None:
        left_df = assign_salt(left_df, key, left_hot_keys, "_left")
        right_df = replicate_for_salts(right_df, key, left_hot_keys, "_left")
        salt_cols.append("_left")
    if right_hot_keys is not None:
        left_df = replicate_for_salts(left_df, key, right_hot_keys, "_right")
        right_df = assign_salt(right_df, key, right_hot_keys, "_right")
        salt_cols.append("_right")
    joined_df = left_df.join(
        right_df.withColumn("_matched", F.lit(True)).hint("merge"),
        [key, *salt_cols],
        how,
    )
    if how == "left" and right_hot_keys is not None:
        # A key that is hot on the right always has a match, so drop left replicas whose salt received no right rows.
        joined_df = joined_df.filter("_matched OR _right = 0")
    return joined_df.drop("_matched", *salt_cols)


@contextmanager
def prepared_for_joins(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Salt, partition and cache materialized rows once, and yield a function that inner-joins them to a table.

    Intended for loops: each join shuffles only the other table, whatever its size, and never the cached rows.
    """
    hot_keys_df = hot_keys(rows, key)
    join_keys = [key] if hot_keys_df is None else [key, "_salt"]
    max_partition_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // max_partition_bytes,
    )
    salted_df = (
        rows if hot_keys_df is None else assign_salt(rows, key, hot_keys_df, "_salt")
    )
    cached_df = (
        salted_df.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(table: DataFrame) -> DataFrame:
        # If the table had more partitions, as an aggregate does, Spark would reshuffle the cached rows to match it.
        copartitioned_df = (
            table
            if hot_keys_df is None
            else replicate_for_salts(table, key, hot_keys_df, "_salt")
        ).repartition(num_partitions, *join_keys)
        return cached_df.join(copartitioned_df.hint("merge"), join_keys)

    try:
        # The optimiser only knows a cached table's partitioning once the cache is populated.
        cached_df.count()
        yield join
    finally:
        cached_df.unpersist()


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames that have the same columns, prepending ``label_col`` to identify each row's source."""
    return reduce(
        lambda acc, df: acc.unionByName(df),
        (
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        ),
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate in-memory row size: 8 bytes per field, 8 for null flags, and the text size of variable-length values."""
    variable_length_cols = [
        name
        for name, sql_type in table.dtypes
        if sql_type.startswith(("string", "array", "struct"))
    ]
    length_exprs = (
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in variable_length_cols
    )
    return F.expr(" + ".join([f"{8 * (len(table.columns) + 1)}L", *length_exprs]))
