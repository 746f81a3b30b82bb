"""Row numbers and running aggregates that avoid sending a whole table, or one large group, through a single task.

Rows are range-partitioned into consecutive slices of the sort order. Each slice is processed independently, then
combined with the results of the preceding slices using one summary row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratamart.operators.salting import row_hash
from stratamart.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_ROW_NUMBER_CHUNK_SIZE = 1 << 16


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, first: int = 1
) -> DataFrame:
    """Prepend a bigint column of consecutive row numbers. Rows are materialized to keep it stable across reads."""
    indexed_df = (
        _with_range_slice(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    materialized_df = materialize(indexed_df)
    slice_stats = sorted(
        materialized_df.groupBy("_slice").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 1)
    for slice_id, row_count, min_row_id in slice_stats:
        offsets[slice_id] = first - min_row_id
        first += row_count
    offset_expr = f"get(array({', '.join(f'{offset}L' for offset in offsets)}), _slice)"
    return materialized_df.select(
        F.expr(f"_place + {offset_expr} AS `{output_col}`"), *df.columns
    )


def build_row_number_sql(
    source_sql: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    slice_bits: int = 12,
) -> str:
    """Build the SQL equivalent of an ascending :func:`with_row_number` for views, which cannot materialize data.

    Duplicate rows are counted first and numbered as one run, so they cannot skew a slice. The boundaries between the
    ``2 ** slice_bits`` slices are the sort keys with the smallest hashes: a uniform sample that stays deterministic
    when Spark re-evaluates it. Each run is assigned to its slice by binary search.
    """
    search_steps = ", ".join(str(1 << bit) for bit in reversed(range(slice_bits)))
    columns_sql = ", ".join(columns)
    order_by_sql = ", ".join(order_by)
    return f"""
        WITH runs AS (SELECT {columns_sql}, count(*) AS copies FROM ({source_sql}) GROUP BY {columns_sql}),
        keyed AS (SELECT *, struct({order_by_sql}) AS sort_key FROM runs),
        sampled AS (
            SELECT sort_key FROM keyed ORDER BY xxhash64(sort_key, copies), sort_key LIMIT {(1 << slice_bits) - 1}),
        fenced AS (SELECT *, (SELECT sort_array(collect_list(sort_key)) FROM sampled) AS fences FROM keyed),
        sliced AS (
            SELECT {columns_sql}, copies,
                   aggregate(array({search_steps}), 0,
                             (passed, step) -> passed + if(get(fences, passed + step - 1) < sort_key, step, 0)) AS slice
            FROM fenced),
        starts AS (
            SELECT slice, sum(sum(copies)) OVER (ORDER BY slice) - sum(copies) AS rows_before
            FROM sliced GROUP BY slice),
        ended AS (
            SELECT /*+ BROADCAST(starts) */ {columns_sql}, copies,
                   rows_before + sum(copies) OVER so_far AS last
            FROM sliced LEFT JOIN starts USING (slice)
            WINDOW so_far AS (PARTITION BY slice ORDER BY {order_by_sql} ROWS UNBOUNDED PRECEDING)),
        stretches AS (SELECT *, explode(sequence(last - copies + 1, last, {_ROW_NUMBER_CHUNK_SIZE}L)) AS first FROM ended)
        SELECT explode(sequence(first, least(first + {_ROW_NUMBER_CHUNK_SIZE - 1}, last))) AS {output_col}, {columns_sql}
        FROM stretches"""


@dataclass(frozen=True)
class RunningAggregate:
    """A column aggregate that can be computed per slice, with a ``combine`` function to merge two partial results."""

    column: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: Column | str) -> RunningAggregate:
    """Define a running sum of the preceding values, or 0 if there are none."""
    return RunningAggregate(
        column, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(column: Column | str) -> RunningAggregate:
    """Define a running maximum of the preceding values, or null if there are none."""
    return RunningAggregate(column, F.max, F.greatest)


def running_min(column: Column | str) -> RunningAggregate:
    """Define a running minimum of the preceding values, or null if there are none."""
    return RunningAggregate(column, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group. With no keys, all rows form a single group."""
    materialized_df = materialize(_with_range_slice(df, [*keys, *order_by]))
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_slices_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    preceding_rows_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    join_key = F.struct("_slice", *keys)

    # Only a slice's first group can start in an earlier slice, so at most one row per slice is broadcast.
    carryover_df = (
        materialized_df.groupBy("_slice", *keys)
        .agg(
            *(agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items())
        )
        .select(
            join_key.alias("_piece"),
            F.count("*").over(preceding_slices_window).alias("_slices_before"),
            *(
                agg.aggregate(name).over(preceding_slices_window).alias(f"_{name}")
                for name, agg in aggregates.items()
            ),
        )
        .filter("_slices_before > 0")
    )
    partial_aggs = {
        name: agg.aggregate(agg.column).over(preceding_rows_window)
        for name, agg in aggregates.items()
    }
    combined_aggs = (
        agg.combine(F.col(name), F.col(f"_{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    joined_df = materialized_df.withColumns({**partial_aggs, "_piece": join_key}).join(
        F.broadcast(carryover_df), "_piece", "left"
    )
    return joined_df.select(*df.columns, *combined_aggs)


def cumulative_daily_window(date_col: str) -> WindowSpec:
    """Return an unpartitioned cumulative window for data already aggregated to one row per day, and therefore small."""
    return Window.orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _with_range_slice(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add the range partition id as ``_slice``. Bounds are sampled, so materialize the result before reusing it."""
    # The hash lets a long run of rows with equal sort keys span several slices.
    partitioned_df = df.withColumn("_hash", row_hash(df)).repartitionByRange(
        *order_by, "_hash"
    )
    return partitioned_df.drop("_hash").withColumn("_slice", F.spark_partition_id())
