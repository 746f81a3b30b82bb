"""Approximate reports based on bounded-size sketches, for queries whose exact results would shuffle every key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions.dates import month_of
from stratamart.plans.layers import Layers
from stratamart.reports.lines import get_order_lines

# 2 ** 14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Counters per potential hot key. This keeps the count error below a tenth of the threshold.
HOT_KEY_PRECISION = 30
# Per-partition sketches are first merged into this many groups, so that no single task merges them all.
_SKETCH_GROUPS = 1024


def build_daily_buyer_sketches(layers: Layers) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs per order date, and count the lines that have a customer ID."""
    by_day = get_order_lines(layers, "customer_id", "order_date").groupBy("order_date")
    sketch = F.hll_sketch_agg("customer_id", BUYER_SKETCH_BITS)
    return by_day.agg(F.expr("count(*) AS line_count"), sketch.alias("buyers"))


def estimate_distinct_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into line counts and approximate distinct buyers per day, month, year and overall."""
    periods = """stack(4, 'day', order_date, 'month', trunc(order_date, 'month'), 'year', trunc(order_date, 'year'),
                       'all', NULL) AS (grain, period)"""
    return (
        daily_sketches.selectExpr("*", periods)
        .groupBy("grain", "period")
        .agg(
            F.expr("coalesce(period, min(order_date)) AS period_start"),
            F.expr("sum(line_count) AS line_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS approx_buyers"),
        )
        .drop("period")
    )


def estimate_order_value_quantiles(
    layers: Layers, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles by month of each order's earliest line. Estimates are actual order values."""
    orders = (
        get_order_lines(layers, "order_number", "order_date", "sales_amount")
        .groupBy("order_number")
        .agg(
            month_of(F.min("order_date")).alias("order_month"),
            F.expr("sum(sales_amount) AS value"),
        )
    )
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    monthly = orders.groupBy("order_month").agg(
        F.expr("count(*) AS order_count"), estimates.alias("estimates")
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    exploded = monthly.select(
        "*", F.explode(percentile_map).alias("percent_point", "approx_value")
    )
    return exploded.select(
        "order_month", "percent_point", "order_count", "approx_value"
    )


def find_hot_keys(layers: Layers, min_share: float = 0.01) -> DataFrame:
    """Find customers and products with roughly ``min_share`` or more of all order lines, without shuffling by key.

    The frequent-items sketch has a bounded error, so a cutoff of ``0.75 * min_share`` includes every key that reaches
    ``min_share`` and excludes every key below half of ``min_share``.
    """
    capacity = int(HOT_KEY_PRECISION / min_share)
    top_k = int(2 / min_share)
    key_cols = {"sls_cust_id": "customer_id", "sls_prd_key": "product_number"}
    groups = (
        get_order_lines(layers)
        .withColumn("group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
    )
    sketches = groups.agg(
        F.expr("count(*) AS lines"),
        *(
            F.expr(f"approx_top_k_accumulate({source}, {capacity}) AS {name}")
            for name, source in key_cols.items()
        ),
    )

    def estimate_top_k(name: str) -> Column:
        estimate = F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {capacity}), {top_k})"
        )
        return estimate.cast("array<struct<item: string, count: bigint>>").alias(name)

    # Spark cannot combine an empty set of sketches. Grouping by a constant returns no rows for empty input.
    top_keys = sketches.groupBy(F.lit(True)).agg(
        F.expr("sum(lines) AS total_rows"), *map(estimate_top_k, key_cols)
    )
    candidates = top_keys.unpivot(
        "total_rows", ["sls_cust_id", "sls_prd_key"], "column_name", "keys"
    ).selectExpr(
        "column_name", "inline(keys) AS (key_value, approx_rows)", "total_rows"
    )
    return candidates.filter(
        f"key_value IS NOT NULL AND approx_rows >= {0.75 * min_share}D * total_rows"
    )
