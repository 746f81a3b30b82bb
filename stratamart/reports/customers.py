"""Customer behaviour reports. Orders may be heavily skewed towards one account, such as a shared walk-in account."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.functions.amounts import total
from stratamart.functions.dates import days_until, month_of
from stratamart.operators.distinct_counts import aggregate_distinct_counts
from stratamart.operators.ordering import (
    cumulative_daily_window,
    running_max,
    running_sum,
    with_running_aggregates,
)
from stratamart.operators.quantiles import column_quantiles
from stratamart.plans.layers import Layers
from stratamart.reports.lines import get_order_lines
from stratamart.sources.scratch import checkpoint

# Maps each score column to its metric expression, signed so that higher is better.
RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "monetary_score": "total_sales",
}


def lifetime_behaviour(layers: Layers) -> DataFrame:
    """Return lifetime purchase metrics for every customer in the dimension, including those without orders."""
    metrics = aggregate_distinct_counts(
        layers.star.fact_with(["customer_key"], ["product_row"]),
        layers.star.lines.count(),
        "customer_key",
        counts={"order_count": "order_number", "product_count": "product_row"},
        figures={
            "total_quantity": (F.sum, "quantity"),
            "total_sales": (F.sum, "sales_amount"),
            "first_order_date": (F.min, "order_date"),
            "last_order_date": (F.max, "order_date"),
        },
    )
    customers = layers.star.customers.select(
        "customer_key", "customer_id", "first_name", "last_name", "country"
    )
    return (
        customers.join(metrics, "customer_key", "left")
        .fillna(0, ["order_count", "product_count", "total_quantity", "total_sales"])
        .withColumn("recency_days", days_until(layers.run_date, "last_order_date"))
        .withColumn("avg_order_value", F.try_divide("total_sales", "order_count"))
    )


def buying_figures(layers: Layers) -> DataFrame:
    """Compute recency, order count and total sales per customer ID from order lines dated before the run date."""
    lines = get_order_lines(layers, "customer_id").filter(
        F.col("order_date") < layers.run_date
    )
    return lines.groupBy("customer_id").agg(
        days_until(layers.run_date, F.max("order_date")).alias("recency_days"),
        F.expr("count(DISTINCT order_number) AS order_count"),
        total("sales_amount").alias("total_sales"),
    )


def compute_rfm_scores(layers: Layers, num_buckets: int = 5) -> DataFrame:
    """Score each metric from :func:`buying_figures` on a scale of 1 to ``num_buckets``.

    Scores reflect the share of customers who are strictly worse. With five buckets, at least k/5 are worse exactly
    when a metric exceeds the k-th quintile, so computing the quantile boundaries avoids ranking the customers.
    """
    metrics = checkpoint(buying_figures(layers))
    signed = metrics.selectExpr(
        *(f"bigint({metric}) AS {score}" for score, metric in RFM_METRICS.items())
    )
    probabilities = {
        f"bound_{bucket}": Fraction(bucket, num_buckets)
        for bucket in range(1, num_buckets)
    }
    bounds = {
        score: values
        for score, *values in column_quantiles(
            signed, signed.columns, probabilities
        ).collect()
    }
    score_exprs = (
        " + ".join(
            ["1", *(f"int({metric} > {bound}L)" for bound in bounds.get(score, []))]
        )
        + f" AS {score}"
        for score, metric in RFM_METRICS.items()
    )
    return metrics.selectExpr("*", *score_exprs)


def compute_cohort_retention(layers: Layers) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by month of first purchase."""
    monthly = (
        get_order_lines(layers, "customer_id", "order_date")
        .groupBy("customer_id", month_of("order_date").alias("order_month"))
        .agg(F.expr("sum(sales_amount) AS sales"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = monthly.groupBy(
        "cohort_month",
        F.expr("int(months_between(order_month, cohort_month)) AS months_since"),
    )
    activity = cohorts.agg(
        F.expr("count(*) AS active_customers"), total("sales").alias("total_sales")
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    with_size = activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention_rate",
        "total_sales",
    )


def order_sequence(layers: Layers) -> DataFrame:
    """Number each customer's orders chronologically, adding days since the previous order and cumulative sales."""
    orders = (
        get_order_lines(layers, "customer_id", "order_number", "order_date")
        .groupBy("customer_id", "order_number")
        .agg(
            F.expr("min(order_date) AS order_date"),
            total("sales_amount").alias("order_sales"),
        )
    )
    running_aggs = {
        "orders_before": running_sum(F.lit(1)),
        "sales_before": running_sum("order_sales"),
        "previous_date": running_max("order_date"),
    }
    return with_running_aggregates(
        orders, ["customer_id"], ["order_date", "order_number"], running_aggs
    ).selectExpr(
        *orders.columns,
        "orders_before + 1 AS order_seq",
        "datediff(order_date, previous_date) AS days_since_previous",
        "sales_before + order_sales AS running_sales",
    )


def count_rolling_active_customers(
    layers: Layers, window_days: tuple[int, ...] = (30, 365)
) -> DataFrame:
    """Compute exact distinct customer counts for each order date and each trailing window of calendar days.

    A purchase starts an active interval that ends when the window expires or the customer buys again. A customer's
    intervals never overlap, so the distinct count is the cumulative number of interval starts minus interval ends.
    """
    purchases = (
        get_order_lines(layers, "customer_id", "order_date")
        .select("customer_id", "order_date")
        .distinct()
    )
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    interval_ends = ", ".join(
        f"{n}, least(next_visit, date_add(order_date, {n}))" for n in window_days
    )
    events = purchases.withColumn("next_visit", next_order_date).selectExpr(
        f"stack({len(window_days) + 1}, 0, order_date, {interval_ends}) AS (ended_span, order_date)"
    )
    daily = events.groupBy("order_date").agg(
        F.expr("count_if(ended_span = 0) AS active_1_day"),
        *(
            F.expr(
                f"count_if(ended_span = 0) - count_if(ended_span = {n}) AS active_{n}_days"
            )
            for n in window_days
        ),
    )
    window = cumulative_daily_window("order_date")
    return daily.withColumns(
        {name: F.sum(name).over(window) for name in daily.columns[2:]}
    ).filter("active_1_day > 0")
