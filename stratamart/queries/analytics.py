"""Analytics jobs: reports, approximate aggregations and ML models."""

from pyspark.sql import DataFrame, SparkSession

from stratamart.models.demand import forecast_demand
from stratamart.models.holdout import Holdout
from stratamart.models.product_lines import predict_product_lines
from stratamart.models.recommendations import recommend_products
from stratamart.models.repeat_purchase import predict_repeat_purchases
from stratamart.models.segments import segment_customers
from stratamart.queries.context import open_layers, open_warehouse
from stratamart.reports import (
    cross_selling,
    customers,
    identity,
    products,
    sales,
    sketches,
)
from stratamart.reports.lines import get_order_lines
from stratamart.sources.warehouse import GOLD


def report_key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return order, customer and product counts, sales and gross profit per year."""
    return sales.compute_key_metrics(open_layers(spark, folder))


def report_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the monthly sales trend."""
    return open_warehouse(spark).store(
        GOLD,
        "report_sales_monthly",
        sales.compute_monthly_trend(open_layers(spark, folder)),
    )


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales for every combination of year, country, category and product line."""
    return sales.cube(open_layers(spark, folder))


def sales_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by customer country, gender, marital status and age."""
    return sales.aggregate_by_demographics(open_layers(spark, folder))


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return order-to-ship lead times in days, by country and month."""
    return sales.lead_times(open_layers(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily backlog of unshipped orders."""
    return sales.compute_backlog(open_layers(spark, folder))


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the lifetime performance of every current product."""
    report = products.compute_lifetime_performance(open_layers(spark, folder))
    return open_warehouse(spark).store(GOLD, "report_products", report)


def top_products_per_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling products per subcategory and year."""
    return products.top_sellers(open_layers(spark, folder))


def sales_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return 7-day and 28-day moving averages of each product's daily sales."""
    return products.compute_moving_averages(open_layers(spark, folder))


def product_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's yearly sales with its average and with the previous year."""
    return products.compute_yearly_performance(open_layers(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ABC classes to products by cumulative share of sales."""
    return products.assign_abc_classes(open_layers(spark, folder))


def margin_at_historic_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly product margins using the cost in effect on each order date."""
    return products.historic_margins(open_layers(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines whose price is an outlier relative to the product's median."""
    return products.find_price_outliers(open_layers(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift."""
    return cross_selling.compute_pair_affinity(open_layers(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of two to four products ordered together."""
    return cross_selling.find_frequent_bundles(open_layers(spark, folder))


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return cross_selling.compute_copurchase_rank(open_layers(spark, folder))


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the lifetime buying behaviour of every customer."""
    report = customers.lifetime_behaviour(open_layers(spark, folder))
    return open_warehouse(spark).store(GOLD, "report_customers", report)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(open_layers(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and spend for each monthly cohort of first-time buyers."""
    return customers.compute_cohort_retention(open_layers(spark, folder))


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's chronological order sequence, with time between orders and cumulative spend."""
    return customers.order_sequence(open_layers(spark, folder))


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct buyers per day and over trailing 30-day and 365-day windows."""
    return customers.count_rolling_active_customers(open_layers(spark, folder))


def customer_duplicate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of customer IDs that likely refer to the same person."""
    return identity.find_duplicate_candidates(open_layers(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer IDs into connected components linked by shared customer numbers."""
    return identity.build_identity_clusters(open_layers(spark, folder))


def customer_best_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's golden record: the latest version, with missing values filled from older versions."""
    return identity.build_golden_records(open_layers(spark, folder))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily buyer sketches and use them to estimate distinct buyers per day, month, year and overall."""
    daily_sketches = sketches.build_daily_buyer_sketches(open_layers(spark, folder))
    return sketches.estimate_distinct_buyers(
        open_warehouse(spark).store(GOLD, "daily_buyer_sketches", daily_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value percentiles per month."""
    return sketches.estimate_order_value_quantiles(open_layers(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers and products that each account for at least 1% of all order lines."""
    return sketches.find_hot_keys(open_layers(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by their RFM metrics."""
    return segment_customers(
        open_warehouse(spark), customers.buying_figures(open_layers(spark, folder))
    )


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's purchase probability in the six-month holdout period, training on earlier data."""
    layers = open_layers(spark, folder)
    return predict_repeat_purchases(
        open_warehouse(spark),
        get_order_lines(layers),
        Holdout.ending_on(layers.run_date),
    )


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual monthly units per category for the six-month holdout, training on earlier data."""
    layers = open_layers(spark, folder)
    return forecast_demand(
        open_warehouse(spark), layers.star, Holdout.ending_on(layers.run_date)
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new products for each customer, training on data before the six-month holdout period."""
    layers = open_layers(spark, folder)
    return recommend_products(
        open_warehouse(spark),
        get_order_lines(layers),
        Holdout.ending_on(layers.run_date),
    )


def product_line_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a product line for every current product."""
    return predict_product_lines(
        open_warehouse(spark), open_layers(spark, folder).star.products
    )
