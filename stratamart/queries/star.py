"""Queries for the fact and dimension tables of the star schema."""

from pyspark.sql import DataFrame, SparkSession

from stratamart.plans.views import write_snapshot
from stratamart.queries.context import open_layers, open_warehouse


def gold_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension."""
    return open_layers(spark, folder).star.customers


def gold_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension, which contains only current products."""
    return open_layers(spark, folder).star.products


def gold_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact table with the surrogate keys of both dimensions."""
    return open_layers(spark, folder).star.fact


def gold_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the fact and both dimensions as tables with consistent keys, and read the fact table back."""
    return write_snapshot(open_warehouse(spark), open_layers(spark, folder).star).fact
