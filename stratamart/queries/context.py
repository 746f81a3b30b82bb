"""Resolve a query's run time, warehouse and layers from the session configuration and input folder."""

from datetime import datetime

from pyspark.sql import SparkSession

from stratamart.plans.layers import Layers
from stratamart.plans.silver import has_silver
from stratamart.sources.extracts import Extracts
from stratamart.sources.warehouse import Warehouse

RUN_TIME_SETTING = "spark.stratamart.runTime"
WAREHOUSE_SETTING = "spark.stratamart.warehouse"

# The run time defaults to the extract timestamp so that results are deterministic.
EXTRACT_TIME = "2025-01-01 00:00:00"


def run_time(spark: SparkSession) -> datetime:
    """Return the run time, used as the load timestamp and as the cutoff for future dates."""
    return datetime.fromisoformat(spark.conf.get(RUN_TIME_SETTING, EXTRACT_TIME))


def open_warehouse(spark: SparkSession) -> Warehouse:
    """Open the configured warehouse, where jobs can resume, or a new empty one if none is configured."""
    return Warehouse(spark, spark.conf.get(WAREHOUSE_SETTING, None))


def open_layers(spark: SparkSession, folder: str) -> Layers:
    """Read the layers from a loaded warehouse, or derive them from a folder of raw extracts."""
    if has_silver(spark, folder):
        return Layers.from_warehouse(Warehouse(spark, folder), run_time(spark))
    return Layers.from_raw(Extracts(spark, folder).feed, run_time(spark))
