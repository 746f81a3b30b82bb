"""Order lines with business column names, for reports that need no dimension joins."""

from pyspark.sql import DataFrame

from stratamart.feeds import SALES
from stratamart.functions.text import match_key
from stratamart.plans.gold import FACT_COLUMNS
from stratamart.plans.layers import Layers


def get_order_lines(layers: Layers, *required_cols: str) -> DataFrame:
    """Return the silver order lines that are non-null in all ``required_cols``.

    Column names match the fact table, with ``customer_id`` and a normalised ``product_number`` in place of surrogate
    keys. There is no join fan-out, and customers and products missing from the dimensions are treated like any other.
    """
    renames = {source: name for name, source in FACT_COLUMNS.items()}
    lines = layers.silver(SALES).withColumn("sls_prd_key", match_key("sls_prd_key"))
    lines = lines.withColumnsRenamed(
        {**renames, "sls_prd_key": "product_number", "sls_cust_id": "customer_id"}
    )
    return (
        lines.filter(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))
        if required_cols
        else lines
    )
