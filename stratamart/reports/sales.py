"""Sales reports by time and dimension. Window functions run only on aggregated data, never on order lines."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.functions.amounts import total
from stratamart.functions.dates import completed_years, month_of
from stratamart.functions.text import loose_key
from stratamart.operators.ordering import cumulative_daily_window
from stratamart.operators.quantiles import MEDIAN, histogram_quantiles
from stratamart.operators.spreading import repartition_by_row_count
from stratamart.plans.layers import Layers
from stratamart.reports.lines import get_order_lines

LINE_PROFIT = "sales_amount - bigint(quantity) * cost"
GROSS_PROFIT = f"zeroifnull(sum({LINE_PROFIT})) AS gross_profit"

# Maps each cube dimension to the bit it sets in the rollup mask when it is rolled up.
CUBE_BITS = {"order_year": 8, "country": 4, "category": 2, "product_line": 1}


def compute_key_metrics(layers: Layers) -> DataFrame:
    """Compute yearly KPIs: distinct orders, customers and products, new customers, sales and gross profit."""
    fact = layers.star.fact_with(["customer_row"], ["product_row", "cost"]).filter(
        "order_date IS NOT NULL"
    )
    grouping_sets = [["order_year", "customer_row"], ["order_year", "product_row"]]
    subtotals = (
        fact.withColumn("order_year", F.year("order_date"))
        .groupingSets(grouping_sets, "order_year", "customer_row", "product_row")
        .agg(
            F.expr("grouping(customer_row) = 1 AS by_product"),
            F.expr("sum(sales_amount) AS sales"),
            F.expr(GROSS_PROFIT),
        )
        .withColumn(
            "first_year",
            F.min("order_year").over(Window.partitionBy("customer_row", "product_row")),
        )
    )
    yearly = subtotals.groupBy("order_year").agg(
        F.expr("count(customer_row) AS customer_count"),
        F.expr("count(product_row) AS product_count"),
        F.expr(
            "count(customer_row) FILTER (WHERE order_year = first_year) AS new_customers"
        ),
        F.expr("zeroifnull(sum(sales) FILTER (WHERE by_product)) AS total_sales"),
        F.expr("sum(gross_profit) FILTER (WHERE by_product) AS gross_profit"),
    )
    # The dimension joins neither add nor drop order numbers, so orders are counted without them.
    orders = get_order_lines(layers, "order_date").groupBy(
        F.expr("year(order_date) AS order_year")
    )
    joined = orders.agg(F.expr("count(DISTINCT order_number) AS order_count")).join(
        yearly, "order_year"
    )
    return joined.withColumn(
        "avg_order_value", F.try_divide("total_sales", "order_count")
    )


def compute_monthly_trend(layers: Layers) -> DataFrame:
    """Compute monthly totals with year-to-date sales, month-over-month change and year-over-year ratio."""
    monthly = (
        get_order_lines(layers, "order_date")
        .groupBy(month_of("order_date").alias("order_month"))
        .agg(
            F.expr("count(DISTINCT order_number) AS order_count"),
            F.expr("count(DISTINCT customer_id) AS customer_count"),
            total("quantity").alias("total_quantity"),
            total("sales_amount").alias("total_sales"),
        )
    )
    month_window = Window.orderBy(F.expr("year(order_month) * 12 + month(order_month)"))
    sales = F.sum("total_sales")
    return monthly.withColumns(
        {
            "year_to_date_sales": sales.over(
                Window.partitionBy(F.year("order_month")).orderBy("order_month")
            ),
            "month_change": F.col("total_sales")
            - sales.over(month_window.rangeBetween(-1, -1)),
            "year_ratio": F.try_divide(
                "total_sales", sales.over(month_window.rangeBetween(-12, -12))
            ),
        }
    )


def cube(layers: Layers) -> DataFrame:
    """Build a cube of lines, units, sales and exact distinct customers by year, country, category and product line.

    A distinct count inside the cube would shuffle every row sixteen times. Instead, one row per customer is flagged
    in each group the customer appears in. The flags are additive, so only the finest-grain aggregates are cubed.
    """
    line_count = layers.star.lines.count()
    fact = layers.star.fact_with(
        ["customer_row", "country"], ["category", "product_line"]
    )
    fact = fact.withColumns(
        {"order_year": F.year("order_date"), "category": loose_key("category")}
    )
    per_customer = (
        repartition_by_row_count(fact, line_count, "customer_row", *CUBE_BITS)
        .groupBy("customer_row", *CUBE_BITS)
        .agg(
            F.expr("count(*) AS line_count"),
            total("quantity").alias("total_quantity"),
            total("sales_amount").alias("total_sales"),
        )
    )
    flags = _build_first_row_flags()
    sums = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("line_count", "total_quantity", "total_sales")
    ]
    base_aggregates = (
        repartition_by_row_count(per_customer, line_count, "customer_row")
        .selectExpr(
            "*", *(f"{is_first} AS mark_{mask}" for mask, is_first in flags.items())
        )
        .groupBy(*CUBE_BITS)
        .agg(
            *sums,
            *(
                F.expr(
                    f"count(customer_row) FILTER (WHERE mark_{mask}) AS marked_{mask}"
                )
                for mask in flags
            ),
        )
    )
    when_clauses = " ".join(f"WHEN {mask} THEN sum(marked_{mask})" for mask in flags)
    cubed = base_aggregates.cube(*CUBE_BITS).agg(
        *sums,
        F.expr(
            f"CASE grouping_id() | {CUBE_BITS['country']} {when_clauses} END AS customer_count"
        ),
        F.expr("int(grouping_id()) AS rollup_mask"),
    )
    return cubed.select("rollup_mask", *cubed.columns[:-1])


def _build_first_row_flags() -> dict[int, str]:
    """Map each rollup mask to a SQL predicate that flags one row per customer and combination of grouping values.

    A customer has one country, so only masks that roll up country are needed. Every subset of the other three
    dimensions is a prefix of one of three sort orders.
    """
    sorts = (
        ["order_year", "category", "product_line"],
        ["category", "product_line"],
        ["product_line", "order_year"],
    )
    flags = {}
    for sort_cols in sorts:
        over_clause = (
            f"OVER (PARTITION BY customer_row ORDER BY {', '.join(sort_cols)})"
        )
        for group_cols in (sort_cols[:length] for length in range(len(sort_cols) + 1)):
            mask = sum(bit for name, bit in CUBE_BITS.items() if name not in group_cols)
            change_conditions = (
                f"NOT lag({name}) {over_clause} <=> {name}" for name in group_cols
            )
            flags[mask] = " OR ".join(
                [f"row_number() {over_clause} = 1", *change_conditions]
            )
    return flags


def aggregate_by_demographics(layers: Layers) -> DataFrame:
    """Aggregate customers, lines and sales by country, gender, marital status and ten-year age band at purchase."""
    fact = layers.star.fact_with(
        ["customer_row", "country", "gender", "marital_status", "birth_date"]
    )
    segments = (
        fact.filter("customer_row IS NOT NULL")
        .withColumn("age", completed_years("birth_date", "order_date"))
        .groupBy(
            "country",
            "gender",
            "marital_status",
            F.expr("age - age % 10 AS age_decade"),
        )
        .agg(
            F.expr("count(DISTINCT customer_row) AS customer_count"),
            F.expr("count(*) AS line_count"),
            total("sales_amount").alias("total_sales"),
        )
    )
    country_sales = F.sum("total_sales").over(Window.partitionBy("country"))
    return segments.withColumn(
        "country_share", F.try_divide("total_sales", country_sales)
    )


def lead_times(layers: Layers) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of order-to-ship days per country and order month."""
    histogram = (
        layers.star.fact_with(["country"])
        .filter("shipping_date >= order_date")
        .withColumns(
            {
                "order_month": month_of("order_date"),
                "days": F.datediff("shipping_date", "order_date"),
            }
        )
        .groupBy("country", "order_month", "days")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("count_if(shipping_date > due_date) AS overdue"),
        )
    )
    monthly = histogram_quantiles(
        histogram,
        ["country", "order_month"],
        "days",
        {"median_days": MEDIAN, "p90_days": Fraction(9, 10)},
        F.expr("sum(count) AS line_count"),
        F.expr("sum(days * count) / sum(count) AS avg_days"),
        F.expr("sum(overdue) AS shipped_after_due"),
    )
    return monthly.select(
        "country",
        "order_month",
        "line_count",
        "avg_days",
        "median_days",
        "p90_days",
        "shipped_after_due",
    )


def compute_backlog(layers: Layers) -> DataFrame:
    """Compute the end-of-day count and amount of unshipped order lines for each day with an order or shipment.

    The backlog is a running sum of order (+1) and shipment (-1) events, which avoids exploding lines by open day.
    """
    lines = get_order_lines(layers).selectExpr(
        "*", "order_date <= coalesce(shipping_date, order_date) AS counts"
    )
    deltas = "stack(2, if(counts, order_date, NULL), 1, if(counts, shipping_date, NULL), -1) AS (backlog_date, change)"
    events = lines.selectExpr("sales_amount", deltas)
    daily = (
        events.filter("backlog_date IS NOT NULL")
        .groupBy("backlog_date")
        .agg(
            F.expr("count_if(change = 1) AS lines_ordered"),
            F.expr("count_if(change = -1) AS lines_shipped"),
            F.expr("sum(change) AS open_lines"),
            F.expr("zeroifnull(sum(change * sales_amount)) AS open_amount"),
        )
    )
    window = cumulative_daily_window("backlog_date")
    return daily.withColumns(
        {name: F.sum(name).over(window) for name in ("open_lines", "open_amount")}
    )
