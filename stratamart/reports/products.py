"""Product performance reports. Lines are pre-aggregated by product and period to avoid skew from best sellers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.feeds import PRODUCTS
from stratamart.functions.amounts import widen_integer, total
from stratamart.functions.text import loose_key, match_key
from stratamart.operators.distinct_counts import aggregate_distinct_counts
from stratamart.operators.joins import lookup_join
from stratamart.operators.ordering import running_sum, with_running_aggregates
from stratamart.operators.quantiles import MEDIAN, histogram_quantiles
from stratamart.plans.layers import Layers
from stratamart.reports.lines import get_order_lines
from stratamart.reports.sales import LINE_PROFIT
from stratamart.sources.scratch import checkpoint, observe_metrics

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95, "C": 100}


def compute_lifetime_performance(layers: Layers) -> DataFrame:
    """Compute lifetime sales and profit metrics for every current product, including those without sales."""
    metrics = aggregate_distinct_counts(
        layers.star.fact_with(["customer_row"], ["product_key", "cost"]),
        layers.star.lines.count(),
        "product_key",
        counts={"order_count": "order_number", "customer_count": "customer_row"},
        figures={
            "total_quantity": (F.sum, "quantity"),
            "total_sales": (F.sum, "sales_amount"),
            "gross_profit": (F.sum, LINE_PROFIT),
            "first_order_date": (F.min, "order_date"),
            "last_order_date": (F.max, "order_date"),
        },
    )
    products = layers.star.products.select(
        "product_key", "product_number", "product_name", "category", "subcategory"
    )
    return (
        products.join(metrics, "product_key", "left")
        .fillna(
            0,
            [
                "order_count",
                "customer_count",
                "total_quantity",
                "total_sales",
                "gross_profit",
            ],
        )
        .withColumn("avg_selling_price", F.try_divide("total_sales", "total_quantity"))
    )


def top_sellers(layers: Layers, places: int = 5) -> DataFrame:
    """Return the top ``places`` products by sales per subcategory and year, with their share of the group's sales."""
    fact = layers.star.fact_with(
        product=["product_key", "product_number", "subcategory"]
    )
    yearly = checkpoint(
        fact.filter("product_key IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(
            "product_key",
            "product_number",
            "subcategory",
            F.expr("year(order_date) AS order_year"),
        )
        .agg(total("sales_amount").alias("total_sales"))
        .withColumn(
            "contest",
            F.struct(loose_key("subcategory").alias("subcategory"), "order_year"),
        )
        .drop("subcategory", "order_year")
    )
    # A rank-only window lets Spark keep just the top N rows per partition; adding a sum would require every product.
    rank = F.row_number().over(
        Window.partitionBy("contest").orderBy(F.desc("total_sales"), "product_key")
    )
    top_products = yearly.withColumn("sales_rank", rank).filter(
        f"sales_rank <= {places}"
    )
    totals = yearly.groupBy("contest").agg(F.expr("sum(total_sales) AS of_all"))
    return top_products.join(totals, "contest").selectExpr(
        "contest.*",
        "sales_rank",
        "product_key",
        "product_number",
        "total_sales",
        "try_divide(total_sales, of_all) AS sales_share",
    )


def compute_moving_averages(
    layers: Layers, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute daily sales per product and their moving averages over trailing windows of calendar days."""
    lines = get_order_lines(layers, "product_number", "order_date")
    daily = lines.groupBy("product_number", "order_date").agg(
        total("sales_amount").alias("day_sales")
    )
    window = Window.partitionBy("product_number").orderBy("day_no")
    averages = {
        f"avg_{n}_days": F.sum("day_sales").over(window.rangeBetween(1 - n, 0)) / n
        for n in window_days
    }
    return (
        daily.withColumn("day_no", F.unix_date("order_date"))
        .withColumns(averages)
        .drop("day_no")
    )


def compute_yearly_performance(layers: Layers) -> DataFrame:
    """Compare each product's yearly sales with its average over active years and with the previous calendar year."""
    lines = get_order_lines(layers, "product_number", "order_date")
    yearly = lines.groupBy("product_number", F.expr("year(order_date) AS order_year"))
    window = Window.partitionBy("product_number")
    metrics = yearly.agg(total("sales_amount").alias("total_sales")).withColumns(
        {
            "years": F.count("*").over(window),
            "all_sales": F.sum(widen_integer("total_sales")).over(window),
            "year_before": F.sum("total_sales").over(
                window.orderBy("order_year").rangeBetween(-1, -1)
            ),
        }
    )
    return metrics.withColumn(
        "excess", widen_integer("total_sales") * F.col("years") - F.col("all_sales")
    ).selectExpr(
        "product_number",
        "order_year",
        "total_sales",
        "double(all_sales) / years AS avg_yearly_sales",
        "CASE WHEN excess > 0 THEN 'above' WHEN excess < 0 THEN 'below' ELSE 'equal' END AS versus_average",
        "total_sales - year_before AS year_change",
    )


def assign_abc_classes(layers: Layers) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by cumulative share of sales."""
    by_product = get_order_lines(layers, "product_number").groupBy("product_number")
    totals = by_product.agg(F.expr("sum(sales_amount) AS total_sales")).filter(
        "total_sales > 0"
    )
    totals, observation = observe_metrics(
        totals, sales=F.sum(widen_integer("total_sales"))
    )
    running_aggs = {
        "products_before": running_sum(F.lit(1)),
        "sales_before": running_sum(widen_integer("total_sales")),
    }
    ranked = with_running_aggregates(
        checkpoint(totals), [], [F.desc("total_sales"), "product_number"], running_aggs
    )
    grand_total = int(observation.get["sales"] or 0)
    when_clauses = " ".join(
        f"WHEN sales_before * 100 < {grand_total * pct}BD THEN '{name}'"
        for name, pct in ABC_PERCENTAGES.items()
    )
    return ranked.selectExpr(
        "product_number",
        "total_sales",
        "products_before + 1 AS sales_rank",
        f"try_divide(double(sales_before + total_sales), {grand_total}D) AS cumulative_share",
        f"CASE {when_clauses} END AS abc_class",
    )


def historic_margins(layers: Layers) -> DataFrame:
    """Compute yearly margins per product, using the cost of the latest version started on or before the order date.

    This as-of join unions daily sales with cost changes and forward-fills the cost per product. Each line matches at
    most one version, and the union has at most two rows per product and day.
    """
    lines = get_order_lines(
        layers, "product_number", "order_date", "quantity", "sales_amount"
    )
    sales = lines.groupBy("product_number", F.expr("order_date AS day")).agg(
        F.expr("count(*) AS lines"),
        F.expr("sum(quantity) AS units"),
        F.expr("sum(sales_amount) AS sales"),
    )
    costs = (
        layers.silver(PRODUCTS)
        .filter("prd_key IS NOT NULL AND prd_start_dt IS NOT NULL")
        .groupBy(
            match_key("prd_key").alias("product_number"), F.expr("prd_start_dt AS day")
        )
        .agg(F.expr("max(struct(prd_id, prd_cost)).prd_cost AS cost"))
    )
    window = Window.partitionBy("product_number").orderBy("day")
    with_cost = sales.unionByName(costs, allowMissingColumns=True).withColumn(
        "cost", F.last("cost", True).over(window)
    )
    return (
        with_cost.filter("lines IS NOT NULL")
        .groupBy("product_number", F.expr("year(day) AS order_year"))
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(if(cost IS NULL, lines, 0)) AS uncosted_lines"),
            F.expr("sum(if(cost IS NULL, 0, sales)) AS costed_sales"),
            F.expr("zeroifnull(sum(units * cost)) AS total_cost"),
        )
        .selectExpr("*", "costed_sales - total_cost AS margin")
    )


def find_price_outliers(
    layers: Layers, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find order lines priced more than ``factor`` times above or below their product's exact median price."""
    lines = get_order_lines(layers, "product_number").filter("price > 0")
    histogram = lines.groupBy("product_number", "price").count()
    medians = histogram_quantiles(
        histogram,
        ["product_number"],
        "price",
        {"median_price": MEDIAN},
        F.expr("sum(count) AS lines"),
    )
    prices = lines.select("order_number", "product_number", "order_date", "price")
    joined = lookup_join(
        prices,
        medians.filter(f"lines >= {min_lines}").drop("lines"),
        "product_number",
        "inner",
    )
    return joined.filter(
        f"price > {factor} * median_price OR {factor} * price < median_price"
    ).selectExpr(
        "order_number AS sls_ord_num",
        "product_number",
        "order_date AS sls_order_dt",
        "price AS sls_price",
        "median_price",
    )
