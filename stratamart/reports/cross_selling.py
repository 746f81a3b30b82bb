"""Market basket analysis. A basket is the set of product numbers in one order; baskets of all sizes are included."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators.baskets import Baskets
from stratamart.operators.centrality import basket_centrality
from stratamart.operators.itemsets import find_frequent_itemsets
from stratamart.operators.joins import Lookup, lookup_join
from stratamart.plans.layers import Layers
from stratamart.reports.lines import get_order_lines
from stratamart.sources.scratch import materialize


def compute_pair_affinity(layers: Layers, min_orders: int = 3) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs in at least ``min_orders`` baskets.

    Products below that threshold are pruned before pairs are generated.
    """
    lines = get_order_lines(layers, "order_number", "product_number")
    basket_items = materialize(
        lines.selectExpr("order_number AS basket", "product_number AS item").distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.expr("count(*) AS baskets"))
        .filter(f"baskets >= {min_orders}")
    )
    item_counts = Lookup(frequent_items, "item", store=True)
    baskets = Baskets(item_counts.join(basket_items, "semi"), "basket", "item")
    pairs = item_counts.join(
        baskets.pair_counts(min_orders).withColumnRenamed("baskets", "pair_orders")
    )
    pairs = item_counts.join(
        pairs.selectExpr(
            "item AS product_a", "baskets AS with_a", "partner AS item", "pair_orders"
        )
    )
    return pairs.selectExpr(
        "product_a",
        "item AS product_b",
        "pair_orders",
        "pair_orders / with_a AS confidence_a_to_b",
        "pair_orders / baskets AS confidence_b_to_a",
        f"pair_orders * {basket_count}D / (double(with_a) * baskets) AS lift",
    )


def find_frequent_bundles(
    layers: Layers,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 5000),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` products that meet both ``min_orders`` and ``min_support``."""
    lines = get_order_lines(layers, "order_number", "product_number")
    lines = lines.selectExpr("order_number AS basket", "product_number AS item")
    basket_count = lines.select("basket").distinct().count()
    itemsets = find_frequent_itemsets(
        lines, max(min_orders, math.ceil(basket_count * min_support)), max_size
    )
    return itemsets.selectExpr(
        *(f"get(items, {index}) AS product_{index + 1}" for index in range(max_size)),
        "size(items) AS set_size",
        "baskets AS order_count",
        f"try_divide(baskets, {basket_count}D) AS support",
    )


def compute_copurchase_rank(layers: Layers) -> DataFrame:
    """Compute the degree and PageRank in the co-purchase graph for each product bought with other products."""
    lines = get_order_lines(layers, "product_number")
    # Use integer ids: the graph is traversed many times, and integer lookups are much cheaper than string lookups.
    item_ids = materialize(
        lines.select("product_number")
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    ranked = basket_centrality(
        Baskets(lookup_join(lines, item_ids, "product_number"), "order_number", "item")
    )
    return ranked.join(item_ids, "item").selectExpr(
        "product_number", "neighbours AS neighbour_count", "score"
    )
