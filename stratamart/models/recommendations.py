"""Product recommendations based on association rules, with a popularity fallback."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.models.holdout import Holdout
from stratamart.operators.joins import Lookup, lookup_join
from stratamart.operators.ordering import with_row_number
from stratamart.operators.spreading import repartition_by_row_count
from stratamart.session import run_concurrently
from stratamart.sources.scratch import materialize, observe_metrics
from stratamart.sources.warehouse import MODELS, Warehouse

MODEL_TABLE = "recommendations"
# Minimum number of shared orders and minimum antecedent-to-consequent affinity for a product pair to form a rule.
MIN_ORDERS = 2
MIN_AFFINITY = 0.02
# Smoothing pseudo-count added to each product's order count, to down-weight pairs with few observations.
PRIOR_ORDERS = 10
# Weight of a product's share of all purchases, relative to its affinity with the customer's purchased products.
POPULARITY_WEIGHT = 2.0
_RANKS_PER_ROW = 1024
# Popularity ranks per bucket. One task handles a customer's candidates in a bucket and emits only the top ones.
_RANKS_PER_GROUP = 1 << 16
_VOTE_SCALE = 1 << 30
_LARGE_ORDER_THRESHOLD = math.ceil(2 / MIN_AFFINITY)


def recommend_products(
    warehouse: Warehouse, order_lines: DataFrame, holdout: Holdout, top_k: int = 10
) -> DataFrame:
    """Store and return the ``top_k`` products not yet purchased by each customer in the pre-holdout history.

    A product's score combines its popularity with every rule that leads to it from the customer's purchases. Among
    products with no such rule, only the most popular can qualify, and for a customer with n purchased products the
    top n + ``top_k`` contain enough of them. The ranking is therefore exact without scoring the full cross join.
    """
    history = order_lines.filter(f"order_date < DATE '{holdout.start}'").dropna(
        subset=["customer_id", "product_number"]
    )
    customer_products = _distinct(history.select("customer_id", "product_number"))
    purchases, observation = observe_metrics(customer_products, purchases=F.count("*"))
    purchases = materialize(purchases)
    purchase_count = observation.get["purchases"]
    buyer_counts = purchases.groupBy("product_number").agg(F.expr("count(*) AS buyers"))
    popularity, rules = run_concurrently(
        warehouse.spark,
        lambda: with_row_number(
            buyer_counts, [F.desc("buyers"), "product_number"], "place"
        ),
        lambda: materialize(mine_association_rules(history)),
    )

    # From here on, products are keyed by popularity rank. A purchased product votes for its partners and is excluded.
    partner_ranks = popularity.selectExpr("product_number AS partner", "place")
    votes = lookup_join(rules, partner_ranks, "partner").selectExpr(
        "product_number", "place", "affinity", "false"
    )
    votes = popularity.selectExpr(
        "product_number", "place", "0D AS affinity", "true AS owns"
    ).union(votes)
    vote_lookup = Lookup(votes, "product_number")
    rank_lookup = Lookup(popularity, "place")
    # Each rule produces one row per buyer of its antecedent.
    rule_row_count = (
        rules.join(popularity, "product_number")
        .agg(F.expr("zeroifnull(sum(buyers))"))
        .first()[0]
    )
    join_input = (
        repartition_by_row_count(
            purchases, purchase_count + rule_row_count, *purchases.columns
        )
        if vote_lookup.is_broadcast
        else purchases
    )
    top_ranks, top_rank_count = _generate_candidate_ranks(purchases, top_k)
    raw_candidates = (
        vote_lookup.join(join_input, "inner")
        .drop("product_number")
        .union(top_ranks.selectExpr("*", "0D", "false"))
    )
    raw_candidates = raw_candidates.selectExpr(
        "*", f"place div {_RANKS_PER_GROUP} AS stretch"
    )
    candidates = (
        repartition_by_row_count(
            raw_candidates,
            purchase_count + rule_row_count + top_rank_count,
            "customer_id",
            "stretch",
        )
        .groupBy("customer_id", "stretch", "place")
        .agg(F.expr("sum(affinity) AS affinity"), F.expr("bool_or(owns) AS owns"))
        .filter("NOT owns")
        .select("customer_id", "place", "affinity")
    )
    if not rank_lookup.is_broadcast:
        candidates = materialize(candidates)
    score = F.expr(f"affinity + buyers * {POPULARITY_WEIGHT / max(purchase_count, 1)}D")
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    scored = rank_lookup.join(candidates, "inner").withColumn("score", score)
    recommendations = scored.withColumn(
        "pick_rank", F.row_number().over(rank_window)
    ).filter(f"pick_rank <= {top_k}")
    return warehouse.store(
        MODELS,
        MODEL_TABLE,
        recommendations.select("customer_id", "pick_rank", "product_number"),
    )


def mine_association_rules(order_lines: DataFrame) -> DataFrame:
    """Return the rules from ``product_number`` to ``partner`` that meet the support and ``affinity`` thresholds.

    Each product gets one vote per order, split equally among the other products in that order. Affinity is a smoothed
    share of a product's votes, so a product has at most ``1 / MIN_AFFINITY`` rules. Orders larger than
    ``_LARGE_ORDER_THRESHOLD`` contribute less than half of the minimum affinity. Pairs are therefore enumerated only
    in smaller orders, and those that reach half the minimum are then looked up in the large ones. The result is exact,
    and the cost is linear in the number of order lines.
    """
    order_items = materialize(
        _distinct(
            order_lines.filter("order_number IS NOT NULL").select(
                "order_number", "product_number"
            )
        )
    )
    order_sizes = order_items.groupBy("order_number").count().filter("count > 1")
    # Fixed-point integer votes sum exactly, so summation order cannot change the ranking.
    weighted_items = lookup_join(
        order_items, order_sizes, "order_number", "inner"
    ).selectExpr("*", f"{_VOTE_SCALE} div (count - 1) AS votes")
    weighted_items, observation = observe_metrics(
        weighted_items,
        pairs=F.expr(
            f"zeroifnull(sum(if(count <= {_LARGE_ORDER_THRESHOLD}, count - 1, 0)))"
        ),
    )
    weighted_items = materialize(weighted_items)

    pair_count = observation.get["pairs"]
    pairs = (
        repartition_by_row_count(
            weighted_items.filter(f"count <= {_LARGE_ORDER_THRESHOLD}"),
            pair_count,
            "order_number",
        )
        .groupBy("order_number", "votes")
        .agg(F.expr("collect_list(product_number) AS products"))
        .selectExpr("explode(products) AS product_number", "products", "votes")
        .selectExpr(
            "product_number",
            "explode(array_remove(products, product_number)) AS partner",
            "votes",
        )
    )
    pair_totals = (
        repartition_by_row_count(pairs, pair_count, "product_number", "partner")
        .groupBy("product_number", "partner")
        .agg(F.expr("sum(votes) AS votes"), F.expr("count(*) AS together"))
    )
    order_counts = order_items.groupBy("product_number").agg(
        F.expr(f"count(*) + {PRIOR_ORDERS} AS orders")
    )
    candidates = lookup_join(pair_totals, order_counts, "product_number").filter(
        f"2 * votes / orders >= {MIN_AFFINITY * _VOTE_SCALE}D"
    )
    candidates = materialize(candidates)

    large_order_items = weighted_items.filter(f"count > {_LARGE_ORDER_THRESHOLD}").drop(
        "count"
    )
    probes = lookup_join(
        large_order_items,
        candidates.select("product_number", "partner", "orders"),
        "product_number",
        "inner",
    )
    matches = probes.join(
        large_order_items.withColumnRenamed("product_number", "partner"),
        ["order_number", "partner"],
        "semi",
    )
    votes = candidates.unionByName(
        matches.drop("order_number").withColumn("together", F.lit(1))
    )
    return (
        repartition_by_row_count(votes, candidates.count(), "product_number", "partner")
        .groupBy("product_number", "partner", "orders")
        .agg(
            F.expr(f"(sum(votes) div orders) / {_VOTE_SCALE} AS affinity"),
            F.expr("sum(together) AS together"),
        )
        .filter(f"affinity >= {MIN_AFFINITY} AND together >= {MIN_ORDERS}")
        .select("product_number", "partner", "affinity")
    )


def _distinct(df: DataFrame) -> DataFrame:
    return repartition_by_row_count(df, df.count(), *df.columns).distinct()


def _generate_candidate_ranks(
    purchases: DataFrame, top_k: int
) -> tuple[DataFrame, int]:
    """Return popularity ranks 1 to n + ``top_k`` for each customer with n products, and the total row count.

    Long rank ranges are split into chunks so that several tasks generate them.
    """
    rank_limits = purchases.groupBy("customer_id").agg(
        F.expr(f"count(*) + {top_k} AS depth")
    )
    rank_limits, observation = observe_metrics(
        rank_limits, places=F.expr("zeroifnull(sum(depth))")
    )
    chunks = materialize(rank_limits).selectExpr(
        "*", f"explode(sequence(1L, depth, {_RANKS_PER_ROW}L)) AS first"
    )
    rank_expr = (
        f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, depth))) AS place"
    )
    row_count = observation.get["places"]
    return (
        repartition_by_row_count(chunks, row_count, "customer_id", "first").selectExpr(
            "customer_id", rank_expr
        ),
        row_count,
    )
