"""Propagate trust and distrust scores over the host link graph, using only DataFrame operations.

Good hosts rarely link to bad ones, so trust propagates forward from trusted seeds and distrust propagates backward from
blocked seeds. Both are personalised PageRanks. See Gyöngyi, Garcia-Molina and Pedersen, "Combating Web Spam with
TrustRank", VLDB 2004, and Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", AIRWeb 2006.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators.joins import lookup_join
from stratamart.sources.scratch import release_materialized, materialize, superseding

_STEPS_PER_CHECKPOINT = 5


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    steps: int = 20,
    edges_per_task: int = 100_000,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` that has a link or is a seed.

    ``links`` has a ``source`` and a ``target`` host. ``seeds`` has a ``host`` and its ``trusted`` and ``blocked``
    weights. Scores are in the same units as those weights: in each iteration a host receives ``1 - damping`` of its
    weight and distributes ``damping`` of its score evenly over its edges. The score of dangling nodes is dropped rather
    than redistributed, so a seed's influence does not depend on the rest of the graph.

    Links are deduplicated. Self-loops and null hosts are ignored. Weights of duplicate seeds are summed, and a null
    weight counts as 0. To limit skew, high-degree hosts are salted into buckets of about ``edges_per_task`` edges.
    """
    # Run both PageRanks at once on a graph with two nodes per host: one for trust and one for distrust.
    edges_expr = f"""inline(array(
        struct({_node_expr("source", True)} AS node, {_node_expr("target", True)} AS onward),
        struct({_node_expr("target", False)} AS node, {_node_expr("source", False)} AS onward)))"""
    edges = materialize(
        links.filter("source != target")
        .select("source", "target")
        .distinct()
        .selectExpr(edges_expr)
    )
    degrees = (
        edges.groupBy("node")
        .count()
        .withColumn("salts", F.expr(f"int(ceil(count / {edges_per_task}))"))
    )
    degrees = materialize(degrees)
    weighted_edges = lookup_join(edges, degrees, "node").selectExpr(
        "node",
        "int(pmod(xxhash64(onward), salts)) AS salt",
        "onward",
        f"{damping}D / count AS share",
    )
    weighted_edges = superseding(edges, weighted_edges)

    weights = f"""inline(array(
        struct({_node_expr("host", True)} AS node, double(trusted) AS weight),
        struct({_node_expr("host", False)} AS node, double(blocked) AS weight)))"""
    seeded = (
        seeds.filter("host IS NOT NULL")
        .selectExpr(weights)
        .selectExpr("node", f"{1 - damping}D * weight AS score")
    )
    restart_scores = materialize(_sum_scores(seeded, degrees.select("node", "salts")))
    release_materialized(degrees)

    scores = checkpoint = restart_scores.select("*")
    for step in range(1, steps + 1):
        salted = scores.filter("score > 0 AND salts > 0").withColumn(
            "salt", F.expr("explode(sequence(0, salts - 1))")
        )
        contribs = salted.join(weighted_edges, ["node", "salt"]).selectExpr(
            "onward AS node", "score * share AS score"
        )
        scores = _sum_scores(contribs, restart_scores)
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint = superseding(checkpoint, scores)
    return scores.groupBy("node.host").agg(
        F.expr("sum(if(node.trusting, score, 0)) AS trust"),
        F.expr("sum(if(node.trusting, 0, score)) AS distrust"),
    )


def _node_expr(host_column: str, is_trust_node: bool) -> str:
    return f"named_struct('host', {host_column}, 'trusting', {is_trust_node})"


def _sum_scores(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy("node").agg(
        F.expr("zeroifnull(sum(score)) AS score"), F.max("salts").alias("salts")
    )
