"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. No step increases the edge count, and
the number of steps grows logarithmically rather than linearly with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators.joins import lookup_join
from stratamart.sources.scratch import materialize, observe_metrics, superseding


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own."""
    edges = df.selectExpr(
        f"greatest(`{src_col}`, `{dst_col}`) AS high",
        f"least(`{src_col}`, `{dst_col}`) AS low",
    )
    edges = materialize(edges.filter("high != low"))
    while True:
        updated_edges, observation = observe_metrics(
            _small_star(_large_star(edges)), moved=F.count_if("moved")
        )
        edges = superseding(edges, updated_edges.drop("moved"))
        if not observation.get["moved"]:
            return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the ``low`` endpoint of each edge with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, "low")
    return joined.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    joined = lookup_join(edges, _get_min_neighbours(edges), "high")
    reconnected = joined.selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return reconnected.groupBy("high", "low").agg(F.expr("max(moved) AS moved"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS lowest"))
