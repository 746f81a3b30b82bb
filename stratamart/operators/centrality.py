"""Weighted PageRank on the item co-occurrence graph, where an edge's weight is the number of shared baskets.

An item sends the same contribution to every other member of a basket. In small baskets, contributions are sent
directly and aggregated map-side before the shuffle. The edges of large baskets are never enumerated: each item
receives the basket's total minus its own contribution.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators.baskets import Baskets, symmetrize_pairs
from stratamart.operators.joins import prepared_for_joins
from stratamart.sources.scratch import materialize, observe_metrics, superseding

_MAX_ITERATIONS = 500
_IS_SMALL = "block_count = 1 AND size(items) <= 16"

# Maps the ``amount`` that each ``item`` sends along each of its edges to the total ``inflow`` per item.
Propagate = Callable[[DataFrame], DataFrame]
# Maps the same input to each ``flow`` that reaches an ``item`` through a subset of the baskets.
Route = Callable[[DataFrame], DataFrame]


def basket_centrality(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return the ``neighbours`` count and PageRank ``score`` of each non-isolated ``item``.

    Scores are accurate to within the relative ``tolerance``.
    """
    items = materialize(
        baskets.neighbour_counts(symmetrize_pairs(baskets.short_pairs()))
    )
    if items.isEmpty():
        return items.selectExpr("*", "0D AS score")
    with _prepare_propagation(baskets) as propagate:
        weights = propagate(items.selectExpr("item", "1D AS amount")).toDF(
            "item", "weight"
        )
        return items.join(
            _iterate_scores(weights, propagate, damping, tolerance), "item"
        )


@contextmanager
def _prepare_propagation(baskets: Baskets) -> Iterator[Propagate]:
    small_baskets = baskets.blocks.filter(
        f"{_IS_SMALL} AND size(items) > 1"
    ).selectExpr("items", "explode(items) AS item")
    large_baskets = baskets.entries(f"NOT ({_IS_SMALL})").drop("block_count")
    with ExitStack() as stack:
        routes = [stack.enter_context(_direct_propagation(small_baskets))]
        if not large_baskets.isEmpty():
            routes.append(stack.enter_context(_basket_propagation(large_baskets)))

        def propagate(contributions: DataFrame) -> DataFrame:
            flows = reduce(
                lambda acc, df: acc.union(df),
                (route(contributions) for route in routes),
            )
            return flows.groupBy("item").agg(F.expr("sum(flow) AS inflow"))

        yield propagate


@contextmanager
def _direct_propagation(members: DataFrame) -> Iterator[Route]:
    with prepared_for_joins(
        members.selectExpr("item", "array_remove(items, item) AS others"), "item"
    ) as join_neighbours:
        yield lambda contributions: join_neighbours(contributions).selectExpr(
            "explode(others) AS item", "amount AS flow"
        )


@contextmanager
def _basket_propagation(entries: DataFrame) -> Iterator[Route]:
    with prepared_for_joins(entries, "item") as join_on_item, prepared_for_joins(
        entries, "basket"
    ) as join_on_basket:

        def compute_flows(contributions: DataFrame) -> DataFrame:
            sent = join_on_item(contributions)
            received = join_on_basket(
                sent.groupBy("basket").agg(F.expr("sum(amount) AS flow"))
            )
            return received.select("item", "flow").union(
                sent.selectExpr("item", "-amount")
            )

        yield compute_flows


def _iterate_scores(
    weights: DataFrame, propagate: Propagate, damping: float, tolerance: float
) -> DataFrame:
    """Run PageRank iterations until the residual guarantees that every score is within the tolerance.

    The weights are a stationary vector. So if no residual exceeds r * (teleport + (1 - damping) * min_ratio * weight),
    no error exceeds r * (exact score + min_ratio * weight). ``min_ratio`` is the minimum score-to-weight ratio, which
    bounds the last term.
    """
    weights, totals = observe_metrics(
        weights, items=F.count("*"), weight=F.sum("weight")
    )
    weights = materialize(weights)
    teleport = (1 - damping) / totals.get["items"]
    min_ratio = damping / totals.get["weight"]
    initial_score = F.expr(f"{teleport}D + {min_ratio}D * weight")
    state = weights.withColumns({"score": initial_score, "previous": initial_score})
    for step_size in _chebyshev_step_sizes(damping):
        inflow = propagate(state.selectExpr("item", "score / weight AS amount"))
        updated, observation = observe_metrics(
            inflow.join(state, "item").withColumn(
                "received", F.expr(f"{teleport}D + {damping}D * inflow")
            ),
            residual=F.expr(
                f"max(abs(received - score) / ({teleport}D + {(1 - damping) * min_ratio}D * weight))"
            ),
            floor=F.expr("min(score / weight)"),
        )
        next_score_expr = f"previous + {step_size}D * (received - previous) AS score"
        state = superseding(
            state,
            updated.selectExpr(
                "item", "weight", next_score_expr, "score AS previous", "received"
            ),
        )
        residual = observation.get["residual"]
        observed_min_ratio = observation.get["floor"]
        if (
            observed_min_ratio > 0
            and residual * (1 + (1 + tolerance) * min_ratio / observed_min_ratio)
            <= tolerance
        ):
            return state.selectExpr("item", "received AS score")
        min_ratio = max(observed_min_ratio, 0.0)
    raise ArithmeticError(f"The scores did not reach a tolerance of {tolerance}")


def _chebyshev_step_sizes(damping: float) -> Iterator[float]:
    """Yield step sizes for the Chebyshev semi-iterative method (Golub and Varga, 1961).

    It needs a third as many passes as plain power iteration.
    """
    yield 1.0
    step_size = 2.0
    for _ in range(_MAX_ITERATIONS):
        step_size = 1 / (1 - damping**2 * step_size / 4)
        yield step_size
