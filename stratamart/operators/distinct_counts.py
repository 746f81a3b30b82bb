"""Multiple exact distinct counts per key, with partition sizes that do not grow with the table."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.operators.spreading import repartition_by_row_count

# An aggregate function that can merge its own partial results (such as sum or min), and its input SQL expression.
AggregateSpec = tuple[Callable[[str], Column], str]


def aggregate_distinct_counts(
    df: DataFrame,
    row_count: int,
    key: str,
    counts: Mapping[str, str],
    figures: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Group by ``key`` and compute the named distinct non-null ``counts``, followed by the aggregates in ``figures``.

    ``row_count`` is the approximate input size. Each row is replicated once per distinct count, and only the first
    replica carries the inputs of ``figures``. Replicas are repartitioned by key and value, so a hot key is distributed
    across all tasks.
    """
    expanded = df.withColumn(
        "_copy", F.explode(F.lit(list(range(len(counts)))))
    ).selectExpr(
        key,
        *(
            f"if(_copy = {index}, {column}, NULL) AS {name}"
            for index, (name, column) in enumerate(counts.items())
        ),
        *(
            f"if(_copy = 0, {expr}, NULL) AS {name}"
            for name, (_, expr) in figures.items()
        ),
    )
    agg_exprs = [agg_func(name).alias(name) for name, (agg_func, _) in figures.items()]
    partial_aggs = (
        repartition_by_row_count(expanded, row_count * len(counts), key, *counts)
        .groupBy(key, *counts)
        .agg(*agg_exprs)
    )
    return partial_aggs.groupBy(key).agg(
        *(F.count(name).alias(name) for name in counts), *agg_exprs
    )
