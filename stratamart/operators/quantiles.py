"""Exact quantiles computed from value counts instead of sorted rows."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.operators.ordering import running_sum, with_running_aggregates

MEDIAN = Fraction(1, 2)


def histogram_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    *aggregates: Column,
) -> DataFrame:
    """Compute each named quantile q per group of n rows as the value at rank ceiling(q * n), plus any ``aggregates``.

    ``histogram_df`` has one row per group and value, with its ``count``. A group's values share one window partition,
    so they must have low cardinality, such as dates or a product's prices. The underlying row count does not matter.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_df = histogram_df.withColumns(
        {
            "_upto": F.sum("count").over(group_window.orderBy(value_col)),
            "_all": F.sum("count").over(group_window),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        *_build_quantile_exprs(value_col, quantiles), *aggregates
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute nearest-rank quantiles over entire non-null integer columns of any cardinality."""
    histogram_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    cumulative_df = with_running_aggregates(
        histogram_df, ["column_name"], ["value"], {"before": running_sum("count")}
    )
    cumulative_df = cumulative_df.selectExpr(
        "*", "before + count AS _upto", f"{df.count()}L AS _all"
    )
    return cumulative_df.groupBy("column_name").agg(
        *_build_quantile_exprs("value", quantiles)
    )


def _build_quantile_exprs(
    value_col: str, quantiles: Mapping[str, Fraction]
) -> list[Column]:
    return [
        F.expr(
            f"min(`{value_col}`) FILTER (WHERE _upto * {quantile.denominator} >= _all * {quantile.numerator}) AS `{name}`"
        )
        for name, quantile in quantiles.items()
    ]
