"""Top-down forecast of monthly demand per product category.

Sales in a single category are too sparse and noisy to estimate seasonality, so seasonality and trend are fitted across
all categories and applied to each category's own level. The full history is used, with exponentially decaying weights.
Averages are taken in log space, so outlier months contribute without dominating the fit.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.functions.dates import shift_month
from stratamart.functions.text import match_key
from stratamart.models.holdout import Holdout, store_metrics
from stratamart.plans.gold import StarSchema
from stratamart.sources.scratch import checkpoint, observe_metrics
from stratamart.sources.warehouse import MODELS, Warehouse

MODEL_TABLE = "demand_forecast"
# Decay factor applied to an observation's weight for each month of age.
MONTHLY_DECAY = 0.96
# Weight, in months, of the ridge prior of no seasonality and no trend. It determines the fit where data is missing.
PRIOR_MONTHS = 0.01


def forecast_demand(
    warehouse: Warehouse, star: StarSchema, holdout: Holdout
) -> DataFrame:
    """Return forecast and actual units per holdout month for each category with sales history.

    The forecasts are stored with their total absolute error and that of a baseline, the prior year's monthly mean.
    """
    monthly = checkpoint(_aggregate_monthly_units(star, holdout))
    history = monthly.filter("months_ago > 0")
    n_categories = history.select("category_id").distinct().count()
    series = {
        lag: total / n_categories
        for lag, total in history.groupBy("months_ago").sum("evidence").collect()
    }
    min_lag = min(series, default=0)
    total_weight = (
        sum(MONTHLY_DECAY ** (lag - min_lag) for lag in sorted(series)) or 1.0
    )
    level = f"sum(evidence * pow({MONTHLY_DECAY}D, abs(months_ago - {min_lag}))) / {total_weight}D"
    month_exprs = (
        f"""struct(DATE '{shift_month(holdout.start, step)}' AS forecast_month,
                   sum(if(months_ago = {-step}, units, 0)) AS actual_quantity,
                   round(greatest(expm1({level} + {deviation}D), 0), 3) AS forecast_quantity)"""
        for step, deviation in enumerate(forecast_deviations(series, holdout.months))
    )
    categories = monthly.groupBy("category_id").agg(
        F.expr("max(months_ago) > 0 AS has_history"),
        F.expr("sum(if(months_ago BETWEEN 1 AND 12, units, 0)) / 12 AS baseline"),
        F.expr(f"array({', '.join(month_exprs)}) AS months"),
    )
    forecasts, metrics = observe_metrics(
        categories.filter("has_history").selectExpr(
            "category_id", "inline(months)", "baseline"
        ),
        absolute_error=F.expr("sum(abs(forecast_quantity - actual_quantity))"),
        baseline_absolute_error=F.expr("sum(abs(baseline - actual_quantity))"),
    )
    stored_forecasts = warehouse.store(MODELS, MODEL_TABLE, forecasts.drop("baseline"))
    store_metrics(warehouse, MODEL_TABLE, **metrics.get)
    return stored_forecasts


def _aggregate_monthly_units(star: StarSchema, holdout: Holdout) -> DataFrame:
    """Sum ``units`` by category and ``months_ago``, with log-transformed units as ``evidence`` for training months."""
    months_ago = f"int(months_between(DATE '{holdout.start}', trunc(order_date, 'month'))) AS months_ago"
    return (
        star.fact_with(product=["category_id"])
        .filter("order_date IS NOT NULL AND category_id IS NOT NULL")
        .groupBy(match_key("category_id").alias("category_id"), F.expr(months_ago))
        .agg(F.expr("zeroifnull(sum(quantity)) AS units"))
        .selectExpr("*", "if(months_ago > 0, log1p(greatest(units, 0)), 0) AS evidence")
    )


def forecast_deviations(series: Mapping[int, float], horizon: int) -> list[float]:
    """Forecast each future month's deviation from the weighted mean of ``series``, which is keyed by lag in months.

    Fits a linear trend and one seasonal offset per calendar month by weighted least squares.
    """
    if not series:
        return [0.0] * horizon

    def build_design_matrix(lags: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(lags)), lags / 12, np.eye(12)[lags % 12]])

    lags, values = map(np.array, zip(*sorted(series.items()), strict=True))
    weights = MONTHLY_DECAY ** (lags - lags[0])
    weighted_design = build_design_matrix(lags).T * weights
    normal_matrix = weighted_design @ build_design_matrix(lags) + PRIOR_MONTHS * np.eye(
        len(weighted_design)
    )
    coefficients = np.linalg.solve(
        normal_matrix, weighted_design @ (values - np.average(values, weights=weights))
    )
    return (build_design_matrix(-np.arange(horizon)) @ coefficients).tolist()
