"""Repeat purchase prediction using logistic regression on recency and frequency features."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.functions.dates import shift_month
from stratamart.models.holdout import Holdout, store_metrics
from stratamart.session import run_concurrently
from stratamart.sources.scratch import checkpoint, observe_metrics, create_literal_df
from stratamart.sources.warehouse import MODELS, Warehouse

MODEL_TABLE = "repeat_purchase"

# Model features, as SQL expressions over per-customer aggregates. A visit is a day with a purchase.
FEATURES = {
    "years_since_last_visit": "least(idle_days / 365, 5)",
    "log_days_since_last_visit": "ln(idle_days)",
    "log_days_since_first_visit": "ln(known_days)",
    "log_visits": "ln(visits)",
    "log_visits_in_last_year": "log1p(visits_in_year)",
    "log_visits_in_last_half_year": "log1p(visits_in_half_year)",
    "log_visits_overdue": "log1p(idle_days * visits / known_days)",
    "same_season": "int(same_season)",
}


def predict_repeat_purchases(
    warehouse: Warehouse, order_lines: DataFrame, holdout: Holdout
) -> DataFrame:
    """Return each existing customer's ``probability`` of buying in the holdout period, with the actual outcome.

    Training uses only pre-holdout data: customer features as of one period and one year before the holdout, labelled
    with the purchases that followed. The model weights and test metrics are stored. ``order_lines`` must contain
    ``customer_id`` and ``order_date``.
    """
    seasonal_lag_months = 12 * math.ceil(holdout.months / 12)
    training_periods = [
        Holdout(shift_month(holdout.start, -lag), holdout.months)
        for lag in {holdout.months, seasonal_lag_months}
    ]
    is_training = f"start < DATE '{holdout.start}'"
    features_df, observation = observe_metrics(
        _build_customer_features(order_lines, [holdout, *training_periods]).selectExpr(
            "*", f"month(start) = {holdout.start.month} AS same_season"
        ),
        examples=F.expr(f"count_if({is_training})"),
        buyers=F.expr(f"count_if({is_training} AND bought_again)"),
    )
    features_df = checkpoint(features_df)
    weights = _fit(features_df.filter(is_training), **observation.get)
    logit = " + ".join(
        f"({weight}D) * ({FEATURES.get(name, 1)})" for name, weight in weights.items()
    )
    predictions = features_df.filter(f"NOT {is_training}").selectExpr(
        "customer_id",
        "last_order_date",
        "bought_again",
        f"1 / (1 + exp(-({logit}))) AS probability",
    )
    weights_df = create_literal_df(
        warehouse.spark, weights.items(), "feature string, weight double"
    ).coalesce(1)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(MODELS, MODEL_TABLE, weights_df),
        lambda: store_metrics(
            warehouse, MODEL_TABLE, **_compute_test_metrics(predictions)
        ),
    )
    return predictions


def _build_customer_features(
    order_lines: DataFrame, periods: Sequence[Holdout]
) -> DataFrame:
    """Return the features as of ``start`` and the label, for each period and customer with an earlier purchase."""
    bounds = ", ".join(
        f"DATE '{period.start}', DATE '{period.end}'" for period in periods
    )
    visits = order_lines.select("customer_id", "order_date").dropna().distinct()
    return (
        visits.selectExpr("*", f"stack({len(periods)}, {bounds}) AS (start, end)")
        .selectExpr(
            "*",
            "CASE WHEN order_date < start THEN datediff(start, order_date) END AS days_ago",
        )
        .groupBy("customer_id", "start")
        .agg(
            F.expr("min(days_ago) AS idle_days"),
            F.expr("max(days_ago) AS known_days"),
            F.expr("count(days_ago) AS visits"),
            F.expr("count_if(days_ago <= 365) AS visits_in_year"),
            F.expr("count_if(days_ago <= 182) AS visits_in_half_year"),
            F.expr("bool_or(order_date >= start AND order_date < end) AS bought_again"),
        )
        .filter("visits > 0")
        .selectExpr("*", "date_sub(start, idle_days) AS last_order_date")
    )


def _fit(training_df: DataFrame, examples: int, buyers: int) -> Mapping[str, float]:
    """Fit and return the intercept and weights. Fall back to a smoothed base rate if either class is missing."""
    if not 0 < buyers < examples:
        return {"intercept": math.log((buyers + 1) / (examples - buyers + 1))}
    features = array_to_vector(
        F.array(*(F.expr(f"double({feature})") for feature in FEATURES.values()))
    )
    assembled_df = training_df.select(
        features.alias("features"), F.expr("double(bought_again) AS label")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-5).fit(assembled_df)
    weights = {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients, strict=True)),
    }
    # The last digits depend on task completion order, so round them off to keep predictions reproducible.
    return {name: round(float(weight), 5) for name, weight in weights.items()}


def _compute_test_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the model's MSE, the MSE of the best constant baseline, and ROC AUC over 1,000 probability bins."""
    bins = predictions.groupBy(F.expr("floor(probability * 1000)")).agg(
        F.expr("count_if(bought_again)"),
        F.expr("count_if(NOT bought_again)"),
        F.expr("sum(pow(probability - int(bought_again), 2))"),
    )
    positives = negatives = concordant_pairs = squared_error = 0
    for _, bin_positives, bin_negatives, bin_error in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        squared_error = squared_error + bin_error
    customer_count = positives + negatives
    return {
        "customers": customer_count,
        "mean_squared_error": (
            squared_error / customer_count if customer_count else None
        ),
        "constant_mean_squared_error": (
            positives * negatives / customer_count**2 if customer_count else None
        ),
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }
