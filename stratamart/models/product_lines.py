"""Predicts a product's line from its name tokens, category and cost using naive Bayes.

The model is a table of counts, so a fold is held out by subtracting its counts. A single pass produces out-of-fold
predictions for labelled products, and predictions based on all labelled data for unlabelled ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.functions.text import NOT_AVAILABLE
from stratamart.models.holdout import store_metrics
from stratamart.operators.joins import lookup_join
from stratamart.plans.cleansing import PRODUCT_LINES
from stratamart.session import run_concurrently
from stratamart.sources.scratch import checkpoint, observe_metrics
from stratamart.sources.warehouse import MODELS, Warehouse

MODEL_TABLE = "product_lines"
FOLDS = 10
# Smoothing pseudo-count added to every feature, distributed across product lines according to the class priors.
PRIOR_PRODUCTS = 8

_LINES = {f"line_{code.lower()}": line for code, line in PRODUCT_LINES.items()}
_BIAS_FEATURE = "any"
_FEATURES_EXPR = rf"""
    array_distinct(concat(
        transform(regexp_extract_all(upper(coalesce(product_name, '')), r'\p{{L}}+', 0), word -> 'word:' || word),
        array(concat_ws(':', 'category', upper(rtrim(category_id))),
              concat_ws(':', 'cost', floor(log2(greatest(cost, 1)))),
              '{_BIAS_FEATURE}')))"""


def predict_product_lines(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Return each dimension row's key, name, line and ``predicted_line``; store the feature counts and accuracy."""
    # Assign folds by product number to prevent label leakage between duplicate rows.
    fold = f"if(product_line = '{NOT_AVAILABLE}', -1, pmod(xxhash64(upper(rtrim(product_number))), {FOLDS})) AS fold"
    columns = ["product_key", "product_name", "product_line"]
    features = products.selectExpr(*columns, fold, f"explode({_FEATURES_EXPR}) AS clue")
    count_exprs = (
        F.expr(f"count_if(product_line = '{line}') AS {name}")
        for name, line in _LINES.items()
    )
    counts = checkpoint(features.groupBy("clue", "fold").agg(*count_exprs))

    scores = lookup_join(
        features.selectExpr(*columns, "fold || clue AS seen"),
        _compute_log_likelihoods(counts),
        "seen",
    )
    score_structs = ", ".join(
        f"struct(sum({name}) AS evidence, '{line}' AS line)"
        for name, line in _LINES.items()
    )
    predictions, metrics = observe_metrics(
        scores.groupBy(*columns).agg(
            F.expr(f"greatest({score_structs}).line AS predicted_line")
        ),
        labelled_products=F.expr(f"count_if(product_line != '{NOT_AVAILABLE}')"),
        withheld_accuracy=F.expr(
            f"avg(int(predicted_line = nullif(product_line, '{NOT_AVAILABLE}')))"
        ),
    )
    model = counts.groupBy("clue").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _LINES)
    )
    stored_predictions, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(MODELS, f"{MODEL_TABLE}_suggested", predictions),
        lambda: warehouse.store(MODELS, MODEL_TABLE, model),
    )
    store_metrics(warehouse, MODEL_TABLE, **metrics.get)
    return stored_predictions


def _compute_log_likelihoods(counts: DataFrame) -> DataFrame:
    """Compute out-of-fold log scores per feature and product line, scaled by 1e6 to integers so that sums are exact.

    The bias feature, present on every product, holds the class priors; all other features hold likelihood ratios.
    """
    training = counts.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy("clue")) - F.col(name)
            for name in _LINES
        }
    )
    training = training.selectExpr("*", f"{' + '.join(_LINES)} AS labelled")
    fold_priors = training.filter(f"clue = '{_BIAS_FEATURE}'").selectExpr(
        "fold",
        *(
            f"({name} + 1) / (labelled + {len(_LINES)}) AS {name}_share"
            for name in _LINES
        ),
    )

    def build_score_expr(name: str) -> str:
        likelihood_ratio = f"({name} / {name}_share + {PRIOR_PRODUCTS}) / (labelled + {PRIOR_PRODUCTS})"
        return f"bigint(1e6 * ln(if(clue = '{_BIAS_FEATURE}', {name}_share, {likelihood_ratio}))) AS {name}"

    return training.join(F.broadcast(fold_priors), "fold").selectExpr(
        "fold || clue AS seen", *map(build_score_expr, _LINES)
    )
