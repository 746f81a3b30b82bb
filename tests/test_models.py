"""Tests for the models against simple baselines on holdout data, and with insufficient training data."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratamart.feeds import PRODUCTS, SALES
from stratamart.models import demand, product_lines, repeat_purchase
from stratamart.models.holdout import Holdout
from stratamart.models.recommendations import (
    MIN_AFFINITY,
    PRIOR_ORDERS,
    mine_association_rules,
    recommend_products,
)
from stratamart.models.segments import RFM_COLUMNS, SegmentModel, segment_customers
from stratamart.plans.cleansing import PRODUCT_LINES
from stratamart.queries import plain_sql
from stratamart.queries.context import open_layers
from stratamart.reports.customers import buying_figures
from stratamart.reports.lines import get_order_lines
from stratamart.sources.scratch import create_literal_df
from stratamart.sources.warehouse import MODELS
from tests.awkward import generate_edge_case_tables
from tests.support import query_duckdb, make_raw_layers, rows, write_extracts

HOLDOUT = Holdout(date(2024, 7, 1))


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    edge_case_dir = write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )
    return {
        "awkward": edge_case_dir,
        "sf0.01": data_dir / "sf0.01",
        "sf0.1": data_dir / "sf0.1",
    }


@pytest.fixture
def layers_of(spark, strained, folders):
    return lambda dataset: open_layers(
        strained if dataset == "awkward" else spark, str(folders[dataset])
    )


def run_reference_query(input_dir, sql, **statements):
    return rows(
        query_duckdb(
            input_dir,
            sql.format(
                **{key: plain_sql.statement(name) for key, name in statements.items()}
            ),
        )
    )


def read_model_metrics(warehouse, model_name):
    return dict(rows(warehouse.read(MODELS, f"{model_name}_figures")))


def compute_squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(2)


def compute_best_known_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(15):
        labels = (
            ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2)
            .sum(2)
            .argmin(1)
        )
        for _ in range(30):
            labels = compute_squared_distances(points, labels).argmin(1)
        costs.append(compute_squared_distances(points, labels).min(1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["awkward", "sf0.1"])
def test_segmentation_cost_is_close_to_best_kmeans_restart(
    layers_of, warehouse, folders, tables
):
    rfm_df = buying_figures(layers_of(tables))
    actual = rows(segment_customers(warehouse, rfm_df))
    assert [row[:4] for row in actual] == run_reference_query(
        folders[tables], "{figures}", figures="buying_figures"
    )
    assert rows(SegmentModel.load(warehouse).assign(rfm_df)) == actual

    log_features = np.log1p(np.maximum([row[1:4] for row in actual], 0))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = np.array([row[4] for row in actual])
    distances = compute_squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(1) == labels).mean() >= 0.98
    assert distances[
        np.arange(len(points)), labels
    ].sum() <= 1.1 * compute_best_known_cost(points)


@pytest.mark.parametrize(
    "points", [[(5, 1, 9)] * 3, [(5, 1, 9), (5, 1, 9), (5, 1, 10), (5, 1, -3)]]
)
def test_each_distinct_point_gets_own_segment_when_fewer_than_k(
    spark, warehouse, points
):
    rfm_df = create_literal_df(
        spark, points, ", ".join(f"{column} int" for column in RFM_COLUMNS)
    )
    actual = set(rows(segment_customers(warehouse, rfm_df)))
    assert len(actual) == len({row[3] for row in actual}) == len(set(points))


def area_under_roc(scores, labels):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_repeat_purchase_model_beats_constant_and_recency_baselines(
    layers_of, warehouse, folders
):
    lines_df = get_order_lines(layers_of("sf0.01"))
    predictions = repeat_purchase.predict_repeat_purchases(
        warehouse, lines_df, HOLDOUT
    ).toPandas()
    mse = ((predictions.probability - predictions.bought_again) ** 2).mean()
    auc = area_under_roc(predictions.probability, predictions.bought_again)
    assert mse < 0.9 * predictions.bought_again.var(ddof=0)
    assert auc > area_under_roc(
        pd.to_datetime(predictions.last_order_date), predictions.bought_again
    )
    metrics = read_model_metrics(warehouse, repeat_purchase.MODEL_TABLE)
    assert metrics["mean_squared_error"] == pytest.approx(mse)
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize(
    "since", ["1000-01-01", "2024-01-01"], ids=["long history", "too short to learn"]
)
def test_repeat_purchase_probabilities_have_no_holdout_leakage(
    layers_of, warehouse, folders, since
):
    lines_df = get_order_lines(layers_of("awkward")).where(
        f"order_date >= DATE '{since}'"
    )
    actual = rows(
        repeat_purchase.predict_repeat_purchases(warehouse, lines_df, HOLDOUT)
    )
    train_df = lines_df.where(F.col("order_date") < HOLDOUT.start)
    train_only_predictions_df = repeat_purchase.predict_repeat_purchases(
        warehouse, train_df, HOLDOUT
    )
    labels_sql = f"""
        SELECT customer_id, max(order_date) FILTER (order_date < '2024-07-01') AS last_order_date,
               bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31')
        FROM ({{lines}}) WHERE customer_id IS NOT NULL AND order_date >= '{since}'
        GROUP BY 1 HAVING last_order_date IS NOT NULL"""
    assert [row[:3] for row in actual] == run_reference_query(
        folders["awkward"], labels_sql, lines="named_lines"
    )
    assert [row[3] for row in actual] == [
        row[3] for row in rows(train_only_predictions_df)
    ]
    assert all(0 <= row[3] <= 1 for row in actual)


@pytest.mark.parametrize("tables", ["awkward", "sf0.1"])
def test_demand_forecast_covers_every_category_and_beats_prior_year_mean(
    layers_of, warehouse, folders, tables
):
    actual = rows(demand.forecast_demand(warehouse, layers_of(tables).star, HOLDOUT))
    units_sold_sql = """
        SELECT upper(rtrim(category_id, ' ')), month::DATE,
               coalesce(sum(quantity) FILTER (date_trunc('month', order_date) = month), 0)::BIGINT,
               coalesce(sum(quantity) FILTER (order_date BETWEEN '2023-07-01' AND '2024-06-30'), 0) / 12
        FROM ({fact}), range(DATE '2024-07-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS months (month)
        WHERE category_id IS NOT NULL GROUP BY 1, 2 HAVING min(order_date) < '2024-07-01'"""
    expected = run_reference_query(folders[tables], units_sold_sql, fact="wide_fact")
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(0 <= row[3] < np.inf for row in actual)
    model_error, baseline_error = (
        sum(abs(row[2] - row[3]) for row in result) for result in (actual, expected)
    )
    assert read_model_metrics(warehouse, demand.MODEL_TABLE) == pytest.approx(
        {"absolute_error": model_error, "baseline_absolute_error": baseline_error}
    )
    assert tables == "awkward" or model_error < 0.7 * baseline_error


def test_forecast_deviations_extrapolates_seasonality_and_trend():
    def value_at(lag):
        return (1 if lag % 12 == 0 else 0) - 0.01 * lag

    series = {lag: value_at(lag) for lag in range(1, 49)}
    mean = np.average(
        list(series.values()), weights=[demand.MONTHLY_DECAY**lag for lag in series]
    )
    assert demand.forecast_deviations(series, 2) == pytest.approx(
        [value_at(0) - mean, value_at(-1) - mean], abs=0.01
    )
    assert demand.forecast_deviations({1: 4, 30_000: 4}, 2) == pytest.approx([0, 0])
    assert demand.forecast_deviations({}, 1) == [0]


def test_five_year_old_sales_affect_forecast(spark, warehouse):
    def forecast(oldest_units):
        units_by_day = {20190601: oldest_units} | {
            year * 10000 + 101: 50 for year in range(2020, 2025)
        }
        lines = [
            {"sls_prd_key": "P", "sls_order_dt": day, "sls_quantity": units}
            for day, units in units_by_day.items()
        ]
        layers = make_raw_layers(
            spark, {PRODUCTS: [{"prd_key": "AA-BB-P"}], SALES: lines}
        )
        return rows(demand.forecast_demand(warehouse, layers.star, HOLDOUT))

    assert (
        [row[3] for row in forecast(50)] == [50] * 6 != [row[3] for row in forecast(5)]
    )


def test_association_rules_weight_pairs_by_basket_size(spark):
    rng = random.Random(1)
    orders = [rng.sample(range(12), rng.randint(1, 4)) for _ in range(60)] + [
        list(range(150))
    ] * 2
    pair_weights = Counter()
    pair_counts = Counter()
    product_counts = Counter(product for order in orders for product in order)
    for order in orders:
        for pair in itertools.permutations(order, 2):
            pair_weights[pair] += 1 / (len(order) - 1)
            pair_counts[pair] += 1
    affinities = {
        pair: weight / (product_counts[pair[0]] + PRIOR_ORDERS)
        for pair, weight in pair_weights.items()
        if pair_counts[pair] >= 2
    }
    lines = [
        (order_number, product)
        for order_number, order in enumerate(orders)
        for product in order
    ] * 2
    actual = rows(
        mine_association_rules(
            create_literal_df(spark, lines, "order_number int, product_number int")
        )
    )
    expected = {
        pair: affinity
        for pair, affinity in affinities.items()
        if affinity >= MIN_AFFINITY
    }
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected) and expected


def test_recommendations_handle_two_orders_sharing_twenty_thousand_products(
    spark, warehouse
):
    lines_df = spark.range(40_010).selectExpr(
        "id div 20000 AS order_number",
        "id div 20000 AS customer_id",
        "if(id < 40000, id % 20000, id) AS product_number",
        "DATE '2024-01-01' AS order_date",
    )
    recommendations_df = recommend_products(warehouse, lines_df, HOLDOUT)
    assert rows(recommendations_df.groupBy("customer_id").count()) == [
        (0, 10),
        (1, 10),
        (2, 10),
    ]


@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    layers_of, warehouse, folders, tables
):
    purchases_sql = """
        SELECT DISTINCT customer_id, product_number, order_date < '2024-07-01' FROM ({lines})
        WHERE customer_id IS NOT NULL AND product_number IS NOT NULL AND order_date IS NOT NULL"""
    past_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_history in run_reference_query(
        folders[tables], purchases_sql, lines="named_lines"
    ):
        (past_purchases if is_history else holdout_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    lines_df = get_order_lines(layers_of(tables))
    for customer, rank, product in rows(
        recommend_products(warehouse, lines_df, HOLDOUT)
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    assert set(recommendations) <= set(past_purchases)
    hits = baseline_hits = 0
    for customer, products in past_purchases.items():
        eligible = [
            product for product in popularity_ranking if product not in products
        ]
        assert (
            len(recommendations[customer])
            == len(set(recommendations[customer]) & set(eligible))
            == min(10, len(eligible))
        )
        hits += bool(holdout_purchases[customer] & set(recommendations[customer]))
        baseline_hits += bool(holdout_purchases[customer] & set(eligible[:10]))
    assert tables == "awkward" or hits > 1.3 * baseline_hits


def test_product_line_classifier_beats_majority_class_baseline(layers_of, warehouse):
    products_df = layers_of("sf0.01").star.products
    actual = rows(product_lines.predict_product_lines(warehouse, products_df))
    labelled = [row for row in actual if row[2] != "N/A"]
    accuracy = np.mean([row[2] == row[3] for row in labelled])
    assert [row[:3] for row in actual] == rows(
        products_df.select("product_key", "product_name", "product_line")
    )
    assert (
        accuracy
        > max(Counter(row[2] for row in labelled).values()) / len(labelled) + 0.3
    )
    assert read_model_metrics(warehouse, product_lines.MODEL_TABLE)[
        "withheld_accuracy"
    ] == pytest.approx(accuracy)


def test_product_line_prediction_ignores_own_label_and_name_case_and_whitespace(
    spark, warehouse
):
    def predict(own_label, format_name):
        records = [
            (1, "P1", format_name("Lonely Kayak"), own_label),
            (2, "P1", format_name("Lonely Kayak"), own_label),
        ]
        records += [
            (3, None, None, "N/A"),
            *((n, f"P{n}", format_name("Swift Kayak"), "Road") for n in range(4, 12)),
        ]
        schema = "product_key int, product_number string, product_name string, product_line string"
        products_df = create_literal_df(spark, records, schema).selectExpr(
            "*", "string(NULL) AS category_id", "-1 AS cost"
        )
        return [
            row[3]
            for row in rows(product_lines.predict_product_lines(warehouse, products_df))
        ]

    baseline = predict("Touring", str)
    assert set(baseline) <= set(PRODUCT_LINES.values())
    assert baseline[:2] == predict("Mountain", str)[:2]
    assert baseline == predict("Touring", lambda name: f" {name.upper()} ")


def test_single_letter_tokens_are_used_as_features(spark, warehouse):
    records = [
        (n, f"P{n}", "Kayak R" if n % 2 else "Kayak T", "Road" if n % 2 else "Touring")
        for n in range(60)
    ]
    schema = "product_key int, product_number string, product_name string, product_line string"
    products_df = create_literal_df(spark, records, schema).selectExpr(
        "*", "'AA' AS category_id", "1 AS cost"
    )
    assert all(
        row[2] == row[3]
        for row in rows(product_lines.predict_product_lines(warehouse, products_df))
    )
