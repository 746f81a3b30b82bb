"""Tests basket counts and PageRank against brute-force results, with and without splitting baskets into blocks."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from stratamart.feeds import SALES
from stratamart.operators.baskets import Baskets, symmetrize_pairs
from stratamart.operators.centrality import basket_centrality
from stratamart.operators.itemsets import find_frequent_itemsets
from stratamart.queries import plain_sql
from stratamart.queries.analytics import product_copurchase_rank
from stratamart.reports import cross_selling
from stratamart.sources.scratch import create_literal_df, superseding
from tests.support import query_duckdb, make_raw_layers, rows


def make_lines():
    """Build short baskets, 20 longer ones sharing an item, an oversized one, an isolated chain and unpaired lines."""
    rng = random.Random(2)
    lines = [
        (f"short{n}", item)
        for n in range(80)
        for item in rng.choices(range(12), k=rng.randint(1, 4))
    ]
    lines += [
        (f"long{n}", item)
        for n in range(20)
        for item in [0, *rng.sample(range(30), rng.randint(5, 9))]
    ]
    lines += [("giant", item) for item in range(45)] * 2
    lines += [("chain1", 100), ("chain1", 101), ("chain2", 101), ("chain2", 102)]
    return [
        *lines,
        *[("copies", 200)] * 30,
        ("alone", 201),
        (None, 1),
        ("short0", None),
        ("void", None),
    ]


LINES = make_lines()


def get_basket_items(lines):
    baskets = defaultdict(set)
    for basket, item in lines:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    return [sorted(items) for items in baskets.values()]


def count_itemsets(lines, size):
    return Counter(
        subset
        for items in get_basket_items(lines)
        for subset in itertools.combinations(items, size)
    )


def assert_exact_rank(actual, lines):
    pair_counts = count_itemsets(lines, 2)
    items = sorted({item for pair in pair_counts for item in pair})
    item_index = {item: index for index, item in enumerate(items)}
    weights = np.zeros((len(items), len(items)))
    for (item_a, item_b), count in pair_counts.items():
        weights[item_index[item_a], item_index[item_b]] = weights[
            item_index[item_b], item_index[item_a]
        ] = count
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(items), 0.15 / len(items))
    )
    assert [row[:2] for row in actual] == list(
        zip(items, (weights > 0).sum(0), strict=True)
    )
    np.testing.assert_allclose([row[2] for row in actual], expected_scores, rtol=1e-3)


@pytest.fixture(scope="module", params=["cut", "whole"])
def baskets(request, spark, strained):
    session, block_size = (strained, 4) if request.param == "cut" else (spark, 512)
    return Baskets(
        create_literal_df(session, LINES, "basket string, item int"),
        "basket",
        "item",
        block_size,
    )


def test_basket_and_item_counts_ignore_duplicates(baskets):
    assert baskets.count == len(get_basket_items(LINES))
    assert rows(baskets.item_counts()) == rows(
        (*item, count) for item, count in count_itemsets(LINES, 1).items()
    )


@pytest.mark.parametrize("at_least", [1, 3])
def test_pair_counts(baskets, at_least):
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(LINES, 2).items()
        if count >= at_least
    ]
    assert rows(baskets.pair_counts(at_least)) == rows(expected)


@pytest.mark.parametrize("block_size", [4, 512], ids=["cut", "whole"])
def test_frequent_itemsets(spark, block_size):
    lines_df = create_literal_df(spark, LINES, "basket string, item int")
    expected = [
        (list(items), n)
        for size in (2, 3, 4)
        for items, n in count_itemsets(LINES, size).items()
        if n >= 3
    ]
    assert {len(items) for items, _ in expected} == {2, 3, 4}
    assert rows(
        find_frequent_itemsets(lines_df, at_least=3, max_size=4, block_size=block_size)
    ) == rows(expected)


def test_centrality(baskets):
    assert_exact_rank(rows(basket_centrality(baskets)), LINES)


def test_oversized_basket_does_not_materialize_all_pairs(spark):
    num_items = 100_000
    oversized_basket_df = spark.range(num_items).selectExpr(
        "-1L AS basket", "id AS item"
    )
    repeated_pairs_df = spark.range(40).selectExpr(
        "id div 2 AS basket", "id % 20 AS item"
    )
    baskets = Baskets(oversized_basket_df.union(repeated_pairs_df), "basket", "item")
    assert rows(baskets.pair_counts(3)) == [
        (item, item + 1, 3) for item in range(0, 20, 2)
    ]
    neighbour_counts_df = baskets.neighbour_counts(
        symmetrize_pairs(baskets.short_pairs())
    )
    assert rows(neighbour_counts_df.groupBy("neighbours").count()) == [
        (num_items - 1, num_items)
    ]


def test_product_copurchase_rank_on_shared_dataset(spark, data_dir):
    lines = rows(
        query_duckdb(data_dir / "sf0.001", plain_sql.statement("basket_entries"))
    )
    assert_exact_rank(
        rows(product_copurchase_rank(spark, str(data_dir / "sf0.001"))), lines
    )


def test_infrequent_products_are_pruned_but_their_baskets_are_counted(
    spark, monkeypatch
):
    def baskets_spy(lines_df, *args):
        paired_items.update(item for (item,) in lines_df.select("item").collect())
        return Baskets(lines_df, *args)

    paired_items = set()
    orders = {"O1": "ABX", "O2": "ABX", "O3": "ABY", "O4": "ZZZZ"}
    monkeypatch.setattr(cross_selling, "Baskets", baskets_spy)
    lines = [
        {"sls_ord_num": order, "sls_prd_key": item}
        for order, items in orders.items()
        for item in items
    ]
    assert rows(
        cross_selling.compute_pair_affinity(make_raw_layers(spark, {SALES: lines}))
    ) == [("A", "B", 3, 1, 1, 4 / 3)]
    assert paired_items == {"A", "B"}


def test_centrality_with_mixed_basket_sizes(spark):
    lines = [
        (f"b{size}", (7 * size + i) % 60)
        for size in (1, 2, 3, 16, 17, 40)
        for i in range(size)
    ]
    baskets = Baskets(
        create_literal_df(spark, lines, "basket string, item int"),
        "basket",
        "item",
        block_size=32,
    )
    assert_exact_rank(rows(basket_centrality(baskets)), lines)


def test_centrality_iteration_avoids_shuffle_by_basket_for_small_baskets(
    spark, monkeypatch, capsys
):
    def explain_and_supersede(previous, next_df):
        next_df.explain()
        return superseding(previous, next_df)

    monkeypatch.setattr(
        "stratamart.operators.centrality.superseding", explain_and_supersede
    )
    ring_df = spark.range(40).selectExpr(
        "id div 2 AS basket", "(id + 1) div 2 % 5 AS item"
    )
    scores_df = basket_centrality(Baskets(ring_df, "basket", "item")).select("score")
    assert [score for (score,) in rows(scores_df)] == pytest.approx([0.2] * 5)
    query_plans = capsys.readouterr().out
    assert (
        "hashpartitioning(item" in query_plans
        and "hashpartitioning(basket" not in query_plans
    )
