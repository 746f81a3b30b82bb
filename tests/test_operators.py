"""Tests for the skew-safe operators against reference implementations in Spark or Python."""

import itertools
import random
from datetime import datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratamart.operators.components import find_connected_components
from stratamart.operators.joins import MEMORY_PER_FILE_BYTE, Lookup, salted_join
from stratamart.operators.ordering import (
    with_row_number,
    build_row_number_sql,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from stratamart.operators.quantiles import column_quantiles, histogram_quantiles
from stratamart.operators.similarity import find_pairs_one_edit_apart
from stratamart.operators.versions import with_validity_end
from stratamart.sources.scratch import materialize, create_literal_df
from tests.support import rows

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def make_skewed_df(session, num_rows=600):
    """Build six partitions where a third of the keys are 0, a sixth are null and many key-value pairs repeat."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 50 END AS key"
    )
    return session.range(num_rows, numPartitions=6).selectExpr(
        key_expr, "id % 7 AS value", "id"
    )


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    left_df = make_skewed_df(strained).drop("id")
    # Key 0 is hot on both sides. Key 2 is hot only on the right, where its duplicate rows share one salt bucket.
    right_rows = (
        [(0, n) for n in range(45)]
        + [(2, 0)] * 70
        + [(4, 1), (4, 2), (5, 1), (None, 1), (99, 1)]
    )
    right_df = create_literal_df(
        strained, right_rows, "key bigint, label int"
    ).coalesce(1)
    assert rows(salted_join(left_df, right_df, "key", how)) == rows(
        left_df.join(right_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(strained):
    left_df = strained.range(900, numPartitions=6).selectExpr("id % 1 AS key", "id")
    right_df = strained.range(5).selectExpr("id AS key", "id AS label")
    assert get_max_partition_fraction(left_df.join(right_df, "key", "left")) == 1
    assert get_max_partition_fraction(salted_join(left_df, right_df, "key")) < 0.6


@pytest.mark.parametrize(
    "source", [materialize, lambda df: df], ids=["stored", "computed"]
)
def test_salted_join_distributes_duplicates_from_single_input_partition(
    strained, source
):
    duplicates_df = source(
        strained.range(900, numPartitions=1).selectExpr("id % 1 AS key")
    )
    right_df = strained.range(5).selectExpr("id AS key", "id AS label")
    assert duplicates_df.rdd.getNumPartitions() == 1
    assert get_max_partition_fraction(salted_join(duplicates_df, right_df, "key")) < 0.6


def test_salted_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize(
    ("threshold", "is_broadcast"), [(1000, True), (999, False), (-1, False)]
)
def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, threshold, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lookup = Lookup(
        session.range(100).selectExpr("id", "repeat('x', 96) AS text"), "id"
    )
    assert lookup.measured_bytes == 1000 * MEMORY_PER_FILE_BYTE
    assert (
        "BroadcastHashJoin"
        in lookup.join(session.range(9))._jdf.queryExecution().toString()
    ) == is_broadcast


@few_examples
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-2, 2),
            st.none() | st.text("aB\U0001d49cＡ", max_size=2),
        )
    )
)
def test_dataframe_and_sql_row_numbers_follow_sort_order(strained, records):
    df = create_literal_df(strained, records * 3, "n int, text string")
    expected = [
        (row_number, *record)
        for row_number, record in enumerate(rows(records * 3), start=1)
    ]
    assert rows(with_row_number(df, ["n", "text"], "place")) == expected
    sql = build_row_number_sql(
        "SELECT * FROM {table}", ["n", "text"], ["n", "text"], "place", slice_bits=2
    )
    assert rows(strained.sql(sql, table=df)) == expected


def test_row_numbering_distributes_duplicates_across_partitions(strained):
    numbered_df = with_row_number(
        strained.range(600, numPartitions=6).selectExpr("id % 1 AS n"),
        ["n"],
        "place",
        first=11,
    )
    assert rows(numbered_df.select("place")) == [
        (row_number,) for row_number in range(11, 611)
    ]
    assert len(numbered_df.inputFiles()) == 3


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(strained, keys):
    df = make_skewed_df(strained).withColumn("value", F.nullifzero("value"))
    aggregates = {
        "total": running_sum("value"),
        "high": running_max("value"),
        "low": running_min("id"),
    }
    partition_by = "PARTITION BY key" if keys else ""
    over = f"OVER ({partition_by} ORDER BY id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = df.selectExpr(
        "*", f"zeroifnull(sum(value) {over})", f"max(value) {over}", f"min(id) {over}"
    )
    assert rows(with_running_aggregates(df, keys, [F.desc("id")], aggregates)) == rows(
        expected_df
    )


start_timestamps = st.none() | st.sampled_from(
    [datetime(2020, 1, day, hour) for day in (1, 2, 9) for hour in (0, 12)]
)


@few_examples
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(0, 1),
            start_timestamps,
            st.none() | st.integers(0, 2),
        ),
        min_size=20,
    )
)
def test_validity_end_matches_lead_window_function(strained, records):
    versions_df = create_literal_df(
        strained, records * 2, "key int, start timestamp_ntz, tie int"
    )
    expected_df = versions_df.selectExpr(
        "*", "date(lead(start) OVER (PARTITION BY key ORDER BY start, tie)) - 1"
    )
    assert rows(
        with_validity_end(versions_df, F.col("key"), "start", ["tie"], "end")
    ) == rows(expected_df)


@few_examples
@given(st.lists(st.integers(-5, 40), min_size=1))
def test_quantiles_match_nearest_rank_method(strained, values):
    quantiles = {
        "fifth": Fraction(1, 5),
        "half": Fraction(1, 2),
        "most": Fraction(9, 10),
    }
    expected = [
        tuple(sorted(values)[-(-len(values) * q // 1) - 1] for q in quantiles.values())
    ]
    df = create_literal_df(strained, zip(values), "n bigint")
    assert rows(column_quantiles(df, ["n"], quantiles).drop("column_name")) == expected
    assert (
        rows(histogram_quantiles(df.groupBy("n").count(), [], "n", quantiles))
        == expected
    )


def test_connected_components_handle_long_chains_cycles_and_hubs(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1200), 200)
    components = [list(range(-50, 150)), shuffled_nodes, [7000, 7002, 7001, 7000]]
    edges = [edge for component in components for edge in itertools.pairwise(component)]
    edges += [(5500, spoke) for spoke in range(5000, 5300)] + [
        (9000, 9000),
        (None, 9001),
        *edges[:5],
    ]
    components.append([5500, *range(5000, 5300)])
    expected = {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }
    actual_df = find_connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert rows(actual_df) == rows(expected.items())


def test_pairs_one_edit_apart_match_brute_force_comparison(spark):
    all_strings = [
        "".join(letters)
        for length in range(6)
        for letters in itertools.product("ab\U0001d49c", repeat=length)
    ]
    rng = random.Random(5)
    records = [
        (group, text)
        for group, count in enumerate([150, *[4] * 60])
        for text in rng.sample(all_strings, count)
    ]
    records += [(-1, ""), (-1, "a"), (-2, "a"), (-2, "b"), (-3, "ab"), (-3, "ba")]

    def is_one_edit(left, right):
        return any(
            left[:i] == right[:i] and left[i + left_skip :] == right[i + right_skip :]
            for i in range(len(left) + 1)
            for left_skip, right_skip in ((1, 1), (0, 1), (1, 0))
        )

    pairs = itertools.combinations(sorted(records), 2)
    expected = [
        (group, a, b)
        for (group, a), (other_group, b) in pairs
        if group == other_group and is_one_edit(a, b)
    ]
    assert rows(
        find_pairs_one_edit_apart(
            create_literal_df(spark, records, "born int, name string"), "born", "name"
        )
    ) == rows(expected)
