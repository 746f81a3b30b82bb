"""An exact Jaccard self-join using a token-group matrix.

See Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search", VLDB 2021. Similar sets are grouped, and the
matrix records which tokens occur in each group. A set's overlap with the union of a group is an upper bound on its
overlap with any member, so most groups are pruned without reading their members.

The join returns enough edges to preserve the connected components rather than every similar pair, so a large cluster
of near duplicates takes linear work. To do so it tracks *families*: sets similar to the same leader are connected
through it and need no pairwise comparison, however many groups they span. Every other group is its own family.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.llm import ragged
from stratamart.llm.storage import stage
from stratamart.llm.tasks import Columns, map_partitions
from stratamart.operators.joins import lookup_join, salted_join
from stratamart.sources.scratch import materialize

_LEADERS_PER_SET = 3
_TOKENS_PER_GROUP = 1 << 16
_TOKENS_PER_MATMUL = 1 << 13


def find_similarity_edges(
    sets: DataFrame, min_percent: int, group_size: int
) -> DataFrame:
    """Return id pairs (``one``, ``other``) with the same connected components as the full similarity graph.

    ``sets`` is the output of :func:`stratamart.llm.shingle_sets.find_shared_shingles`.
    """
    members = stage(
        _assign_groups(_with_leaders(sets, min_percent), group_size).join(
            sets, "doc_id"
        )
    )
    groups = stage(
        members.groupBy("group")
        .agg(
            F.expr("collect_list(struct(doc_id, size, shared)) AS members"),
            F.min("size").alias("min_size"),
        )
        .withColumn("tokens", F.expr("array_distinct(flatten(members.shared))"))
    )
    queries = _qualifying_queries(
        _find_candidate_group_pairs(members, min_percent), groups, min_percent
    )
    cross_group = salted_join(
        queries, groups.select("group", "members"), "group", "inner"
    ).select("queries", "members")
    within_group = groups.filter("NOT group.led AND size(members) > 1").selectExpr(
        "members AS queries", "members"
    )
    edges = map_partitions(
        cross_group.union(within_group),
        partial(_compare_groups, min_percent),
        "one long, other long",
    )
    return edges.union(members.filter("group.led").select("doc_id", "group.leader"))


def _similarity_condition(
    overlap: str, left_size: str, right_size: str, min_percent: int
) -> str:
    return f"{100 + min_percent}L * {overlap} >= {min_percent}L * ({left_size} + {right_size})"


def _with_leaders(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign each set a cluster key, ``party``: its ``leader`` and whether it is similar to that leader (``led``).

    Similar sets usually share their smallest hashes. For each such hash, the set with the lowest ``rarity`` becomes a
    candidate leader. Each set picks one of its candidates, preferring similar ones and then the lowest ``rarity``.
    """
    seeds = sets.selectExpr(
        "doc_id",
        "rarity",
        f"explode(slice(sort_array(shared), 1, {_LEADERS_PER_SET})) AS seed",
    )
    leaders = seeds.groupBy("seed").agg(F.expr("min(struct(rarity, doc_id)) AS best"))
    candidates = lookup_join(seeds, leaders, "seed", "inner").selectExpr(
        "doc_id", "best.doc_id AS leader"
    )
    candidates = materialize(candidates.distinct())
    leader_sets = sets.selectExpr(
        "doc_id AS leader", "struct(size, shared, rarity) AS theirs"
    )
    pairs = salted_join(
        candidates.join(sets, "doc_id"),
        leader_sets,
        "leader",
        "inner",
        keys_like=candidates,
    )
    is_similar = _similarity_condition(
        "size(array_intersect(shared, theirs.shared))",
        "size",
        "theirs.size",
        min_percent,
    )
    best_leader_expr = f"min(struct(NOT (doc_id = leader OR {is_similar}) AS unled, theirs.rarity, leader)) AS choice"
    assignments = pairs.groupBy("doc_id").agg(
        F.expr(best_leader_expr), F.min("size").alias("size")
    )
    return stage(
        assignments.selectExpr(
            "doc_id", "size", "struct(choice.leader, NOT choice.unled AS led) AS party"
        )
    )


def _assign_groups(assignments: DataFrame, group_size: int) -> DataFrame:
    """Hash each cluster into groups of bounded size. Assign each set a ``group`` and a ``family`` (a range of groups)."""
    group_count_expr = f"int(least(count(*), ceil(greatest(count(*) / {group_size}, sum(size) / {_TOKENS_PER_GROUP}))))"
    clusters = assignments.groupBy("party").agg(
        F.expr(f"{group_count_expr} AS parts"), F.count("*").alias("strength")
    )
    bucketed = lookup_join(assignments, clusters, "party").withColumn(
        "part", F.expr("int(pmod(xxhash64(doc_id), parts))")
    )
    family_range_expr = "if(party.led, 0, part) AS first_part, if(party.led, parts - 1, part) AS last_part"
    return bucketed.selectExpr(
        "doc_id",
        "struct(party.leader, party.led, part) AS group",
        f"struct(strength, party.leader, party.led, {family_range_expr}) AS family",
    )


def _find_candidate_group_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    """Pair each ``query_group`` with each ``group`` of a larger family that shares a prefix token with its family.

    This is prefix filtering: the rarest token two similar sets share must come early enough for the remaining tokens
    to reach the required overlap. That also bounds the size of a match found through a token: the token's ``reach``.
    """
    prefix_expr = (
        f"slice(shared, 1, int(size(shared) - ({min_percent} * size + 99) div 100 + 1))"
    )
    entries = members.selectExpr(
        "family",
        "size",
        "size(shared) AS n_shared",
        f"posexplode({prefix_expr}) AS (place, token)",
    )
    max_match_size_expr = f"max((n_shared - place) * {100 + min_percent}L div {min_percent} - size) AS reach"
    postings = entries.groupBy("token", "family").agg(
        F.min("size").alias("min_size"), F.expr(max_match_size_expr)
    )
    postings = stage(
        postings.selectExpr("token", "struct(family, min_size, reach) AS one")
    )
    family_pairs = (
        salted_join(
            postings, postings.withColumnRenamed("one", "other"), "token", "inner"
        )
        .filter(
            "one.family < other.family AND one.min_size <= other.reach AND other.min_size <= one.reach"
        )
        .selectExpr("one.family AS one", "other.family AS other")
        .distinct()
    )
    groups_template = "explode(transform(sequence({0}.first_part, {0}.last_part), part -> struct({0}.leader, {0}.led, part)))"
    query_groups = family_pairs.selectExpr(
        f"{groups_template.format('one')} AS query_group", "other"
    )
    return stage(
        query_groups.selectExpr(
            "query_group", f"{groups_template.format('other')} AS group"
        )
    )


def _qualifying_queries(
    pairs: DataFrame, groups: DataFrame, min_percent: int
) -> DataFrame:
    """For each pair, keep the ``queries`` that overlap the union of the ``group`` enough to possibly match a member."""
    group_unions = salted_join(
        pairs, groups.select("group", "tokens", "min_size"), "group", "inner"
    )
    query_groups = groups.selectExpr("group AS query_group", "members")
    candidates = salted_join(
        group_unions, query_groups, "query_group", "inner", keys_like=pairs
    )
    min_match_size_expr = (
        f"greatest(min_size, ({min_percent} * query.size + 99) div 100)"
    )
    can_match = _similarity_condition(
        "size(array_intersect(tokens, query.shared))",
        "query.size",
        min_match_size_expr,
        min_percent,
    )
    queries_expr = f"explode(array(filter(members, query -> {can_match}))) AS queries"
    return stage(
        candidates.selectExpr("group", queries_expr).filter("size(queries) > 0")
    )


def _compare_groups(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        pairs = zip(batch["queries"], batch["members"], strict=True)
        src, dst = np.hstack(
            [
                _link_components(queries.values, members.values, min_percent)
                for queries, members in pairs
            ]
        )
        yield {"one": src, "other": dst}


def _link_components(
    queries: pa.StructArray, members: pa.StructArray, min_percent: int
) -> np.ndarray:
    """Link each query and member to the smallest id in its connected component of similar query-member pairs."""
    size_sums = (
        queries.field("size").to_numpy()[:, None] + members.field("size").to_numpy()
    )
    overlaps = _count_overlaps(queries.field("shared"), members.field("shared"))
    query_indices, member_indices = np.nonzero(
        (100 + min_percent) * overlaps >= min_percent * size_sums
    )
    edges = np.stack(
        [
            queries.field("doc_id").to_numpy()[query_indices],
            members.field("doc_id").to_numpy()[member_indices],
        ]
    )
    ids, (src, dst) = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return np.stack([ids, ids[roots]])[:, ids != ids[roots]]


def _count_overlaps(one: pa.ListArray, other: pa.ListArray) -> np.ndarray:
    """Count the tokens each list in ``one`` shares with each list in ``other`` by multiplying incidence matrices."""
    sides = [
        (len(side), side.value_parent_indices().to_numpy(), side.flatten().to_numpy())
        for side in (one, other)
    ]
    common = np.intersect1d(
        *(ragged.sorted_distinct(tokens) for _, _, tokens in sides), assume_unique=True
    )
    overlaps = np.zeros((len(one), len(other)), np.int64)
    for start in range(0, len(common), _TOKENS_PER_MATMUL):
        left, right = (
            _build_incidence_matrix(*side, common[start : start + _TOKENS_PER_MATMUL])
            for side in sides
        )
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _build_incidence_matrix(
    n_rows: int, row_indices: np.ndarray, tokens: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    column_indices = np.searchsorted(columns, tokens).clip(max=len(columns) - 1)
    is_present = columns[column_indices] == tokens
    matrix = np.zeros((n_rows, len(columns)), np.float32)
    matrix[row_indices[is_present], column_indices[is_present]] = 1
    return matrix
