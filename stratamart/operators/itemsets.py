"""Frequent itemset mining, using joins to extend itemsets one item at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators.baskets import BLOCK_SIZE, Baskets
from stratamart.operators.joins import Lookup
from stratamart.sources.scratch import materialize


def find_frequent_itemsets(
    df: DataFrame, at_least: int, max_size: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the sorted ``items`` and support count (``baskets``) of each frequent itemset of size 2 to ``max_size``.

    ``df`` must contain ``basket`` and ``item``; ``at_least`` is the minimum support count. Infrequent items are pruned
    before pairing. Itemsets are then extended from their least frequent item toward more frequent ones, and only with
    a frequent partner of the last item. Few items have many such partners, so each basket needs few lookups and its
    subsets are never enumerated.
    """
    frequent_items = Lookup(
        df.groupBy("item").count().filter(f"count >= {at_least}"), "item", store=True
    )
    baskets = Baskets(frequent_items.join(df, "semi"), "basket", "item", block_size)
    pairs = materialize(baskets.pair_counts(at_least))
    extensions = Lookup(
        _orient_pairs_by_frequency(pairs, frequent_items), "last", store=True
    )
    # Force a sort-merge join: the optimiser estimates size from the compressed blocks and might broadcast the entries.
    entries = baskets.entries().drop("block_count").hint("merge")

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        matches = extensions.join(occurrences, "inner").join(
            entries, ["basket", "item"], "semi"
        )
        return matches.selectExpr(
            "basket", "sort_array(array_append(items, item)) AS items", "item AS last"
        )

    itemsets = pairs.selectExpr("array(item, partner) AS items", "baskets")
    occurrences = extend_itemsets(
        baskets.entries().selectExpr("basket", "array(item) AS items", "item AS last")
    )
    for size in range(3, max_size + 1):
        occurrences = (
            extend_itemsets(occurrences)
            if size == max_size
            else materialize(extend_itemsets(occurrences))
        )
        support_counts = occurrences.groupBy("items").agg(F.expr("count(*) AS baskets"))
        frequent_itemsets = Lookup(
            support_counts.filter(f"baskets >= {at_least}"), "items", store=True
        )
        if not frequent_itemsets.measured_bytes:
            break
        itemsets = itemsets.unionByName(frequent_itemsets.table)
        occurrences = frequent_itemsets.join(occurrences, "semi")
    return itemsets


def _orient_pairs_by_frequency(pairs: DataFrame, item_counts: Lookup) -> DataFrame:
    """Orient each pair from its less frequent member (``last``) to the other (``item``); ties use ascending value."""
    with_first_count = item_counts.join(pairs).selectExpr(
        "item AS first", "count AS first_count", "partner AS item"
    )
    return item_counts.join(with_first_count).selectExpr(
        "if(count < first_count, item, first) AS last",
        "if(count < first_count, first, item) AS item",
    )
