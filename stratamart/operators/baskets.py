"""Exact item co-occurrence counts for baskets of any size.

Enumerating each item's partners has linear cost as long as baskets are small. Baskets larger than ``block_size`` are
split into blocks, and each item skips enumeration in its few largest such baskets: partners found elsewhere are only
looked up in them. A basket that contains every item therefore costs one lookup per known pair rather than one row per
possible pair, and the counts stay exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.operators.joins import Lookup, lookup_join
from stratamart.sources.scratch import materialize, observe_metrics

BLOCK_SIZE = 512
# Items with the same largest baskets reuse one distinct count of their members, so skipping many baskets is cheap.
_SPARED_FOR_NEIGHBOURS = 16


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions: as given, and with ``item`` and ``partner`` swapped."""
    return pairs.selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)", "baskets"
    )


class Baskets:
    """The distinct items of each basket, materialized once. Rows with a null basket or item are ignored.

    ``blocks`` has the columns ``basket``, ``block_count``, ``block`` and the sorted array ``items``.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket_col: str,
        item_col: str,
        block_size: int = BLOCK_SIZE,
    ):
        basket_items = (
            rows.select(basket_col, item_col)
            .toDF("basket", "item")
            .filter("basket IS NOT NULL AND item IS NOT NULL")
        )
        sizes, observation = observe_metrics(
            basket_items.groupBy("basket").count(), baskets=F.count("*")
        )
        large_baskets = sizes.filter(f"count > {block_size}").selectExpr(
            "basket", f"int(ceil(count / {block_size})) AS needed"
        )
        block_count_lookup = Lookup(large_baskets, "basket", store=True)
        self.count: int = observation.get["baskets"]
        self.has_large = bool(block_count_lookup.measured_bytes)
        self.blocks = materialize(
            block_count_lookup.join(basket_items)
            .selectExpr("basket", "item", "coalesce(needed, 1) AS block_count")
            .groupBy(
                "basket",
                "block_count",
                F.expr("int(pmod(xxhash64(item), block_count)) AS block"),
            )
            .agg(F.expr("sort_array(collect_set(item)) AS items"))
        )

    def entries(self, block_filter: str = "true") -> DataFrame:
        """Return one row per ``basket`` and ``item``, with the basket's ``block_count``."""
        return self.blocks.filter(block_filter).selectExpr(
            "basket", "block_count", "explode(items) AS item"
        )

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        return self.entries().groupBy("item").agg(F.expr("count(*) AS baskets"))

    def short_pairs(self) -> DataFrame:
        """Count the single-block ``baskets`` shared by each pair, with ``item`` < ``partner``."""
        members = self.blocks.filter("block_count = 1").selectExpr(
            "items", "posexplode(items) AS (place, item)"
        )
        pairs = members.selectExpr(
            "item", "explode(slice(items, place + 2, size(items))) AS partner"
        )
        return pairs.groupBy("item", "partner").agg(F.expr("count(*) AS baskets"))

    def pair_counts(self, min_support: int) -> DataFrame:
        """Return the pairs (``item`` < ``partner``) whose count of shared ``baskets`` is at least ``min_support``.

        Each item skips at most ``min_support - 1`` baskets, so every qualifying pair occurs in an enumerated basket.
        """
        pairs = self.short_pairs()
        if self.has_large:
            pairs = self._with_cut_baskets(
                pairs, self._spared(min_support - 1), "item < partner"
            )
            pairs = pairs.selectExpr("item", "partner", "listed + looked_up AS baskets")
        return pairs.filter(f"baskets >= {min_support}")

    def neighbour_counts(self, small_basket_edges: DataFrame) -> DataFrame:
        """Count the distinct ``neighbours`` of each ``item`` that shares a basket with other items.

        An item's neighbours are the members of its skipped baskets plus its partners outside them.
        ``small_basket_edges`` is :func:`symmetrize_pairs` of :meth:`short_pairs`; the caller may have materialized it.
        """
        if not self.has_large:
            return small_basket_edges.groupBy("item").agg(
                F.expr("count(*) AS neighbours")
            )
        skipped = self._spared(_SPARED_FOR_NEIGHBOURS)
        partners = self._with_cut_baskets(
            small_basket_edges, skipped, "item != partner"
        )
        outside_counts = partners.filter("looked_up = 0").selectExpr(
            "item", "1L AS found"
        )
        signatures = skipped.groupBy("item").agg(
            F.expr("sort_array(collect_list(basket)) AS signature")
        )
        signature_baskets = (
            signatures.select("signature")
            .distinct()
            .withColumn("basket", F.explode("signature"))
        )
        by_signature = lookup_join(
            self.entries("block_count > 1"), signature_baskets, "basket", "inner"
        ).groupBy("signature")
        inside_counts = lookup_join(
            signatures,
            by_signature.agg(F.expr("count(DISTINCT item) - 1 AS found")),
            "signature",
        )
        by_item = outside_counts.unionByName(inside_counts.drop("signature")).groupBy(
            "item"
        )
        return by_item.agg(F.expr("sum(found) AS neighbours")).filter("neighbours > 0")

    def _spared(self, max_per_item: int) -> DataFrame:
        """Return each item's entries in its largest multi-block baskets, which pair enumeration skips."""
        size_rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("block_count"), "basket")
        )
        ranked = self.entries("block_count > 1").withColumn("place", size_rank)
        return materialize(
            ranked.filter(f"place <= {max_per_item}").select("basket", "item")
        )

    def _with_cut_baskets(
        self, small_basket_pairs: DataFrame, skipped: DataFrame, pair_filter: str
    ) -> DataFrame:
        """Count each pair's shared baskets, split into enumerated (``listed``) and skipped (``looked_up``).

        Only pairs that share a basket not skipped by ``item`` are returned.
        """
        large_basket_pairs = self._offers_of_cut_baskets(skipped).selectExpr(
            "item", "explode(items) AS partner", "1L AS baskets"
        )
        by_pair = small_basket_pairs.unionByName(
            large_basket_pairs.filter(pair_filter)
        ).groupBy("item", "partner")
        enumerated_counts = materialize(by_pair.agg(F.expr("sum(baskets) AS listed")))
        members = (
            self.entries("block_count > 1")
            .withColumnRenamed("item", "partner")
            .hint("merge")
        )
        probes = lookup_join(enumerated_counts, skipped, "item").join(
            members, ["basket", "partner"], "left"
        )
        return probes.groupBy("item", "partner", "listed").agg(
            F.expr("count(block_count) AS looked_up")
        )

    def _offers_of_cut_baskets(self, skipped: DataFrame) -> DataFrame:
        """Join each non-skipped entry of a multi-block basket to all of that basket's blocks, partitioned by block."""
        large_basket_blocks = self.blocks.filter("block_count > 1")
        remaining_entries = self.entries("block_count > 1").join(
            skipped, ["basket", "item"], "anti"
        )
        probes = lookup_join(
            remaining_entries,
            large_basket_blocks.select("basket", "block"),
            "basket",
            "inner",
        )
        num_partitions = int(
            large_basket_blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            probes.repartition(num_partitions, "basket", "block")
            .join(large_basket_blocks, ["basket", "block"])
            .select("item", "items")
        )
