"""Exact support counts for small itemsets when basket sizes are heavily skewed.

Pairs and triples are enumerated only for narrow baskets, where the work per item is bounded. A wide
basket, such as a crawler's, is never collected into an array or exploded. It is encoded as one bit
in a per-item bitmask, and its contribution to an itemset's count comes from intersecting the masks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from cartwake.plans.lineage import broadcast_if_small


class Baskets:
    """Itemset counter over baskets given as materialized, distinct (``owner``, ``item``) rows."""

    def __init__(self, basket_items: DataFrame, narrow_limit: int):
        # IDs are only consecutive within a partition, so rebalance to keep the bitmasks dense.
        wide_owners = broadcast_if_small(
            basket_items.groupBy("owner")
            .count()
            .filter(col("count") > narrow_limit)
            .hint("rebalance")
            .select("owner", monotonically_increasing_id().alias("number"))
        )
        self._narrow = (
            basket_items.join(wide_owners, "owner", "left_anti")
            .groupBy("owner")
            .agg(sort_array(collect_list("item")).alias("rest"))
        )
        self.wide_holdings = basket_items.join(wide_owners, "owner").select(
            "item", "number"
        )
        words = self.wide_holdings.groupBy("item", expr("number div 64").alias("word"))
        self._masks = broadcast_if_small(
            words.agg(expr("bit_or(shiftleft(1L, int(number % 64))) AS mask"))
        )

    def wide_counts(self) -> DataFrame:
        """Count the wide baskets containing each ``item`` and hash them into a ``signature``.

        Items that appear in no wide basket are omitted.
        """
        return self._masks.groupBy("item").agg(
            F.sum(bit_count("mask")).alias("wide"),
            bit_xor(xxhash64("word", "mask")).alias("signature"),
        )

    def narrow_sets(
        self, item_cols: Sequence[str], prefixes: DataFrame | None = None
    ) -> DataFrame:
        """Return each itemset found in a narrow basket, with its ``narrow`` basket count.

        Items fill ``item_cols`` in ascending order. If ``prefixes`` is given, keep only itemsets
        whose prefix (all items but the last) appears in it.
        """
        itemsets = self._narrow
        for item_col in item_cols[:-1]:
            exploded = itemsets.select(
                "*", posexplode("rest").alias("position", item_col)
            )
            remaining_items = F.slice("rest", col("position") + 2, size("rest"))
            itemsets = exploded.withColumn("rest", remaining_items).drop("position")
        if prefixes is not None:
            itemsets = itemsets.join(prefixes, list(item_cols[:-1]), "left_semi")
        itemsets = itemsets.withColumn(item_cols[-1], explode("rest"))
        return itemsets.groupBy(*item_cols).agg(count("*").alias("narrow"))

    def with_wide_count(
        self, itemsets: DataFrame, item_cols: Sequence[str]
    ) -> DataFrame:
        """Add the number of ``wide`` baskets containing each itemset. Itemsets must be distinct."""
        masks = self._holders(itemsets, item_cols)
        return masks.groupBy(itemsets.columns).agg(
            F.sum(bit_count("holders")).alias("wide")
        )

    def _holders(self, itemsets: DataFrame, item_cols: Sequence[str]) -> DataFrame:
        """Return the bitmask of wide baskets containing each itemset, one row per 64-bit word."""
        first_col, *other_cols = item_cols
        joined = itemsets.join(self._masks_as(first_col), first_col, "left")
        joined = joined.withColumn("holders", zeroifnull("mask")).drop("mask")
        for item_col in other_cols:
            joined = joined.join(self._masks_as(item_col), [item_col, "word"], "left")
            intersection = col("holders").bitwiseAND(zeroifnull("mask"))
            joined = joined.withColumn("holders", intersection).drop("mask")
        return joined

    def _masks_as(self, item_col: str) -> DataFrame:
        return self._masks.withColumnRenamed("item", item_col)
