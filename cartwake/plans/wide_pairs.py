"""Find item pairs that co-occur in wide baskets without enumerating each basket's pairs.

Each item is represented as the set of wide baskets containing it. There are two exact strategies:

* Prefix filtering. With baskets sorted by ascending size, two items with enough overlap share a
  basket in both prefixes. This suits many baskets that each contain a small fraction of all items.
* Blocking, after Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins"
  (2015). If baskets are partitioned into m blocks, two items that differ in fewer than 2m baskets
  differ in at most one within some block. This suits a few crawlers that each cover most items.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    when,
)

from cartwake.plans.lineage import broadcast_if_small, materialize

# An item with at most this many prefix candidates gains nothing from the block search.
_FEW = 64


class WidePairSearch:
    """Finds co-occurring items in ``candidates``, which has one row of attributes per ``item``.

    ``basket_items`` has an ``item`` and a basket ``number`` for each item in each wide basket.
    ``pair_filter`` prunes pairs during the join. It can use the query item's columns, the
    candidate's prefixed with ``other_``, and ``possible``, an upper bound on their shared baskets.
    """

    def __init__(
        self, basket_items: DataFrame, candidates: DataFrame, pair_filter: Column
    ):
        self._offers = materialize(candidates)
        self._is_promising = pair_filter
        candidate_rows = basket_items.join(self._offers, "item", "left_semi")
        sizes = broadcast_if_small(
            candidate_rows.groupBy("number").agg(count("*").alias("basket_size"))
        )
        window = Window.partitionBy("item").orderBy(desc("basket_size"), "number")
        # ``room`` is an item's maximum overlap with one that shares none of its earlier baskets.
        max_overlap = row_number().over(window)
        self._holdings = materialize(
            basket_items.join(sizes, "number").withColumn("room", max_overlap)
        )

    def by_prefix(self, query_items: DataFrame) -> DataFrame:
        """Pair each ``item`` with every ``other_item`` that could share ``needed`` baskets."""
        probes = self._holdings.join(query_items, "item").filter("room >= needed")
        return self._pairs(
            probes, self._holdings, "number = other_number AND other_room >= needed"
        )

    def by_blocks(
        self, query_items: DataFrame, num_blocks: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the query items that are cheaper to search by block than prefix, and their pairs.

        The pairs include every candidate that differs in fewer than ``2 * num_blocks`` baskets.
        """
        prefix_costs = self._holdings.groupBy("item").agg(
            F.min("basket_size").alias("by_prefix")
        )
        costly_items = prefix_costs.filter(col("by_prefix") > _FEW).join(
            query_items, "item", "left_semi"
        )
        index_df = self._keys(self._offers, num_blocks)
        # Full signatures match full and leave-one-out ones. Leave-one-out ones match only full.
        match_types = explode(
            when(col("is_whole"), lit([True, False])).otherwise(lit([True]))
        )
        probes = self._keys(costly_items, num_blocks).withColumn(
            "is_whole", match_types
        )
        join_keys = ["block", "code", "is_whole"]
        block_costs = (
            probes.join(index_df.groupBy(join_keys).count(), join_keys)
            .groupBy("item")
            .sum("count")
        )
        selected = costly_items.join(block_costs, "item").filter(
            col("sum(count)") < col("by_prefix")
        )
        selected = materialize(selected.select("item"))
        selected_probes = probes.join(query_items.join(selected, "item"), "item")
        return selected, self._pairs(
            selected_probes,
            index_df,
            " AND ".join(f"{k} = other_{k}" for k in join_keys),
        )

    def _keys(self, items: DataFrame, num_blocks: int) -> DataFrame:
        """Hash each item's baskets per ``block`` into full and leave-one-out ``code`` values."""
        hashes = self._holdings.join(items, "item", "left_semi").selectExpr(
            "item", f"int(number % {num_blocks}) AS block", "xxhash64(number) AS part"
        )
        signatures = (
            expr(f"bit_xor(if(block = {block}, part, 0L))")
            for block in range(num_blocks)
        )
        full = hashes.groupBy("item").agg(
            count("*").alias("room"), array(*signatures).alias("codes")
        )
        full = full.selectExpr("item", "room", "posexplode(codes) AS (block, code)")
        leave_one_out = full.join(hashes, ["item", "block"])
        leave_one_out = leave_one_out.selectExpr(
            "item", "room", "block", "code ^ part", "false"
        )
        return full.withColumn("is_whole", lit(True)).union(leave_one_out)

    def _pairs(
        self, probes: DataFrame, index_df: DataFrame, condition: str
    ) -> DataFrame:
        index_df = index_df.join(self._offers, "item")
        index_df = index_df.toDF(*(f"other_{name}" for name in index_df.columns))
        pairs = probes.join(index_df, expr(f"{condition} AND item != other_item"))
        pairs = pairs.withColumn("possible", least("room", "other_room")).filter(
            self._is_promising
        )
        return pairs.select("item", "other_item").distinct()
