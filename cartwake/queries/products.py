"""Product reports on sales, pricing and product affinity."""

from pyspark.sql import DataFrame, SparkSession

from cartwake.operators import affinity, browsing, prices, sales
from cartwake.queries._inputs import history
from cartwake.sources.tables import read_table


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by week and SKU, with subtotals and a grand total."""
    return sales.revenue_rollup(history(spark, data_dir))


def daily_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling SKUs per day, with their rank on the previous day."""
    return sales.daily_top_skus(history(spark, data_dir))


def sku_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by revenue, with cumulative shares to show revenue concentration."""
    return sales.sku_revenue_concentration(history(spark, data_dir))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to the buyer's first-touch product within a one-day lookback window."""
    return sales.order_attribution(history(spark, data_dir))


def cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count abandoned carts per product and how many were recovered within a week."""
    return sales.cart_recovery(history(spark, data_dir))


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose price differs from the list price in effect at order time."""
    price_list = read_table(spark, data_dir, "price_list")
    return prices.order_price_audit(history(spark, data_dir), price_list)


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product views and orders in the weeks before and after each list price change."""
    price_list = read_table(spark, data_dir, "price_list")
    return prices.price_change_impact(history(spark, data_dir), price_list)


def sku_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each product's add-to-cart probability varies with its price."""
    return prices.sku_price_response(history(spark, data_dir))


def also_viewed_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five most similar products by viewer overlap."""
    return affinity.also_viewed_skus(history(spark, data_dir))


def bought_together_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs and triples bought by the same users, as bundle candidates."""
    return affinity.bought_together_sets(history(spark, data_dir))


def sku_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the graph of product-to-product browsing transitions."""
    return browsing.sku_browse_rank(history(spark, data_dir))


def sku_order_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a browsing path through each product ends in any order."""
    return browsing.sku_order_absorption(history(spark, data_dir))


def sku_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products browsed together, since the catalog has no categories."""
    return browsing.sku_communities(history(spark, data_dir))
