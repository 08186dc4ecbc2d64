"""Product embeddings trained on browsing transitions, for similarity search."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    lit,
    log1p,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from cartwake.operators.browsing import build_transition_graph
from cartwake.plans.lineage import materialize

_PAIRS_PER_BLOCK = 200_000


def sku_embeddings(
    events: DataFrame, dimensions: int = 16, iterations: int = 8
) -> DataFrame:
    """Return a unit-length ``embedding`` and ``moves`` count for each SKU with any transitions.

    SKUs with the same neighbours in the transition graph get similar embeddings. Implicit ALS
    factorizes transition counts rather than per-user sequences, so training scales with catalog
    size instead of traffic. Counts are log-scaled to limit the influence of any single crawler.
    """
    graph = build_transition_graph(events)
    skus = graph.skus.selectExpr("sku", "moves_in + moves_out AS moves", "node AS id")
    symmetric_edges = "stack(2, node, neighbour, neighbour, node) AS (item, user)"
    pairs = graph.links.selectExpr(symmetric_edges, "moves").groupBy("item", "user")
    ratings = materialize(pairs.agg(log1p(F.sum("moves")).alias("rating")))
    rating_count = ratings.count()
    if not rating_count:
        return skus.select(
            "sku", "moves", lit(None).cast("array<float>").alias("embedding")
        )

    als = ALS(
        rank=dimensions, maxIter=iterations, implicitPrefs=True, alpha=10.0, seed=0
    )
    factors = (
        als.setNumBlocks(rating_count // _PAIRS_PER_BLOCK + 2).fit(ratings).itemFactors
    )
    unit_vector = transform("features", lambda x: try_divide(x, "length").cast("float"))
    factors_with_norm = factors.withColumn("length", sqrt(dot("features", "features")))
    return skus.join(factors_with_norm, "id").select(
        "sku", "moves", unit_vector.alias("embedding")
    )


def find_nearest_skus(embeddings: DataFrame, sku: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` SKUs by cosine ``similarity`` to ``sku``, or no rows if unknown."""
    target = embeddings.filter(col("sku") == sku).select("embedding").scalar()
    candidates = embeddings.filter(col("sku") != sku).withColumn("target", target)
    scored = candidates.select(
        "sku", dot("embedding", "target").alias("similarity")
    ).dropna()
    return scored.orderBy(desc("similarity"), "sku").limit(n)


def dot(left: str, right: str) -> Column:
    """Return the dot product of two array columns."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
