"""Segment shoppers with k-means on their views, cart adds, orders and revenue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log1p, stddev_pop, struct

from cartwake.learning.reports import report_metrics
from cartwake.operators.sessions import activity_aggregates
from cartwake.operators.staging import filter_not_null
from cartwake.plans.lineage import materialize
from cartwake.sources.warehouse import Warehouse

MODEL = "shopper_segments"
MEASURES = ("views", "adds", "orders", "revenue")


def shopper_segments(
    warehouse: Warehouse, events: DataFrame, k: int = 5, n_init: int = 3
) -> DataFrame:
    """Return each user's activity and ``segment``, numbered from least to most active.

    Features are the standardized, log-transformed measures. K-means runs on the distinct feature
    vectors, weighted by user count, and the lowest-cost of ``n_init`` runs is kept. Each segment's
    ``centre`` and size are written to the ``shopper_segments`` table.
    """
    users = materialize(
        filter_not_null(events, "user_id")
        .groupBy("user_id")
        .agg(*activity_aggregates())
    )
    log_measures = [log1p(name) for name in MEASURES]
    moment_exprs = (struct(avg(col), stddev_pop(col)) for col in log_measures)
    user_count, *moments = users.agg(count("*"), *moment_exprs).first()
    z_scores = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_measures, moments, strict=True)
    ]
    total_sum_of_squares = user_count * sum(bool(stddev) for _, stddev in moments)

    segmented = users.withColumn("segment", lit(0))
    unexplained_share = None
    if total_sum_of_squares:
        features = array_to_vector(array(*z_scores))
        points = materialize(
            users.groupBy(*MEASURES).count().withColumn("features", features)
        )
        # Spark's k-means fails unless initialization finds k distinct points.
        kmeans = KMeans(
            k=min(k, points.count()), initSteps=k - 1, weightCol="count", tol=0.01
        )
        models = [kmeans.setSeed(seed).fit(points) for seed in range(n_init)]
        model = min(models, key=lambda candidate: candidate.summary.trainingCost)
        unexplained_share = model.summary.trainingCost / total_sum_of_squares

        sort_keys = [
            (centre.sum(), index) for index, centre in enumerate(model.clusterCenters())
        ]
        segment_ids = lit([sorted(sort_keys).index(key) for key in sort_keys])
        predictions = model.transform(users.withColumn("features", features))
        segmented = predictions.select(
            *users.columns, segment_ids[F.col("prediction")].alias("segment")
        )

    centre = array(*(avg(z) for z in z_scores)).alias("centre")
    means = (avg(name).alias(f"mean_{name}") for name in MEASURES)
    profiles = segmented.groupBy("segment").agg(
        count("*").alias("users"), centre, *means
    )
    warehouse.table(MODEL).replace(profiles)
    report_metrics(
        warehouse, MODEL, users=user_count, unexplained_share=unexplained_share
    )
    return segmented
