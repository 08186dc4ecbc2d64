"""Identity resolution: link the user IDs that belong to one person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from cartwake.plans.components import connected_components
from cartwake.plans.lineage import broadcast_if_small, materialize


def identity_clusters(events: DataFrame) -> DataFrame:
    """Return each user's cluster ID and size, clustering users connected by shared sessions.

    Null and empty IDs are ignored. Each user in a session is linked to the session's minimum user
    ID, which takes one edge per user instead of one per pair.
    """
    user_sessions = events.filter("user_id != ''").select("user_id", "session_id")
    shared_sessions = (
        user_sessions.filter("session_id != ''")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
        .filter("first_user != last_user")
        .drop("last_user")
    )
    edges = user_sessions.join(
        broadcast_if_small(shared_sessions), "session_id"
    ).select("user_id", "first_user")
    components = connected_components(edges).toDF("user_id", "cluster_id")
    sizes = materialize(
        components.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    )
    roots = sizes.withColumn("user_id", col("cluster_id"))
    cluster_members = components.join(sizes, "cluster_id").unionByName(roots)
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(cluster_members, "user_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "user_id"))
        .fillna(1, ["cluster_size"])
    )
