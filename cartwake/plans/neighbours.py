"""Message passing for iterative graph algorithms: join each node to its neighbours' values."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cartwake.plans.lineage import fits_broadcast

_EDGES_PER_TASK = 250_000


@contextmanager
def neighbour_join(
    links: DataFrame, values: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins links (``node``, ``neighbour``) to node values on ``neighbour``.

    The links are partitioned by ``node`` and cached once. ``values`` has one row per node and is
    used to estimate the size of the DataFrames to be joined. If it fits the broadcast limit, they
    are broadcast and aggregating by node needs no shuffle; otherwise a shuffle join is used.
    ``links`` should derive from materialized data, so that lost partitions are cheap to recompute.
    """
    cached_links = links.repartition(
        links.count() // _EDGES_PER_TASK + 1, "node"
    ).persist()
    is_small = fits_broadcast(values)

    def join_neighbours(node_values: DataFrame) -> DataFrame:
        neighbours = node_values.withColumnRenamed("node", "neighbour")
        return cached_links.join(
            broadcast(neighbours) if is_small else neighbours, "neighbour"
        )

    try:
        yield join_neighbours
    finally:
        cached_links.unpersist()
