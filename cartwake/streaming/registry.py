"""Registry of live tables, keyed by name."""

from cartwake.streaming import dashboard, shoppers, traffic
from cartwake.streaming.batches import LiveTable

LIVE_TABLES: dict[str, type[LiveTable]] = {
    table.name: table
    for table in (
        dashboard.LiveFunnel,
        dashboard.LiveHourlyCounts,
        dashboard.LiveTopSkus,
        dashboard.LiveRecentEvents,
        traffic.LiveRejectRates,
        traffic.LiveDeduplicate,
        traffic.LiveTrendingSkus,
        traffic.FinalHourlyCounts,
        shoppers.LiveVisits,
        shoppers.LiveAbandonedCarts,
        shoppers.LiveViewToOrder,
    )
}
