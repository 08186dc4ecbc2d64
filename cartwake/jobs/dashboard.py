"""Write the dashboard's panels and tiles atomically, so readers never see a partial refresh."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from cartwake.functions.money import revenue
from cartwake.operators import dashboard
from cartwake.sources.raw import RawTable
from cartwake.sources.versioned import Snapshot, VersionedTable
from cartwake.sources.warehouse import Warehouse

# Maps each panel to the SQL expression summed for its control total.
PANELS = {
    "funnel": "total_visitors",
    "hourly": "event_count",
    "top_skus": "revenue",
    "recent": "1",
    "total_events": "total_events",
}
# The KPI tiles are formatted values from two of the panels, stored as a sixth panel.
TILES = "tiles"


def get_dashboard_table(warehouse: Warehouse) -> VersionedTable:
    """Return the dashboard table, partitioned by panel. Columns a panel does not use are null."""
    return VersionedTable(
        warehouse.spark, warehouse.path("dashboard"), partition_by=["panel"]
    )


def refresh_dashboard(
    warehouse: Warehouse, raw_table: RawTable, as_of: datetime | None
) -> Snapshot:
    """Compute all panels from one file listing of the raw table and overwrite the dashboard."""
    panels = dashboard.build_panels(raw_table.raw_events(), as_of)
    tagged_panels = (
        panel.withColumn("panel", lit(name)) for name, panel in panels.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_panels
    )
    columns_by_panel = {name: panel.columns for name, panel in panels.items()}
    return (
        get_dashboard_table(warehouse)
        .snapshot()
        .replace(combined_df, {"columns": columns_by_panel})
    )


def read_panel(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a panel from a dashboard snapshot in display order."""
    partition_df = snapshot.only(lambda partition: partition["panel"] == name).read()
    panel = partition_df.select(snapshot.progress["columns"][name])
    sort_keys = {
        "hourly": ["hour", "event_type"],
        "top_skus": [desc("revenue"), "sku"],
        "recent": dashboard.feed_order(),
        TILES: ["place"],
    }
    return panel.orderBy(sort_keys[name]) if name in sort_keys else panel


def describe_refresh(snapshot: Snapshot) -> DataFrame:
    """Return each panel's stored ``row_count`` and control ``total``, both 0 for empty panels."""
    amount_exprs = (
        when(col("panel") == name, expr(sql)) for name, sql in PANELS.items()
    )
    amount = coalesce(*amount_exprs).cast("double")
    panels = snapshot.only(lambda partition: partition["panel"] in PANELS)
    panel_amounts = panels.read().select(
        "panel", lit(1).alias("rows"), amount.alias("amount")
    )
    panel_names = snapshot.table.spark.tvf.explode(lit(list(PANELS)))
    return (
        panel_amounts.union(panel_names.select("col", lit(0), lit(0.0)))
        .groupBy("panel")
        .agg(F.sum("rows").alias("row_count"), revenue(col("amount")).alias("total"))
    )
