"""Write and read model evaluation metrics."""

import logging

from cartwake.plans.lineage import literal_dataframe
from cartwake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def report_metrics(warehouse: Warehouse, model: str, **metrics: float | None) -> None:
    """Log a model's metrics and write them to the ``<model>_quality`` table."""
    log.info("Quality of %s: %s", model, metrics)
    metrics_df = literal_dataframe(
        warehouse.spark, metrics.items(), "metric STRING, value DOUBLE"
    )
    warehouse.table(f"{model}_quality").snapshot().replace(metrics_df)


def read_metrics(warehouse: Warehouse, model: str) -> dict[str, float | None]:
    """Return the metrics from a model's latest run."""
    return dict(warehouse.table(f"{model}_quality").read().collect())
