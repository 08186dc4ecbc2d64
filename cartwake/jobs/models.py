"""Build the staging view and funnel table from the raw table, then run data quality checks."""

from pyspark.sql import DataFrame, Row, SparkSession

from cartwake.operators import quality
from cartwake.operators.funnels import conversion_funnel
from cartwake.operators.quality import FUNNEL_TABLE, STAGING_VIEW
from cartwake.operators.staging import stage_events, staging_view_sql
from cartwake.plans.lineage import materialize
from cartwake.sources import catalog
from cartwake.sources.raw import RawTable
from cartwake.sources.warehouse import Warehouse

STAGING_NAMESPACE = "staging"
MARTS_NAMESPACE = "marts"
RAW_NAME = f"{STAGING_NAMESPACE}.raw_events"
STAGING_NAME = f"{STAGING_NAMESPACE}.{STAGING_VIEW}"
FUNNEL_NAME = f"{MARTS_NAMESPACE}.{FUNNEL_TABLE}"
REPORT_TABLE = "quality_report"


def publish_staging_view(warehouse: Warehouse, raw: RawTable) -> str:
    """Define ``staging.stg_events`` in the catalog over the raw table, and return its name."""
    catalog.create_namespace(
        warehouse.spark, STAGING_NAMESPACE, warehouse.path(STAGING_NAMESPACE)
    )
    raw.register(RAW_NAME)
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {STAGING_NAME} AS {staging_view_sql(RAW_NAME)}"
    )
    return STAGING_NAME


def attach_models(warehouse: Warehouse, raw: RawTable | None = None) -> None:
    """Register both models in this session's catalog from the existing warehouse files.

    The staging view reflects changes to the raw table, while the funnel stays as last built.
    """
    publish_staging_view(warehouse, raw or warehouse.landing())
    if warehouse.table(FUNNEL_TABLE).snapshot().version:
        _publish_funnel(warehouse)


def build_models(warehouse: Warehouse, raw: RawTable) -> DataFrame:
    """Publish the staging view, rebuild ``marts.fct_conversion_funnel`` from it and return that."""
    staged = warehouse.spark.table(publish_staging_view(warehouse, raw))
    return _write_funnel(warehouse, conversion_funnel(staged))


def build_and_check_models(warehouse: Warehouse, raw: RawTable) -> DataFrame:
    """Combine ``build_models`` and ``check_models`` in a single scan of the raw table."""
    staged = warehouse.spark.table(publish_staging_view(warehouse, raw))
    funnel_with_checks = materialize(quality.build_funnel_with_checks(staged))
    funnel = _write_funnel(warehouse, funnel_with_checks.drop("results"))
    warehouse.table(REPORT_TABLE).replace(
        quality.explode_check_results(funnel_with_checks)
    )
    return funnel


def describe_models(spark: SparkSession) -> Row:
    """Return the raw and staged row counts and the funnel totals, queried via the catalog."""
    return spark.sql(f"""
        SELECT (SELECT count(*) FROM {RAW_NAME}) AS raw_rows,
            (SELECT count(*) FROM {STAGING_NAME}) AS staged_rows,
            total_visitors, total_adds, total_purchases
        FROM {FUNNEL_NAME}
    """).first()


def check_models(warehouse: Warehouse, raw: RawTable) -> DataFrame:
    """Run the data quality checks on the staged events and funnel table, and write the report."""
    tables = {
        STAGING_VIEW: stage_events(raw.raw_events()),
        FUNNEL_TABLE: warehouse.table(FUNNEL_TABLE).read(),
    }
    return warehouse.table(REPORT_TABLE).replace(quality.quality_report(tables))


def _write_funnel(warehouse: Warehouse, funnel: DataFrame) -> DataFrame:
    saved_funnel = warehouse.table(FUNNEL_TABLE).replace(funnel)
    _publish_funnel(warehouse)
    return saved_funnel


def _publish_funnel(warehouse: Warehouse) -> None:
    catalog.create_namespace(
        warehouse.spark, MARTS_NAMESPACE, warehouse.path(MARTS_NAMESPACE)
    )
    catalog.register_table(FUNNEL_NAME, warehouse.table(FUNNEL_TABLE))
