"""Declarative data quality checks, evaluated in a single pass per table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, zeroifnull

from cartwake.operators.funnels import step_flags, step_totals, with_conversion_rates
from cartwake.schema import EVENT_TYPES

STAGING_VIEW = "stg_events"
FUNNEL_TABLE = "fct_conversion_funnel"


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls. Empty strings pass."""

    table: str
    column: str

    name = "not_null"

    def violated(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column contains only the given values. Nulls pass."""

    table: str
    column: str
    values: tuple[str, ...]

    name = "accepted_values"

    def violated(self) -> Column:
        return ~col(self.column).isin(*self.values)


Check = NotNull | AcceptedValues

MODEL_CHECKS = (
    NotNull(STAGING_VIEW, "user_id"),
    NotNull(STAGING_VIEW, "session_id"),
    NotNull(STAGING_VIEW, "event_type"),
    AcceptedValues(STAGING_VIEW, "event_type", EVENT_TYPES),
    NotNull(STAGING_VIEW, "sku"),
    NotNull(STAGING_VIEW, "price"),
    NotNull(STAGING_VIEW, "event_at"),
    NotNull(FUNNEL_TABLE, "total_visitors"),
    NotNull(FUNNEL_TABLE, "total_adds"),
    NotNull(FUNNEL_TABLE, "total_purchases"),
    NotNull(FUNNEL_TABLE, "overall_conversion_pct"),
)


def quality_report(
    tables: Mapping[str, DataFrame], checks: Sequence[Check] = MODEL_CHECKS
) -> DataFrame:
    """Return one row per check with its count of failing rows. All checks run even if some fail."""
    reports = []
    for table in dict.fromkeys(check.table for check in checks):
        failures = {
            check: count_if(check.violated())
            for check in checks
            if check.table == table
        }
        reports.append(
            explode_check_results(tables[table].agg(_build_check_results(failures)))
        )
    return reduce(lambda left, right: left.union(right), reports)


def model_quality_report(
    events: DataFrame, checks: Sequence[Check] = MODEL_CHECKS
) -> DataFrame:
    """Build a ``quality_report`` for staged events and their funnel before it is persisted."""
    return explode_check_results(build_funnel_with_checks(events, checks))


def build_funnel_with_checks(
    events: DataFrame, checks: Sequence[Check] = MODEL_CHECKS
) -> DataFrame:
    """Compute the funnel of staged events and the check ``results`` for both in a single pass."""
    aliases = {
        c: f"failures_{i}" for i, c in enumerate(checks) if c.table == STAGING_VIEW
    }
    counts = (count_if(check.violated()).alias(name) for check, name in aliases.items())
    sums = (F.sum(name).alias(name) for name in aliases.values())
    journeys = events.groupBy("user_id").agg(*step_flags(), *counts)
    funnel = with_conversion_rates(journeys.agg(*step_totals(), *sums))
    failures = {
        c: col(aliases[c]) if c in aliases else c.violated().cast("long")
        for c in checks
    }
    return funnel.select("*", _build_check_results(failures)).drop(*aliases.values())


def explode_check_results(df: DataFrame) -> DataFrame:
    """Explode the ``results`` array into one row per check and add a ``passed`` flag."""
    return df.select(inline("results")).withColumn("passed", col("failures") == 0)


def _build_check_results(failures: Mapping[Check, Column]) -> Column:
    results = (
        struct(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            zeroifnull(count).alias("failures"),
        )
        for check, count in failures.items()
    )
    return array(*results).alias("results")
