"""Number formatting for dashboard labels."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, regexp_replace


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. 1204 as ``1,204``."""
    return format_number(count, 0)


def format_dollars(amount: Column) -> Column:
    """Format a dollar amount, e.g. 1204.5 as ``$1,204.50``."""
    return concat(lit("$"), format_number(amount, 2))


def format_percent(rate: Column) -> Column:
    """Format a percentage, e.g. 7.25 as ``7.25%`` and 40 as ``40.0%``."""
    formatted = rate.cast("decimal(24,2)").cast("string")
    return concat(regexp_replace(formatted, "0$", ""), lit("%"))
