"""Percentages of counts, computed with integer arithmetic for exact half-up rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, when


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimals, or null if ``whole`` is 0."""
    part = part.cast("long")
    whole = whole.cast("long")
    basis_points = call_function("div", part * 20000 + whole, whole * 2)
    return when(whole != 0, basis_points / 100)


def compute_conversion_rates(
    viewed_col: str, added_col: str, ordered_col: str
) -> dict[str, Column]:
    """Compute the three funnel conversion rates from count columns, keyed by output column name."""
    return {
        "page_to_cart_pct": percent(col(added_col), col(viewed_col)),
        "cart_to_order_pct": percent(col(ordered_col), col(added_col)),
        "overall_conversion_pct": percent(col(ordered_col), col(viewed_col)),
    }
