"""Exact decimal arithmetic for money, so totals do not depend on partitioning or row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

TOTAL_TYPE = "decimal(38,6)"

# Just wide enough for any price and count, so their product fits TOTAL_TYPE without precision loss.
_PRICE_TYPE = "decimal(22,6)"
_COUNT_TYPE = "decimal(15,0)"


def sum_prices(price: Column, times: Column | None = None) -> Column:
    """Sum prices to six decimal places, optionally weighted by ``times``; return 0 if empty."""
    amount = (
        price.cast(TOTAL_TYPE)
        if times is None
        else price.cast(_PRICE_TYPE) * times.cast(_COUNT_TYPE)
    )
    return coalesce(F.sum(amount), lit(0).cast(TOTAL_TYPE))


def round_to_cents(total: Column) -> Column:
    """Round a decimal total half-up to two places, keeping it a decimal."""
    return F.round(total, 2)


def to_dollars(total: Column) -> Column:
    """Round a decimal total to cents and cast it to double for reporting."""
    return round_to_cents(total).cast("double")


def revenue(price: Column) -> Column:
    """Sum prices exactly and return the total as a double rounded to cents."""
    return to_dollars(sum_prices(price))
