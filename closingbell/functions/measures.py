"""Column expressions for report metrics.

Every aggregate keeps a small buffer per group and is partially aggregated before the shuffle, so
skewed tickers add no extra load on the reducers. Results do not depend on row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    struct,
    try_divide,
    unix_date,
    when,
)

_PRICE_DECIMAL_TYPE = "decimal(28,12)"


def percent_change(old_value: Column, new_value: Column) -> Column:
    """Return the percent change, or null if `old_value` is 0 or either value is null."""
    return try_divide(100 * (new_value - old_value), old_value)


def first_price(price_col: str, date_col: str = "date") -> Column:
    """Aggregate: return the lowest price on the earliest date with a non-null price."""
    return min_by(price_col, _day_price_sort_key(unix_date(date_col), col(price_col)))


def last_price(price_col: str, date_col: str = "date") -> Column:
    """Aggregate: return the lowest price on the latest date with a non-null price.

    Uses the same tie-breaker as `first_price`, so a single-day period shows no change.
    """
    return min_by(price_col, _day_price_sort_key(-unix_date(date_col), col(price_col)))


def _day_price_sort_key(day: Column, price: Column) -> Column:
    """Build a numeric key that sorts by day, then by exact price; null if either is null.

    A struct key would give the same ordering but force a sort-based aggregation over each task's
    rows. A fixed-width number needs only one buffered key per group. It packs the day, the price's
    signed binary exponent and its full mantissa, so even adjacent doubles get distinct keys.
    """
    exponent = floor(_clamp(log2(F.abs(price)), -1022, 1023))
    mantissa = (_clamp(price / F.pow(2.0, exponent), -4, 4) * 2.0**53).cast("long")
    sign = when(price < 0, -1).when(price >= 0, 1)
    key_prefix = day.cast("long") * 4096 + sign * (exponent + 1023)
    return key_prefix.cast("decimal(14,0)") * 10**17 + mantissa.cast("decimal(17,0)")


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def argmax(value_col: str, score: Column) -> Column:
    """Aggregate: return the value with the highest non-null score, taking the smallest on ties."""
    return min_by(value_col, when(score.isNotNull(), struct(-score, col(value_col))))


def price_sum(price_col: str) -> Column:
    """Aggregate: sum prices deterministically, regardless of row order.

    Prices are summed as decimals. For extreme values, the residual that a decimal cannot represent
    is summed as a double to avoid loss or overflow. For typical prices the residual is exactly 0.
    """
    decimal_price = col(price_col).try_cast(_PRICE_DECIMAL_TYPE)
    residual = col(price_col) - coalesce(decimal_price.cast("double"), lit(0.0))
    return coalesce(F.sum(decimal_price).cast("double"), lit(0.0)) + F.sum(residual)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which is exact even for values beyond a double's precision."""
    return call_function("div", dividend, lit(divisor))
