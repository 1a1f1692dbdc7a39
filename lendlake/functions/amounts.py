"""Arithmetic on token amounts, which arrive as integers of up to 38 digits.

Spark silently reduces the scale of a decimal result to keep its precision within 38 digits. This
module provides shared helpers for the operations that would otherwise lose precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    floor,
    greatest,
    lit,
    pmod,
    rint,
    signum,
    try_divide,
    try_sum,
    when,
)

RAW_AMOUNT_TYPE = "decimal(38,0)"
SHARES_TYPE = "decimal(38,8)"
SHARE_DECIMALS = 8
MANTISSA_DECIMALS = 18


def scale_down(raw: Column, decimals: Column | int) -> Column:
    """Convert an amount from base units to whole units, as a double."""
    return raw.cast("double") / F.pow(lit(10.0), lit(decimals))


def scale_exchange_rate(raw: Column, decimals: Column) -> Column:
    """Convert a raw exchange rate to whole underlying tokens per whole share."""
    return scale_down(raw, decimals + (MANTISSA_DECIMALS - SHARE_DECIMALS))


def to_whole_shares(raw: Column) -> Column:
    """Convert raw units to whole shares exactly; decimal division would keep only six places."""
    return concat(raw.cast("string"), lit(f"E-{SHARE_DECIMALS}")).cast(SHARES_TYPE)


def to_raw_shares(shares: Column) -> Column:
    """Convert whole shares to raw units exactly; direct multiplication overflows at 32 digits."""
    units_per_share = 10**SHARE_DECIMALS
    return floor(shares) * units_per_share + (
        pmod(shares, lit(1)) * units_per_share
    ).cast(RAW_AMOUNT_TYPE)


def share_difference(left: Column, right: Column) -> Column:
    """Return `left - right` with all eight decimal places, which requires one digit of headroom."""
    return left.cast("decimal(37,8)") - right.cast("decimal(37,8)")


def apply_sign(amount: Column, is_positive: Column) -> Column:
    """Negate `amount` unless `is_positive`. Unary minus would round a decimal to 34 digits."""
    return when(is_positive, amount).otherwise(0 - amount)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum the non-null values where `condition` is true, returning 0 if there are none."""
    return sum_or_zero(when(condition, value))


def overflow_safe_sum(raw: Column) -> Column:
    """Sum raw amounts of any size and return a double.

    The sum is exact while it fits in 38 digits, so it is independent of row order and bitwise
    reproducible across runs. On overflow it falls back to floating-point summation.
    """
    return coalesce(try_sum(raw).cast("double"), F.sum(raw.cast("double")))


def overflow_safe_mean(raw: Column) -> Column:
    """Return the mean of non-null raw amounts as a double; `avg` overflows at 35 or more digits."""
    return try_divide(overflow_safe_sum(raw), count(raw))


def round_half_away(value: Column, places: int) -> Column:
    """Round a double half away from zero, avoiding the string conversion that `round` performs."""
    factor = 10.0**places
    scaled = value * factor
    nearest = rint(scaled)
    is_tie = F.abs(scaled - nearest) == 0.5
    return when(is_tie, scaled + signum(scaled) * 0.5).otherwise(nearest + 0.0) / factor


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def positive_part(value: Column) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)
