"""Sums, ratios and means in decimal arithmetic, so results are independent of row order."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    nullifzero,
    try_divide,
    try_mod,
    try_multiply,
)
from pyspark.sql.types import DecimalType

MONEY_TOTAL = DecimalType(38, 2)

# Leaves room to scale by 10^7 within Spark's maximum decimal precision of 38.
_OPERAND = DecimalType(28, 4)
_MAX_PLACES = 6


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Aggregate function: sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def exact_ratio(
    numerator: Column | str, divisor: Column | str, places: int = 2, precision: int = 18
) -> Column:
    """Return ``numerator / divisor`` rounded half away from zero, or null for a zero divisor.

    Spark's decimal division already rounds, so rounding again can be off by one in the last place.
    To avoid double rounding, truncate the quotient one digit past ``places`` and then round once.
    Operands may have up to four decimal places.
    """
    if not 0 <= places <= _MAX_PLACES:
        raise ValueError(f"places must be from 0 to {_MAX_PLACES}, got {places}")
    scaled_numerator = as_column(numerator).cast(_OPERAND) * lit(
        Decimal(10 ** (places + 1))
    )
    decimal_divisor = as_column(divisor).cast(_OPERAND)
    quotient = _integer_quotient(scaled_numerator, decimal_divisor) * lit(
        Decimal(1).scaleb(-places - 1)
    )
    return quotient.cast(DecimalType(precision, places))


def _integer_quotient(numerator: Column, divisor: Column) -> Column:
    """Return the truncated quotient, using much faster bigint division when the operands fit."""
    long_numerator, long_divisor = (
        try_multiply(operand, lit(10**_OPERAND.scale)).try_cast("long")
        for operand in (numerator, divisor)
    )
    long_quotient = call_function("div", long_numerator, nullifzero(long_divisor))
    decimal_quotient = try_divide(numerator - try_mod(numerator, divisor), divisor)
    return coalesce(long_quotient, decimal_quotient.cast(DecimalType(30, 0)))


def percent(part: Column | str, total: Column | str, precision: int = 18) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null for a zero total."""
    return exact_ratio(as_column(part) * 100, total, 2, precision)


def exact_mean(value: Column | str, places: int = 2, precision: int = 18) -> Column:
    """Aggregate function: return the exactly rounded mean of non-null values, or null if none."""
    return exact_ratio(F.sum(value), count(value), places, precision)


def meets_min_share(
    part: Column | str, total: Column | str, min_share: Fraction
) -> Column:
    """Check whether ``part`` is at least ``min_share`` of ``total``, without rounding."""
    return (
        as_column(part) * min_share.denominator
        >= as_column(total) * min_share.numerator
    )


def wide_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts exactly, using decimals to avoid bigint overflow."""
    return as_column(left).cast(DecimalType(18, 0)) * as_column(right).cast(
        DecimalType(18, 0)
    )


def floor_div(numerator: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down."""
    return call_function("div", numerator, lit(divisor))


def ceil_div(numerator: Column, divisor: int) -> Column:
    """Divide non-negative integers, rounding up."""
    return floor_div(numerator + (divisor - 1), divisor)
