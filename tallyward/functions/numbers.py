"""Exact arithmetic helpers that behave the same with ANSI mode on or off."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

Number = int | float | Decimal


def exact_literal(number: Number) -> Column:
    """Return an integer or decimal literal, avoiding floating-point error in comparisons with monetary amounts."""
    return F.lit(number if isinstance(number, int) else Decimal(str(number)))


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a group's values, returning zero if there are no non-null values."""
    return coalesce_zero(F.sum(value))


def finite(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    value = value.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is zero."""
    return safe_ratio(part * 100, whole)


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Return the floor of the exact quotient. The denominator must be positive."""
    denominator = F.lit(denominator)
    return F.call_function(
        "div", numerator - F.pmod(numerator, denominator), denominator
    )


def divide_and_round(
    numerator: Column, count: Column, data_type: DecimalType, *, half_even: bool = False
) -> Column:
    """Return ``numerator / count`` rounded once to the scale of ``data_type``, or null if ``count`` is zero.

    Uses HALF_UP rounding, or HALF_EVEN if ``half_even`` is set. Rounding the result of ``avg`` would round twice.
    """
    count = F.when(count > 0, count)
    scaled = F.abs(numerator) * 10**data_type.scale
    quotient = F.call_function("div", scaled, count)
    midpoint_diff = (scaled % count) * 2 - count
    round_up = (
        (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
        if half_even
        else midpoint_diff >= 0
    )
    signed = (quotient + round_up.cast("long")) * F.when(numerator < 0, -1).otherwise(1)
    return (signed * F.lit(Decimal(1).scaleb(-data_type.scale))).cast(data_type)


def checked_cast(value: Column, data_type: DataType) -> Column:
    """Cast ``value`` to ``data_type``, failing the job instead of returning null if it does not fit."""
    message = F.concat(
        value.cast("string"), F.lit(f" does not fit {data_type.simpleString()}")
    )
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast(data_type), F.raise_error(message))
    )
