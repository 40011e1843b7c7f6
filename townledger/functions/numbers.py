"""Lenient numeric parsing and deterministic rounding that is independent of row order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
_DECIMAL_PATTERN = rf"\A *+{_MANTISSA_PATTERN} *+\z"
_NUMBER_PATTERN = rf"\A *+{_MANTISSA_PATTERN}(?:[eE][+-]?\d++)? *+\z"

# Sums are computed in this type, which holds any value below _DECIMAL_LIMIT in magnitude.
_DECIMAL_TYPE = "decimal(38,18)"
_DECIMAL_LIMIT = 1e20


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null in a double column."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null in a double column."""
    # Modulo infinity preserves finite values and turns the rest into NaN, so ``value`` appears in
    # the query plan, and is evaluated, only once.
    return nan_to_null(value % math.inf)


def number(text: Column) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding spaces; null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse like ``number`` and round half away from zero; null if ``data_type`` overflows."""
    # Cast values without an exponent through a decimal so long identifiers keep their precision.
    exact = text.try_cast("decimal(20,0)").try_cast(data_type)
    with_exponent = F.round(number(text)).try_cast(data_type)
    return F.when(text.rlike(_DECIMAL_PATTERN), exact).otherwise(with_exponent)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the exact quotient rounded half away from zero, or null on division by zero."""
    exact = F.round(
        F.try_divide(numerator.try_cast(_DECIMAL_TYPE), denominator), digits
    )
    overflow_fallback = F.round(
        F.try_divide(numerator.cast("double"), denominator), digits
    )
    return F.coalesce(exact.cast("double"), overflow_fallback)


def rounded_sum(column: str, digits: int, per: Column | int = 1) -> Column:
    """Sum a double column, divide by ``per`` and round half away from zero.

    Floating-point sums vary with partitioning, which can change how a tie is rounded. Decimal
    sums are deterministic, so doubles are used only when a decimal would overflow.
    """
    fits_decimal = F.max(F.abs(column)) < _DECIMAL_LIMIT
    exact_sum = F.when(fits_decimal, F.try_sum(F.col(column).try_cast(_DECIMAL_TYPE)))
    divisor = F.lit(per)
    return F.coalesce(
        F.round(F.try_divide(exact_sum, divisor), digits).cast("double"),
        F.round(F.try_divide(F.sum(column), divisor), digits),
    )


def rounded_mean(column: str, digits: int) -> Column:
    """Compute the exact mean of a double column, rounded half away from zero."""
    return rounded_sum(column, digits, per=F.count(column))


def rounded_integer_mean(column: str, digits: int) -> Column:
    """Compute ``rounded_mean`` for an integer column, whose plain sum is already exact."""
    return rounded_ratio(F.sum(column), F.count(column), digits)
