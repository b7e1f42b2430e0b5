"""Deterministic arithmetic, independent of row order and partitioning.

The last digits of a floating-point sum depend on summation order, which can change a rounded result
between runs. Published figures are therefore summed as decimals, converting each input via its
string representation, and rounded half away from zero.

Decimals have a scale of 18 and overflow at 1e20, but a data entry error can produce any double.
Anything a decimal cannot represent is tracked separately as a double residual, in a column named
``<sum>_rest``. The residual is 0 for typical data.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    least,
    lit,
    log2,
    try_divide,
    try_multiply,
    when,
)

DECIMAL_TYPE = "decimal(38,18)"

# Values at or above this magnitude are excluded from decimal sums.
_LARGE_VALUE_THRESHOLD = 1e13
# Values below this magnitude would lose too much precision as decimals.
_SMALL_VALUE_THRESHOLD = 1e-6


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning expressions unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null, since both represent missing data."""
    value = as_column(value)
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < math.inf, value)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_decimal(value: Column | str) -> Column:
    """Cast the value to a decimal, based on its string representation."""
    return as_column(value).cast(DECIMAL_TYPE)


def decimal_literal(value: float) -> Column:
    """Return a decimal literal, so a threshold like 0.2 is exact rather than the nearest double."""
    return lit(Decimal(str(value)))


def decimal_sum(value: Column | str) -> Column:
    """Sum as decimals, for results that will be aggregated further or rounded."""
    return F.sum(to_decimal(value))


def exceeds_decimal_range(value: Column | str) -> Column:
    """Return whether a double is too large for decimal arithmetic."""
    return F.abs(value) >= _LARGE_VALUE_THRESHOLD


def decimal_part(value: Column | str) -> Column:
    """Cast a finite double to a decimal, using 0 if it is too large for a decimal sum."""
    return to_decimal(
        when(exceeds_decimal_range(value), 0.0).otherwise(as_column(value))
    )


def overflow_safe_sum(value: Column | str, name: str) -> list[Column]:
    """Aggregate to an exact sum ``name`` (null if no values) and a residual ``<name>_rest``."""
    value = as_column(value)
    residual = when(exceeds_decimal_range(value), value).when(
        F.abs(value) < _SMALL_VALUE_THRESHOLD,
        value - decimal_part(value).cast("double"),
    )
    return [
        F.sum(decimal_part(value)).alias(name),
        or_zero(F.sum(residual)).alias(f"{name}_rest"),
    ]


def multiply_safe_sum(name: str, count: Column | str) -> list[Column]:
    """Multiply both columns of an :func:`overflow_safe_sum` by an integer.

    Spark would reduce a direct product to scale 6, so the fractional part is multiplied separately.
    """
    amount, count = col(name), as_column(count)
    approx_product = amount.cast("double") * count
    fractional_product = (amount % 1).cast("decimal(18,18)") * count.cast(
        "decimal(19,0)"
    )
    integer_product = try_multiply(amount.try_cast("long"), count).cast("decimal(19,0)")
    too_large = (count > 1) & exceeds_decimal_range(approx_product)
    product = when(count == 1, amount).when(too_large, 0)
    residual = col(f"{name}_rest") * count + when(too_large, approx_product).otherwise(
        0.0
    )
    return [
        product.otherwise(
            fractional_product.cast("decimal(37,18)") + integer_product
        ).alias(name),
        residual.alias(f"{name}_rest"),
    ]


def safe_sum_to_double(name: str) -> Column:
    """Combine both columns of an :func:`overflow_safe_sum` into one double."""
    return col(name).cast("double") + col(f"{name}_rest")


def total(value: Column | str) -> Column:
    """Aggregate with :func:`overflow_safe_sum` into one double, or null if there are no values."""
    exact_sum, residual = overflow_safe_sum(value, "total")
    return exact_sum.cast("double") + residual


def scale_factor(value: Column | str) -> Column:
    """Return a power-of-two divisor that fits a positive double into a decimal, or 1 if in range.

    Unlike residuals, sums grouped by scale factor support exact subtraction.
    """
    value = as_column(value)
    power = F.pow(2.0, least(floor(log2(value)), lit(1023)))
    return when(
        exceeds_decimal_range(value) | (value < _SMALL_VALUE_THRESHOLD), power
    ).otherwise(1.0)


def cap_amount(amount: Column | str, cap: float) -> Column:
    """Limit the amount to ``cap``. Unlike ``least``, this preserves nulls."""
    amount = as_column(amount)
    return when(amount > cap, cap).otherwise(amount)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value between ``low`` and ``high``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the truncated quotient of integers or decimals, or null if the denominator is 0."""
    denominator = lit(denominator)
    return call_function("div", numerator, when(denominator != 0, denominator))


def round_to_double(value: Column | str, places: int) -> Column:
    """Round a decimal to ``places`` and cast it to a double."""
    return F.round(value, places).cast("double")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Return the exact quotient rounded to ``places``, or null if the denominator is 0.

    Decimal division would cause double rounding. Integer division with one guard digit avoids
    this, and that digit alone determines the rounding direction.
    """
    scale = 10 ** (places + 1)
    scaled_ratio = integer_divide(
        to_decimal(numerator) * scale, to_decimal(denominator)
    )
    # If the scaled quotient would overflow, a double cannot represent those decimal places anyway.
    approx_ratio = safe_divide(numerator, denominator)
    return when(
        F.abs(approx_ratio) < 1e18 / scale, F.round(scaled_ratio, -1) / scale
    ).otherwise(approx_ratio)


def round_float_noise(value: Column) -> Column:
    """Round off floating-point error so that true ties compare equal."""
    return F.round(value, 12)
