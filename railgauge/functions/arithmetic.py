"""Deterministic arithmetic that is unaffected by summation order and floating-point error.

Published figures are rounded and ranked, so an error in the last bit could change a digit or break a tie.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    rint,
    shiftright,
    try_divide,
    try_mod,
    try_reflect,
    when,
)

AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_SUM_TYPE = "decimal(28,2)"

# Relative tolerance for floating-point error when comparing a value with a computed bound.
COMPARISON_TOLERANCE = 1e-13

_WIDE_AMOUNT_TYPE = "decimal(38,2)"
_WIDE_INTEGER_TYPE = "decimal(38,0)"
_LIMB_BITS = 21
_BILLION = 10**9


def is_finite(value: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def positive_or_null(value: Column) -> Column:
    return when(value > 0, value)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient of two integers or amounts, rounded half away from zero; null on division by zero.

    Uses doubles as a fast path and falls back to slower decimal arithmetic near a rounding tie.
    """
    factor = 10**scale
    estimate = try_divide(numerator.cast("double") * factor, denominator.cast("double"))
    is_unambiguous = (
        F.abs(estimate - rint(estimate)) + F.abs(estimate) * COMPARISON_TOLERANCE < 0.5
    )

    # Spark rounds decimal quotients itself, and double rounding can give the wrong result. Truncating the
    # quotient one digit past ``scale`` is exact and does not affect the final rounding.
    dividend = numerator.cast(_WIDE_AMOUNT_TYPE) * (10 * factor)
    divisor = denominator.cast(_WIDE_AMOUNT_TYPE)
    truncated = try_divide(dividend - try_mod(dividend, divisor), divisor * 10)
    # Adding zero normalizes -0.0 to 0.0.
    return (
        when(is_unambiguous, rint(estimate) + 0.0).otherwise(
            F.round(truncated).cast("double")
        )
        / factor
    )


def percent_change_of_means(
    total: Column, count: Column, previous_total: Column, previous_count: Column
) -> Column:
    """Return the percent change between two means given as sums and counts, exactly rounded to 2 decimals."""
    baseline = previous_total * count
    return rounded_ratio((total * previous_count - baseline) * 100, baseline, 2)


def round_float_noise(value: Column) -> Column:
    """Cast a computed double to decimal to remove floating-point noise, so later rounding handles ties correctly."""
    return value.cast("decimal(38,11)")


def sum_of_amounts(amount: Column) -> Column:
    """Aggregate function: return the exact sum of an ``AMOUNT_TYPE`` column, with the same value and type as ``sum``.

    The high and low nine digits are summed separately as longs, which need less memory and shuffle I/O than
    partial sums of wide decimals. This is safe from overflow for up to nine billion rows per group.
    """
    cents = (amount * 100).cast("long")
    high_sum = F.sum(call_function("div", cents, lit(_BILLION)))
    low_sum = F.sum(cents % _BILLION)
    return (
        (high_sum.cast("decimal(19,0)") * _BILLION + low_sum) * lit(Decimal("0.01"))
    ).cast(AMOUNT_SUM_TYPE)


def sum_of_squares(value: Column) -> Column:
    """Aggregate function: return the exact sum of squared 32-bit integers.

    Each square is split into three 21-bit limbs that are summed as longs, which is much faster than summing
    decimals. This is safe from overflow for up to four trillion rows per group.
    """
    square = value.cast("long") * value
    shifts = (0, _LIMB_BITS, 2 * _LIMB_BITS)
    low, middle, high = (
        F.sum(shiftright(square, shift).bitwiseAND(2**_LIMB_BITS - 1)).cast(
            _WIDE_INTEGER_TYPE
        )
        * 2**shift
        for shift in shifts
    )
    return low + middle + high


def sample_variance(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute sample variance from exact sums; null for fewer than two values. Equal variances give equal doubles."""
    n = count.cast(_WIDE_INTEGER_TYPE)
    total = total.cast(_WIDE_INTEGER_TYPE)
    dividend = n * sum_squares - total * total
    divisor = n * (n - 1)
    remainder = try_mod(dividend, divisor)
    return try_divide(dividend - remainder, divisor).cast("double") + try_divide(
        remainder.cast("double"), divisor
    )


def student_t_two_tailed(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the p-value P(|T| > |t|), using the incomplete beta function from Spark's bundled Commons Math."""
    return try_reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        degrees_of_freedom / (degrees_of_freedom + t * t),
        degrees_of_freedom / 2,
        lit(0.5),
    ).cast("double")
