"""Deterministic rounding and division."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point means vary in their last bits with summation order; this many decimal places are reproducible.
STABLE_PLACES = 9
# Upper bound on the combined relative error of formatting a double and one multiplication.
_PRODUCT_ERROR = 1e-15


def stable(value: Column) -> Column:
    """Round off floating-point summation error so that mathematically equal means compare equal.

    ``round`` first converts every double to a decimal string. Plain arithmetic gives an identical result unless the
    value is so large or so close to a tie that multiplication error matters; only those values fall back to ``round``.
    """
    value = value.cast("double")
    scaled = value * 10**STABLE_PLACES
    is_safe = F.abs(scaled - F.rint(scaled)) + F.abs(scaled) * _PRODUCT_ERROR < 0.5
    return F.when(
        is_safe, F.rint(scaled).try_cast("long") / 10**STABLE_PLACES
    ).otherwise(F.round(value, STABLE_PLACES))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the exact ratio of two counts, rounded half to even; null if the denominator is 0.

    A floating-point quotient could round ties in the wrong direction.
    """
    scaled = numerator.cast("decimal(30,0)") * 10**places
    divisor = F.nullifzero(denominator.cast("decimal(30,0)"))
    quotient = integer_divide(scaled, divisor)
    twice_remainder = scaled % divisor * 2
    rounds_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return (quotient + rounds_up.cast("long")) / 10**places
