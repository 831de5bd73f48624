"""Column expressions for number parsing and monetary arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import AMOUNT_TYPE, REVENUE_TYPE

NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# The smallest magnitude that overflows the warehouse amount type after rounding.
AMOUNT_OVERFLOW = 99_999_999.995


def to_number(text: Column) -> Column:
    """Parse trimmed text as a double, or return null. A plain cast would also accept `5d` and `inf`."""
    return F.when(text.rlike(NUMBER_PATTERN), text).try_cast("double")


def null_if_nan(number: Column) -> Column:
    """Replace NaN with null, since Spark would otherwise order it above every other value."""
    return F.when(~F.isnan(number), number)


def is_finite(number: Column) -> Column:
    """Check whether a number is neither NaN nor infinite."""
    return F.abs(number) < math.inf


def is_positive(number: Column) -> Column:
    """Check whether a double is finite and greater than 0."""
    return (number > 0) & (number < math.inf)


def is_whole(number: Column) -> Column:
    """Check whether a finite double has no fractional part."""
    return number == F.rint(number)


def fits_amount(number: Column) -> Column:
    """Check whether a double fits the warehouse amount type; false for NaN and both infinities."""
    return F.abs(number) < AMOUNT_OVERFLOW


def to_amount(number: Column) -> Column:
    """Round a double half up to cents from its shortest decimal representation, returning null on overflow."""
    return number.try_cast(AMOUNT_TYPE)


def revenue_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are no rows."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(REVENUE_TYPE)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is null or 0."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is null or 0."""
    return (
        F.try_divide((current - previous).cast("double"), previous.cast("double")) * 100
    )


def divide_half_even(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half to even at two decimals, or 0 if `count` is 0.

    The last digit is derived from the remainder, because decimal division would cause double rounding.
    """
    hundredths = (total * 100).cast("decimal(30,0)")
    divisor = F.greatest(count, F.lit(1))
    remainder = F.pmod(hundredths, divisor)
    quotient = ((hundredths - remainder) / divisor).cast("bigint")
    should_round_up = remainder * 2 + F.pmod(quotient, 2) > divisor
    return ((quotient + should_round_up.cast("int")).cast(REVENUE_TYPE) / 100).cast(
        REVENUE_TYPE
    )
