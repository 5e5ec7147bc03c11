"""Integer division, rounding and currency formatting with identical results across engines.

Spark's ``round`` and ``format_string`` operate on a double's shortest decimal representation. Uploaded values must
be reproducible by hand, so these helpers implement each rule in exact arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers and round down, including for negative dividends."""
    return int_div(dividend - F.pmod(dividend, divisor), divisor)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.zeroifnull(F.sum(value))


def sum_columns(*columns: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded percentage, or null if ``denominator`` is 0."""
    return F.try_divide(numerator * 100, denominator)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def round_hundredths(value: Column) -> Column:
    """Round a double to two decimal places as ``floor(100x + 0.5) / 100``."""
    return F.floor(value * 100 + 0.5) / 100


def rounded_ratio(numerator: Column, denominator: Column | int, places: int) -> Column:
    """Divide two integers exactly and round half away from zero. Returns null if ``denominator`` is 0."""
    dividend = numerator.cast("decimal(20,0)") * 10**places
    divisor = F.nullifzero(F.lit(denominator)).cast("decimal(20,0)")
    abs_quotient = int_div(2 * F.abs(dividend) + F.abs(divisor), 2 * F.abs(divisor))
    return (
        F.when((dividend < 0) != (divisor < 0), -abs_quotient).otherwise(abs_quotient)
        / 10**places
    )


def two_decimals(value: Column) -> Column:
    """Format a non-negative double to two decimal places, rounding its exact binary value half up.

    For example, 1.005 is stored as a slightly smaller value and formats as ``1.00``. Multiplying the fraction by 100
    would introduce rounding error, so it is split into two 30-bit halves whose products are exact.
    """
    scale = 2**30
    integer_part = F.floor(value)
    scaled_fraction = (value - integer_part) * scale
    high_bits = F.floor(scaled_fraction)
    cents = int_div(
        high_bits * 100 + F.floor((scaled_fraction - high_bits) * 100) + scale // 2,
        scale,
    )
    formatted = F.concat(
        (integer_part + int_div(cents, 100)).cast("string"),
        F.lit("."),
        F.lpad((cents % 100).cast("string"), 2, "0"),
    )
    return F.when(value >= float(2**63), F.format_string("%.2f", value)).otherwise(
        formatted
    )
