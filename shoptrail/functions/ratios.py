"""Ratios and percentages that return null instead of failing on division by zero."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, try_mod, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio as a double."""
    return try_divide(_to_column(numerator).cast("double"), denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage as a double."""
    return ratio(_to_column(numerator) * 100, denominator)


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide a count or decimal by a count, rounding half away from zero to two decimal places.

    The last digit is derived from the exact remainder. Rounding a floating-point or decimal
    quotient would cause double rounding, which can be wrong for values near a midpoint.
    """
    decimal_numerator = _to_column(numerator).cast("decimal(33,10)")
    denominator = _to_column(denominator)
    scaled_numerator = decimal_numerator * 200 + when(
        decimal_numerator < 0, -denominator
    ).otherwise(denominator)
    truncated_numerator = scaled_numerator - try_mod(scaled_numerator, denominator * 2)
    return try_divide(truncated_numerator, denominator * 200).cast("double")


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimal places."""
    return rounded_ratio(_to_column(numerator) * 100, denominator)
