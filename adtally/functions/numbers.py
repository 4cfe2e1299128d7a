"""Monetary sums, ratios and rounding that are deterministic regardless of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

from adtally.schemas import MONEY

# Veltkamp constant: splits a double into high and low parts whose products with a power of ten are exact.
_SPLITTER = float(2**27 + 1)
# At or above this magnitude, the spacing between doubles exceeds the rounding precision.
_INTEGRAL_DOUBLE_THRESHOLD = float(2**53)


def is_finite(value: Column) -> Column:
    """Check that a value is not NaN or infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def round_half_even(value: Column, decimal_places: int) -> Column:
    """Round a double's exact binary value with ties to even, matching Python's ``round``.

    Spark's ``bround`` uses the shortest decimal representation instead, so it treats 1/160 as the tie
    0.00625 although the double is slightly larger. Here, apparent ties in the scaled value are
    resolved using the rounding error of the multiplication (Dekker's exact product).
    """
    scale = 10.0**decimal_places
    scaled = value * scale
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    nearest = rint(scaled)
    return (
        when(F.abs(scaled) >= _INTEGRAL_DOUBLE_THRESHOLD, value)
        .when(
            F.abs(scaled - nearest) == 0.5, rint(scaled + signum(error) * 0.5) / scale
        )
        .otherwise(nearest / scale)
    )


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero or either input is null."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or 0 if the denominator is zero or either input is null."""
    return coalesce(ratio_or_null(numerator, denominator), lit(0.0))


def money_sum(column: str) -> Column:
    """Compute the exact decimal sum of a column of doubles with six decimal places.

    Whole dollars and micros are summed separately as integers. This is as exact and overflow-resistant
    as a decimal sum, but allocates one decimal per group instead of one per row.
    """
    dollars = f"try_cast(`{column}` AS BIGINT)"
    micros = f"try_cast(rint((`{column}` - {dollars}) * 1e6) AS BIGINT)"
    return expr(f"coalesce(sum({dollars}) + sum({micros}) * 0.000001, 0)").cast(MONEY)


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
