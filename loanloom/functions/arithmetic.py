"""Row-level arithmetic with explicit handling of nulls and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    lit,
    nanvl,
    signum,
    try_divide,
    when,
)


def ratio(numerator: Column, denominator: Column, *, infinite: bool = False) -> Column:
    """Return the quotient as a double, or null for a null operand or 0/0.

    Any other division by zero also returns null, unless ``infinite`` is set, in which case it
    returns infinity with the numerator's sign.
    """
    quotient = try_divide(numerator, denominator)
    if not infinite:
        return quotient
    signed_infinity = nanvl(signum(numerator) * math.inf, lit(None))
    return coalesce(quotient, when(denominator == 0, signed_infinity))


def smoothed_ratio(
    numerator: Column, denominator: Column, *, infinite: bool = False
) -> Column:
    """Return ``numerator / (1 + denominator)``, for denominators that are often zero."""
    return ratio(numerator, denominator + 1.0, infinite=infinite)


def clipped_difference(left: Column, right: Column, *, keep_null: bool) -> Column:
    """Return ``max(left - right, 0)``. A null difference becomes 0 unless ``keep_null`` is set."""
    difference = left - right
    clipped = greatest(difference, lit(0))
    return when(difference.isNotNull(), clipped) if keep_null else clipped


def round_half_away_from_zero(value: Column, decimals: int) -> Column:
    """Round a double half away from zero, avoiding ``F.round``'s per-value decimal conversion."""
    scale = 10.0**decimals
    scaled_abs = F.abs(value) * scale
    return when(
        scaled_abs < 2.0**52, signum(value) * floor(scaled_abs + 0.5) / scale
    ).otherwise(value)


def encode_binary(
    column: Column, true_value: str, false_value: str, *, keep_unknown: bool
) -> Column:
    """Encode exact matches of ``true_value`` as 1 and ``false_value`` as 0.

    Any other value becomes 0, or null if ``keep_unknown`` is set.
    """
    encoded = when(column == true_value, 1)
    return (
        encoded.when(column == false_value, 0) if keep_unknown else encoded.otherwise(0)
    )
