"""Rounding and division helpers that follow the dashboard definitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places beyond this are floating-point error that depends on summation order.
_STABLE_DECIMALS = 6

# Sums below this are treated as zero, even after conversion from seconds to hours.
_ZERO_TOLERANCE = 1e-10

# Dividing two values of this type gives a scale of 20, enough to avoid double rounding.
DECIMAL_18_2 = "decimal(18,2)"


def round_float_noise(total: Column) -> Column:
    """Round off floating-point error so equal sums tie regardless of summation order."""
    return F.round(total, _STABLE_DECIMALS)


def exceeds(total: Column, limit: Column | float) -> Column:
    """Check whether a sum of doubles exceeds a limit by more than the floating-point tolerance."""
    return total > limit + 10**-_STABLE_DECIMALS / 2


def round_half_up(total: Column, *, per: int = 1, decimals: int = 0) -> Column:
    """Divide a sum by ``per`` and round half away from zero.

    The quotient is scaled by ``10**decimals`` so ties are exactly representable in binary. Spark's
    ``round`` converts via decimal strings, so it is used only for sums with floating-point error.
    """
    scale = 10**decimals
    stable_scale = float(10**_STABLE_DECIMALS)
    stable_total = F.when(
        F.rint(total * stable_scale) / stable_scale == total, total
    ).otherwise(round_float_noise(total))
    quotient = stable_total * scale / per
    nearest = F.rint(quotient)
    rounded_tie = F.when(
        F.abs(quotient - nearest) == 0.5, quotient + F.signum(quotient) / 2
    )
    # Adding 0.0 normalises -0.0 to 0.0.
    return (rounded_tie.otherwise(nearest) + 0.0) / scale


def is_positive(total: Column) -> Column:
    """Check whether a sum is positive, ignoring floating-point cancellation error."""
    return total > _ZERO_TOLERANCE


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide by a sum, returning null if an operand is null or the sum is zero within tolerance."""
    return F.when(is_positive(F.abs(denominator)), F.try_divide(numerator, denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide like ``ratio_or_null``, but return 0 if the quotient is undefined."""
    return F.coalesce(ratio_or_null(numerator, denominator), F.lit(0.0))


def decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as ``decimal(18,2)`` and round to 2 places; return 0 if the quotient is undefined."""
    quotient = F.try_divide(
        numerator.cast(DECIMAL_18_2), denominator.cast(DECIMAL_18_2)
    )
    return F.coalesce(F.round(quotient, 2).cast("double"), F.lit(0.0))
