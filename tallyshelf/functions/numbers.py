"""Numeric expressions that treat both null and NaN as missing values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough precision to sum 64-bit integers without overflow.
WIDE_INTEGER = "decimal(38, 0)"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts and compares NaN as greater than any number."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def clamp_lower(value: Column, lower_bound: float = 0) -> Column:
    """Clamp values to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value <= lower_bound, lower_bound).otherwise(value)


def safe_multiply(left: Column, right: Column) -> Column:
    """Multiply two columns, returning 0 if either is 0, even if the other is infinite."""
    return F.when((left == 0) | (right == 0), 0).otherwise(left * right)


def to_wide_integer(value: Column) -> Column:
    """Cast a finite number to ``WIDE_INTEGER``, truncating toward zero.

    Magnitudes are capped at 1e20, so values outside the 64-bit range stay outside it without
    failing the cast.
    """
    capped = (F.signum(value) * F.least(F.abs(value), F.lit(1e20))).cast(WIDE_INTEGER)
    return F.when(
        F.abs(value) < 2.0**63, value.cast("long").cast(WIDE_INTEGER)
    ).otherwise(capped)
