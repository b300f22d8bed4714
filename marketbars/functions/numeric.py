"""Arithmetic expressions that return null instead of raising, regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.settings import JUMP_THRESHOLD


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling in double precision, matching NumPy and pandas.

    Spark's ``round`` and ``bround`` use the decimal representation and resolve near-ties differently,
    which would change signals that compare rounded values. Adding zero normalizes negative zero.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is zero."""
    return F.try_divide(new, old) - 1


def percent_change(new: Column | str, old: Column | str) -> Column:
    return relative_change(new, old) * 100


def growth_factor(return_pct_col: str) -> Column:
    """Convert a percentage return to a growth multiplier."""
    return 1 + F.col(return_pct_col) / 100


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable boolean to false."""
    return F.coalesce(condition, F.lit(False))


def is_jump(
    close: Column, previous_close: Column, threshold: float = JUMP_THRESHOLD
) -> Column:
    """Check whether the absolute relative change in close exceeds ``threshold``. Any change from zero counts."""
    changed_from_zero = (previous_close == 0) & (close != 0)
    return null_to_false(
        changed_from_zero | (F.abs(relative_change(close, previous_close)) > threshold)
    )


def pearson_correlation(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Compute correlation from centred sums of products. Returns null for zero variance, where ``corr`` would fail."""
    return F.try_divide(sxy, F.sqrt(sxx * syy))
