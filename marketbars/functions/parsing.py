"""Strict parsers for raw quote fields. Malformed values become null (0 for volumes) and never fail a job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept "2024-1-5", "12d" and hexadecimal floats, so validate the format first.
# Possessive quantifiers prevent backtracking, keeping the match linear on long malformed input.
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_PLAIN_INTEGER = r"\A\d++\z"
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

_LARGEST_EXACT_DOUBLE = 2.0**53
_LONG_LIMIT = 2.0**63


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, or return null."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. A sign, an exponent and surrounding spaces are allowed."""
    return F.nullif(F.nullif(_parse_decimal(text), F.lit(math.inf)), F.lit(-math.inf))


def truncate_volume(volume: Column) -> Column:
    """Truncate a fractional volume toward zero. Returns 0 if it is null or overflows a bigint."""
    return F.coalesce(F.when(volume < _LONG_LIMIT, volume.try_cast("bigint")), F.lit(0))


def parse_volume(text: Column) -> Column:
    """Parse a volume string with the rules of ``truncate_volume``, preserving digits beyond double precision."""
    double_value = _parse_decimal(text)
    exact_value = text.try_cast("decimal(38,18)").try_cast("bigint")
    exceeds_double_precision = F.abs(double_value).between(
        _LARGEST_EXACT_DOUBLE, _LONG_LIMIT
    )
    volume = (
        F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint"))
        .when(exceeds_double_precision, exact_value)
        .otherwise(double_value.try_cast("bigint"))
    )
    return F.coalesce(volume, F.lit(0))


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
