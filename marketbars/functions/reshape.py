"""Helpers for reshaping columns into arrays and rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its escaped name, for data-derived names that may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true. Explode it to get one row per name."""
    empty_array = F.array().cast("array<string>")
    name_arrays = [
        F.when(conditions[name], F.array(F.lit(name))).otherwise(empty_array)
        for name in sorted(conditions)
    ]
    return F.concat(*name_arrays) if name_arrays else empty_array


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Return a generator expression that emits one row per mapping of column names to values."""
    return F.inline(
        F.array(
            *[
                F.struct(*[value.alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a generator so that the optimizer does not inline it.

    Use in ``withColumn`` for a parsed value referenced by downstream filters. Predicate pushdown copies
    a plain expression into every comparison, but does not do so for generator output.
    """
    return F.explode(F.array(value))
