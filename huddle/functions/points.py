"""Exact arithmetic on fantasy points.

Points carry at most two decimals. Summing them as doubles makes ties depend on the
order of addition, so sums and differences are taken in ``decimal(18,2)`` and turned
back into doubles only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS = "decimal(18,2)"


def exact(col) -> Column:
    """Points as an exact two-decimal value."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(POINTS)


def as_double(col: Column) -> Column:
    """An exact points value back as a double."""
    return col.cast("double")


def exact_sum(col, condition: Column | None = None) -> Column:
    """Exact sum of points (optionally only where ``condition`` holds); 0 when no
    non-NULL value contributes."""
    value = exact(col)
    if condition is not None:
        value = F.when(condition, value)
    return F.coalesce(F.sum(value), F.lit(0).cast(POINTS))
