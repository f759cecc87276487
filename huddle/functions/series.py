"""Recurrences over a roster's weekly scores, as JVM-side window expressions.

Each is a left fold over the roster's scores up to the current week, collected by a
running window frame and reduced with ``aggregate``. The fold keeps the exact order of
floating-point operations of the sequential definition (no closed form that divides
by powers of the weight), and runs without Python. A season has at most ~18 weeks, so
the per-row prefix stays short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from huddle.config import DEFAULT_WEIGHTS


def _running(partition: Sequence[str], order: str, upto: int = 0):
    return (Window.partitionBy(*partition).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, upto))


def _null_double() -> Column:
    return F.lit(None).cast("double")


def ewma(value: str, partition: Sequence[str], order: str,
         smoothing: float = DEFAULT_WEIGHTS.smoothing,
         history: float = DEFAULT_WEIGHTS.history) -> Column:
    """Exponential moving average: NULL until the first non-NULL value, which seeds it;
    then ``history * previous + smoothing * value``. A NULL value carries the previous
    result forward (``collect_list`` skips NULLs)."""
    prefix = F.collect_list(value).over(_running(partition, order))
    return F.aggregate(
        prefix, _null_double(),
        lambda acc, x: F.when(acc.isNull(), x).otherwise(F.lit(history) * acc + F.lit(smoothing) * x))


def decayed_sum(value: str, partition: Sequence[str], order: str,
                decay: float = DEFAULT_WEIGHTS.decay) -> Column:
    """Running ``decay * previous + value`` from 0; a NULL value leaves it unchanged."""
    prefix = F.collect_list(value).over(_running(partition, order))
    return F.aggregate(prefix, F.lit(0.0), lambda acc, x: F.lit(decay) * acc + x)


def prior_ewma(value: str, partition: Sequence[str], order: str,
               smoothing: float = DEFAULT_WEIGHTS.smoothing,
               history: float = DEFAULT_WEIGHTS.history) -> Column:
    """Form before each week: on a roster's first row its own value; afterwards the
    zero-seeded moving average of strictly earlier non-NULL values."""
    earlier = F.collect_list(value).over(_running(partition, order, -1))
    folded = F.aggregate(earlier, F.lit(0.0),
                         lambda acc, x: F.lit(history) * acc + F.lit(smoothing) * x)
    first = F.row_number().over(Window.partitionBy(*partition).orderBy(order)) == 1
    return F.when(first, F.col(value)).otherwise(folded)


def strict_ewma(value: str, partition: Sequence[str], order: str,
                smoothing: float = DEFAULT_WEIGHTS.smoothing,
                history: float = DEFAULT_WEIGHTS.history) -> Column:
    """Moving average seeded with the first row, where a NULL value makes that and every
    later result NULL. Rows must already be a gap-free run of weeks."""
    w = _running(partition, order)
    # collect_list drops NULLs, so carry each value in a struct to keep them.
    prefix = F.collect_list(F.struct(F.col(value).alias("v"))).over(w)
    return F.aggregate(
        F.slice(prefix, 2, 1 << 30), F.get(prefix, 0)["v"],
        lambda acc, x: F.lit(history) * acc + F.lit(smoothing) * x["v"])


def gap_free_run(df, partition: Sequence[str], order: str, start: int):
    """Rows of each partition from ``start`` on while the weeks run without a gap: the
    series ends before its first missing week, and is empty without ``start``."""
    rn = F.row_number().over(Window.partitionBy(*partition).orderBy(order))
    return df.withColumn("_rn", rn).where(F.col(order) - F.lit(start) + 1 == F.col("_rn")).drop("_rn")
