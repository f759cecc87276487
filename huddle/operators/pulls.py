"""Choosing which pulls of a feed count.

A *pull* is the set of rows one ingest run landed for one league-week: rows sharing
(league, year, week, _ingested_ts). A league-week can be pulled several times (a live
league is polled every few minutes during games), so most models count only the latest
pull of each league-week, with landed-twice copies of a row kept once.

The latest timestamp per group is found with a map-side-combined aggregate (tiny: one
row per group) and applied with a left-semi join on the group *and* the timestamp. The
big side is therefore shuffled by pull, not by league, so a league polled hundreds of
times spreads over many tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.config import LYW, TS


def latest_pull(df: DataFrame, group: Sequence[str] = tuple(LYW), ts: str | Sequence[str] = TS,
                copies_key: Sequence[str] | None = None) -> DataFrame:
    """Rows of the pull with the greatest ``ts`` in each ``group``, copies once.

    ``ts`` may be a list of columns compared in order, e.g. ``[week, _ingested_ts]`` for
    "the newest pull of the latest week". ``copies_key``: columns that identify a row
    within a pull (rows equal in the group, ``ts`` and these columns are identical
    copies). ``None`` keeps every row of the latest pull. Columns are unchanged.
    Idempotent.
    """
    group = list(group)
    order = [ts] if isinstance(ts, str) else list(ts)
    if len(order) == 1:
        newest = df.groupBy(*group).agg(F.max(order[0]).alias(order[0]))
    else:
        newest = (df.groupBy(*group).agg(F.max(F.struct(*order)).alias("_newest"))
                  .select(*group, *[F.col(f"_newest.{c}").alias(c) for c in order]))
    kept = df.join(newest, on=group + order, how="left_semi")
    if copies_key is not None:
        kept = kept.dropDuplicates(group + order + list(copies_key))
    return kept.select(*df.columns)


def latest_pull_per_week(matchups: DataFrame) -> DataFrame:
    """Matchups of the latest pull of each league-week, one row per roster."""
    return latest_pull(matchups, copies_key=["roster_id"])
