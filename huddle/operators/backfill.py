"""Filling season weeks that lack a player catalogue pull.

The player performance model joins each week's scores to that week's catalogue, so a
week without a catalogue pull would lose all its players. A missing week gets a copy of
the newest earlier pull of the same season, under a pull time of its own (later than
every existing pull, by one second per filled week, so the history tables keep every copy
as its own version and the next real pull is newer than all of them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.config import TS, WEEK, YEAR


def backfill_snapshot(players: DataFrame, matchups: DataFrame) -> DataFrame:
    """Copies of catalogue pulls for every (season, week) with matchups but no pull."""
    pulls = players.select(YEAR, WEEK, TS).distinct()
    targets = (matchups.select(YEAR, WEEK).distinct()
               .join(pulls.select(YEAR, WEEK).distinct(), on=[YEAR, WEEK], how="left_anti"))
    # Season weeks are few (<= ~18 per season) and so are pulls, so this week-range join
    # touches at most weeks x pulls rows per season.
    t, p = targets.alias("t"), pulls.alias("p")
    earlier = t.join(p, (F.col(f"t.{YEAR}") == F.col(f"p.{YEAR}")) & (F.col(f"p.{WEEK}") < F.col(f"t.{WEEK}")), "inner")
    source = earlier.groupBy(F.col(f"t.{YEAR}").alias(YEAR), F.col(f"t.{WEEK}").alias("_target")).agg(
        F.max(F.col(f"p.{TS}")).alias("_source_ts"))
    # New pull times right after the newest existing pull. The window holds one row per
    # filled week.
    newest = players.agg(F.max(TS).alias("_newest")).withColumn("_one", F.lit(1))
    stamped = (source.withColumn("_one", F.lit(1)).join(newest, on="_one", how="inner")
               .withColumn("_offset", F.row_number().over(Window.orderBy(YEAR, "_target")))
               .select(YEAR, "_target", F.col("_source_ts").alias(TS),
                       F.expr("timestampadd(SECOND, _offset, _newest)").alias("_new_ts")))
    # Copies inside one pull are identical rows; each player is copied once per target.
    source_rows = players.dropDuplicates([YEAR, TS, "player_id"])
    copies = source_rows.join(stamped, on=[YEAR, TS], how="inner")
    return copies.select(*[
        F.col("_target").alias(WEEK) if c == WEEK else
        F.col("_new_ts").alias(TS) if c == TS else F.col(c) for c in players.columns])
