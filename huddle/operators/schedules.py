"""What a roster's record owes to its schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.config import LEAGUE, LY, LYW, TS, WEEK
from huddle.functions.points import exact
from huddle.operators.analytics import games
from huddle.operators.pulls import latest_pull


def schedule_swaps(matchups: DataFrame, leagues: DataFrame) -> DataFrame:
    """Each roster's regular-season record had it played every other roster's schedule.

    In every week in which ``schedule_roster_id`` has a game, ``roster_id`` meets that game's
    opponent, or ``schedule_roster_id`` where it is that opponent itself. On its own schedule
    a roster has its real record. A meeting with unknown points on either side counts
    nowhere. Without a known playoff start all weeks count.

    Rows are paired within a league-week only, so the work grows with the result, which has
    a row for every pair of a league's rosters.
    """
    newest = F.max_by("settings.playoff_week_start", F.struct(TS, WEEK))
    starts = leagues.groupBy(LEAGUE).agg(newest.alias("_start")).where("_start is not null")
    counting = (latest_pull(matchups, copies_key=["roster_id"]).where(F.col(WEEK) >= 1)
                .join(starts, on=LEAGUE, how="left").where(F.col("_start").isNull() | (F.col(WEEK) < F.col("_start"))))
    played = games(counting)

    guests = counting.select(*LYW, "roster_id", F.col("matchup_id").alias("_matchup"), exact("points").alias("_points"))
    hosts = played.withColumnRenamed("roster_id", "schedule_roster_id")
    against_host = (F.col("_matchup") == F.col("matchup_id")) & (F.col("roster_id") != F.col("schedule_roster_id"))
    meetings = guests.join(hosts, on=LYW).select(
        *LY, "roster_id", "schedule_roster_id", "_points",
        F.when(against_host, F.col("own")).otherwise(F.col("opp")).alias("_against"), F.lit(False).alias("_listed"))

    # Pairs that never meet have a record too, and rosters without a game have none.
    rosters = played.groupBy(*LY).agg(F.collect_set("roster_id").alias("_rosters"))
    pairs = (rosters.select(*LY, "_rosters", F.explode("_rosters").alias("roster_id"))
             .select(*LY, "roster_id", F.explode("_rosters").alias("schedule_roster_id"), F.lit(True).alias("_listed")))
    return (meetings.unionByName(pairs, allowMissingColumns=True)
            .groupBy(*LY, "roster_id", "schedule_roster_id")
            .agg(F.count_if(F.col("_points") > F.col("_against")).alias("wins"),
                 F.count_if(F.col("_points") < F.col("_against")).alias("losses"),
                 F.count_if(F.col("_points") == F.col("_against")).alias("ties"),
                 F.bool_or("_listed").alias("_listed"))
            .where("_listed").drop("_listed"))
