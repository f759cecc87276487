"""Why roster-weeks are missing from the power ranking, so that their feeds can be pulled again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.config import LY, LYW, LYWR, WEEK, YEAR
from huddle.operators.models import counting_matchups, counting_rosters, counting_users, weekly_catalogue


def ranking_gaps(matchups: DataFrame, rosters: DataFrame, users: DataFrame, players: DataFrame) -> DataFrame:
    """One row per roster-week without a power rank and reason for it.

    Every roster of a league season is expected in all weeks from the season's first to its
    last in ``matchups``. ``not_pulled``: the newest pull of the week has no row of it, and
    no further reason is given. Otherwise all that hold: ``no_game`` (no matchup id),
    ``no_roster``, ``no_owner``, ``unknown_owner`` (no member of the league that week),
    ``no_catalogue`` (the week has no players), ``no_known_player`` (none of the roster's
    players is in the week's catalogue).
    """
    counting = counting_matchups(matchups)
    seasons = counting.groupBy(*LY).agg(
        F.sequence(F.min(WEEK), F.max(WEEK)).alias("weeks"), F.collect_set("roster_id").alias("rosters"))
    expected = (seasons.select(*LY, "rosters", F.explode("weeks").alias(WEEK))
                .select(*LYW, F.explode("rosters").alias("roster_id")))

    pulled = counting.select(*LYWR, "matchup_id", F.lit(True).alias("pulled"))
    owners = counting_rosters(rosters).select(*LYWR, "owner_id", F.lit(True).alias("has_roster"))
    members = counting_users(users).select(*LYW, F.col("user_id").alias("owner_id"), F.lit(True).alias("is_member"))
    lineups = counting.select(*LYWR, F.explode(F.array_distinct("players")).alias("player_id"))
    known = (lineups.join(weekly_catalogue(players).select(YEAR, WEEK, "player_id"), on=[YEAR, WEEK, "player_id"], how="left_semi")
             .select(*LYWR).distinct().withColumn("has_player", F.lit(True)))
    # One row per week of a season, however many leagues there are.
    catalogues = F.broadcast(players.select(YEAR, WEEK).distinct().withColumn("has_catalogue", F.lit(True)))

    found = (expected.join(pulled, on=LYWR, how="left").join(owners, on=LYWR, how="left").join(known, on=LYWR, how="left")
             .join(members, on=[*LYW, "owner_id"], how="left").join(catalogues, on=[YEAR, WEEK], how="left"))
    lacks = lambda name: F.col(name).isNull()
    reasons = {
        "no_game": lacks("matchup_id"),
        "no_roster": lacks("has_roster"),
        "no_owner": ~lacks("has_roster") & lacks("owner_id"),
        "unknown_owner": ~lacks("owner_id") & lacks("is_member"),
        "no_catalogue": lacks("has_catalogue"),
        "no_known_player": ~lacks("has_catalogue") & lacks("has_player"),
    }
    given = F.array_compact(F.array(*[F.when(holds, F.lit(reason)) for reason, holds in reasons.items()]))
    given = F.when(lacks("pulled"), F.array(F.lit("not_pulled"))).otherwise(given)
    return found.select(*LYWR, F.explode(given).alias("reason"))
