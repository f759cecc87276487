"""What owners and pickups were worth over whole seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.config import LEAGUE, LY, LYR, LYWR, TS, WEEK, YEAR, storage_root
from huddle.functions.points import POINTS, as_double, exact, exact_sum
from huddle.operators.analytics import games, latest_transactions, playoff_placements
from huddle.operators.pulls import latest_pull


def first_leagues(leagues: DataFrame) -> DataFrame:
    """Columns (_league_id, first_league_id): the league's first season, over all links to
    the season before. A link counts if it names a known league of an earlier year."""
    heads = leagues.groupBy(LEAGUE).agg(F.max_by(F.struct("previous_league_id", YEAR), F.struct(TS, WEEK)).alias("h")).select(
        LEAGUE, F.col("h.previous_league_id").alias("before"), F.col(f"h.{YEAR}").alias("year"))
    earlier = heads.select(F.col(LEAGUE).alias("before"), F.col("year").alias("year_before"))
    linked = heads.join(earlier, on="before", how="left").select(
        LEAGUE, F.when(F.col("year_before") < F.col("year"), F.col("before")).otherwise(F.col(LEAGUE)).alias("first_league_id"))
    # Every round doubles the number of links followed; there are fewer links than years.
    years = leagues.select(YEAR).distinct().count()
    for _ in range(max(years - 2, 0).bit_length()):
        storage_root(leagues.sparkSession)
        linked = linked.checkpoint()
        further = linked.select(F.col(LEAGUE).alias("first_league_id"), F.col("first_league_id").alias("further"))
        linked = linked.join(further, on="first_league_id").select(LEAGUE, F.col("further").alias("first_league_id"))
    return linked


def owner_history(leagues: DataFrame, rosters: DataFrame, matchups: DataFrame, brackets: DataFrame) -> DataFrame:
    """Every owner's seasons, games, points and titles over the linked seasons of a league.

    A game counts for whoever owned the roster that week, a title for the owner in the
    league's last pulled week. Unknown scores decide no game and add no points.
    """
    owned = latest_pull(rosters, copies_key=["roster_id"]).where("owner_id is not null").select(*LYWR, "owner_id")
    last = latest_pull(rosters, group=LY, ts=[WEEK, TS], copies_key=["roster_id"]).select(*LYR, "owner_id")
    played = games(latest_pull(matchups, copies_key=["roster_id"])).select(*LYWR, "own", "opp")
    titles = playoff_placements(brackets).where("place = 1").join(last, on=LYR).where("owner_id is not null")

    # A season's sums first, so that the history only shuffles one row per owner and league.
    seasons = owned.join(played, on=LYWR, how="left").groupBy(LEAGUE, "owner_id").agg(
        F.count_if(F.col("own") > F.col("opp")).alias("wins"), F.count_if(F.col("own") < F.col("opp")).alias("losses"),
        F.count_if(F.col("own") == F.col("opp")).alias("ties"), exact_sum("own").alias("points"))
    won = titles.groupBy(LEAGUE, "owner_id").agg(F.count(F.lit(1)).alias("titles"))
    known = seasons.join(won, on=[LEAGUE, "owner_id"], how="left").join(first_leagues(leagues), on=LEAGUE, how="left")
    return known.groupBy(F.coalesce("first_league_id", LEAGUE).alias("first_league_id"), "owner_id").agg(
        F.count(F.lit(1)).alias("seasons"), *[F.sum(c).alias(c) for c in ("wins", "losses", "ties")],
        as_double(F.sum("points").cast(POINTS)).alias("points_for"), F.coalesce(F.sum("titles"), F.lit(0)).cast("long").alias("titles"))


def acquisition_value(transactions: DataFrame, performances: DataFrame) -> DataFrame:
    """Weeks held, weeks started and points of every pickup for its roster, beside the bid.

    A player's week on a roster belongs to the roster's latest pickup of the player up to
    that week, so none counts twice, and players held since the draft count for none.
    Pickups and weeks form one series per roster and player instead of a join by range.
    """
    done = latest_transactions(transactions).where("status = 'complete'")
    bid = F.coalesce("settings.waiver_bid", F.lit(0)).alias("waiver_bid")
    pickups = done.select(*LY, "transaction_id", "type", "leg", "created", bid, F.explode("adds").alias("player_id", "roster_id")).where(
        "roster_id is not null")
    pickup = F.struct("created", "transaction_id", "type", "leg", "waiver_bid")
    key = [*LYR, "player_id"]
    events = pickups.select(*key, F.col("leg").alias("week"), pickup.alias("pickup")).unionByName(
        performances.select(*key, F.col(WEEK).alias("week"), F.lit(True).alias("held"), F.coalesce("is_starter", F.lit(False)).alias("started"),
                            exact("player_points").alias("points")), allowMissingColumns=True)
    # Pickups of a week stand before the week's score, the latest of them last.
    so_far = Window.partitionBy(*key).orderBy("week", F.col("held").isNotNull(), "pickup").rowsBetween(Window.unboundedPreceding, 0)
    owned = events.withColumn("pickup", F.last("pickup", ignorenulls=True).over(so_far)).where("pickup is not null")
    return owned.groupBy(*key, "pickup").agg(
        F.count_if("held").alias("weeks_held"), F.count_if("started").alias("weeks_started"),
        as_double(exact_sum("points", F.col("started"))).alias("started_points")).select(
        "pickup.transaction_id", "player_id", "roster_id", *LY, "pickup.type", "pickup.leg", "pickup.waiver_bid",
        "weeks_held", "weeks_started", "started_points")
