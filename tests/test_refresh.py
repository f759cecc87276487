"""The weekly refresh: incremental runs end equal to one full run over all rows."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from huddle.operators import models
from huddle.plans import power_ranks as gold
from huddle.plans.refresh import BRONZE_FEEDS, weekly_refresh
from huddle.sources.tables import read_feed
from tests.helpers import assert_same_rows

KEYS = ["_league_id", "_year", "_matchup_week", "roster_id"]


def test_refresh_in_steps_equals_full(spark, data_dir, scratch_dir):
    d = f"{data_dir}/sf0.001"
    landing = {feed: os.path.join(scratch_dir, "landing", feed) for feed in BRONZE_FEEDS}
    late = (F.col("_matchup_week") >= 9) | (F.col("_matchup_week") == 4)
    for feed in BRONZE_FEEDS:
        read_feed(spark, d, feed).where(~late).write.mode("append").parquet(landing[feed])
    root = os.path.join(scratch_dir, "refresh")
    first = weekly_refresh(spark, landing, root)
    assert first.count() > 0
    for feed in BRONZE_FEEDS:
        read_feed(spark, d, feed).where(late).write.mode("append").parquet(landing[feed])
    after = weekly_refresh(spark, landing, root).toPandas()
    results = models.roster_results(read_feed(spark, d, "matchups"), read_feed(spark, d, "rosters"),
                                    read_feed(spark, d, "league_users"))
    perf = models.player_performances(read_feed(spark, d, "matchups"), read_feed(spark, d, "players"))
    expected = gold.power_ranks(results, perf).toPandas()
    assert_same_rows(after, expected, KEYS)
    # A run with nothing new changes nothing.
    again = weekly_refresh(spark, landing, root).toPandas()
    assert_same_rows(again, expected, KEYS)


def test_refresh_after_a_corrected_repull_equals_full(spark, data_dir, scratch_dir):
    d = f"{data_dir}/sf0.001"
    landing = {feed: os.path.join(scratch_dir, "landing", feed) for feed in BRONZE_FEEDS}
    for feed in BRONZE_FEEDS:
        read_feed(spark, d, feed).write.mode("append").parquet(landing[feed])
    root = os.path.join(scratch_dir, "refresh")
    weekly_refresh(spark, landing, root)
    # A later pull of one league's week 5 with every player's points raised by 1.5 (made up
    # for the test): the week and the rest of that league's season must be reranked.
    matchups = read_feed(spark, d, "matchups")
    league = matchups.where("_matchup_week = 5").agg(F.min("_league_id")).first()[0]
    week = matchups.where((F.col("_league_id") == league) & (F.col("_matchup_week") == 5))
    newest = week.agg(F.max("_ingested_ts")).first()[0]
    corrected = (week.where(F.col("_ingested_ts") == newest)
                 .withColumn("players_points", F.transform_values("players_points", lambda k, v: v + F.lit(1.5)))
                 .withColumn("points", F.col("points") + F.lit(15.0))
                 .withColumn("_ingested_ts", F.col("_ingested_ts") + F.expr("INTERVAL 1 DAY")))
    corrected.write.mode("append").parquet(landing["matchups"])
    after = weekly_refresh(spark, landing, root).toPandas()
    all_matchups = matchups.unionByName(corrected)
    results = models.roster_results(all_matchups, read_feed(spark, d, "rosters"), read_feed(spark, d, "league_users"))
    perf = models.player_performances(all_matchups, read_feed(spark, d, "players"))
    expected = gold.power_ranks(results, perf).toPandas()
    assert_same_rows(after, expected, KEYS)
    changed = expected[(expected["_league_id"] == league) & (expected["_matchup_week"] == 5)]
    assert len(changed) > 0


TABLES = ["tables/roster_results", "tables/player_performances", "tables/draft_results",
          "history/players_dim", "history/rosters_dim", "history/matchup_players_dim", "history/users_dim"]
