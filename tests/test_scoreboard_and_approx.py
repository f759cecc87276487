"""Live scoreboard over batches in any order; approximate answers within their bounds;
recap header lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from huddle.sources.schemas import DDL
from huddle.sources.tables import read_feed
from huddle.streaming import scoreboard
from huddle.streaming.ingest import read_stream
from tests.helpers import assert_same_rows

KEYS = ["_league_id", "_year", "_matchup_week", "roster_id"]


def test_scoreboard_stream_equals_batch(spark, data_dir, scratch_dir):
    matchups = read_feed(spark, f"{data_dir}/odd", "matchups")
    landing = os.path.join(scratch_dir, "landing")
    newest_first = [matchups.where(F.col("_matchup_week") > 10), matchups.where(F.col("_matchup_week") <= 10),
                    matchups.where(F.col("_matchup_week") == 3)]  # the last batch replays rows
    changelog, cp = f"{scratch_dir}/changelog", f"{scratch_dir}/cp"
    for part in newest_first:
        part.write.mode("append").parquet(landing)
        scoreboard.run_scoreboard(read_stream(spark, landing, DDL["matchups"]), changelog, cp)
    got = scoreboard.current_scoreboard(spark, changelog).toPandas()
    expected = scoreboard.scoreboard_state(matchups).select(*scoreboard.SCOREBOARD_COLUMNS).toPandas()
    assert_same_rows(got, expected, KEYS)


def test_recap_headers(spark):
    from huddle.plans.reports import recap_lines

    rows = [("L", 2024, 1, 1, 1, None, "A", "o1", "Win", "Lucky Win"), ("L", 2024, 2, 1, 2, 3, "A", "o1", "Loss", "Unlucky Loss"),
            ("L", 2024, 3, 1, 3, -1, "A", "o1", "Draw", "High Scoring Draw"), ("L", 2024, 4, 1, 3, 0, None, None, None, None)]
    df = spark.createDataFrame(rows, "_league_id string, _year int, _matchup_week int, roster_id int, power_rank int, "
                                     "power_rank_change int, team_name string, owner_name string, matchup_outcome string, "
                                     "matchup_outcome_type string")
    for c, t in [("matchup_points", "double"), ("opponent_starter_points", "double"), ("opponent_team_name", "string"),
                 ("team_streak", "string"), ("team_total_wins", "int"), ("team_total_losses", "int"),
                 ("team_total_ties", "int"), ("couldve_won_with_missed_bench_points", "boolean")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    df = df.withColumn("highest_scoring_players", F.lit(None).cast(
        "array<struct<highest_scoring_player_name:string,highest_scoring_player_points:double>>"))
    df = df.withColumn("bench_better_than_starters", F.lit(None).cast(
        "array<struct<benched_player_name:string,benched_player_points:double,starter_player_name:string,"
        "starter_player_points:double,point_opportunity_cost:double>>"))
    out = {r["_matchup_week"]: r for r in recap_lines(df).collect()}
    assert out[1]["header_line"] == "1. A"
    assert out[2]["header_line"] == "2. A (▲+3)"
    assert out[3]["header_line"] == "3. A (▼-1)"
    assert out[4]["header_line"] == "3.  (■+0)"
    assert out[2]["outcome_type_line"] == "Unlucky Loss" and out[2]["owner_line"] == "o1"
    assert all(r["recap"].count("\n") == 7 for r in out.values())
