"""Leaderboard parameters and recaps of rows with missing values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from huddle import jobs
from huddle.plans import reports
from huddle.sources.tables import read_feed


def test_leaderboard_applies_each_parameter(spark, data_dir):
    d = f"{data_dir}/odd"
    gold = jobs.power_ranks(spark, d).cache()
    key = ["_league_id", "_year", "_matchup_week"]
    some = gold.select(*key).orderBy(F.desc("_league_id"), *key[1:]).first()

    def expected(where):
        rows = gold.where(where)
        league = rows.agg(F.min("_league_id")).first()[0]
        last = rows.where(F.col("_league_id") == league).agg(F.max(F.struct("_year", "_matchup_week"))).first()[0]
        return rows.where((F.col("_league_id") == league) & (F.col("_year") == last[0]) & (F.col("_matchup_week") == last[1]))

    for given, where in (({}, F.lit(True)), ({"league_id": some[0]}, F.col("_league_id") == some[0]), ({"year": 2023}, F.col("_year") == 2023),
                         ({"week": 5}, F.col("_matchup_week") == 5)):
        found = reports.leaderboard(gold, **given).collect()
        assert [(r["power_rank"], r["roster_id"]) for r in found] == sorted((r["power_rank"], r["roster_id"]) for r in expected(where).collect())
    assert jobs.leaderboard(spark, d, *some).count() == gold.where(expected_week(some)).count() > 0
    assert reports.leaderboard(gold, league_id="no-such-league").count() == 0
    assert reports.leaderboard(gold, some[0], some[1], 99).count() == 0


def expected_week(some):
    return (F.col("_league_id") == some[0]) & (F.col("_year") == some[1]) & (F.col("_matchup_week") == some[2])


def test_recaps_show_a_dash_for_missing_numbers(spark, data_dir):
    recaps = jobs.weekly_recap(spark, f"{data_dir}/odd").cache()
    assert recaps.where("recap is null or recap rlike '\\\\bnu(ll)?\\\\b'").count() == 0
    assert recaps.where("matchup_line like '% vs no opponent: % to -'").count() > 0


def test_leaderboard_is_a_lookup_until_a_feed_changes(spark, data_dir, scratch_dir, monkeypatch):
    d = f"{scratch_dir}/landed"
    for feed in jobs.RANKED_FEEDS:
        read_feed(spark, f"{data_dir}/sf0.001", feed).where("_matchup_week <= 2").write.parquet(f"{d}/{feed}.parquet")
    ranks = jobs.power_ranks(spark, d)
    some = ranks.orderBy("_league_id", "_year", "_matchup_week").select("_league_id", "_year", "_matchup_week").first()
    expected = ranks.where(expected_week(some)).count()

    def computed(*args):
        raise AssertionError("the ranks were computed again")

    with monkeypatch.context() as without:
        without.setattr(jobs, "_gold", computed)
        board = jobs.leaderboard(spark, d, *some)
        assert board.count() == expected > 0
        plan = board._jdf.queryExecution().executedPlan().toString()
        assert f"EqualTo(_league_id,{some[0]})" in plan  # skips the row groups of other leagues
    read_feed(spark, f"{data_dir}/sf0.001", "rosters").where("_matchup_week = 3").write.mode("append").parquet(f"{d}/rosters.parquet")
    monkeypatch.setattr(jobs, "_gold", computed)
    with pytest.raises(AssertionError, match="computed again"):
        jobs.leaderboard(spark, d, *some)
