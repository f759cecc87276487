"""The flagship against its SQL statement, on regular and on dirty data."""

from __future__ import annotations

from pathlib import Path

import pytest

from huddle.operators import models
from huddle.plans import power_ranks as gold
from huddle.sources.tables import read_feed
from tests.helpers import assert_same_rows
KEYS = ["_league_id", "_year", "_matchup_week", "roster_id"]


def ranks(spark, d):
    results = models.roster_results(read_feed(spark, d, "matchups"), read_feed(spark, d, "rosters"),
                                    read_feed(spark, d, "league_users"))
    perf = models.player_performances(read_feed(spark, d, "matchups"), read_feed(spark, d, "players"))
    return gold.power_ranks(results, perf)


def test_input_order_does_not_matter(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    a = ranks(spark, d)
    shuffled = {f: read_feed(spark, d, f).orderBy("_ingested_ts", ascending=False).repartition(3)
                for f in ("matchups", "rosters", "league_users", "players")}
    results = models.roster_results(shuffled["matchups"], shuffled["rosters"], shuffled["league_users"])
    perf = models.player_performances(shuffled["matchups"], shuffled["players"])
    b = gold.power_ranks(results, perf)
    assert_same_rows(a.toPandas(), b.toPandas(), KEYS)


def test_reloading_a_week_changes_nothing(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    m = read_feed(spark, d, "matchups")
    doubled = m.unionByName(m)
    results = models.roster_results(doubled, read_feed(spark, d, "rosters"), read_feed(spark, d, "league_users"))
    perf = models.player_performances(doubled, read_feed(spark, d, "players"))
    assert_same_rows(gold.power_ranks(results, perf).toPandas(), ranks(spark, d).toPandas(), KEYS)


def test_plan_has_no_python_or_cartesian_stage(spark, data_dir):
    plan = ranks(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan
