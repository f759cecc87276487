"""Best lineups against brute force over all assignments."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from huddle.operators.optimal import ACCEPTS, best_total, position_bit, slot_limits


def brute_force(slots, players):
    slots = [s for s in slots if s in ACCEPTS]
    best = 0
    for choice in itertools.product([None, *range(len(players))], repeat=len(slots)):
        used = [p for p in choice if p is not None]
        if len(used) == len(set(used)) and all(p is None or players[p][1] in ACCEPTS[s] for s, p in zip(slots, choice)):
            best = max(best, sum(players[p][0] for p in used))
    return best


def test_best_total_matches_brute_force(spark):
    rng = random.Random(7)
    kinds = ["QB", "RB", "WR", "TE", "FLEX", "SUPER_FLEX", "WRRB_FLEX", "REC_FLEX", "BN", "K", "IDP_FLEX", "DL", "DB"]
    cases = []
    for _ in range(300):
        slots = [rng.choice(kinds) for _ in range(rng.randint(0, 5))]
        cases.append((slots, [(rng.randint(1, 3000), rng.choice(["QB", "RB", "WR", "TE", "K", "DL", "DB"])) for _ in range(rng.randint(0, 6))]))
    frame = spark.createDataFrame(cases, "slots array<string>, players array<struct<points:int,position:string>>")
    players = F.transform("players", lambda p: F.struct((p["points"] / 100).cast("decimal(18,2)").alias("points"), position_bit(p["position"]).alias("bit")))
    found = frame.withColumn("limits", slot_limits(F.col("slots"))).select("slots", "players", best_total(players, F.col("limits")).alias("best"))
    for row in found.collect():
        assert round(row["best"] * 100) == brute_force(row["slots"], row["players"]), row


def test_optimal_never_below_started_lineup(spark, data_dir):
    from huddle import jobs

    out = jobs.optimal_lineup_points(spark, f"{data_dir}/sf0.001").cache()
    assert out.count() > 0
    assert out.where("optimal_gap < -0.001").count() == 0


def test_the_plan_has_no_python_stage(spark, data_dir):
    from huddle import jobs

    plan = jobs.optimal_lineup_points(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
