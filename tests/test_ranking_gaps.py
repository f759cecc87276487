"""Every roster-week is ranked or has a reason why it is not."""

from __future__ import annotations

import datetime as dt

from huddle import jobs
from huddle.config import LYWR
from huddle.operators.schedules import schedule_swaps
from tests.frames import feed_frame


def test_ranked_weeks_and_gaps_share_nothing_and_leave_nothing_out(spark, data_dir):
    d = f"{data_dir}/odd"
    keys = lambda df: {tuple(r) for r in df.select(*LYWR).collect()}
    ranked, gaps = keys(jobs.power_ranks(spark, d)), keys(jobs.ranking_gaps(spark, d))
    scored = keys(jobs.latest_pull_per_week(spark, d))
    assert ranked and gaps and not ranked & gaps
    assert scored <= ranked | gaps


def test_a_schedule_swapped_with_the_opponent_turns_the_game_around(spark):
    # One made-up week: 1 beats 2, 3 has no points yet, 5 has no game.
    points = {1: (1, 90.0), 2: (1, 80.0), 3: (2, None), 4: (2, 85.0), 5: (None, 99.0)}
    rows = [{"_league_id": "A", "_year": 2024, "_matchup_week": 1, "roster_id": r, "matchup_id": m, "points": p} for r, (m, p) in points.items()]
    leagues = feed_frame(spark, "leagues", [])
    matchups = feed_frame(spark, "matchups", [r | {"_ingested_ts": dt.datetime(2024, 9, 10)} for r in rows])
    found = {(r["roster_id"], r["schedule_roster_id"]): (r["wins"], r["losses"], r["ties"]) for r in schedule_swaps(matchups, leagues).collect()}
    assert len(found) == 16
    assert found[1, 1] == found[1, 2] == (1, 0, 0) and found[2, 1] == found[2, 2] == (0, 1, 0)
    assert found[4, 1] == (1, 0, 0) and found[4, 2] == (0, 1, 0)
    assert found[1, 3] == (1, 0, 0) and found[1, 4] == found[3, 1] == found[4, 4] == (0, 0, 0)
