"""Title odds against playing out every combination of results; paths through odd brackets."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from huddle import jobs
from huddle.operators.playoffs import bracket_paths, title_chances
from tests.frames import feed_frame


def match(r, m, t1=None, t2=None, t1_from=None, t2_from=None, p=None, w=None, l=None):
    def link(x):
        return None if x is None else {"w": None, "l": None} | x
    return {"r": r, "m": m, "t1": t1, "t2": t2, "t1_from": link(t1_from), "t2_from": link(t2_from), "p": p, "w": w, "l": l}


BYES = [match(1, 1, 3, 6), match(1, 2, 4, 5), match(2, 3, 1, None, None, {"w": 2}), match(2, 4, 2, None, None, {"w": 1}),
        match(2, 5, None, None, {"l": 1}, {"l": 2}, p=5), match(3, 6, None, None, {"w": 3}, {"w": 4}, p=1)]
# The loser of the first match can still win the title.
SECOND_CHANCE = [match(1, 1, 1, 2), match(1, 2, 3, 4), match(2, 3, None, None, {"l": 1}, {"w": 2}),
                 match(3, 4, None, None, {"w": 1}, {"w": 3}, p=1)]


def all_outcomes(matches, strength):
    chances = {}
    for sides in itertools.product((0, 1), repeat=len(matches)):
        chance, done = 1.0, {}
        for x, side in zip(matches, sides):
            teams = []
            for slot in ("t1", "t2"):
                link = x[f"{slot}_from"]
                teams.append(x[slot] if link is None else next(done[k, end] for end, k in link.items() if k is not None))
            a, b = (strength.get(t, 0) for t in teams)
            first = a / (a + b) if a + b else 0.5
            chance *= (first, 1 - first)[side]
            done[x["m"], "w"], done[x["m"], "l"] = teams[side], teams[1 - side]
            if x["p"] == 1:
                champion = teams[side]
        chances[champion] = chances.get(champion, 0) + chance
    return chances


@pytest.mark.parametrize("matches", [BYES, SECOND_CHANCE])
@pytest.mark.parametrize("strength", [{}, {1: 0.9, 2: 0.4, 3: 0.7, 4: 0.1, 5: 0.3}])
def test_title_chances_equal_playing_out_every_result(matches, strength):
    found = title_chances(matches, strength)
    assert found == pytest.approx(all_outcomes(matches, strength) | {k: 0 for k in found if found[k] == 0})
    assert sum(found.values()) == pytest.approx(1)


@pytest.mark.parametrize("broken", [
    [match(1, 1, 1, None, p=1)],  # an empty entry
    [match(1, 1, 1, 2), match(2, 2, 1, None, None, {"w": 1}, p=1)],  # a roster entering twice
    [match(1, 1, 1, 2, p=1), match(1, 2, 3, None, None, {"w": 1})],  # a link within the round
    [match(2, 1, 1, None, None, {"w": 9}, p=1)],  # a link to no match
    [match(1, 1, 1, 2)], [match(1, 1, 1, 2, p=1), match(1, 2, 3, 4, p=1)]])
def test_broken_brackets_have_no_odds(broken):
    assert title_chances(broken, {1: 1.0}) == {}


def test_odds_of_every_league_sum_to_one(spark, data_dir):
    sums = jobs.title_odds(spark, f"{data_dir}/odd").groupBy("_league_id", "_year").agg(F.sum("title_odds").alias("s")).collect()
    assert sums and all(r["s"] == pytest.approx(1) for r in sums)


def test_paths_follow_links_and_not_the_named_teams(spark):
    import datetime as dt
    rows = [match(1, 1, 1, 2, w=1, l=2), match(1, 2, 3, 3, w=3), match(2, 3, 9, 8, {"w": 1, "l": 1}, {"l": 2}, p=1, w=2, l=1)]
    envelope = {"bracket": "winners", "_year": 2024, "_league_id": "a", "_matchup_week": 16, "_ingested_ts": dt.datetime(2024, 12, 20)}
    for r in rows:  # the named teams of the last match are made up for the test
        r["t1_from"], r["t2_from"] = (tuple(x.values()) if x else None for x in (r["t1_from"], r["t2_from"]))
    frame = feed_frame(spark, "playoff_brackets", [r | envelope for r in rows + rows[:1]])
    found = sorted(tuple(r)[3:] for r in bracket_paths(frame).collect())
    assert found == [(1, 1, 1, 1, None, 2, "won", None), (1, 2, 2, 3, 1, 8, "lost", 2), (2, 1, 1, 1, None, 1, "lost", None),
                     (2, 2, 2, 3, 1, 8, "won", 1), (3, 1, 1, 2, None, 3, "won", None)]
