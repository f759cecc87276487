"""Playoff odds against playing out every combination of the open games."""

from __future__ import annotations

import itertools

from huddle import jobs
from huddle.operators.odds import season_odds

# A made-up season: every roster meets every other one; roster 4's second score is unknown.
ROUNDS = {1: [(1, 2), (3, 4)], 2: [(1, 3), (2, 4)], 3: [(1, 4), (2, 3)]}
POINTS = {1: {1: 9000, 2: 8000, 3: 7000, 4: 7000}, 2: {1: 9500, 2: 9900, 3: 9600, 4: None}, 3: {1: 100, 2: 200, 3: 300, 4: 400}}
SCORES = {1: {1: 0.6, 2: 0.3, 3: 0.0, 4: 0.0}, 2: {1: 0.5, 2: 0.4, 3: None}}


def all_outcomes(week, places):
    wins, points = dict.fromkeys(range(1, 5), 0.0), dict.fromkeys(range(1, 5), 0)
    strength = {r: next((SCORES[w][r] or 0 for w in range(week, 0, -1) if r in SCORES.get(w, {})), 0) for r in wins}
    for w in range(1, week + 1):
        for pair in ROUNDS[w]:
            for own, other in (pair, pair[::-1]):
                x, y = POINTS[w][own], POINTS[w][other]
                points[own] += x or 0
                if x is not None and y is not None:
                    wins[own] += 1 if x > y else 0.5 if x == y else 0
    odds = dict.fromkeys(wins, 0.0)
    still_open = [pair for w in range(week + 1, 4) for pair in ROUNDS[w]]
    for sides in itertools.product((0, 1), repeat=len(still_open)):
        chance, final = 1.0, dict(wins)
        for pair, side in zip(still_open, sides):
            both = strength[pair[0]] + strength[pair[1]]
            chance *= strength[pair[side]] / both if both else 0.5
            final[pair[side]] += 1
        for r in sorted(final, key=lambda r: (-final[r], -points[r], r))[:places]:
            odds[r] += chance
    return {r: (wins[r], points[r] / 100, odds[r]) for r in wins}


def test_odds_are_close_to_all_combinations():
    played = [{"_matchup_week": w, "roster_id": own, "matchup_id": m, "own": POINTS[w][own], "opp": POINTS[w][other]}
              for w, pairs in ROUNDS.items() for m, pair in enumerate(pairs) for own, other in (pair, pair[::-1])]
    scores = [{"_matchup_week": w, "roster_id": r, "score": s} for w, of in SCORES.items() for r, s in of.items()]
    for places in (0, 1, 2, 3, 9):
        found = season_odds(played, scores, places, seed=1)
        assert len(found) == 12
        for week in ROUNDS:
            expected = all_outcomes(week, places)
            for row in (f for f in found if f["_matchup_week"] == week):
                wins, points, odds = expected[row["roster_id"]]
                assert (row["wins"], row["points_for"]) == (wins, points)
                assert abs(row["playoff_odds"] - odds) < (0.03 if week < 3 else 1e-12)


def test_places_are_shared_out_in_every_week(spark, data_dir):
    odds = jobs.playoff_odds(spark, f"{data_dir}/odd").toPandas()
    assert len(odds) and not odds.duplicated(["_league_id", "_year", "_matchup_week", "roster_id"]).any()
    places = odds.groupby(["_league_id", "_year", "_matchup_week"]).playoff_odds.sum()
    assert (places.groupby(level=0).max() - places.groupby(level=0).min() < 1e-9).all()
    last = odds[odds._matchup_week == odds.groupby(["_league_id", "_year"])._matchup_week.transform("max")]
    assert last.playoff_odds.isin([0.0, 1.0]).all()
