"""Each roster's chance to reach the playoffs, week by week.

A league season has at most a few hundred games, so one row holds it whole. Its open games
are drawn at random many times; the generator starts from the league and week, so a task
that runs again gives the same odds.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.config import LEAGUE, LY, TS, WEEK, YEAR
from huddle.functions import ship_by_value
from huddle.operators.analytics import games
from huddle.operators.pulls import latest_pull

ship_by_value(__name__)

DRAWS = 4000  # seasons played out; odds are then off by 0.008 at one standard deviation, or less


def chances(half_wins: np.ndarray, cents: np.ndarray, strength: np.ndarray, pairs: np.ndarray, places: int, seed: int,
            draws: int = DRAWS) -> np.ndarray:
    """Share of drawn seasons in which each roster ends among the first ``places``.

    Rosters come in order of their ids. ``pairs`` holds the two rosters of every open game;
    a beats b with chance a / (a + b) of their strengths, or one half if both are 0. Equal
    wins are ordered by points so far, then by id.
    """
    size = len(half_wins)
    total = half_wins[None, :].astype(np.int64)
    if len(pairs):
        a, b = strength[pairs[:, 0]], strength[pairs[:, 1]]
        a_wins = np.divide(a, a + b, out=np.full(len(pairs), 0.5), where=a + b > 0)
        won = np.random.default_rng(seed).random((draws, len(pairs))) < a_wins
        first, second = np.eye(size)[pairs[:, 0]], np.eye(size)[pairs[:, 1]]
        total = total + 2 * (won @ first + ~won @ second).astype(np.int64)
    behind = np.empty(size, np.int64)
    behind[np.lexsort((np.arange(size), -cents))] = np.arange(size)
    ahead = np.argsort(behind - total * size, axis=1)[:, :max(places, 0)]
    return np.bincount(ahead.ravel(), minlength=size) / len(total)


def season_odds(played: list[dict], scores: list[dict], places: int, seed: int) -> list[dict]:
    """One row per week with games and roster of a league season."""
    rosters = sorted({g["roster_id"] for g in played})
    at = {roster: i for i, roster in enumerate(rosters)}
    half_wins, cents, strength = (np.zeros(len(rosters), t) for t in (np.int64, np.int64, float))
    of_week, meetings = defaultdict(list), defaultdict(list)
    for g in played:
        of_week[g[WEEK]].append(g)
        meetings[g[WEEK], g["matchup_id"]].append(at[g["roster_id"]])
    scores = sorted((s for s in scores if s["roster_id"] in at), key=lambda s: s[WEEK], reverse=True)
    found = []
    for week in sorted(of_week):
        for g in of_week[week]:
            i, own, other = at[g["roster_id"]], g["own"], g["opp"]
            cents[i] += own or 0
            if own is not None and other is not None:
                half_wins[i] += 2 * (own > other) + (own == other)
        while scores and scores[-1][WEEK] <= week:
            latest = scores.pop()
            strength[at[latest["roster_id"]]] = latest["score"] or 0.0
        pairs = np.array([sorted(pair) for (w, _), pair in sorted(meetings.items()) if w > week], np.int64)
        odds = chances(half_wins, cents, strength, pairs, places, seed + week)
        found += [{WEEK: week, "roster_id": r, "wins": half_wins[i] / 2, "points_for": cents[i] / 100, "playoff_odds": odds[i]}
                  for r, i in at.items()]
    return found


def playoff_odds(matchups: DataFrame, leagues: DataFrame, ranks: DataFrame) -> DataFrame:
    """After every regular-season week, each roster's wins, points and chance of the playoffs.

    Games after the week are open, whatever is known of them; they are drawn by the smoothed
    power scores the rosters had by then. Unknown points decide no game and add nothing.
    Leagues without a known playoff start or number of playoff teams have no rows.
    """
    newest = F.max_by(F.struct(F.col("settings.playoff_week_start").alias("start"), F.col("settings.playoff_teams").alias("places")),
                      F.struct(TS, WEEK))
    settings = leagues.groupBy(LEAGUE).agg(newest.alias("s")).select(LEAGUE, "s.*").where("start is not null and places is not null")
    in_cents = lambda name: (F.col(name) * 100).cast("long").alias(name)
    played = (games(latest_pull(matchups, copies_key=["roster_id"])).where(F.col(WEEK) >= 1)
              .join(settings, on=LEAGUE).where(F.col(WEEK) < F.col("start")))
    seasons = played.groupBy(*LY, "places").agg(
        F.collect_list(F.struct(WEEK, "roster_id", "matchup_id", in_cents("own"), in_cents("opp"))).alias("played"))
    scores = ranks.groupBy(*LY).agg(F.collect_list(F.struct(WEEK, "roster_id", F.col("power_rank_score").alias("score"))).alias("scores"))
    fields = pa.schema([(LEAGUE, pa.string()), (YEAR, pa.int32()), (WEEK, pa.int32()), ("roster_id", pa.int32()),
                        ("wins", pa.float64()), ("points_for", pa.float64()), ("playoff_odds", pa.float64())])

    def play(batches):
        for batch in batches:
            for row in batch.to_pylist():
                seed = zlib.crc32(f"{row[LEAGUE]} {row[YEAR]}".encode())
                found = season_odds(row["played"], row["scores"] or [], row["places"], seed)
                yield pa.RecordBatch.from_pylist([{LEAGUE: row[LEAGUE], YEAR: row[YEAR]} | f for f in found], fields)

    schema = f"{LEAGUE} string, {YEAR} int, {WEEK} int, roster_id int, wins double, points_for double, playoff_odds double"
    return seasons.join(scores, on=LY, how="left").select(*LY, "places", "played", "scores").mapInArrow(play, schema)
