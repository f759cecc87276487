"""Edge rules of the flattening operators, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from huddle.operators import flatten
from tests.frames import feed_frame

ENV = {"_year": 2024, "_league_id": "L", "_matchup_week": 3, "_ingested_ts": dt.datetime(2024, 9, 20, 10)}


def test_standings_points_and_nulls(spark):
    rosters = feed_frame(spark, "rosters", [
        {"roster_id": 1, "league_id": "L", "metadata": {"streak": "2W"},
         "settings": {"fpts": 101, "fpts_decimal": 5, "fpts_against": 90, "fpts_against_decimal": None}, **ENV},
        {"roster_id": 2, "league_id": "L", "settings": None, **ENV}])
    out = {r["roster_id"]: r for r in flatten.roster_standings(rosters).collect()}
    assert out[1]["team_total_fpts"] == pytest.approx(101.05)
    assert out[1]["team_total_fpts_against"] is None
    assert out[1]["team_streak"] == "2W" and out[1]["team_record"] is None
    assert out[2]["team_total_wins"] is None and out[2]["team_total_fpts"] is None


def test_team_names(spark):
    users = feed_frame(spark, "league_users", [
        {"user_id": "a", "display_name": "Ann", "league_id": "L", "metadata": {"team_name": None}, **ENV},
        {"user_id": "b", "display_name": "Bo", "league_id": "L", "metadata": {"team_name": ""}, **ENV},
        {"user_id": "c", "display_name": None, "league_id": "L", "metadata": None, **ENV}])
    out = {r["owner_id"]: r["team_name"] for r in flatten.clean_users(users).collect()}
    assert out == {"a": "Team Ann", "b": "", "c": None}


def test_matchup_players_membership_and_missing_points(spark):
    matchups = feed_frame(spark, "matchups", [
        {"roster_id": 1, "matchup_id": 1, "players": ["p1", "p2", "p3"], "starters": ["p1", None],
         "players_points": {"p1": 10.5, "p2": 3.0}, **ENV},
        {"roster_id": 2, "matchup_id": 1, "players": ["q1"], "starters": None, "players_points": {}, **ENV},
        {"roster_id": 3, "matchup_id": None, "players": [], "starters": [], **ENV}])
    out = {r["player_id"]: r for r in flatten.matchup_players(matchups).collect()}
    assert set(out) == {"p1", "p2", "p3", "q1"}
    assert out["p1"]["is_starter"] is True and out["p1"]["player_points"] == 10.5
    # A starters list holding a NULL and no match gives an unknown flag.
    assert out["p2"]["is_starter"] is None and out["p3"]["player_points"] is None
    assert out["q1"]["is_starter"] is None


def test_player_profile_rules(spark):
    players = feed_frame(spark, "players", [
        {"player_id": "1", "full_name": None, "last_name": "Smith", "years_exp": 1,
         "injury_body_part": "Knee", "injury_notes": None, "_year": 2024, "_matchup_week": 3,
         "_ingested_ts": ENV["_ingested_ts"]},
        {"player_id": "2", "full_name": "A B", "years_exp": None, "_year": 2024, "_matchup_week": 3,
         "_ingested_ts": ENV["_ingested_ts"]}])
    out = {r["player_id"]: r for r in flatten.player_profile(players).collect()}
    assert out["1"]["player_name"] == "Smith" and out["1"]["is_rookie"] is True
    assert out["1"]["injury_notes"] == "Knee"
    assert out["2"]["is_rookie"] is False and out["2"]["injury_notes"] == ""
