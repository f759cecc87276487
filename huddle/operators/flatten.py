"""Row-wise flattening of the bronze feeds into silver shapes.

Every function here is a pure projection or generator (no shuffle, no state), so it
works on batch and streaming frames alike and runs inside one whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.config import DEFAULT_WEIGHTS

ENVELOPE = ["_league_id", "_matchup_week", "_year", "_ingested_ts"]
PLATFORM_ENVELOPE = ["_year", "_matchup_week", "_ingested_ts"]


def _snapshot_ts(snapshot_ts: dt.datetime | None) -> Column:
    # The processing time is a job parameter so that reruns can reproduce a result;
    # without one the run's start time is used for every row of the run.
    if snapshot_ts is None:
        return F.current_timestamp()
    return F.lit(snapshot_ts).cast("timestamp")


def is_member(array_col: str, value: Column) -> Column:
    """Whether ``value`` is in the array: NULL when the array is NULL, or when it holds
    a NULL and no match (SQL three-valued membership)."""
    return F.array_contains(F.col(array_col), value)


def roster_players(rosters: DataFrame, snapshot_ts: dt.datetime | None = None) -> DataFrame:
    """One row per rostered player of each roster snapshot.

    A NULL or empty ``players`` array gives no rows; duplicates and every pull are kept.
    ``player_nickname`` is the metadata value under ``p_nick_<player_id>``.
    """
    exploded = rosters.select("*", F.explode("players").alias("player_id"))
    return exploded.select(
        "owner_id",
        "roster_id",
        "player_id",
        is_member("starters", F.col("player_id")).alias("is_starter"),
        F.try_element_at("metadata", F.concat(F.lit("p_nick_"), F.col("player_id"))).alias("player_nickname"),
        *ENVELOPE,
        _snapshot_ts(snapshot_ts).alias("_snapshot_ts"),
    )


def _points(whole: str, decimal: str) -> Column:
    # Standings carry points as a whole part and hundredths; NULL if either is missing.
    return F.col(f"settings.{whole}") + F.col(f"settings.{decimal}") / F.lit(100.0)


def roster_standings(rosters: DataFrame) -> DataFrame:
    """Standings of each roster snapshot as typed ``team_*`` columns, one row per row."""
    return rosters.select(
        "owner_id",
        "roster_id",
        F.try_element_at("metadata", F.lit("streak")).alias("team_streak"),
        F.try_element_at("metadata", F.lit("record")).alias("team_record"),
        F.col("settings.wins").alias("team_total_wins"),
        F.col("settings.losses").alias("team_total_losses"),
        F.col("settings.ties").alias("team_total_ties"),
        _points("fpts", "fpts_decimal").alias("team_total_fpts"),
        _points("fpts_against", "fpts_against_decimal").alias("team_total_fpts_against"),
        F.col("settings.total_moves").alias("team_total_moves"),
        F.col("settings.waiver_budget_used").alias("team_waiver_budget_used"),
        F.col("settings.waiver_position").alias("team_waiver_position"),
        *ENVELOPE,
    )


def matchup_facts(matchups: DataFrame, snapshot_ts: dt.datetime | None = None) -> DataFrame:
    """Each matchup row as a fact: matchup, roster, reported team points, envelope."""
    return matchups.select(
        "matchup_id",
        "roster_id",
        F.col("points").alias("matchup_points"),
        *ENVELOPE,
        _snapshot_ts(snapshot_ts).alias("_snapshot_ts"),
    )


def matchup_players(matchups: DataFrame) -> DataFrame:
    """One row per player of each matchup row, with starter flag and points.

    ``player_points`` comes from the ``players_points`` map (NULL when the map lacks the
    player); ``starters_points`` is not used.
    """
    exploded = matchups.select("*", F.explode("players").alias("player_id"))
    return exploded.select(
        "roster_id",
        "matchup_id",
        "player_id",
        F.try_element_at("players_points", F.col("player_id")).alias("player_points"),
        is_member("starters", F.col("player_id")).alias("is_starter"),
        *ENVELOPE,
    )


def team_name(team: Column, owner_name: Column) -> Column:
    """The team name, or ``Team <owner>`` when it is NULL; an empty name stays empty."""
    return F.coalesce(team, F.concat(F.lit("Team "), owner_name))


def clean_users(users: DataFrame) -> DataFrame:
    """League members renamed to owners, with missing team names filled."""
    return users.select(
        F.col("user_id").alias("owner_id"),
        F.col("display_name").alias("owner_name"),
        "is_bot",
        F.col("is_owner").alias("is_commissioner"),
        team_name(F.col("metadata.team_name"), F.col("display_name")).alias("team_name"),
        *ENVELOPE,
    )


def player_profile(players: DataFrame, rookie_years_exp: int = DEFAULT_WEIGHTS.rookie_years_exp) -> DataFrame:
    """Catalogue rows conformed into player profiles, one row per row."""
    return players.select(
        "player_id",
        "_year",
        "_matchup_week",
        "_ingested_ts",
        F.coalesce("full_name", "last_name").alias("player_name"),
        F.col("position").alias("player_position"),
        F.col("team").alias("nfl_team"),
        "years_exp",
        "injury_status",
        F.concat_ws(" ", "injury_body_part", "injury_notes").alias("injury_notes"),
        "college",
        F.coalesce(F.col("years_exp") == F.lit(rookie_years_exp), F.lit(False)).alias("is_rookie"),
    )


PICK_METADATA = ["first_name", "last_name", "player_id", "position", "team", "status",
                 "injury_status", "number", "years_exp", "news_updated", "sport", "team_abbr",
                 "team_changed_at"]


def draft_pick_facts(picks: DataFrame) -> DataFrame:
    """Draft picks with every player detail lifted out of ``metadata``.

    ``player_id`` is the one inside ``metadata``, not the top-level column. Values stay
    text as landed.
    """
    return picks.select(
        "draft_id",
        "draft_slot",
        "is_keeper",
        *[F.col(f"metadata.{c}").alias(c) for c in PICK_METADATA],
        "pick_no",
        "picked_by",
        "reactions",
        "roster_id",
        "round",
        "_year",
        "_league_id",
        "_matchup_week",
        "_ingested_ts",
    )


def draft_board(picks: DataFrame) -> DataFrame:
    """Every pick with the player's name, injury status, team and position as landed."""
    return picks.select(
        "draft_id", "pick_no", "round", "draft_slot", "roster_id", "picked_by", "player_id",
        F.col("metadata.first_name").alias("first_name"),
        F.col("metadata.last_name").alias("last_name"),
        F.col("metadata.injury_status").alias("injury_status"),
        F.col("metadata.team").alias("team"),
        F.col("metadata.position").alias("position"),
        "_year", "_league_id", "_matchup_week", "_ingested_ts",
    )
