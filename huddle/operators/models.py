"""Silver models: the joins that turn flattened feeds into analysable facts.

Each model counts only the latest pull of every league-week of each feed it reads (see
``huddle.operators.pulls``), so a re-pulled week never doubles a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.config import DEFAULT_WEIGHTS, LEAGUE, LYW, TS, WEEK, YEAR
from huddle.operators import flatten
from huddle.operators.pulls import latest_pull

RESULT_COLUMNS = [
    "matchup_id", "roster_id", "owner_id", "owner_name", "is_commissioner", "team_name",
    "matchup_points", "team_streak", "team_record", "team_total_wins", "team_total_losses",
    "team_total_ties", "team_total_fpts", "team_total_fpts_against", "team_waiver_budget_used",
    "team_waiver_position", "_league_id", "_matchup_week", "_year", "_ingested_ts",
]

PERFORMANCE_COLUMNS = [
    "roster_id", "matchup_id", "player_id", "player_name", "player_position", "nfl_team",
    "player_points", "is_starter", "years_exp", "is_rookie", "injury_status", "injury_notes",
    "college", "_league_id", "_matchup_week", "_year", "_ingested_ts",
]

PLAYER_ATTRIBUTES = ["player_id", "player_name", "player_position", "nfl_team", "player_points",
                     "is_starter", "years_exp", "is_rookie", "injury_status", "injury_notes",
                     "college"]

LINEUP_COLUMNS = RESULT_COLUMNS + PLAYER_ATTRIBUTES


def counting_matchups(matchups: DataFrame) -> DataFrame:
    """The latest pull of each league-week of matchups, one row per roster."""
    return latest_pull(matchups, copies_key=["roster_id"])


def counting_rosters(rosters: DataFrame) -> DataFrame:
    """The latest pull of each league-week of rosters, one row per roster."""
    return latest_pull(rosters, copies_key=["roster_id"])


def counting_users(users: DataFrame) -> DataFrame:
    """The latest pull of each league-week of league members, one row per member."""
    return latest_pull(users, copies_key=["user_id"])


def weekly_catalogue(players: DataFrame) -> DataFrame:
    """The newest catalogue pull of each season week, one row per player."""
    return latest_pull(players, group=[YEAR, WEEK], copies_key=["player_id"])


def roster_results(matchups: DataFrame, rosters: DataFrame, users: DataFrame) -> DataFrame:
    """Each roster's weekly score with its owner, team name and reported standings.

    Matchups inner-join the roster row of the same league-week (for the owner and the
    standings), then the member row of that owner in the same league-week's members
    pull. Ownerless rosters and owners missing from the pull drop; a NULL matchup id
    stays. The envelope is the matchups pull's.
    """
    facts = counting_matchups(matchups).select(
        *LYW, "roster_id", "matchup_id", F.col("points").alias("matchup_points"), TS)
    standings = flatten.roster_standings(counting_rosters(rosters)).drop(TS, "team_total_moves")
    owners = flatten.clean_users(counting_users(users)).select(
        *LYW, "owner_id", "owner_name", "is_commissioner", "team_name")
    joined = (facts.join(standings, on=LYW + ["roster_id"], how="inner")
              .join(owners, on=LYW + ["owner_id"], how="inner"))
    return joined.select(*RESULT_COLUMNS)


def player_performances(matchups: DataFrame, players: DataFrame,
                        rookie_years_exp: int = DEFAULT_WEIGHTS.rookie_years_exp) -> DataFrame:
    """Each player's weekly score in each league with that week's catalogue attributes.

    One row per (roster, player) of the counting matchups pull, inner-joined on
    (year, week, player) to the newest catalogue pull of that week. The catalogue does
    not grow with the number of leagues, so at runtime it is normally broadcast.
    """
    rows = counting_matchups(matchups).select(
        *LYW, TS, "roster_id", "matchup_id", "starters", "players_points",
        F.explode(F.array_distinct("players")).alias("player_id"))
    scored = rows.select(
        *LYW, TS, "roster_id", "matchup_id", "player_id",
        F.try_element_at("players_points", F.col("player_id")).alias("player_points"),
        flatten.is_member("starters", F.col("player_id")).alias("is_starter"))
    profile = flatten.player_profile(weekly_catalogue(players), rookie_years_exp).drop(TS)
    joined = scored.join(profile, on=[YEAR, WEEK, "player_id"], how="inner")
    return joined.select(*PERFORMANCE_COLUMNS)


def lineup_detail(results: DataFrame, performances: DataFrame) -> DataFrame:
    """Every player of every roster-week joined to its roster result.

    Inner join on league, year, week, roster and matchup id: a NULL matchup id matches
    nothing, so roster-weeks without a game are absent.
    """
    perf = performances.select(*LYW, "roster_id", "matchup_id", *[c for c in PLAYER_ATTRIBUTES])
    joined = results.join(perf, on=LYW + ["roster_id", "matchup_id"], how="inner")
    return joined.select(*LINEUP_COLUMNS)


def draft_results(picks: DataFrame, users: DataFrame) -> DataFrame:
    """Each draft pick with the drafting owner and the player as of the draft.

    Per league and season: the newest week-0 pull of picks and of members. Picks join
    the member whose id is ``picked_by``; automatic picks (empty ``picked_by``) and
    unknown pickers drop.
    """
    week0 = F.col(WEEK) == 0
    facts = flatten.draft_pick_facts(
        latest_pull(picks.where(week0), group=[LEAGUE, YEAR], copies_key=["draft_id", "pick_no"]))
    owners = flatten.clean_users(
        latest_pull(users.where(week0), group=[LEAGUE, YEAR], copies_key=["user_id"])).select(
        LEAGUE, YEAR, F.col("owner_id").alias("picked_by"), "owner_id", "owner_name", "team_name")
    joined = facts.join(owners, on=[LEAGUE, YEAR, "picked_by"], how="inner")
    return joined.select(
        "draft_id", "owner_id", "owner_name", "team_name", "roster_id", "draft_slot", "round",
        "pick_no", "player_id", "first_name", "last_name", "team", "position", "years_exp",
        "injury_status", LEAGUE, YEAR, WEEK, TS)


def owner_directory(users: DataFrame, rosters: DataFrame) -> DataFrame:
    """Owners per league season: owner, display name, team name and roster.

    Uses each league season's newest pull (latest week, then latest pull time) of rosters
    and of members, joined on owner id within the same league and season only.
    """
    newest = [WEEK, TS]
    ros = latest_pull(rosters, group=[LEAGUE, YEAR], ts=newest, copies_key=["roster_id"]).select(
        LEAGUE, YEAR, "roster_id", "owner_id")
    mem = flatten.clean_users(
        latest_pull(users, group=[LEAGUE, YEAR], ts=newest, copies_key=["user_id"])).select(
        LEAGUE, YEAR, "owner_id", "owner_name", "team_name")
    return ros.join(mem, on=[LEAGUE, YEAR, "owner_id"], how="inner").select(
        LEAGUE, YEAR, "owner_id", "owner_name", "team_name", "roster_id")
