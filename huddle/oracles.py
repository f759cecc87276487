"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each statement lives in a ``.sql`` file beside the code that computes the same thing and
reads the landed feeds as views named after them. Statements derived from the power
ranks or on other statements name them as ``{name}``, filled in as subqueries.
"""

from __future__ import annotations

from pathlib import Path

BASE = Path(__file__).parent
PLANS = BASE / "plans" / "sql"
OPERATORS = BASE / "operators" / "sql"

SQL_FILES = {
    "ewma_power_score": PLANS / "ewma_power_score.sql",
    "power_rank_movement": PLANS / "power_rank_movement.sql",
    "matchup_outcomes": PLANS / "matchup_outcomes.sql",
    "roster_points": PLANS / "roster_points.sql",
    "top_scorers": PLANS / "top_scorers.sql",
    "missed_starter_points": PLANS / "missed_starter_points.sql",
    "rank_history": PLANS / "rank_history.sql",
    "league_week_slice": PLANS / "league_week_slice.sql",
    "previous_week_rank": PLANS / "previous_week_rank.sql",
    "score_history": PLANS / "score_history.sql",
    "distinct_league_weeks": PLANS / "distinct_league_weeks.sql",
    "latest_pull_per_week": OPERATORS / "latest_pull_per_week.sql",
    "draft_board": OPERATORS / "draft_board.sql",
    "player_profile": OPERATORS / "player_profile.sql",
    "playoff_placements": OPERATORS / "playoff_placements.sql",
    "player_trend_summary": OPERATORS / "player_trend_summary.sql",
    "owner_directory": OPERATORS / "owner_directory.sql",
    "lineup_detail": OPERATORS / "lineup_detail.sql",
    "lineup_swap_candidates": OPERATORS / "lineup_swap_candidates.sql",
    "swaps_per_bench_player": OPERATORS / "swaps_per_bench_player.sql",
    "benched_leaders": OPERATORS / "benched_leaders.sql",
    "depth_rank": OPERATORS / "depth_rank.sql",
    "lineup_split": OPERATORS / "lineup_split.sql",
    "position_percentile": OPERATORS / "position_percentile.sql",
    "roster_points_outer": OPERATORS / "roster_points_outer.sql",
    "opponent_scores": PLANS / "opponent_scores.sql",
    "decayed_score_sum": PLANS / "decayed_score_sum.sql",
    "prior_ewma": PLANS / "prior_ewma.sql",
    "ewma_range": PLANS / "ewma_range.sql",
    "current_users": OPERATORS / "current_users.sql",
    "current_players": OPERATORS / "current_players.sql",
    "latest_player_version_per_week": OPERATORS / "latest_player_version_per_week.sql",
    "transaction_activity": OPERATORS / "transaction_activity.sql",
    "draft_value": OPERATORS / "draft_value.sql",
    "standings_reconciliation": OPERATORS / "standings_reconciliation.sql",
    "owner_history": OPERATORS / "owner_history.sql",
    "acquisition_value": OPERATORS / "acquisition_value.sql",
    "bracket_paths": OPERATORS / "bracket_paths.sql",
    "schedule_swaps": OPERATORS / "schedule_swaps.sql",
    "ranking_gaps": PLANS / "ranking_gaps.sql",
}


def sql_for(name: str) -> str:
    """The statement for ``name`` with the statements it builds on (written ``{name}``)
    filled in as subqueries."""
    text = SQL_FILES[name].read_text()
    for other in SQL_FILES:
        token = "{" + other + "}"
        if token in text:
            text = text.replace(token, sql_for(other))
    return text


def all_sql() -> dict[str, str]:
    return {name: sql_for(name) for name in SQL_FILES}
