"""Declared schemas of the landed feeds, applied on read.

Every field is nullable. League feeds end with the pull envelope
``_year, _league_id, _matchup_week, _ingested_ts``; platform-wide feeds (players,
player_trends) have no ``_league_id``.
"""

from __future__ import annotations

ENVELOPE = "_year int, _league_id string, _matchup_week int, _ingested_ts timestamp_ntz"
PLATFORM_ENVELOPE = "_year int, _matchup_week int, _ingested_ts timestamp_ntz"

ROSTERS = (
    "league_id string, roster_id int, owner_id string, co_owners array<string>, "
    "keepers array<string>, players array<string>, starters array<string>, "
    "reserve array<string>, taxi array<string>, metadata map<string,string>, "
    "settings struct<fpts:int,fpts_against:int,fpts_against_decimal:int,fpts_decimal:int,"
    "losses:int,ppts:int,ppts_decimal:int,ties:int,total_moves:int,waiver_budget_used:int,"
    "waiver_position:int,wins:int>, " + ENVELOPE
)

MATCHUPS = (
    "roster_id int, matchup_id int, points double, custom_points double, "
    "players array<string>, starters array<string>, starters_points array<double>, "
    "players_points map<string,double>, " + ENVELOPE
)

LEAGUE_USERS = (
    "user_id string, display_name string, avatar string, is_bot boolean, is_owner boolean, "
    "league_id string, metadata struct<team_name:string,mention_pn:string,allow_pn:string,"
    "archived:string,avatar:string>, settings array<string>, " + ENVELOPE
)

LEAGUES = (
    "league_id string, name string, status string, season string, season_type string, "
    "sport string, total_rosters int, previous_league_id string, draft_id string, "
    "roster_positions array<string>, settings struct<num_teams:int,playoff_teams:int,"
    "playoff_week_start:int,start_week:int,waiver_budget:int,trade_deadline:int,"
    "draft_rounds:int,taxi_slots:int,reserve_slots:int,best_ball:int,type:int,"
    "last_scored_leg:int,leg:int>, scoring_settings map<string,double>, "
    "metadata struct<auto_continue:string,keeper_deadline:string,"
    "latest_league_winner_roster_id:string>, last_message_time bigint, bracket_id bigint, "
    "loser_bracket_id bigint, " + ENVELOPE
)

DRAFTS = (
    "draft_id string, league_id string, season string, season_type string, sport string, "
    "status string, type string, created bigint, start_time bigint, last_picked bigint, "
    "creators array<string>, draft_order map<string,int>, "
    "metadata struct<name:string,description:string,scoring_type:string>, "
    "settings struct<rounds:int,teams:int,pick_timer:int,reversal_round:int,slots_qb:int,"
    "slots_rb:int,slots_wr:int,slots_te:int,slots_flex:int,slots_k:int,slots_def:int,"
    "slots_bn:int>, " + ENVELOPE
)

DRAFT_PICKS = (
    "draft_id string, pick_no int, round int, draft_slot int, roster_id int, "
    "picked_by string, player_id string, is_keeper string, reactions string, "
    "metadata struct<first_name:string,last_name:string,player_id:string,position:string,"
    "team:string,status:string,injury_status:string,number:string,years_exp:string,"
    "news_updated:string,sport:string,team_abbr:string,team_changed_at:string>, " + ENVELOPE
)

LEAGUE_TRANSACTIONS = (
    "transaction_id string, type string, status string, creator string, created bigint, "
    "status_updated bigint, leg int, roster_ids array<int>, consenter_ids array<int>, "
    "adds map<string,int>, drops map<string,int>, draft_picks array<string>, "
    "waiver_budget array<string>, settings struct<waiver_bid:int,seq:int,priority:int>, "
    "metadata struct<notes:string>, " + ENVELOPE
)

PLAYOFF_BRACKETS = (
    "bracket string, r int, m int, t1 int, t2 int, w int, l int, p int, "
    "t1_from struct<w:int,l:int>, t2_from struct<w:int,l:int>, " + ENVELOPE
)

PLAYERS = (
    "player_id string, full_name string, first_name string, last_name string, "
    "search_full_name string, position string, fantasy_positions array<string>, "
    "team string, status string, active boolean, injury_status string, "
    "injury_body_part string, injury_notes string, injury_start_date string, "
    "practice_participation string, years_exp int, age int, birth_date string, "
    "height string, weight string, college string, number int, "
    "depth_chart_position string, depth_chart_order int, search_rank int, "
    "news_updated bigint, sport string, metadata struct<rookie_year:string,channel_id:string>, "
    + PLATFORM_ENVELOPE
)

PLAYER_TRENDS = "trend string, player_id string, count int, " + PLATFORM_ENVELOPE

DDL = {
    "rosters": ROSTERS,
    "matchups": MATCHUPS,
    "league_users": LEAGUE_USERS,
    "leagues": LEAGUES,
    "drafts": DRAFTS,
    "draft_picks": DRAFT_PICKS,
    "league_transactions": LEAGUE_TRANSACTIONS,
    "playoff_brackets": PLAYOFF_BRACKETS,
    "players": PLAYERS,
    "player_trends": PLAYER_TRENDS,
}

# Feeds that belong to one league carry ``_league_id``; the others are platform-wide.
LEAGUE_FEEDS = ("rosters", "matchups", "league_users", "leagues", "drafts", "draft_picks",
                "league_transactions", "playoff_brackets")

