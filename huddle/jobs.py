"""Runnable jobs: each takes a Spark session and the folder holding the landed feeds
(``<feed>.parquet`` per feed) and returns the job's result as a DataFrame.

Jobs that store something (bronze, silver, model and gold tables, checkpoints, change
logs) write under ``<spark.checkpoint.dir>/huddle/<hash of the input folder>``, so
different inputs never share tables and a rerun over the same input finds its stream
checkpoints again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.config import DEFAULT_WEIGHTS, LEAGUE, LYR, LYWR, WEEK, YEAR, RankingWeights, dataset_root
from huddle.functions import series
from huddle.operators import analytics, flatten, forecast, history, lineup, models, odds, optimal, outcomes, playoffs, schedules, seasons
from huddle.operators.pulls import latest_pull_per_week as _latest_pull_per_week
from huddle.plans import power_ranks as gold
from huddle.plans import gaps, reports
from huddle.plans.incremental import weekly_template
from huddle.sources import tables
from huddle.sources.schemas import DDL
from huddle.sources.tables import read_feed
from huddle.streaming import history as history_stream
from huddle.streaming import ingest, scoreboard


RANKED_FEEDS = ("matchups", "rosters", "league_users", "players")


def _feed(spark, d, name):
    return read_feed(spark, d, name)


def _results(spark: SparkSession, d: str) -> DataFrame:
    return models.roster_results(_feed(spark, d, "matchups"), _feed(spark, d, "rosters"),
                                 _feed(spark, d, "league_users"))


def _performances(spark: SparkSession, d: str) -> DataFrame:
    return models.player_performances(_feed(spark, d, "matchups"), _feed(spark, d, "players"))


def _detail(spark: SparkSession, d: str) -> DataFrame:
    return models.lineup_detail(_results(spark, d), _performances(spark, d))


def _weekly(spark: SparkSession, d: str, weights: RankingWeights = DEFAULT_WEIGHTS) -> DataFrame:
    return gold.weekly_scores(_results(spark, d), _performances(spark, d), weights)


def _gold(spark: SparkSession, d: str, weights: RankingWeights = DEFAULT_WEIGHTS) -> DataFrame:
    return gold.power_ranks(_results(spark, d), _performances(spark, d), weights)


def _store(spark: SparkSession, df: DataFrame, d: str, name: str, partition_by=(YEAR, WEEK)) -> DataFrame:
    """Write ``df`` as the table ``name`` of this input (replacing it) and read it back."""
    path = f"{dataset_root(spark, d)}/tables/{name}"
    tables.write_table(df, path, partition_by=partition_by, dynamic=False)
    return tables.read_table(spark, path, like=df)


# ---- models and the flagship ------------------------------------------------------------

def roster_results(spark: SparkSession, d: str) -> DataFrame:
    """Roster results of every league-week, stored as a model table."""
    return _store(spark, _results(spark, d), d, "roster_results")


def player_performances(spark: SparkSession, d: str) -> DataFrame:
    """Player performances of every league-week, stored as a model table."""
    return _store(spark, _performances(spark, d), d, "player_performances")


def draft_results(spark: SparkSession, d: str) -> DataFrame:
    """Draft picks with their owners, stored as a model table."""
    df = models.draft_results(_feed(spark, d, "draft_picks"), _feed(spark, d, "league_users"))
    return _store(spark, df, d, "draft_results")


def lineup_detail(spark: SparkSession, d: str) -> DataFrame:
    """Every player of every roster-week joined to its roster result."""
    return _detail(spark, d)


def power_ranks(spark: SparkSession, d: str) -> DataFrame:
    """The gold power-rank table, stored partitioned by year and week."""
    stored = _store(spark, _gold(spark, d), d, "power_ranks")
    tables.mark_current(spark, d, RANKED_FEEDS, f"{dataset_root(spark, d)}/tables/power_ranks")
    return stored


def owner_directory(spark: SparkSession, d: str) -> DataFrame:
    """Owners per league season with team name and roster."""
    return models.owner_directory(_feed(spark, d, "league_users"), _feed(spark, d, "rosters"))


# ---- lineup analysis ---------------------------------------------------------------------

def roster_points(spark: SparkSession, d: str) -> DataFrame:
    """Starter and bench totals and roster strength per scored roster-week."""
    pts = lineup.roster_points(_detail(spark, d))
    return pts.select(*LYWR, "matchup_id", "matchup_points", "starter_points", "bench_points",
                      "roster_strength")


def roster_points_outer(spark: SparkSession, d: str) -> DataFrame:
    """Totals for every roster result, also those without players or without a game."""
    results = _results(spark, d)
    perf = _performances(spark, d).select(*LYWR, "player_points", "is_starter")
    joined = results.select(*LYWR, "matchup_id", "matchup_points").join(perf, on=LYWR, how="left")
    return lineup.lineup_totals(joined, carry=("matchup_points",)).select(
        *LYWR, "matchup_id", "matchup_points", "starter_points", "bench_points", "roster_strength")


def lineup_swap_candidates(spark: SparkSession, d: str) -> DataFrame:
    """Every bench player who outscored a starter of the same position."""
    return lineup.swap_candidates(_detail(spark, d))


def missed_starter_points(spark: SparkSession, d: str) -> DataFrame:
    """Per roster-week, the swaps that would have scored more and the points missed."""
    return lineup.missed_starter_points(_detail(spark, d)).drop("matchup_id")


def swaps_per_bench_player(spark: SparkSession, d: str) -> DataFrame:
    """Each bench player's costliest swaps, ties kept."""
    return lineup.swaps_per_bench_player(lineup.swap_candidates(_detail(spark, d)))


def benched_leaders(spark: SparkSession, d: str) -> DataFrame:
    """Bench players ranked first at their position, paired with every starter there."""
    return lineup.benched_leaders(_detail(spark, d))


def top_scorers(spark: SparkSession, d: str) -> DataFrame:
    """The three best starters of each roster-week, as an ordered list."""
    return lineup.top_scorers(_detail(spark, d)).drop("matchup_id")


def lineup_split(spark: SparkSession, d: str) -> DataFrame:
    """Each roster-week's players labelled starter or bench."""
    return lineup.lineup_split(_detail(spark, d))


def depth_rank(spark: SparkSession, d: str) -> DataFrame:
    """Rank of each player by points within the roster-week and position."""
    return lineup.depth_rank(_detail(spark, d)).withColumn("depth_rank", F.col("depth_rank").cast("int"))


def position_percentile(spark: SparkSession, d: str) -> DataFrame:
    """Percent rank of each player's points among the same position in the league-week."""
    return lineup.position_percentile(_performances(spark, d))


def optimal_lineup_points(spark: SparkSession, d: str) -> DataFrame:
    """Best possible lineup score per roster-week, flex slots included, against the one started."""
    return optimal.optimal_lineup_points(_detail(spark, d), _feed(spark, d, "leagues"))


# ---- week results and series -------------------------------------------------------------

def opponent_scores(spark: SparkSession, d: str) -> DataFrame:
    """Each scored roster-week's opponent: roster, reported score and team name."""
    return _weekly(spark, d).select(*LYWR, "matchup_id", *outcomes.OPPONENT_COLUMNS)


def matchup_outcomes(spark: SparkSession, d: str) -> DataFrame:
    """Outcome, luck label, efficiency and could-have-won flag per roster-week."""
    return _weekly(spark, d).select(
        *LYWR, "starter_points_percentile", "manager_efficiency", "matchup_outcome",
        "matchup_outcome_type", "couldve_won_with_missed_bench_points")


def score_percentiles(spark: SparkSession, d: str) -> DataFrame:
    """Percent ranks of matchup points and roster strength within the league-week."""
    return _weekly(spark, d).select(*LYWR, "starter_points_percentile", "roster_strength_percentile")


def weekly_power_score(spark: SparkSession, d: str) -> DataFrame:
    """Raw weekly power score from strength percentile and manager efficiency."""
    return _weekly(spark, d).select(*LYWR, "roster_strength_percentile", "manager_efficiency",
                                    "week_power_points")


def ewma_power_score(spark: SparkSession, d: str) -> DataFrame:
    """Smoothed power score per roster and the previous smoothed value."""
    return gold.smooth_scores(_weekly(spark, d)).select(
        *LYWR, "week_power_points", "power_rank_score", "previous_power_rank_score")


def power_rank_movement(spark: SparkSession, d: str) -> DataFrame:
    """Dense power rank per league-week and the change from the roster's previous week."""
    ranked = gold.rank_movement(gold.smooth_scores(_weekly(spark, d)))
    return ranked.select(*LYWR, "power_rank_score", F.col("power_rank").cast("int"),
                         F.col("previous_power_rank").cast("int"),
                         F.col("power_rank_change").cast("int"))


def ewma_range(spark: SparkSession, d: str, start_week: int = 1, end_week: int = 17) -> DataFrame:
    """Smoothed score from ``start_week`` to ``end_week``, ending at a roster's first gap."""
    weekly = _weekly(spark, d).select(*LYWR, "week_power_points")
    in_range = weekly.where(F.col(WEEK).between(start_week, end_week))
    return series.gap_free_run(in_range, LYR, WEEK, start_week).select(
        *LYWR, "week_power_points",
        series.strict_ewma("week_power_points", LYR, WEEK).alias("power_rank_score"))


def decayed_score_sum(spark: SparkSession, d: str) -> DataFrame:
    """Running decayed sum of weekly power scores per roster."""
    return _weekly(spark, d).select(
        *LYWR, "week_power_points",
        series.decayed_sum("week_power_points", LYR, WEEK).alias("decayed_score"))


def prior_ewma(spark: SparkSession, d: str) -> DataFrame:
    """Form before each week: the smoothed score of strictly earlier weeks."""
    return _weekly(spark, d).select(
        *LYWR, "week_power_points",
        series.prior_ewma("week_power_points", LYR, WEEK).alias("prior_score"))


def score_history(spark: SparkSession, d: str) -> DataFrame:
    """Each roster's weekly power scores as one ordered series."""
    return reports.score_history(_weekly(spark, d))


# ---- reports over the power ranks --------------------------------------------------------

def weekly_recap(spark: SparkSession, d: str) -> DataFrame:
    """One plain-text recap per roster-week of the power rankings."""
    return reports.recap_lines(_gold(spark, d))


def leaderboard(spark: SparkSession, d: str, league_id: str | None = None, year: int | None = None,
                week: int | None = None) -> DataFrame:
    """One league-week's ranking, looked up in the stored power ranks; they are made anew only
    if feeds have changed since. Without parameters: the latest ranked week of the league
    with the smallest id."""
    path = f"{dataset_root(spark, d)}/tables/power_ranks"
    if tables.is_current(spark, d, RANKED_FEEDS, path):
        stored = tables.read_table(spark, path, like=spark.createDataFrame([], weekly_template(spark)))
    else:
        stored = power_ranks(spark, d)
    return reports.leaderboard(stored, league_id, year, week)


def rank_history(spark: SparkSession, d: str, league_id: str | None = None) -> DataFrame:
    """Scores and ranks of every roster (of one league, or all) over the weeks."""
    return reports.rank_history(_gold(spark, d), league_id)


def league_week_slice(spark: SparkSession, d: str, league_id: str | None = None, year: int | None = None,
                      week: int | None = None, roster_id: int | None = None) -> DataFrame:
    """Power-rank rows matching any mix of league, year, week and roster."""
    return reports.league_week_slice(_gold(spark, d), league_id, year, week, roster_id)


def previous_week_rank(spark: SparkSession, d: str) -> DataFrame:
    """Each ranked roster-week with the roster's score and rank exactly one week earlier."""
    out = reports.previous_week_rank(_gold(spark, d))
    return out.withColumn("prior_week_power_rank", F.col("prior_week_power_rank").cast("int"))


def unprocessed_weeks(spark: SparkSession, d: str, cutoff_week: int | None = None) -> DataFrame:
    """Scored roster-weeks missing from the power ranks stored up to ``cutoff_week``."""
    scored = lineup.roster_points(_detail(spark, d))
    stored = None if cutoff_week is None else _gold(spark, d).where(F.col(WEEK) <= cutoff_week)
    return reports.unprocessed_weeks(scored, stored)


def ranking_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Roster-weeks missing from the power ranks, with the landed data they lack."""
    return gaps.ranking_gaps(*(_feed(spark, d, feed) for feed in RANKED_FEEDS))


def distinct_league_weeks(spark: SparkSession, d: str) -> DataFrame:
    """Distinct league-weeks of the matchup feed with their number of pulls."""
    return reports.distinct_league_weeks(_feed(spark, d, "matchups"))


def latest_pull_per_week(spark: SparkSession, d: str) -> DataFrame:
    """Matchups of the newest pull of each league-week, one row per roster."""
    return _latest_pull_per_week(_feed(spark, d, "matchups"))


# ---- flattening and history --------------------------------------------------------------

def roster_standings(spark: SparkSession, d: str) -> DataFrame:
    """Standings of every roster snapshot as typed team_* columns."""
    return flatten.roster_standings(_feed(spark, d, "rosters"))


def matchup_players(spark: SparkSession, d: str) -> DataFrame:
    """One row per player of every matchup row, with starter flag and points."""
    return flatten.matchup_players(_feed(spark, d, "matchups"))


def clean_users(spark: SparkSession, d: str) -> DataFrame:
    """League members renamed to owners, with missing team names filled."""
    return flatten.clean_users(_feed(spark, d, "league_users"))


def player_profile(spark: SparkSession, d: str) -> DataFrame:
    """Catalogue rows conformed into player profiles."""
    return flatten.player_profile(_feed(spark, d, "players"))


def draft_board(spark: SparkSession, d: str) -> DataFrame:
    """Every pick with the player's details as landed."""
    return flatten.draft_board(_feed(spark, d, "draft_picks"))


def players_dim(spark: SparkSession, d: str) -> DataFrame:
    """Player history, stored as a table."""
    return _store(spark, history.players_dim(_feed(spark, d, "players")), d, "players_dim", partition_by=())


def rosters_dim(spark: SparkSession, d: str) -> DataFrame:
    """Roster standings history, stored as a table."""
    dim = history.rosters_dim(flatten.roster_standings(_feed(spark, d, "rosters")))
    return _store(spark, dim, d, "rosters_dim", partition_by=())


def matchup_players_dim(spark: SparkSession, d: str) -> DataFrame:
    """History of each player's matchup row per league."""
    return history.matchup_players_dim(flatten.matchup_players(_feed(spark, d, "matchups")))


def users_dim(spark: SparkSession, d: str) -> DataFrame:
    """History of league members per league and owner."""
    return history.users_dim(flatten.clean_users(_feed(spark, d, "league_users")))


def current_users(spark: SparkSession, d: str) -> DataFrame:
    """The open version of each league member."""
    return history.current_versions(users_dim(spark, d))


def current_players(spark: SparkSession, d: str) -> DataFrame:
    """The open version of each player."""
    return history.current_versions(history.players_dim(_feed(spark, d, "players")))


def latest_player_version_per_week(spark: SparkSession, d: str) -> DataFrame:
    """The newest catalogue version of each player per season week."""
    return history.latest_per_week(history.players_dim(_feed(spark, d, "players")), ["player_id"])


# ---- analytics ---------------------------------------------------------------------------

def standings_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Reported standings against those recomputed from the league's games."""
    return analytics.standings_reconciliation(_feed(spark, d, "rosters"), _feed(spark, d, "matchups"))


def schedule_swaps(spark: SparkSession, d: str) -> DataFrame:
    """Each roster's regular-season record on every other roster's schedule."""
    return schedules.schedule_swaps(_feed(spark, d, "matchups"), _feed(spark, d, "leagues"))


def playoff_placements(spark: SparkSession, d: str) -> DataFrame:
    """Final playoff places per league season from the winners bracket."""
    return analytics.playoff_placements(_feed(spark, d, "playoff_brackets"))


def player_trend_summary(spark: SparkSession, d: str) -> DataFrame:
    """Weekly platform-wide adds, drops and net adds per player."""
    return analytics.player_trend_summary(_feed(spark, d, "player_trends"))


def transaction_activity(spark: SparkSession, d: str) -> DataFrame:
    """Roster moves per roster and week."""
    return analytics.transaction_activity(_feed(spark, d, "league_transactions"))


def draft_value(spark: SparkSession, d: str) -> DataFrame:
    """Each pick's slot against the player's season output in that league."""
    drafted = models.draft_results(_feed(spark, d, "draft_picks"), _feed(spark, d, "league_users"))
    return analytics.draft_value(drafted, _performances(spark, d))


def bracket_paths(spark: SparkSession, d: str) -> DataFrame:
    """Each roster's path through its playoff brackets, match by match."""
    return playoffs.bracket_paths(_feed(spark, d, "playoff_brackets"))


def title_odds(spark: SparkSession, d: str) -> DataFrame:
    """Each playoff roster's chance of the title, from its power score before the playoffs."""
    return playoffs.title_odds(_feed(spark, d, "playoff_brackets"), _feed(spark, d, "leagues"), _gold(spark, d))


def playoff_odds(spark: SparkSession, d: str) -> DataFrame:
    """Each roster's chance to reach the playoffs after every regular-season week."""
    return odds.playoff_odds(_feed(spark, d, "matchups"), _feed(spark, d, "leagues"), _gold(spark, d))


def owner_history(spark: SparkSession, d: str) -> DataFrame:
    """All-time record of every owner across the linked seasons of a league."""
    return seasons.owner_history(_feed(spark, d, "leagues"), _feed(spark, d, "rosters"), _feed(spark, d, "matchups"),
                                 _feed(spark, d, "playoff_brackets"))


def acquisition_value(spark: SparkSession, d: str) -> DataFrame:
    """What each waiver, free-agent or trade pickup brought its roster."""
    return seasons.acquisition_value(_feed(spark, d, "league_transactions"), _performances(spark, d))


def player_points_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Each player's points next week, forecast from form, draft position and add/drop trends."""
    drafted = models.draft_results(_feed(spark, d, "draft_picks"), _feed(spark, d, "league_users"))
    return forecast.player_points_forecast(_performances(spark, d), drafted, player_trend_summary(spark, d))


def approx_player_roster_share(spark: SparkSession, d: str) -> DataFrame:
    """Approximate number and share of leagues rostering each player each week."""
    return analytics.approx_player_roster_share(_feed(spark, d, "rosters"))


def approx_score_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and 90th percentile of team scores per season week."""
    return analytics.approx_score_quantiles(_feed(spark, d, "matchups"))


def input_requirement_checks(spark: SparkSession, d: str) -> DataFrame:
    """Failing matchup rows, written to a quarantine table."""
    flagged = analytics.input_requirement_checks(_feed(spark, d, "matchups"))
    return _store(spark, flagged, d, "quarantine_matchups")


# ---- streams -----------------------------------------------------------------------------

def _bronze(spark: SparkSession, d: str, feed: str) -> str:
    """Run the bronze stream of ``feed`` and return the bronze table's path."""
    root = dataset_root(spark, d)
    target = f"{root}/bronze/{feed}"
    ingest.ingest_stream(spark, tables.stream_path(d, feed), DDL[feed], target,
                         f"{root}/checkpoints/bronze_{feed}")
    return target


def _bronze_job(feed: str):
    def job(spark: SparkSession, d: str) -> DataFrame:
        target = _bronze(spark, d, feed)
        return spark.read.schema(DDL[feed]).parquet(target).select(*[
            f.name for f in spark.createDataFrame([], DDL[feed]).schema.fields])
    job.__name__ = f"bronze_{feed}"
    job.__doc__ = (f"Stream the landed {feed} feed into its append-only bronze table and return "
                   "the table.")
    return job


bronze_rosters = _bronze_job("rosters")
bronze_matchups = _bronze_job("matchups")
bronze_users = _bronze_job("league_users")
bronze_players = _bronze_job("players")
bronze_drafts = _bronze_job("drafts")
bronze_transactions = _bronze_job("league_transactions")
bronze_brackets = _bronze_job("playoff_brackets")
bronze_player_trends = _bronze_job("player_trends")
bronze_leagues = _bronze_job("leagues")


def _silver(spark: SparkSession, d: str, feed: str, name: str, transform) -> DataFrame:
    source = _bronze(spark, d, feed)
    root = dataset_root(spark, d)
    target = f"{root}/silver/{name}"
    ingest.refine_stream(spark, source, DDL[feed], transform, target, f"{root}/checkpoints/silver_{name}")
    probe = transform(spark.createDataFrame([], DDL[feed]))
    return tables.read_table(spark, target, like=probe)


def roster_players_snapshot(spark: SparkSession, d: str, snapshot_ts: dt.datetime | None = None) -> DataFrame:
    """Rostered players appended to a silver table as bronze rosters arrive."""
    ts = snapshot_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return _silver(spark, d, "rosters", "roster_players", lambda df: flatten.roster_players(df, ts))


def matchups_fact(spark: SparkSession, d: str, snapshot_ts: dt.datetime | None = None) -> DataFrame:
    """Matchup rows appended to a fact table as bronze matchups arrive."""
    ts = snapshot_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return _silver(spark, d, "matchups", "matchups_fact", lambda df: flatten.matchup_facts(df, ts))


def draft_pick_facts(spark: SparkSession, d: str) -> DataFrame:
    """Draft picks flattened into a fact table as bronze picks arrive."""
    return _silver(spark, d, "draft_picks", "draft_pick_facts", flatten.draft_pick_facts)



def players_dim_incremental(spark: SparkSession, d: str) -> DataFrame:
    """Player history kept current by a stream over the catalogue feed."""
    root = dataset_root(spark, d)
    changes = ingest.read_stream(spark, tables.stream_path(d, "players"), DDL["players"])
    history_stream.scd2_stream(spark, changes, f"{root}/logs/players", f"{root}/history/players_dim",
                               f"{root}/checkpoints/players_dim", ["player_id"], "_ingested_ts")
    columns = history.players_dim(spark.createDataFrame([], DDL["players"])).columns
    return history_stream.read_history(spark, f"{root}/history/players_dim", columns)


def live_scoreboard_stream(spark: SparkSession, d: str) -> DataFrame:
    """Live scoreboard maintained by a stateful stream over the matchups feed."""
    root = dataset_root(spark, d)
    stream = ingest.read_stream(spark, tables.stream_path(d, "matchups"), DDL["matchups"])
    scoreboard.run_scoreboard(stream, f"{root}/scoreboard/changelog", f"{root}/checkpoints/scoreboard")
    return scoreboard.current_scoreboard(spark, f"{root}/scoreboard/changelog")


# ---- incremental ranking and the whole refresh -------------------------------------------

def extend_power_ranks(spark: SparkSession, d: str) -> DataFrame:
    """Rank what is new or corrected since this input's power-rank table was stored."""
    from huddle.plans.incremental import extend_power_ranks as extend
    path = f"{dataset_root(spark, d)}/tables/power_ranks_incremental"
    return extend(spark, path, _results(spark, d), _performances(spark, d))


def weekly_refresh(spark: SparkSession, d: str) -> DataFrame:
    """The whole refresh over the feeds landed under ``d``."""
    from huddle.plans.incremental import weekly_template
    from huddle.plans.refresh import BRONZE_FEEDS
    from huddle.plans.refresh import weekly_refresh as refresh
    landing = {feed: tables.stream_path(d, feed) for feed in BRONZE_FEEDS}
    columns = spark.createDataFrame([], weekly_template(spark)).columns
    return refresh(spark, landing, f"{dataset_root(spark, d)}/refresh").select(*columns)


# ---- ingest ------------------------------------------------------------------------------

def api_requests(spark: SparkSession, d: str, year: int | None = None, week: int | None = None,
                 lookback_hours: int = 24, limit: int = 25) -> DataFrame:
    """API calls of the next ingest run, for the season state the league feed shows."""
    from huddle.sources import api
    leagues = _feed(spark, d, "leagues")
    return api.api_requests(leagues, api.season_state(leagues), year, week, lookback_hours, limit)


def landing_json_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Write rosters, matchups, members and the catalogue as landing JSON (one file per
    pull) into a new run folder, read all four back with their declared schemas, check
    that nothing was lost or changed, and return the rosters as read."""
    import uuid

    from huddle.sources import landing
    root = f"{dataset_root(spark, d)}/landing/{uuid.uuid4().hex}"
    feeds = {"rosters": "rosters", "matchups": "matchups", "league_users": "users", "players": "players"}
    back = {}
    for feed, endpoint in feeds.items():
        source = _feed(spark, d, feed)
        landing.write_landing(source, root, endpoint)
        back[feed] = landing.read_landing(spark, root, endpoint, DDL[feed]).select(*source.columns)
        if landing.content_sum(source) != landing.content_sum(back[feed]):
            raise ValueError(f"the landed {feed} differ from their source")
    return back["rosters"]


def backfill_player_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Catalogue copies for weeks without a pull, appended to the players landing area of
    this input. A rerun finds the weeks filled and adds nothing. Returns the copies."""
    from huddle.operators.backfill import backfill_snapshot
    from huddle.sources import landing
    root = f"{dataset_root(spark, d)}/landing_area"
    players = _feed(spark, d, "players")
    if not tables.table_exists(spark, f"{root}/players/_SUCCESS"):
        landing.write_landing(players, root, "players")
    landed = landing.read_landing(spark, root, "players", DDL["players"]).select(*players.columns)
    landing.write_landing(backfill_snapshot(landed, _feed(spark, d, "matchups")).checkpoint(), root, "players")
    landed = landing.read_landing(spark, root, "players", DDL["players"]).select(*players.columns)
    return landed.join(players.select(YEAR, WEEK).distinct(), on=[YEAR, WEEK], how="left_anti").select(*players.columns)
