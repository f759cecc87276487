"""The weekly power ranking of every roster in every league.

Plan, designed for many leagues:

1. Player rows (one per player per roster-week) are aggregated once by roster-week into
   exact totals and the lineup list; the best bench-for-starter swap per position and the
   top scorers are read off that list with higher-order functions, so the player rows
   are shuffled once and read once.
2. Only then are the roster attributes (owner, team, standings) joined, at roster-week
   grain, which is an order of magnitude smaller than player grain.
3. The roster-week frame is hash-partitioned by (league, year). Every later window --
   percentiles per league-week, the opponent per matchup, the moving average and rank
   movement per roster, the rank per league-week -- has a partition key that includes
   league and year, so none needs a further shuffle. A league season holds at most a
   few hundred roster-weeks, so this partitioning has no skew however many times a
   league was polled (repeated pulls are gone after the pull rule).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.config import DEFAULT_WEIGHTS, LEAGUE, LYR, LYW, WEEK, YEAR, RankingWeights
from huddle.functions import series
from huddle.operators import lineup, outcomes

POWER_RANK_COLUMNS = [
    "_league_id", "matchup_id", "roster_id", "owner_id", "owner_name", "is_commissioner",
    "team_name", "team_streak", "team_record", "team_total_wins", "team_total_losses",
    "team_total_ties", "team_total_fpts", "team_total_fpts_against", "team_waiver_budget_used",
    "matchup_points", "starter_points", "starter_points_percentile", "bench_points",
    "bench_better_than_starters", "matchup_outcome", "matchup_outcome_type",
    "missed_starter_points", "couldve_won_with_missed_bench_points", "opponent_starter_points",
    "opponent_team_name", "highest_scoring_players", "roster_strength",
    "roster_strength_percentile", "manager_efficiency", "week_power_points", "_matchup_week",
    "_year", "power_rank_score", "previous_power_rank_score", "power_rank",
    "previous_power_rank", "power_rank_change",
]


def lineup_stats(performances: DataFrame, weights: RankingWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Per roster-week of player rows: totals, strength, swaps, missed points and top
    scorers, all from one aggregation of the roster-week's lineup."""
    lineups = lineup.roster_week_lineups(performances, weights.bench_weight)
    swaps = lineup.lineup_swaps(F.col("lineup"))
    return lineups.select(
        *lineup.ROSTER_WEEK, "starter_points", "bench_points", "roster_strength",
        lineup.swap_list(swaps).alias("bench_better_than_starters"),
        lineup.swap_cost(swaps).alias("missed_starter_points"),
        lineup.lineup_top(F.col("lineup"), weights.top_k).alias("highest_scoring_players"))


def weekly_scores(results: DataFrame, performances: DataFrame,
                  weights: RankingWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Every roster-week with players in the lineup, scored: totals, swaps, top scorers,
    opponent, percentiles, outcome labels, efficiency and the weekly power score.

    Roster-weeks without a matchup id or without any player row are absent, so
    percentiles and ranks are taken over the remaining roster-weeks only.
    """
    stats = lineup_stats(performances, weights)
    weekly = results.join(stats, on=lineup.ROSTER_WEEK, how="inner").repartition(LEAGUE, YEAR)
    weekly = outcomes.score_percentiles(weekly)
    weekly = outcomes.attach_opponent(weekly)
    weekly = outcomes.matchup_outcomes(weekly, weights.outcome_threshold)
    return outcomes.weekly_power_score(weekly, weights.strength_weight, weights.efficiency_weight)


def smooth_scores(weekly: DataFrame, weights: RankingWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Adds the smoothed ``power_rank_score`` and the roster's previous one."""
    by_roster = Window.partitionBy(*LYR).orderBy(WEEK)
    smoothed = weekly.withColumn(
        "power_rank_score",
        series.ewma("week_power_points", LYR, WEEK, weights.smoothing, weights.history))
    return smoothed.withColumn("previous_power_rank_score", F.lag("power_rank_score").over(by_roster))


def rank_movement(scored: DataFrame) -> DataFrame:
    """Adds the dense ``power_rank`` per league-week (1 best, NULL scores last) and the
    change from the roster's previous ranked week (positive is a climb)."""
    by_week = Window.partitionBy(*LYW).orderBy(F.col("power_rank_score").desc_nulls_last())
    by_roster = Window.partitionBy(*LYR).orderBy(WEEK)
    ranked = scored.withColumn("power_rank", F.dense_rank().over(by_week))
    ranked = ranked.withColumn("previous_power_rank", F.lag("power_rank").over(by_roster))
    return ranked.withColumn("power_rank_change", F.col("previous_power_rank") - F.col("power_rank"))


def power_ranks(results: DataFrame, performances: DataFrame,
                weights: RankingWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """The power-rank table: one row per scored roster-week, in the published layout."""
    ranked = rank_movement(smooth_scores(weekly_scores(results, performances, weights), weights))
    return ranked.select(*POWER_RANK_COLUMNS).withColumns({
        "power_rank": F.col("power_rank").cast("int"),
        "previous_power_rank": F.col("previous_power_rank").cast("int"),
        "power_rank_change": F.col("power_rank_change").cast("int"),
    })
