"""Week results per roster: opponent, score percentiles, outcome labels, efficiency,
and the weekly power score.

All windows here are partitioned by (league, year, week[, matchup]), so a roster-week
frame partitioned by (league, year) computes them without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.config import DEFAULT_WEIGHTS, LYW
from huddle.functions.points import exact

OPPONENT_COLUMNS = ["opponent_roster_id", "opponent_starter_points", "opponent_team_name"]


def attach_opponent(df: DataFrame) -> DataFrame:
    """Adds the opponent's roster id, reported score and team name.

    The opponent is the other roster-week of the same league-week with the same
    ``matchup_id``; the columns are NULL without one. At most two rosters share a
    matchup (an input requirement). Found with a window over the matchup instead of a
    self-join: the first roster takes the next row, the second the previous one.
    """
    game = Window.partitionBy(*LYW, "matchup_id").orderBy("roster_id")
    other = F.struct(
        F.col("roster_id").alias("opponent_roster_id"),
        F.col("matchup_points").alias("opponent_starter_points"),
        F.col("team_name").alias("opponent_team_name"))
    first = F.row_number().over(game) == 1
    opponent = F.when(F.col("matchup_id").isNull(), F.lit(None)).when(
        first, F.lead(other).over(game)).otherwise(F.lag(other).over(game))
    return (df.withColumn("_opp", opponent)
            .select("*", *[F.col(f"_opp.{c}").alias(c) for c in OPPONENT_COLUMNS])
            .drop("_opp"))


def percentile_within_week(value: str):
    """Percent rank of ``value`` within the league-week: (r - 1) / (n - 1) where r is 1 +
    the number of lower values (NULL lowest), 0 when the week has one row."""
    order = Window.partitionBy(*LYW).orderBy(F.col(value).asc_nulls_first())
    return F.percent_rank().over(order)


def score_percentiles(df: DataFrame) -> DataFrame:
    """Adds ``starter_points_percentile`` (over the reported ``matchup_points``) and
    ``roster_strength_percentile``."""
    return df.withColumns({
        "starter_points_percentile": percentile_within_week("matchup_points"),
        "roster_strength_percentile": percentile_within_week("roster_strength"),
    })


def manager_efficiency():
    """Starter points over starter points plus missed points (NULL missed as 0); NULL
    when that is 0."""
    missed = F.coalesce(exact("missed_starter_points"), F.lit(0).cast("decimal(18,2)"))
    total = (exact("starter_points") + missed).cast("double")
    return F.try_divide(F.col("starter_points"), F.when(total != 0, total))


def matchup_outcomes(df: DataFrame, threshold: float = DEFAULT_WEIGHTS.outcome_threshold) -> DataFrame:
    """Adds efficiency, outcome, luck label and the could-have-won flag.

    Needs ``starter_points``, ``matchup_points``, ``missed_starter_points``,
    ``opponent_starter_points`` and ``starter_points_percentile``. Without an opponent
    the outcome is a loss that missed points could not have turned.
    """
    own = exact("matchup_points")
    opp = exact("opponent_starter_points")
    outcome = (F.when(own > opp, F.lit("Win")).when(own == opp, F.lit("Draw")).otherwise(F.lit("Loss")))
    low = F.col("starter_points_percentile") < F.lit(threshold)
    label = (F.when(low, F.when(F.col("matchup_outcome") == "Win", "Lucky Win")
                    .when(F.col("matchup_outcome") == "Loss", "Deserving Loss")
                    .otherwise("Low Scoring Draw"))
             .otherwise(F.when(F.col("matchup_outcome") == "Win", "Deserving Win")
                        .when(F.col("matchup_outcome") == "Loss", "Unlucky Loss")
                        .otherwise("High Scoring Draw")))
    could = (F.when(F.col("matchup_outcome") == "Win", F.lit(None).cast("boolean"))
             .otherwise(F.coalesce(own + exact("missed_starter_points") > opp, F.lit(False))))
    return (df.withColumn("manager_efficiency", manager_efficiency())
            .withColumn("matchup_outcome", outcome)
            .withColumn("matchup_outcome_type", label)
            .withColumn("couldve_won_with_missed_bench_points", could))


def weekly_power_score(df: DataFrame, strength_weight: float = DEFAULT_WEIGHTS.strength_weight,
                       efficiency_weight: float = DEFAULT_WEIGHTS.efficiency_weight) -> DataFrame:
    """Adds ``week_power_points``: a weighted sum of the strength percentile and the
    manager efficiency, NULL when the efficiency is."""
    return df.withColumn(
        "week_power_points",
        F.lit(strength_weight) * F.col("roster_strength_percentile")
        + F.lit(efficiency_weight) * F.col("manager_efficiency"))
