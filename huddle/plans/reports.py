"""Reports over the power-rank table: recaps, leaderboards, histories and lookups.

All of them are filters, projections and per-roster windows over the stored table; a
league-week lookup filters on partition columns (year, week) so only those files are
read, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.config import LEAGUE, LYR, LYWR, WEEK, YEAR


def _fixed2(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def _text(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("?"))


def recap_lines(gold: DataFrame) -> DataFrame:
    """One plain-text recap per roster-week: eight lines and the joined text.

    Lines: rank and team with the movement marker, owner, result against the opponent,
    outcome label, top scorers, lineup mistakes, what the missed points would have
    changed, and streak with record. NULL values never fail a row.
    """
    change = F.col("power_rank_change")
    marker = (F.when(change.isNull(), F.lit(""))
              .when(change > 0, F.concat(F.lit(" (▲+"), change.cast("string"), F.lit(")")))
              .when(change < 0, F.concat(F.lit(" (▼-"), F.abs(change).cast("string"), F.lit(")")))
              .otherwise(F.lit(" (■+0)")))
    header = F.concat(_text("power_rank"), F.lit(". "), F.coalesce("team_name", F.lit("")), marker)
    opponent = F.coalesce(F.col("opponent_team_name"), F.lit("no opponent"))
    matchup = F.concat(
        _text("matchup_outcome"), F.lit(" vs "), opponent, F.lit(": "),
        F.coalesce(_fixed2("matchup_points"), F.lit("-")), F.lit(" to "),
        F.coalesce(_fixed2("opponent_starter_points"), F.lit("-")))
    top = F.array_join(F.transform(
        F.coalesce("highest_scoring_players", F.array()),
        lambda p: F.concat(_text(p["highest_scoring_player_name"]), F.lit(" ("),
                           F.coalesce(_fixed2(p["highest_scoring_player_points"]), F.lit("-")),
                           F.lit(")"))), ", ")
    top = F.concat(F.lit("Top scorers: "),
                   F.when(top == "", F.lit("none")).otherwise(top))
    swaps = F.col("bench_better_than_starters")
    mistakes = F.when(
        swaps.isNull() | (F.size(swaps) == 0),
        F.lit("Lineup mistakes: none, the best possible lineup at every position")
    ).otherwise(F.concat(F.lit("Lineup mistakes: "), F.array_join(F.transform(
        swaps,
        lambda s: F.concat(
            F.lit("benched "), _text(s["benched_player_name"]), F.lit(" ("),
            F.coalesce(_fixed2(s["benched_player_points"]), F.lit("-")), F.lit(") for "), _text(s["starter_player_name"]),
            F.lit(" ("), F.coalesce(_fixed2(s["starter_player_points"]), F.lit("-")), F.lit("), cost "),
            F.coalesce(_fixed2(s["point_opportunity_cost"]), F.lit("-")))), "; ")))
    could = F.col("couldve_won_with_missed_bench_points")
    impact = (F.when(could.isNull(), F.lit("Impact: won anyway"))
              .when(could, F.lit("Impact: the missed bench points would have won the game"))
              .otherwise(F.lit("Impact: the missed bench points would not have changed the result")))
    record = F.concat(
        F.lit("Streak "), F.coalesce("team_streak", F.lit("-")), F.lit(", record "),
        _text("team_total_wins"), F.lit("-"), _text("team_total_losses"), F.lit("-"),
        _text("team_total_ties"))
    lines = gold.select(
        *LYWR,
        header.alias("header_line"),
        F.col("owner_name").alias("owner_line"),
        matchup.alias("matchup_line"),
        F.col("matchup_outcome_type").alias("outcome_type_line"),
        top.alias("top_players_line"),
        mistakes.alias("mistakes_line"),
        impact.alias("impact_line"),
        record.alias("record_line"))
    names = ["header_line", "owner_line", "matchup_line", "outcome_type_line", "top_players_line",
             "mistakes_line", "impact_line", "record_line"]
    return lines.withColumn("recap", F.array_join(
        F.array(*[F.coalesce(F.col(n), F.lit("")) for n in names]), "\n"))


def leaderboard(gold: DataFrame, league_id: str | None = None, year: int | None = None,
                week: int | None = None) -> DataFrame:
    """One league-week's ranking, best first. What is not given is chosen among the rows
    that match the rest: the league with the smallest id, and its latest week. An unknown
    league-week has no rows. Parameters are bound as literals, never spliced into query text."""
    rows = gold
    for column, value in ((LEAGUE, league_id), (YEAR, year), (WEEK, week)):
        rows = rows if value is None else rows.where(F.col(column) == F.lit(value))
    if None in (league_id, year, week):
        latest = rows.groupBy(LEAGUE).agg(F.max(F.struct(YEAR, WEEK)).alias("k")).orderBy(LEAGUE).limit(1)
        rows = rows.join(F.broadcast(latest.select(LEAGUE, "k.*")), on=[LEAGUE, YEAR, WEEK], how="left_semi")
    return rows.select("power_rank", "roster_id", "team_name", "owner_name", "power_rank_score",
                       "power_rank_change", "matchup_outcome_type").orderBy("power_rank", "roster_id")


def rank_history(gold: DataFrame, league_id: str | None = None) -> DataFrame:
    """Scores and ranks of every roster (of one league, or all) over the weeks."""
    rows = gold if league_id is None else gold.where(F.col(LEAGUE) == F.lit(league_id))
    return rows.select(*LYWR, "week_power_points", "power_rank_score", "power_rank",
                       "power_rank_change").orderBy(LEAGUE, YEAR, "roster_id", WEEK)


def league_week_slice(gold: DataFrame, league_id: str | None = None, year: int | None = None,
                      week: int | None = None, roster_id: int | None = None) -> DataFrame:
    """Power-rank rows matching every given parameter (a NULL parameter does not filter)."""
    cond = F.lit(True)
    for col, value in ((LEAGUE, league_id), (YEAR, year), (WEEK, week), ("roster_id", roster_id)):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    return gold.where(cond).select(*LYWR, "team_name", "matchup_points", "week_power_points",
                                   "power_rank")


def score_history(weekly: DataFrame, value: str = "week_power_points") -> DataFrame:
    """Each roster's weekly scores as one series: weeks ascending and the scores in the
    same order, NULLs kept in place. A season is at most ~18 entries."""
    per_roster = weekly.groupBy(*LYR).agg(
        F.sort_array(F.collect_list(F.struct(F.col(WEEK).alias("w"), F.col(value).alias("s")))).alias("h"))
    return per_roster.select(*LYR, F.transform("h", lambda x: x["w"]).alias("weeks"),
                             F.transform("h", lambda x: x["s"]).alias("scores"))


def unnest_history(history: DataFrame, value: str = "week_power_points") -> DataFrame:
    """The inverse of ``score_history``: one row per week again."""
    return history.select(*LYR, F.inline(F.arrays_zip(
        F.col("weeks").alias(WEEK), F.col("scores").alias(value))))


def previous_week_rank(gold: DataFrame) -> DataFrame:
    """Each ranked roster-week with the same roster's score and rank exactly one week
    earlier, NULL when that week has no row. A range frame of [-1, -1] weeks finds it
    without a self-join."""
    exactly_prior = Window.partitionBy(*LYR).orderBy(WEEK).rangeBetween(-1, -1)
    return gold.select(
        *LYWR, "power_rank_score", "power_rank",
        F.max("power_rank_score").over(exactly_prior).alias("prior_week_power_rank_score"),
        F.max("power_rank").over(exactly_prior).alias("prior_week_power_rank"))


def unprocessed_weeks(scored: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Roster-week keys of ``scored`` missing from the stored table (all when absent)."""
    keys = scored.select(*LYWR)
    if stored is None:
        return keys
    return keys.join(stored.select(*LYWR), on=LYWR, how="left_anti")


def distinct_league_weeks(matchups: DataFrame) -> DataFrame:
    """Distinct league-weeks of a feed with the number of distinct pulls of each."""
    return matchups.groupBy(LEAGUE, YEAR, WEEK).agg(F.countDistinct("_ingested_ts").alias("pulls"))


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a table in a repeatable order (``order_by``, by default
    every sortable column), for a quick look at a table."""
    keys = order_by or [f.name for f in df.schema.fields
                        if f.dataType.typeName() not in ("map", "array", "struct")]
    return df.orderBy(*keys).limit(n)
