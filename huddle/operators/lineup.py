"""Lineup analysis per roster-week: point totals, bench-versus-starter swaps, top scorers.

Inputs are ``lineup_detail`` rows (one per player per roster-week). All groupings
include the matchup id, which is fixed per roster-week, so a frame partitioned once by
(league, year, week, roster, matchup) feeds every aggregate and window here without a
further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.config import DEFAULT_WEIGHTS, LYWR
from huddle.functions.points import as_double, exact, exact_sum

ROSTER_WEEK = LYWR + ["matchup_id"]

SWAP_STRUCT = ("benched_player_name", "benched_player_points", "starter_player_name",
               "starter_player_points", "point_opportunity_cost")

CANDIDATE_COLUMNS = [*LYWR, "player_position", "bench_player_id", "benched_player_name",
                     "benched_player_points", "starter_player_id", "starter_player_name",
                     "starter_player_points", "point_opportunity_cost"]


def lineup_totals(rows: DataFrame, bench_weight: float = DEFAULT_WEIGHTS.bench_weight,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Starter and bench totals and roster strength per roster-week of player rows.

    NULL points and NULL starter flags are skipped; a side without rows sums to 0.
    ``roster_strength = starter_points + bench_weight * bench_points``. ``carry`` names
    roster-week attributes to keep (they must be constant within a roster-week).
    """
    sums = rows.groupBy(*ROSTER_WEEK, *carry).agg(
        exact_sum("player_points", F.col("is_starter")).alias("starter_dec"),
        exact_sum("player_points", ~F.col("is_starter")).alias("bench_dec"))
    starter = as_double(F.col("starter_dec"))
    bench = as_double(F.col("bench_dec"))
    return sums.select(
        *LYWR, "matchup_id", *carry,
        starter.alias("starter_points"),
        bench.alias("bench_points"),
        (starter + F.lit(bench_weight) * bench).alias("roster_strength"))


def roster_points(detail: DataFrame, bench_weight: float = DEFAULT_WEIGHTS.bench_weight) -> DataFrame:
    """Starter and bench totals and roster strength per roster-week of lineup detail,
    with the reported ``matchup_points``."""
    return lineup_totals(detail, bench_weight, carry=("matchup_points",))


def _sides(detail: DataFrame):
    """Bench and starter rows that can take part in a swap (known position and points)."""
    usable = detail.where(F.col("player_position").isNotNull() & F.col("player_points").isNotNull())
    cols = [*LYWR, "player_position", "player_id", "player_name", "player_points"]
    bench = usable.where(~F.col("is_starter")).select(*cols)
    starters = usable.where(F.col("is_starter")).select(*cols)
    return bench, starters


def swap_candidates(detail: DataFrame) -> DataFrame:
    """Every (bench player, starter) pair of one roster-week and position in which the
    bench player scored strictly more; ``point_opportunity_cost`` is the difference."""
    bench, starters = _sides(detail)
    b = bench.select(*LYWR, "player_position",
                     F.col("player_id").alias("bench_player_id"),
                     F.col("player_name").alias("benched_player_name"),
                     F.col("player_points").alias("benched_player_points"))
    s = starters.select(*LYWR, "player_position",
                        F.col("player_id").alias("starter_player_id"),
                        F.col("player_name").alias("starter_player_name"),
                        F.col("player_points").alias("starter_player_points"))
    pairs = b.join(s, on=[*LYWR, "player_position"], how="inner").where(
        exact("benched_player_points") > exact("starter_player_points"))
    cost = as_double(exact("benched_player_points") - exact("starter_player_points"))
    return pairs.select(*CANDIDATE_COLUMNS[:-1], cost.alias("point_opportunity_cost"))


def roster_week_lineups(rows: DataFrame, bench_weight: float = DEFAULT_WEIGHTS.bench_weight) -> DataFrame:
    """One row per roster-week of player rows: exact starter and bench totals, strength,
    and the lineup as a list of (starter flag, position, exact points, id, name).

    A roster-week's list holds its rostered players, which league rules bound (a few
    dozen), so this is a hash aggregate over bounded groups, computed in one pass that
    feeds totals, swaps and top scorers alike.
    """
    entry = F.struct(F.col("is_starter").alias("s"), F.col("player_position").alias("pos"),
                     exact("player_points").alias("pts"), F.col("player_id").alias("id"),
                     F.col("player_name").alias("name"))
    agg = rows.groupBy(*ROSTER_WEEK).agg(
        exact_sum("player_points", F.col("is_starter")).alias("starter_dec"),
        exact_sum("player_points", ~F.col("is_starter")).alias("bench_dec"),
        F.collect_list(entry).alias("lineup"))
    starter = as_double(F.col("starter_dec"))
    bench = as_double(F.col("bench_dec"))
    return agg.select(*ROSTER_WEEK, "starter_dec", starter.alias("starter_points"),
                      bench.alias("bench_points"),
                      (starter + F.lit(bench_weight) * bench).alias("roster_strength"), "lineup")


def lineup_swaps(lineup: Column) -> Column:
    """Per position, the best bench player (most points, then lowest id) against the
    worst starter (fewest points, then lowest id), kept if the bench player scored
    strictly more; ordered by cost descending, then benched player id. Players with an
    unknown position or score take no part. This is the per-position maximum and
    minimum, not an optimal lineup (flex slots are ignored)."""
    usable = F.filter(lineup, lambda p: p["pos"].isNotNull() & p["pts"].isNotNull())
    positions = F.array_distinct(F.transform(usable, lambda p: p["pos"]))

    def at(pos, starter: bool):
        side = (lambda p: p["s"]) if starter else (lambda p: ~p["s"])
        return F.filter(usable, lambda p: (p["pos"] == pos) & F.coalesce(side(p), F.lit(False)))

    def pair(pos):
        best = F.array_min(F.transform(at(pos, False), lambda p: F.struct(
            (-p["pts"]).alias("k"), p["id"].alias("id"), p["name"].alias("name"), p["pts"].alias("pts"))))
        worst = F.array_min(F.transform(at(pos, True), lambda p: F.struct(
            p["pts"].alias("pts"), p["id"].alias("id"), p["name"].alias("name"))))
        return F.struct(best.alias("b"), worst.alias("w"))

    pairs = F.filter(F.transform(positions, pair), lambda x: x["b"]["pts"] > x["w"]["pts"])
    keyed = F.transform(pairs, lambda x: F.struct(
        (x["w"]["pts"] - x["b"]["pts"]).alias("k1"), x["b"]["id"].alias("k2"),
        F.struct(x["b"]["name"].alias(SWAP_STRUCT[0]), as_double(x["b"]["pts"]).alias(SWAP_STRUCT[1]),
                 x["w"]["name"].alias(SWAP_STRUCT[2]), as_double(x["w"]["pts"]).alias(SWAP_STRUCT[3]),
                 as_double(x["b"]["pts"] - x["w"]["pts"]).alias(SWAP_STRUCT[4])).alias("swap"),
        (x["b"]["pts"] - x["w"]["pts"]).alias("cost")))
    return F.sort_array(keyed)


def swap_list(swaps: Column) -> Column:
    """The swap structs of ``lineup_swaps``, NULL when there is none."""
    return F.when(F.size(swaps) > 0, F.transform(swaps, lambda x: x["swap"]))


def swap_cost(swaps: Column) -> Column:
    """Exact sum of the swaps' costs as a double, NULL when there is none."""
    total = F.aggregate(swaps, F.lit(0).cast("decimal(18,2)"),
                        lambda acc, x: (acc + x["cost"]).cast("decimal(18,2)"))
    return F.when(F.size(swaps) > 0, as_double(total))


def lineup_top(lineup: Column, k: int = DEFAULT_WEIGHTS.top_k) -> Column:
    """The ``k`` best starters (points descending, unknown scores last, then player id)
    as (name, points) structs; NULL without starters."""
    starters = F.filter(lineup, lambda p: F.coalesce(p["s"], F.lit(False)))
    ranked = F.sort_array(F.transform(starters, lambda p: F.struct(
        p["pts"].isNull().alias("k0"), (-p["pts"]).alias("k1"), p["id"].alias("k2"),
        F.struct(p["name"].alias("highest_scoring_player_name"),
                 as_double(p["pts"]).alias("highest_scoring_player_points")).alias("p"))))
    top = F.transform(F.slice(ranked, 1, k), lambda x: x["p"])
    return F.when(F.size(starters) > 0, top)


def missed_starter_points(detail: DataFrame) -> DataFrame:
    """Per roster-week with at least one swap: the swaps, costliest first (then benched
    player id), and the points they would have added."""
    swaps = lineup_swaps(F.col("lineup"))
    rows = roster_week_lineups(detail).select(*ROSTER_WEEK, swaps.alias("_swaps"))
    return rows.where(F.size("_swaps") > 0).select(
        *ROSTER_WEEK, swap_list(F.col("_swaps")).alias("bench_better_than_starters"),
        swap_cost(F.col("_swaps")).alias("missed_starter_points"))


def top_scorers(detail: DataFrame, k: int = DEFAULT_WEIGHTS.top_k) -> DataFrame:
    """The ``k`` highest-scoring starters of each roster-week with at least one starter,
    as an ordered list. Bench players never appear."""
    rows = roster_week_lineups(detail).select(*ROSTER_WEEK, lineup_top(F.col("lineup"), k).alias("top"))
    return rows.where(F.col("top").isNotNull()).select(
        *ROSTER_WEEK, F.col("top").alias("highest_scoring_players"))


def swaps_per_bench_player(candidates: DataFrame) -> DataFrame:
    """Earlier swap rule: for each bench player, every candidate pair with that bench
    player's greatest cost, ties kept, so a starter may be replaced several times."""
    per_bench = Window.partitionBy(*LYWR, "bench_player_id")
    best = F.max(exact("point_opportunity_cost")).over(per_bench)
    return (candidates.withColumn("_best", best)
            .where(exact("point_opportunity_cost") == F.col("_best"))
            .select(*CANDIDATE_COLUMNS))


def depth_rank(detail: DataFrame) -> DataFrame:
    """Rank of each player by points within the roster-week and position, best first;
    ties share a rank with gaps after, NULL scores rank below every number."""
    order = Window.partitionBy(*LYWR, "player_position").orderBy(F.col("player_points").desc_nulls_last())
    return detail.select(*LYWR, "player_id", "player_position", "player_points", "is_starter",
                         F.rank().over(order).alias("depth_rank"))


def benched_leaders(detail: DataFrame) -> DataFrame:
    """Earlier swap rule: bench players ranked first at their position, each paired with
    every starter of that roster-week and position. The cost may be zero or negative,
    and is NULL when either score is NULL."""
    ranked = depth_rank(detail.where(F.col("player_position").isNotNull()))
    leaders = ranked.where(~F.col("is_starter") & (F.col("depth_rank") == 1)).select(
        *LYWR, "player_position",
        F.col("player_id").alias("bench_player_id"),
        F.col("player_points").alias("benched_player_points"))
    starters = detail.where(F.col("is_starter") & F.col("player_position").isNotNull()).select(
        *LYWR, "player_position",
        F.col("player_id").alias("starter_player_id"),
        F.col("player_points").alias("starter_player_points"))
    pairs = leaders.join(starters, on=[*LYWR, "player_position"], how="inner")
    cost = as_double(exact("benched_player_points") - exact("starter_player_points"))
    return pairs.select(*LYWR, "player_position", "bench_player_id", "benched_player_points",
                        "starter_player_id", "starter_player_points",
                        cost.alias("point_opportunity_cost"))


def lineup_split(detail: DataFrame) -> DataFrame:
    """Each player-week labelled ``starter`` or ``bench``; a NULL flag is in neither."""
    role = F.when(F.col("is_starter"), F.lit("starter")).otherwise(F.lit("bench"))
    return detail.where(F.col("is_starter").isNotNull()).select(
        *LYWR, "player_id", "player_name", "player_position", "player_points",
        role.alias("lineup_role"))


def position_percentile(performances: DataFrame) -> DataFrame:
    """Percent rank of each player's points among players of the same position in the
    league-week (NULL scores lowest, ties share the lower value, a lone row is 0)."""
    order = Window.partitionBy("_league_id", "_year", "_matchup_week", "player_position").orderBy(
        F.col("player_points").asc_nulls_first())
    return performances.select(*LYWR, "player_id", "player_position", "player_points",
                               F.percent_rank().over(order).alias("position_points_percentile"))
