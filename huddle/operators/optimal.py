"""Best possible lineup per roster-week, flex slots included.

Players are taken from the best score down. One is taken if everybody taken so far still
finds a slot, which holds if no set of positions has more players than slots open to it.
Choosing like this gives the greatest total.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.config import LYW, LYWR
from huddle.functions.points import POINTS, as_double, exact, exact_sum
from huddle.operators.pulls import latest_pull

#: Positions that some slot takes together; no slot takes players of two groups.
GROUPS = (("QB", "RB", "WR", "TE"), ("K",), ("DEF",), ("DL", "LB", "DB"))
FLEX = {
    "FLEX": ("RB", "WR", "TE"),
    "WRRB_FLEX": ("RB", "WR"),
    "REC_FLEX": ("WR", "TE"),
    "SUPER_FLEX": ("QB", "RB", "WR", "TE"),
    "IDP_FLEX": ("DL", "LB", "DB"),
}
ACCEPTS = {position: (position,) for group in GROUPS for position in group} | FLEX
BIT = {position: 1 << k for k, position in enumerate(p for group in GROUPS for p in group)}


def slot_limits(slots: Column) -> Column:
    """How many players each set of positions can place in ``slots`` (unknown slots take
    nobody). A set is a sum of the positions' bits."""
    sets = [s for group in GROUPS for n in range(1, len(group) + 1) for s in combinations(group, n)]
    slots = F.coalesce(slots, F.array().cast("array<string>"))

    def room(positions: tuple[str, ...]) -> Column:
        open_to = [slot for slot, takes in ACCEPTS.items() if set(takes) & set(positions)]
        return F.size(F.filter(slots, lambda s: s.isin(open_to)))

    return F.array(*[F.struct(F.lit(sum(BIT[p] for p in s)).alias("positions"), room(s).alias("room")) for s in sets])


def position_bit(position: Column) -> Column:
    """The position's bit, null for positions that no slot takes."""
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in BIT.items() for x in pair]), position)


def best_total(players: Column, limits: Column) -> Column:
    """Greatest exact sum of ``players`` (points, bit of the position) that the limits let play at once."""
    def take(chosen: Column, player: Column) -> Column:
        concerns = lambda limit: limit["positions"].bitwiseAND(player["bit"]) != 0
        full = F.exists(chosen["limits"], lambda limit: (limit["room"] <= 0) & concerns(limit))
        left = F.transform(chosen["limits"], lambda limit: F.struct(
            limit["positions"].alias("positions"), (limit["room"] - concerns(limit).cast("int")).alias("room")))
        return F.when(full, chosen).otherwise(F.struct((chosen["total"] + player["points"]).cast(POINTS).alias("total"), left.alias("limits")))

    nobody = F.struct(F.lit(0).cast(POINTS).alias("total"), limits.alias("limits"))
    return F.aggregate(F.sort_array(players, asc=False), nobody, take, lambda chosen: chosen["total"])


def optimal_lineup_points(detail: DataFrame, leagues: DataFrame) -> DataFrame:
    """Per roster-week of lineup detail whose league-week has known slots: the score of the
    started lineup, the best possible one and the gap between them."""
    limits = latest_pull(leagues, copies_key=[]).select(*LYW, slot_limits(F.col("roster_positions")).alias("limits"))
    # Players without points cannot raise a total.
    bit = position_bit(F.col("player_position"))
    useful = bit.isNotNull() & (F.col("player_points") > 0)
    player = F.struct(exact("player_points").alias("points"), bit.alias("bit"))
    lineups = detail.groupBy(*LYWR).agg(exact_sum("player_points", F.col("is_starter")).alias("started"),
                                        F.collect_list(F.when(useful, player)).alias("players"))
    best = lineups.join(limits, on=LYW).select(*LYWR, "started", best_total(F.col("players"), F.col("limits")).alias("best"))
    return best.select(*LYWR, as_double(F.col("started")).alias("starter_points"), as_double(F.col("best")).alias("optimal_points"),
                       as_double(F.col("best") - F.col("started")).alias("optimal_gap"))
