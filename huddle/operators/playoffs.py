"""Playoff brackets: the path of every roster, and each roster's chance of the title.

A bracket has fewer matches than its league has rosters, so one row holds a whole bracket
and both jobs walk its matches in order of their rounds.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.config import LEAGUE, LY, LYR, TS, WEEK
from huddle.functions import ship_by_value
from huddle.operators.pulls import latest_pull

ship_by_value(__name__)

REACHED = ("array<struct<roster_id:int,step:int,r:int,m:int,from_m:int,opponent_roster_id:int,result:string,place:int,"
           "won:boolean,lost:boolean>>")
PATH_COLUMNS = ["roster_id", "step", "r", "m", "from_m", "opponent_roster_id", "result", "place"]


def _arrivals(reached: Column, match: Column, slot: str, other: str) -> Column:
    """Ways into a slot of ``match``: its own team, or who won or lost the linked match."""
    link = match[f"{slot}_from"]

    def way(roster: Column, from_m: Column) -> Column:
        return F.struct(roster.alias("roster"), from_m.cast("int").alias("from_m"), match[other].alias("opponent"))

    def moved_on(end: str, flag: str) -> Column:
        came = F.filter(reached, lambda a: (a["m"] == link[end]) & a[flag] & (a["r"] < match["r"]))
        return F.transform(came, lambda a: way(a["roster_id"], a["m"]))

    enters = F.coalesce(link["w"], link["l"]).isNull()
    return F.when(enters, F.array(way(match[slot], F.lit(None)))).otherwise(
        F.concat(moved_on("w", "won"), moved_on("l", "lost")))


def _with_match(reached: Column, match: Column) -> Column:
    """``reached`` and a row for every roster that gets to ``match``, by its first way in."""
    def add(found: Column, way: Column) -> Column:
        roster = way["roster"]
        won, lost = (F.coalesce(match[end] == roster, F.lit(False)) for end in ("w", "l"))
        row = F.struct(
            roster, (F.size(F.filter(found, lambda a: a["roster_id"] == roster)) + 1), match["r"], match["m"],
            way["from_m"], way["opponent"], F.when(won, "won").when(lost, "lost"),
            F.when(won, match["p"]).when(lost, match["p"] + 1), won, lost)
        known = F.exists(found, lambda a: (a["roster_id"] == roster) & (a["m"] == match["m"]))
        return F.when(roster.isNull() | known, found).otherwise(
            F.concat(found, F.array(row).cast(REACHED)))

    ways = F.concat(_arrivals(reached, match, "t1", "t2"), _arrivals(reached, match, "t2", "t1"))
    return F.aggregate(ways, reached, add)


def bracket_paths(brackets: DataFrame) -> DataFrame:
    """One row per roster and match it reached, in the newest pull of each bracket.

    A roster enters at a slot that names it without a link. From a match it won or lost it
    moves on to the later matches whose links say so, whatever teams those name. ``step``
    numbers its matches; ``place`` follows from the matches that decide one.
    """
    newest = latest_pull(brackets, group=[*LY, "bracket"], copies_key=["m"])
    match = F.struct("r", "m", "t1", "t2", "w", "l", "p", "t1_from", "t2_from")
    whole = newest.groupBy(*LY, "bracket").agg(F.sort_array(F.collect_list(match)).alias("matches"))
    none = F.array().cast(REACHED)
    reached = whole.select(*LY, "bracket", F.explode(F.aggregate("matches", none, _with_match)).alias("x"))
    return reached.select(*LY, "bracket", *[F.col(f"x.{c}").alias(c) for c in PATH_COLUMNS])


def title_chances(matches: list[dict], strength: dict[int, float]) -> dict[int, float]:
    """Each entered roster's chance to win the match for place 1; empty for a broken bracket.

    Roster a beats b with chance a / (a + b) of their strengths, or one half if both are 0.
    Matches are played in order. Only results that a later match needs are kept apart, so a
    roster that can come back after a loss is counted right.
    """
    matches = sorted(matches, key=lambda x: (x["r"], x["m"]))
    rounds = {x["m"]: x["r"] for x in matches}
    slots, entered = {}, []
    for x in matches:
        slots[x["m"]] = []
        for team, link in ((x["t1"], x["t1_from"] or {}), (x["t2"], x["t2_from"] or {})):
            source = next(((link[end], end) for end in ("w", "l") if link.get(end) is not None), None)
            if source is None:
                entered.append(team)
            elif rounds.get(source[0], x["r"]) >= x["r"]:
                return {}
            slots[x["m"]].append((team, source))
    finals = [x["m"] for x in matches if x["p"] == 1]
    if len(finals) != 1 or None in entered or len(set(entered)) < len(entered):
        return {}

    order, needed_after, needed = [], [], {(finals[0], "w")}
    for x in reversed(matches):
        m = x["m"]
        if {(m, "w"), (m, "l")} & needed:
            order.append(m)
            needed_after.append(sorted(needed))
            needed = needed - {(m, "w"), (m, "l")} | {source for _, source in slots[m] if source}
    worlds = {(): 1.0}
    for m, kept in zip(reversed(order), reversed(needed_after)):
        after = defaultdict(float)
        for world, chance in worlds.items():
            known = dict(world)
            a, b = (known[source] if source else team for team, source in slots[m])
            both = strength.get(a, 0.0) + strength.get(b, 0.0)
            a_wins = strength.get(a, 0.0) / both if both else 0.5
            for winner, loser, share in ((a, b, a_wins), (b, a, 1 - a_wins)):
                known |= {(m, "w"): winner, (m, "l"): loser}
                after[tuple((k, known[k]) for k in kept)] += chance * share
        worlds = after
    chances = dict.fromkeys(entered, 0.0)
    for ((_, winner),), chance in worlds.items():
        chances[winner] += chance
    return chances


def title_odds(brackets: DataFrame, leagues: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each playoff roster's strength and chance of the title, as seen before the playoffs.

    ``strength`` is the smoothed power score of the roster's last ranked week before the
    playoffs start, 0 if there is none. Results so far are ignored. Brackets that cannot be
    played out (an empty or repeated entry, a link to no earlier match, no single match for
    place 1) and leagues without a playoff start have no rows.
    """
    starts = (leagues.groupBy(*LY).agg(F.max_by("settings.playoff_week_start", TS).alias("start"))
              .where("start is not null"))
    strengths = (ranks.join(starts, on=LY).where(F.col(WEEK) < F.col("start"))
                 .groupBy(*LYR).agg(F.max_by("power_rank_score", WEEK).alias("strength"))
                 .groupBy(*LY).agg(F.collect_list(F.struct("roster_id", F.coalesce("strength", F.lit(0.0)).alias("strength"))).alias("strengths")))
    newest = latest_pull(brackets.where(F.col("bracket") == "winners"), group=LY, copies_key=["m"])
    whole = (newest.groupBy(*LY).agg(F.collect_list(F.struct("r", "m", "t1", "t2", "p", "t1_from", "t2_from")).alias("matches"))
             .join(starts, on=LY, how="left_semi").join(strengths, on=LY, how="left"))
    schema = f"{LEAGUE} string, _year int, roster_id int, strength double, title_odds double"
    fields = pa.schema([(LEAGUE, pa.string()), ("_year", pa.int32()), ("roster_id", pa.int32()),
                        ("strength", pa.float64()), ("title_odds", pa.float64())])

    def play(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                strength = {s["roster_id"]: s["strength"] for s in row["strengths"] or []}
                for roster, chance in title_chances(row["matches"], strength).items():
                    found.append({LEAGUE: row[LEAGUE], "_year": row["_year"], "roster_id": roster,
                                  "strength": strength.get(roster, 0.0), "title_odds": chance})
            yield pa.RecordBatch.from_pylist(found, fields)

    return whole.select(*LY, "matches", "strengths").mapInArrow(play, schema)
