"""The whole weekly refresh: landed feeds through bronze, silver and models to gold.

Stages, in dependency order:

* bronze: one exactly-once stream per feed (rosters, matchups, league members, player
  catalogue, draft picks) appends new files to its bronze table;
* silver: streams over the bronze tables append the flattened facts (standings,
  matchup facts, matchup players, owners, draft pick facts);
* history: streams over the bronze and silver tables bring the four Type-2 tables up to date,
  continuing from the open versions;
* models: roster results and player performances are rebuilt for the season weeks with
  rows that no finished run has processed (found by counting the rows of every pull);
  draft results when week-0 data arrived;
* gold: the power ranks of every league season with such pulls are recomputed from its
  earliest changed week on, continuing from the stored rows before it.

A run ends by recording the pulls it processed. A run stopped anywhere is redone by the
next one (every stage is idempotent), and a run with nothing new changes nothing, so
every table equals what one full run over all rows gives. ``full=True`` rebuilds models
and gold from all bronze rows instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.config import DEFAULT_WEIGHTS, LEAGUE, TS, WEEK, YEAR, RankingWeights
from huddle.operators import flatten, models
from huddle.plans.incremental import missing_weeks, read_stored, replace_rows, rerank
from huddle.plans.power_ranks import power_ranks
from huddle.sources import tables
from huddle.sources.schemas import DDL
from huddle.streaming import ingest
from huddle.streaming.history import start_history

BRONZE_FEEDS = ("rosters", "matchups", "league_users", "players", "draft_picks")
# Feeds whose league-weeks feed the power ranks, and the platform-wide catalogue.
RANKING_FEEDS = ("rosters", "matchups", "league_users")


@dataclass(frozen=True)
class Layout:
    """Where the refresh keeps its tables and checkpoints, under one root folder."""

    root: str

    def bronze(self, feed: str) -> str:
        return f"{self.root}/bronze/{feed}"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def history(self, name: str) -> str:
        return f"{self.root}/history/{name}"

    def log(self, name: str) -> str:
        return f"{self.root}/logs/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _silver_jobs(snapshot_ts: dt.datetime):
    return {
        "roster_standings": ("rosters", flatten.roster_standings),
        "matchups_fact": ("matchups", lambda df: flatten.matchup_facts(df, snapshot_ts)),
        "matchup_players": ("matchups", flatten.matchup_players),
        "clean_users": ("league_users", flatten.clean_users),
        "draft_pick_facts": ("draft_picks", flatten.draft_pick_facts),
    }


HISTORY_BUCKETS = 16
# History tables: name -> (log kind, log name, keys, keep the pull time).
HISTORIES = {
    "players_dim": ("bronze", "players", ["player_id"], False),
    "rosters_dim": ("silver", "roster_standings", ["_league_id", "owner_id", "roster_id"], False),
    "matchup_players_dim": ("silver", "matchup_players", ["_league_id", "player_id"], True),
    "users_dim": ("silver", "clean_users", ["_league_id", "owner_id"], False),
}


def _pull_group(feed: str) -> list[str]:
    return [YEAR, WEEK] if feed == "players" else [LEAGUE, YEAR, WEEK]


def pending_pulls(spark: SparkSession, lay: Layout, feed: str) -> DataFrame:
    """Pulls with more bronze rows than a finished run has processed: new ones, older ones
    that landed late, and those of which a further file landed. Bronze tables only grow,
    so a pull without new rows keeps its count. Reads only their envelope columns."""
    pull = [*_pull_group(feed), TS]
    landed = (spark.read.schema(DDL[feed]).parquet(lay.bronze(feed))
              .groupBy(*pull).agg(F.count("*").alias("_rows")))
    done_path = lay.log(f"done_{feed}")
    if tables.table_exists(spark, done_path):
        done = spark.read.parquet(done_path).groupBy(*pull).agg(F.max("_rows").alias("_done"))
        landed = landed.join(done, on=pull, how="left").where(
            F.col("_done").isNull() | (F.col("_rows") > F.col("_done"))).drop("_done")
    return landed


def weekly_refresh(spark: SparkSession, landing: dict[str, str], root: str,
                   weights: RankingWeights = DEFAULT_WEIGHTS,
                   snapshot_ts: dt.datetime | None = None, full: bool = False,
                   fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Run every stage and return the gold power ranks.

    ``landing`` maps each feed to the folder or glob its files land in; ``root`` is
    the folder for all tables and checkpoints of this deployment. ``fmt`` and ``options``
    tell how the landed files are read, e.g. ``json`` with ``landing.JSON_OPTIONS``.
    """
    lay = Layout(root)
    ts = snapshot_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    with ingest.stream_settings(spark):
        ingest.await_all([
            ingest.start_ingest(spark, landing[feed], DDL[feed], lay.bronze(feed), lay.checkpoint(f"bronze_{feed}"), fmt, options)
            for feed in BRONZE_FEEDS])

    def bronze(feed: str) -> DataFrame:
        return spark.read.schema(DDL[feed]).parquet(lay.bronze(feed))

    silver_jobs = _silver_jobs(ts)
    with ingest.stream_settings(spark):
        ingest.await_all([
            ingest.start_refine(spark, lay.bronze(feed), DDL[feed], transform, lay.silver(name),
                                lay.checkpoint(f"silver_{name}"))
            for name, (feed, transform) in silver_jobs.items()])

    def changes(kind: str, source: str) -> DataFrame:
        if kind == "bronze":
            return ingest.read_stream(spark, lay.bronze(source), DDL[source])
        feed, transform = silver_jobs[source]
        columns = transform(spark.createDataFrame([], DDL[feed])).schema
        return ingest.read_stream(spark, lay.silver(source), columns)

    ingest.await_all([
        start_history(spark, changes(kind, source), lay.log(name), lay.history(name), lay.checkpoint(name), keys, TS,
                      keep_sequence=keep, buckets=HISTORY_BUCKETS)
        for name, (kind, source, keys, keep) in HISTORIES.items()])

    pending = {feed: pending_pulls(spark, lay, feed).checkpoint(eager=True) for feed in BRONZE_FEEDS}
    weeks = pending["players"].select(YEAR, WEEK)
    for feed in RANKING_FEEDS:
        weeks = weeks.union(pending[feed].select(YEAR, WEEK))
    # One row per season week with new pulls: a season has ~18, so this list is small.
    changed_weeks = [(r[YEAR], r[WEEK]) for r in weeks.distinct().collect()]

    stored_results = lay.table("roster_results")
    stored_perf = lay.table("player_performances")
    if full or changed_weeks:
        def only_changed(df: DataFrame) -> DataFrame:
            if full:
                return df
            cond = F.lit(False)
            for y, w in changed_weeks:
                cond = cond | ((F.col(YEAR) == y) & (F.col(WEEK) == w))
            return df.where(cond)

        built = {
            stored_perf: models.player_performances(
                only_changed(bronze("matchups")), only_changed(bronze("players")), weights.rookie_years_exp),
            stored_results: models.roster_results(
                only_changed(bronze("matchups")), only_changed(bronze("rosters")),
                only_changed(bronze("league_users"))),
        }
        for path, df in built.items():
            # A week can lose all its rows, when a newer pull no longer has them.
            tables.write_table(df, path, dynamic=not full, replaced=None if full else weeks)
    week0 = pending["draft_picks"].where(F.col(WEEK) == 0).union(
        pending["league_users"].where(F.col(WEEK) == 0)).limit(1).count() > 0
    if full or week0:
        drafted = models.draft_results(bronze("draft_picks"), bronze("league_users"))
        tables.write_table(drafted, lay.table("draft_results"), dynamic=False)

    results_like = models.roster_results(bronze("matchups"), bronze("rosters"), bronze("league_users"))
    perf_like = models.player_performances(bronze("matchups"), bronze("players"))
    gold_path = lay.table("power_ranks")
    if full:
        gold = power_ranks(tables.read_table(spark, stored_results, like=results_like),
                           tables.read_table(spark, stored_perf, like=perf_like), weights)
        tables.write_table(gold.withColumn(tables.BUCKET, tables.league_bucket()), gold_path, (YEAR, WEEK, tables.BUCKET), dynamic=False)
    elif changed_weeks:
        results = tables.read_table(spark, stored_results, like=results_like)
        perf = tables.read_table(spark, stored_perf, like=perf_like)
        by_league = pending["rosters"].select(LEAGUE, YEAR, WEEK)
        for feed in ("matchups", "league_users"):
            by_league = by_league.union(pending[feed].select(LEAGUE, YEAR, WEEK))
        # A new catalogue pull changes every league playing that week.
        by_catalogue = results.select(LEAGUE, YEAR, WEEK).distinct().join(
            pending["players"].select(YEAR, WEEK), on=[YEAR, WEEK], how="left_semi").select(LEAGUE, YEAR, WEEK)
        # A run stopped while it replaced gold partitions can have lost rows of any league.
        stored = read_stored(spark, gold_path)
        lost = missing_weeks(stored, results, perf)
        affected = by_league.union(by_catalogue).union(lost).groupBy(LEAGUE, YEAR).agg(F.min(WEEK).alias("_from"))
        affected = affected.checkpoint(eager=True)
        replace_rows(gold_path, stored, rerank(stored, results, perf, affected, weights), affected)

    for feed in BRONZE_FEEDS:
        pending[feed].write.mode("append").parquet(lay.log(f"done_{feed}"))
    return read_stored(spark, gold_path)
