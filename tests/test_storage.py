"""Stored tables and landed files: layout, replaced partitions and paths."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from huddle import jobs
from huddle.config import dataset_root
from huddle.operators import models
from huddle.sources import tables
from huddle.sources.tables import read_feed


def test_a_large_season_week_is_written_by_several_tasks(spark, scratch_dir):
    df = spark.range(200_000).select(F.lit(2024).alias("_year"), F.lit(1).alias("_matchup_week"),
                                     F.sha2(F.col("id").cast("string"), 256).alias("_league_id"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        tables.write_table(df.repartition(8), f"{scratch_dir}/t")
    finally:
        spark.conf.unset(size)
    assert len(glob.glob(f"{scratch_dir}/t/_year=2024/_matchup_week=1/*.parquet")) > 3
    assert tables.read_table(spark, f"{scratch_dir}/t", like=df).count() == 200_000


def test_a_week_without_rows_is_replaced_too(spark, scratch_dir):
    df = spark.createDataFrame([("a", 2024, 1), ("a", 2024, 2), ("b", 2024, 3)], "_league_id string, _year int, _matchup_week int")
    tables.write_table(df, f"{scratch_dir}/t")
    tables.write_table(df.where("_matchup_week = 1"), f"{scratch_dir}/t", replaced=df.where("_matchup_week < 3"))
    assert {r["_matchup_week"] for r in tables.read_table(spark, f"{scratch_dir}/t", like=df).collect()} == {1, 3}


def test_folder_of_a_source_does_not_depend_on_the_working_directory(spark, monkeypatch, tmp_path):
    for source in ("hdfs://127.0.0.1:9000/landed", "/data/landed"):
        here = dataset_root(spark, source)
        monkeypatch.chdir(tmp_path)
        assert dataset_root(spark, source) == here


def test_landing_round_trip_keeps_every_field(spark, data_dir):
    d = f"{data_dir}/odd"
    back = jobs.landing_json_roundtrip(spark, d)
    source = read_feed(spark, d, "rosters")
    assert back.columns == source.columns
    assert back.count() == source.count()
    file = next(f for f in back.inputFiles())
    assert '"co_owners":' in spark.read.text(file).first()[0]


def test_backfilled_weeks_reach_the_performances_once(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    copies = jobs.backfill_player_snapshot(spark, d)
    players, matchups = read_feed(spark, d, "players"), read_feed(spark, d, "matchups")
    n = copies.count()
    assert n > 0
    assert jobs.backfill_player_snapshot(spark, d).count() == n
    filled = copies.select("_year", "_matchup_week").distinct()
    assert filled.join(players, ["_year", "_matchup_week"], "left_semi").count() == 0
    performed = models.player_performances(matchups, players.unionByName(copies))
    assert filled.join(performed, ["_year", "_matchup_week"], "left_anti").count() == 0
    newest = players.agg(F.max("_ingested_ts")).first()[0]
    stamps = [r[0] for r in copies.select("_ingested_ts").distinct().collect()]
    assert len(stamps) == filled.count()
    assert all(0 < (t - newest).total_seconds() <= len(stamps) for t in stamps)


def test_rows_kept_aside_outlive_their_source(spark, scratch_dir):
    spark.range(5).write.parquet(f"{scratch_dir}/numbers")
    kept = tables.kept_aside(spark.read.parquet(f"{scratch_dir}/numbers"))
    spark.range(9).write.mode("overwrite").parquet(f"{scratch_dir}/numbers")
    assert sorted(r[0] for r in kept.collect()) == [0, 1, 2, 3, 4]
