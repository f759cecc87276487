"""Bronze streams: exactly the landed rows, a rerun adds nothing, new files are read."""

from __future__ import annotations

import os
import re

from huddle.sources.schemas import DDL
from huddle.sources.tables import read_feed
from huddle.streaming.ingest import ingest_stream, refine_stream, start_ingest
from huddle.operators import flatten
from tests.helpers import assert_same_rows


def test_bronze_stream_restart_and_new_files(spark, data_dir, scratch_dir):
    d = f"{data_dir}/odd"
    rosters = read_feed(spark, d, "rosters")
    landing = os.path.join(scratch_dir, "landing")
    first, second = rosters.where("_matchup_week <= 8"), rosters.where("_matchup_week > 8")
    first.write.parquet(landing + "/part1")
    target, cp = f"{scratch_dir}/bronze", f"{scratch_dir}/cp"

    def bronze():
        return spark.read.schema(DDL["rosters"]).parquet(target).select(*rosters.columns)

    ingest_stream(spark, landing + "/*", DDL["rosters"], target, cp)
    assert bronze().count() == first.count()
    ingest_stream(spark, landing + "/*", DDL["rosters"], target, cp)
    assert bronze().count() == first.count()
    second.write.parquet(landing + "/part2")
    ingest_stream(spark, landing + "/*", DDL["rosters"], target, cp)
    got = bronze().toPandas()
    expected = rosters.toPandas()
    assert len(got) == len(expected)
    keys = ["_league_id", "_year", "_matchup_week", "_ingested_ts", "roster_id"]
    assert_same_rows(got[keys], expected[keys])


def test_silver_stream_equals_batch_transform(spark, data_dir, scratch_dir):
    d = f"{data_dir}/odd"
    landing = os.path.join(scratch_dir, "m")
    read_feed(spark, d, "matchups").write.parquet(landing)
    ingest_stream(spark, landing, DDL["matchups"], f"{scratch_dir}/bronze", f"{scratch_dir}/cp1")
    refine_stream(spark, f"{scratch_dir}/bronze", DDL["matchups"], flatten.matchup_players,
                  f"{scratch_dir}/silver", f"{scratch_dir}/cp2")
    expected = flatten.matchup_players(read_feed(spark, d, "matchups"))
    got = spark.read.parquet(f"{scratch_dir}/silver").select(*expected.columns)
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_small_landed_files_do_not_scatter_a_week(spark, scratch_dir):
    rows = spark.range(400).selectExpr("cast(id as string) AS league_id", "2024 AS _year", "cast(id % 2 as int) AS _matchup_week")
    rows.repartition(40).write.json(f"{scratch_dir}/landing")
    ingest_stream(spark, f"{scratch_dir}/landing", rows.schema, f"{scratch_dir}/bronze", f"{scratch_dir}/cp", "json")
    stored = spark.read.parquet(f"{scratch_dir}/bronze")
    assert stored.count() == 400
    assert len(stored.inputFiles()) == 2


def test_many_shuffle_partitions_do_not_make_tasks_hold_their_rows(spark, scratch_dir, capsys):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.range(90).selectExpr("id", "2024 AS _year", "cast(id % 3 as int) AS _matchup_week").write.parquet(f"{scratch_dir}/landing")
    spark.conf.set("spark.sql.shuffle.partitions", "600")
    try:
        query = start_ingest(spark, f"{scratch_dir}/landing", "id long, _year int, _matchup_week int", f"{scratch_dir}/bronze", f"{scratch_dir}/cp")
        query.awaitTermination()
        query.explain()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = re.findall(r"hashpartitioning\(.*?, (\d+)\)", capsys.readouterr().out)
    assert partitions and all(int(n) <= 200 for n in partitions)
    stored = spark.read.parquet(f"{scratch_dir}/bronze")
    assert stored.count() == 90 and len(stored.inputFiles()) <= 3
