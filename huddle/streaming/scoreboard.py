"""Live scoreboard: each roster-week's latest score while live pulls stream in.

A streaming aggregation keeps, per (league, year, week, roster), the points of the
newest pull, the first and newest pull times and the set of pull times seen (so copies
and replays count once). State lives in the checkpoint, so a restart resumes with the
same result. Each micro-batch publishes the rows it changed (update mode) to an
append-only changelog tagged with the batch id; the current scoreboard is the newest
changelog row per roster-week, which equals the batch answer over all rows received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.config import LYWR, TS

SCOREBOARD_COLUMNS = [*LYWR, "latest_points", "latest_ts", "first_ts", "pulls_seen"]


def scoreboard_state(matchups: DataFrame) -> DataFrame:
    """The per-roster-week aggregate (works on batch and streaming frames)."""
    agg = matchups.groupBy(*LYWR).agg(
        F.max_by(F.struct(TS, "points"), TS).alias("_latest"),
        F.min(TS).alias("first_ts"),
        F.collect_set(TS).alias("_pulls"))
    return agg.select(*LYWR, F.col("_latest.points").alias("latest_points"),
                      F.col(f"_latest.{TS}").alias("latest_ts"), "first_ts",
                      F.size("_pulls").cast("long").alias("pulls_seen"))


def run_scoreboard(matchups_stream: DataFrame, changelog_path: str, checkpoint: str) -> None:
    """Process everything currently available and publish changed rows."""

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_batch", F.lit(epoch)).write.mode("append").parquet(changelog_path)

    query = (scoreboard_state(matchups_stream).writeStream.outputMode("update")
             .foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_scoreboard(spark: SparkSession, changelog_path: str) -> DataFrame:
    """The newest published row of every roster-week."""
    log = spark.read.parquet(changelog_path)
    newest = Window.partitionBy(*LYWR).orderBy(F.col("_batch").desc())
    return (log.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
            .select(*SCOREBOARD_COLUMNS))
