"""Reading landed feeds and storing derived tables.

Feeds are read with their declared schema, never inferred. Derived tables are Parquet,
partitioned by season and week (never by league: one folder per league-week gives
millions of tiny files) and clustered by league inside each partition. Tables that are
corrected in place also have a fixed number of league buckets below each week, so that a
correction rewrites the buckets of its leagues instead of the whole week.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.config import LEAGUE, WEEK, YEAR, hadoop_path, storage_root
from huddle.sources.schemas import DDL


BUCKET = "_league_bucket"
LEAGUE_BUCKETS = 16


def league_bucket(buckets: int = LEAGUE_BUCKETS) -> Column:
    """The bucket that holds a league's rows."""
    return F.pmod(F.xxhash64(LEAGUE), F.lit(buckets)).cast("int")


def feed_path(tables_dir: str, feed: str) -> str:
    """Path of a feed under ``tables_dir``: a ``<feed>.parquet`` file or folder."""
    return f"{tables_dir.rstrip('/')}/{feed}.parquet"


def stream_path(tables_dir: str, feed: str) -> str:
    """A path a file stream can watch for ``feed``.

    A file stream needs a folder or a glob. A feed stored as a single file is watched
    through a one-name glob that matches exactly that file.
    """
    path = feed_path(tables_dir, feed)
    files, at = hadoop_path(SparkSession.active(), path)
    if files.exists(at) and files.getFileStatus(at).isDirectory():
        return path
    return f"{tables_dir.rstrip('/')}/{{{feed}.parquet}}"


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Batch scan of a landed feed with its declared schema."""
    return spark.read.schema(DDL[feed]).parquet(feed_path(tables_dir, feed))


def write_table(df: DataFrame, path: str, partition_by=(YEAR, WEEK), mode: str = "overwrite",
                cluster_by=(LEAGUE,), dynamic: bool = True, replaced: DataFrame | None = None) -> None:
    """Store a derived table as Parquet, partitioned by ``partition_by``.

    Rows are brought together by the partition columns before writing, so that there are
    few files, and adaptive execution splits a season week that is too large for one task.
    They are sorted by ``cluster_by`` within a file so league filters skip row groups.
    With ``mode='overwrite'`` only the partitions present in ``df`` are replaced (dynamic
    partition overwrite), so a partial refresh keeps the others; ``dynamic=False``
    replaces the whole table.

    ``replaced`` lists partitions to replace even where ``df`` has no rows for them any
    more. Each gets a blank row, without league, which ``read_table`` leaves out.
    """
    cols = [c for c in partition_by]
    out = df
    if cols:
        if replaced is not None:
            out = out.unionByName(replaced.select(*cols).distinct(), allowMissingColumns=True)
        out = out.hint("rebalance", *map(F.col, cols))
    keep = [c for c in cluster_by if c in df.columns]
    if keep:
        out = out.sortWithinPartitions(*(cols + keep))
    writer = out.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Scan a stored table, restoring the column order (and types) of ``like``.

    Partition columns come back last and with inferred types, so callers that need the
    original layout pass the frame they wrote or the column list. Every row of a league
    table has a league; blank rows only mark emptied partitions.
    """
    if like is not None:
        df = spark.read.schema(like.schema).parquet(path)
        if LEAGUE in like.columns:
            df = df.where(F.col(LEAGUE).isNotNull())
        stored = {f.name: f.dataType for f in df.schema.fields}
        return df.select(*[
            F.col(f.name) if stored[f.name].simpleString() == f.dataType.simpleString()
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in like.schema.fields])
    df = spark.read.parquet(path)
    if columns is not None:
        return df.select(*columns)
    return df


def kept_aside(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as they are now, stored once in a new folder.

    Like a checkpoint, but compressed and read by column, and joins know its size."""
    path = f"{storage_root(df.sparkSession)}/aside/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path`` (its folder exists; a table written
    with dynamic partition overwrite has no commit marker at its root)."""
    files, at = hadoop_path(spark, path)
    return files.exists(at)


def _source_note(spark: SparkSession, tables_dir: str, feeds: Sequence[str], path: str):
    """The file in ``path`` that says from which landed files the table was made.

    Landed files are never changed in place: a feed is the same as long as it has the same
    number of files and bytes and the same time of its latest change at the top.
    """
    state = []
    for feed in feeds:
        files, at = hadoop_path(spark, feed_path(tables_dir, feed))
        size = files.getContentSummary(at)
        state.append((feed, size.getFileCount(), size.getLength(), files.getFileStatus(at).getModificationTime()))
    return hadoop_path(spark, f"{path}/_made-from-{hashlib.sha256(repr(state).encode()).hexdigest()}")


def mark_current(spark: SparkSession, tables_dir: str, feeds: Sequence[str], path: str) -> None:
    """Note that the table at ``path`` was made from the feeds as they are now. Replacing the table removes the note."""
    files, note = _source_note(spark, tables_dir, feeds, path)
    files.create(note, True).close()


def is_current(spark: SparkSession, tables_dir: str, feeds: Sequence[str], path: str) -> bool:
    """Whether the table at ``path`` was made from the feeds as they are now."""
    files, note = _source_note(spark, tables_dir, feeds, path)
    return files.exists(note)
