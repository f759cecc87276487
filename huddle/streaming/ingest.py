"""Landed files to bronze, and bronze to silver, as restartable streams.

The bronze stream applies the declared schema on read and appends every row to a table
partitioned by season and week. The file source and the Parquet sink are exactly-once
together: the checkpoint records which files were read and which batches committed, so
a rerun with nothing new adds nothing, a restart after a stop neither loses nor repeats
rows, and files landed later are picked up by the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from huddle.config import WEEK, YEAR

PARTITIONS = (YEAR, WEEK)
BATCH_BYTES = 64 << 30  # of new files in one micro-batch
SHUFFLE_GROUPS = 200  # With more, a task holds all its rows in memory before it shuffles them.
STREAM_SETTINGS = {
    # Tasks that list the new files of a batch. By default each file gets a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Files of so many season weeks are written side by side. By default a task first sorts all its rows by week.
    "spark.sql.maxConcurrentOutputFileWriters": "40",
}


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """``STREAM_SETTINGS`` for the streams that run within, and the session's own again afterwards."""
    before = {name: spark.conf.get(name, None) for name in STREAM_SETTINGS}
    for name, value in STREAM_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_append(stream: DataFrame, target: str, checkpoint: str,
                 partition_by: Sequence[str] = PARTITIONS) -> StreamingQuery:
    """Start appending everything currently available in ``stream`` to the Parquet table
    at ``target`` (``availableNow``: the query stops once it has caught up)."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(target)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for independent streams started together; they run concurrently."""
    for query in queries:
        query.awaitTermination()


def read_stream(spark: SparkSession, source: str, schema: str | StructType, fmt: str = "parquet",
                max_files: int | None = None, options: dict | None = None, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over ``source`` (a folder or glob) with the declared ``schema``.

    New files of about ``max_bytes`` together go into one micro-batch, so a first run over a
    large backlog proceeds in bounded batches (each committed to the checkpoint), and many
    small files still take few of them. ``max_files`` limits their number instead.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source)


def start_ingest(spark: SparkSession, source: str, schema: str, target: str, checkpoint: str,
                 fmt: str = "parquet", options: dict | None = None) -> StreamingQuery:
    """Start the bronze stream of one feed (see ``ingest_stream``).

    A task reads many pulls, of any week. So rows are brought together by season and week
    before they are written; otherwise each task would add a file to every week. Weeks are few,
    so this takes at most ``SHUFFLE_GROUPS`` partitions; adaptive execution splits large ones."""
    landed = read_stream(spark, source, schema, fmt, options=options)
    groups = min(SHUFFLE_GROUPS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return start_append(landed.hint("rebalance", groups, *map(F.col, PARTITIONS)), target, checkpoint)


def ingest_stream(spark: SparkSession, source: str, schema: str, target: str, checkpoint: str,
                  fmt: str = "parquet", options: dict | None = None) -> None:
    """Bronze job: landed files at ``source`` appended to ``target`` unchanged."""
    with stream_settings(spark):
        start_ingest(spark, source, schema, target, checkpoint, fmt, options).awaitTermination()


def start_refine(spark: SparkSession, source_table: str, schema: str,
                 transform: Callable[[DataFrame], DataFrame], target: str, checkpoint: str,
                 partition_by: Sequence[str] = PARTITIONS) -> StreamingQuery:
    """Start the silver stream of one table (see ``refine_stream``)."""
    return start_append(transform(read_stream(spark, source_table, schema)), target, checkpoint, partition_by)


def refine_stream(spark: SparkSession, source_table: str, schema: str,
                  transform: Callable[[DataFrame], DataFrame], target: str, checkpoint: str,
                  partition_by: Sequence[str] = PARTITIONS) -> None:
    """Silver job: a bronze table streamed through a stateless ``transform``."""
    with stream_settings(spark):
        start_refine(spark, source_table, schema, transform, target, checkpoint, partition_by).awaitTermination()
