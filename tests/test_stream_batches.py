"""Micro-batches of file streams are limited by bytes."""

from __future__ import annotations

from huddle.streaming.ingest import STREAM_SETTINGS, read_stream, stream_settings


def batches(spark, stream, checkpoint) -> list[int]:
    """Rows in each micro-batch."""
    sizes = []
    query = (stream.writeStream.foreachBatch(lambda df, _: sizes.append(df.count())).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sizes


def test_many_small_files_take_few_batches(spark, scratch_dir):
    spark.range(1200).repartition(1200).write.json(f"{scratch_dir}/small")
    assert batches(spark, read_stream(spark, f"{scratch_dir}/small", "id long", "json"), f"{scratch_dir}/one") == [1200]
    split = batches(spark, read_stream(spark, f"{scratch_dir}/small", "id long", "json", max_bytes=8000), f"{scratch_dir}/some")
    assert sum(split) == 1200 and 1 < len(split) < 5


def test_streams_write_weeks_side_by_side_and_leave_the_session_as_it_was(spark):
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = {name: spark.conf.get(name) for name in STREAM_SETTINGS}
    try:
        with stream_settings(spark):
            assert int(spark.conf.get(writers)) >= 18  # weeks of a season
            raise ValueError("made up for the test")
    except ValueError:
        pass
    assert {name: spark.conf.get(name) for name in STREAM_SETTINGS} == before
