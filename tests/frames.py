"""Building small feed frames by field name; unnamed fields are NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from huddle.sources.schemas import DDL


def feed_frame(spark: SparkSession, feed: str, records: list[dict]) -> DataFrame:
    schema = StructType.fromDDL(DDL[feed])
    names = [f.name for f in schema.fields]
    unknown = {k for r in records for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)
