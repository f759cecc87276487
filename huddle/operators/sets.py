"""Combining weekly result frames whose columns drifted between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_schema(df: DataFrame, target: StructType) -> DataFrame:
    """``df`` in the layout of ``target``: shared columns cast to the target's types,
    missing ones added as typed NULLs, extra ones dropped -- one projection."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields])


def append_weeks(*frames: DataFrame) -> DataFrame:
    """Bag union of weekly result frames in the first frame's layout; duplicates stay."""
    first, rest = frames[0], frames[1:]
    out = first
    for f in rest:
        out = out.unionByName(conform_schema(f, first.schema))
    return out
