"""Exact copies by content sort, in DataFrame operations only.

Texts are range-partitioned by their first bytes, with splitters taken from a sample, and
sorted within each partition, which places equal texts side by side; grouping the sorted
rows compares each whole text with its neighbour. The splitters also divide the copies of
one text, so even a text that fills a third of the table is spread over many tasks. What
such a text has in all its partitions together is summed up beforehand: there are never
more of them than splitters.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window, functions as F

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SAMPLE_PER_PARTITION = 20
KEY = "struct<head:string,bytes:int,digest:string,spread:bigint>"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. In a pure ASCII text that is what lower() does, and much faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, LETTERS, LETTERS.lower()))


def without_texts(docs: DataFrame, texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has no digest in the one column of ``texts``, all columns as they were."""
    return docs.join(texts, text_digest(docs[f"`{text_col}`"]) == texts[0], "left_anti")


def text_digest(text: Column) -> Column:
    """What tells whole texts apart; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _fresh(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _bucket(key: Column, splitters: list) -> Column:
    """Number of splitters not above ``key``, looked up in blocks instead of one by one."""
    if not splitters:
        return F.lit(0)
    size = math.isqrt(len(splitters)) + 1
    blocks = [splitters[i:i + size] for i in range(0, len(splitters), size)]
    up_to = lambda among: F.size(F.filter(among, lambda s: s <= key))
    block = up_to(F.from_json(F.lit(json.dumps([b[0] for b in blocks])), f"array<{KEY}>"))
    among = F.element_at(F.from_json(F.lit(json.dumps(blocks)), f"array<array<{KEY}>>"), F.greatest(block, F.lit(1)))
    return F.when(block == 0, 0).otherwise((block - 1) * size + up_to(among)).cast("int")


def _marked(docs: DataFrame, id_col: str, text_col: str, keep: str) -> tuple[DataFrame, dict[str, str]]:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is smallest or largest")
    spark = docs.sparkSession
    name = {n: _fresh(docs, n) for n in ("norm", "head", "digest", "bucket", "keep_id", "group_size", "kept", "rank", "all_id", "all_size")}
    col = lambda n: F.col(f"`{name.get(n, n)}`")
    ident = F.col(f"`{id_col}`")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    keyed = (docs.withColumn(name["norm"], lower_ascii(text))
             .withColumns({name["head"]: F.hex(F.substring(col("norm"), 1, 12)), name["digest"]: F.sha2(col("norm"), 256)}))
    key = F.struct(col("head").alias("head"), F.octet_length(text).alias("bytes"), col("digest").alias("digest"), F.xxhash64(ident).alias("spread"))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLE_PER_PARTITION * parts / max(docs.count(), 1))
    sampled = [json.loads(r[0]) for r in
               keyed.sample(share, seed=1).select(key.alias("key")).orderBy("key").select(F.to_json("key")).collect()]
    splitters = [sampled[i * len(sampled) // parts] for i in range(1, parts)] if len(sampled) > 1 else []

    best = F.max if keep == "largest" else F.min
    # Only texts at a splitter can have copies in several partitions. Their lengths sort out most others cheaply.
    at_splitter = keyed.where(F.octet_length(text).isin(sorted({s["bytes"] for s in splitters}))
                              & col("digest").isin(sorted({s["digest"] for s in splitters})))
    whole = at_splitter.groupBy(col("digest")).agg(best(ident).alias(name["all_id"]), F.count("*").alias(name["all_size"]))

    order = ident.desc_nulls_last() if keep == "largest" else ident.asc_nulls_last()
    same = Window.partitionBy(*(col(n) for n in ("bucket", "head", "digest", "norm"))).orderBy(order)
    to_end = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = (keyed.withColumn(name["bucket"], _bucket(key, splitters))
               .repartitionById(len(splitters) + 1, col("bucket"))
               .withColumns({name["rank"]: F.row_number().over(same), name["keep_id"]: F.first(ident).over(to_end),
                             name["group_size"]: F.count("*").over(to_end)}))
    split = col("all_size").isNotNull()
    marked = (grouped.join(F.broadcast(whole), name["digest"], "left")
              .withColumn(name["keep_id"], F.when(split, col("all_id")).otherwise(col("keep_id")))
              .withColumn(name["group_size"], F.coalesce(col("all_size"), col("group_size")))
              .withColumn(name["kept"], (col("rank") == 1) & ident.eqNullSafe(col("keep_id"))))
    return marked, name


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Columns (``id_col``, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal
    texts the row with the smallest (or largest) id stays. A null id stays only where no
    row of the group has one, and of rows with equal ids exactly one is kept.
    """
    marked, name = _marked(docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), id_col, text_col, keep)
    return marked.select(F.col(f"`{id_col}`"), *(F.col(f"`{name[n]}`").alias(n) for n in ("keep_id", "group_size", "kept")),
                         F.col(f"`{name['digest']}`").alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay when every group of equal texts keeps one, all columns as they were."""
    marked, name = _marked(docs, id_col, text_col, keep)
    return marked.where(F.col(f"`{name['kept']}`")).select(*(F.col(f"`{c}`") for c in docs.columns))
