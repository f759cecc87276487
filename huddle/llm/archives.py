"""Web archives: writing pages as WARC files, reading them back, and auditing replicas.

The audit hashes every record of two replicas and builds a tree of hashes over each file,
whose nodes cover ordered ranges of offsets. Where the roots of a file agree nothing else
is compared; below a root that differs only the differing branches are followed, down to
the damaged records.
"""

from __future__ import annotations

import gzip
import hashlib
import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType

from huddle.config import storage_root
from huddle.llm.batches import by_bytes, columns_of, schema_like
from huddle.llm.shared_files import create, open_file
from huddle.sources.tables import table_exists

FILE_BYTES = 256 << 20
RANGE_BYTES = 64 << 10  # that the lowest nodes of the tree cover
REST_BYTES = 8 << 20  # of what belongs to no record, hashed together
FAN_OUT = 16
DATE = "1970-01-01T00:00:00Z"


def record(url: str, body: bytes) -> bytes:
    """One WARC record, compressed on its own so that it can be read by itself."""
    name = hashlib.sha256(url.encode() + b"\n" + body).hexdigest()
    head = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha256:{name}>\r\nWARC-Date: {DATE}\r\n"
            f"WARC-Target-URI: {' '.join(url.split())}\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 5, mtime=0)


def parse(data: bytes) -> tuple[str, bytes]:
    """The address and body of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    size = int(fields["Content-Length"])
    if rest[size:] != b"\r\n\r\n":
        raise ValueError("the record's length is wrong")
    return fields.get("WARC-Target-URI", ""), rest[:size]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a record; return the index (``id_col``, archive, offset, size).

    ``archive`` is the file's name within ``folder``, which must be new and shared by the
    cluster. Null addresses and pages are written as empty ones.
    """
    def write(batches):
        runs = by_bytes(batches, 2)
        batch = next(runs, None)
        while batch is not None:
            with create(folder, "pages", ".warc.gz") as (path, stream):
                offset = 0
                while batch is not None and offset < FILE_BYTES:
                    records = [record(u or "", (h or "").encode()) for u, h in zip(*(c.to_pylist() for c in batch.columns[1:]))]
                    sizes = [len(r) for r in records]
                    starts = [offset]
                    for size in sizes:
                        starts.append(starts[-1] + size)
                    stream.write(b"".join(records))
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([path.rsplit("/", 1)[1]] * len(records)), pa.array(starts[:-1]),
                                                      pa.array(sizes)], [id_col, "archive", "offset", "size"])
                    offset = starts[-1]
                    batch = next(runs, None)

    schema = schema_like(pages, id_col, archive=StringType(), offset=LongType(), size=LongType())
    columns_of(pages, id_col, url_col, html_col).mapInArrow(write, schema).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _read(index: DataFrame, folder: str, make, name: str, kind) -> DataFrame:
    """The index with ``make(bytes of the record)`` in column ``name``; b"" where the file or its end is missing."""
    def read(batches):
        opened, file = None, None
        for batch in batches:
            archives, offsets, sizes = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("archive", "offset", "size"))
            out = []
            for archive, offset, size in zip(archives, offsets, sizes):
                if archive != opened:
                    opened = archive
                    try:
                        file = open_file(f"{folder}/{archive}")
                    except FileNotFoundError:
                        file = None
                data = b""
                if file is not None and offset < file.size():
                    file.seek(offset)
                    data = file.read(size)
                out.append(make(data))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, name])

    from pyspark.sql.types import StructType

    return index.mapInArrow(read, StructType([*index.schema.fields]).add(name, kind))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The index with the ``html`` of every record."""
    return _read(index, folder, lambda data: parse(data)[1].decode(), "html", StringType())


def _trees(index: DataFrame, folder: str, height: int) -> list[DataFrame]:
    """The replica's hashes: records, then nodes over ever wider ranges of offsets."""
    hashes = _read(index, folder, lambda data: hashlib.sha256(data).hexdigest() if data else None, "hash", StringType())
    levels = [hashes.withColumn("hash", F.coalesce("hash", F.lit("missing"))).checkpoint()]
    for level in range(height):
        below, at, width = (levels[0], "offset", RANGE_BYTES) if not level else (levels[-1], "node", FAN_OUT)
        levels.append(below.groupBy("archive", F.floor(F.col(at) / width).alias("node"))
                      .agg(F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(F.col(at), "hash")))), 256).alias("hash")))
    return levels


def _sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Name and size of every archive in a folder; none if there is no such folder."""
    if not table_exists(spark, folder):
        return spark.createDataFrame([], "archive string, length long")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("archive"), "length")


def _rest(index: DataFrame, left: str, right: str, id_col: str) -> DataFrame:
    """Index rows, without id, for whatever either replica has after the last record of a file or in a file of its own."""
    spark = index.sparkSession
    ends = index.groupBy("archive").agg(F.max(F.col("offset") + F.col("size")).alias("end"))
    longest = _sizes(spark, left).union(_sizes(spark, right)).groupBy("archive").agg(F.max("length").alias("length"))
    more = longest.join(ends, "archive", "left").withColumn("end", F.coalesce("end", F.lit(0))).where("length > end")
    pieces = more.withColumn("offset", F.explode(F.sequence("end", F.col("length") - 1, F.lit(REST_BYTES))))
    return pieces.select(F.lit(None).cast(index.schema[id_col].dataType).alias(id_col), "archive", "offset",
                         F.least(F.lit(REST_BYTES), F.col("length") - F.col("offset")).cast("long").alias("size"))


def audit(index: DataFrame, left: str, right: str, id_col: str = "page_id") -> DataFrame:
    """Records that differ between two replicas: (``id_col``, archive, offset, size, left_hash, right_hash).

    ``index`` tells where the records lie; ``left`` and ``right`` are the folders of the
    replicas. A hash reads ``missing`` where a file, or its end, is not there. Bytes that
    belong to no record, and files that the index does not have, are compared too; they have no id.
    """
    storage_root(index.sparkSession)
    index = columns_of(index, id_col, "archive", "offset", "size")
    index = index.union(_rest(index, left, right, id_col)).checkpoint()
    end = index.agg(F.max("offset")).first()[0] or 0
    height = 1 + max(0, math.ceil(math.log(end // RANGE_BYTES + 1, FAN_OUT)))
    ours, theirs = _trees(index, left, height), _trees(index, right, height)
    differing = None
    for level in range(height, 0, -1):
        pairs = ours[level].alias("l").join(theirs[level].alias("r"), ["archive", "node"]).where("l.hash != r.hash").select("archive", "node")
        if differing is not None:
            above = differing.withColumnRenamed("node", "parent")
            pairs = pairs.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(above, ["archive", "parent"], "left_semi").drop("parent")
        differing = pairs.checkpoint()
        if differing.isEmpty():
            break
    key = ["archive", "offset", "size"]
    suspects = ours[0].withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(differing, ["archive", "node"], "left_semi")
    return (suspects.select(id_col, *key, F.col("hash").alias("left_hash"))
            .join(theirs[0].select(*key, F.col("hash").alias("right_hash")), key).where("left_hash != right_hash")
            .select(id_col, *key, "left_hash", "right_hash"))
