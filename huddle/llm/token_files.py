"""Token ids of a corpus in binary record files, with an offset index for reads in any order.

Files follow the order of the ids: each task tokenizes one range of documents and writes
it to files of its own. The index, a Parquet table, is written from the tasks that
succeeded, so files of lost attempts are never read. A reader seeks straight to the
records it is given and checks their checksums.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from huddle.llm.batches import WordIds, by_bytes, columns_of, schema_like
from huddle.llm.record_format import frame, payloads
from huddle.llm.shared_files import create, open_file

FILE_BYTES = 256 << 20
READ_BYTES = 8 << 20


OTHER = "\0"


class _Letters(dict):
    """How the tokenizer spells each letter before it merges; OTHER where it would do more than that."""

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        char = chr(code)
        normal = self._tokenizer.normalizer.normalize_str(char)
        runs = self._tokenizer.pre_tokenizer.pre_tokenize_str(normal) if char.isalpha() and normal.isalpha() else []
        self[code] = runs[0][0] if len(runs) == 1 else OTHER
        return self[code]


class WordTokenizer:
    """A tokenizers file whose words never merge over white space, used word by word.

    Most words are letters with at most a full stop or comma behind. These are one run of
    letters for the tokenizer, so they go straight to its merges; any other word takes the
    tokenizer's whole way.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.id_type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self._merge = self.tokenizer.model.tokenize
        self._letters = _Letters(self.tokenizer)
        self._stops = {c: self.encode(c) for c in ".,"}

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids(self, word: str) -> list[int]:
        stop = self._stops.get(word[-1])
        core = word[:-1] if stop else word
        if core.isalpha():
            if core.isascii():
                spelled = core.lower()
            else:
                spelled = core.translate(self._letters) if is_normalized("NFC", core) else OTHER
            if OTHER not in spelled:
                ids = [t.id for t in self._merge(spelled)]
                return ids + stop if stop else ids
        return self.encode(word)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all words and the number of ids of each; no word is empty."""
        ids = list(map(self._ids, words))
        return np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids))


@lru_cache(maxsize=2)
def _load(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def words_of(text: str) -> list[str]:
    """Split at spaces and line ends only; the tokenizer sees to any other white space."""
    return [w for w in text.replace("\n", " ").split(" ") if w]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every text's ids, each text closed by ``end_id``; return the index.

    The index has one row per row of ``docs``: (``id_col``, file, offset, size, start,
    n_tokens), where ``start`` is the number of ids of all rows before it in order of the
    id. Null texts are empty; rows without id come first. Payloads are unsigned
    little-endian numbers, of 16 bits where the vocabulary fits and else of 32. ``folder`` must be new and shared by the cluster.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = columns_of(docs, id_col, text_col).repartitionByRange(parts, F.col(f"`{id_col}`")).sortWithinPartitions(f"`{id_col}`")

    def write(batches):
        known = WordIds(_load(tokenizer_path).encode_words)
        runs = by_bytes(batches, 1)
        batch = next(runs, None)
        before = 0
        while batch is not None:
            with create(folder, "tokens", ".tfrecord") as (path, stream):
                offset = 0
                while batch is not None and offset < FILE_BYTES:
                    ids, counts = known.encode([words_of(t or "") for t in batch.column(1).to_pylist()])
                    ends = np.cumsum(counts)
                    ids = np.insert(ids, ends, end_id).astype(_load(tokenizer_path).id_type)
                    counts = counts + 1
                    data, sizes = frame(ids.tobytes(), counts * ids.itemsize)
                    stream.write(data)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array([path] * len(counts)), pa.array(offset + np.cumsum(sizes) - sizes),
                         pa.array(sizes), pa.array(before + np.cumsum(counts) - counts), pa.array(counts)],
                        [id_col, "file", "offset", "size", "start", "n_tokens"])
                    offset += len(data)
                    before += int(counts.sum())
                    batch = next(runs, None)

    schema = schema_like(docs, id_col, file=StringType(), offset=LongType(), size=LongType(), start=LongType(), n_tokens=LongType())
    # The number of the range tells the order of the tasks; it is stored before any other shuffle.
    ordered.mapInArrow(write, schema).withColumn("range", F.spark_partition_id()).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    # One row per range: few enough for a single window.
    before = (ranges.groupBy("range").agg(F.sum("n_tokens").alias("of_range"))
              .select("range", (F.sum("of_range").over(Window.orderBy("range")) - F.col("of_range")).alias("before")))
    index = ranges.join(F.broadcast(before), "range").withColumn("start", F.col("start") + F.col("before"))
    return index.select(f"`{id_col}`", "file", "offset", "size", "start", "n_tokens")


def read_token_files(index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The index rows with their ``payload``: the ids as unsigned 32-bit little-endian numbers.

    Rows may come in any order and number. A damaged record stops the job.
    """
    def wide(payload: bytes, n_tokens: int) -> bytes:
        return np.frombuffer(payload, f"<u{len(payload) // n_tokens}").astype("<u4").tobytes() if n_tokens else b""

    def read(batches):
        path, file = None, None
        for whole in batches:
            files, offsets, sizes, counts = (whole.column(whole.schema.get_field_index(c)).to_pylist()
                                             for c in ("file", "offset", "size", "n_tokens"))
            at = 0
            while at < whole.num_rows:
                to, total, records = at, 0, []
                while to < whole.num_rows and total < READ_BYTES:
                    if files[to] != path:
                        path, file = files[to], open_file(files[to])
                    if to == at or files[to] != files[to - 1] or offsets[to] != offsets[to - 1] + sizes[to - 1]:
                        file.seek(offsets[to])
                    records.append(file.read(sizes[to]))
                    total += sizes[to]
                    to += 1
                yield pa.RecordBatch.from_arrays([*whole.slice(at, to - at).columns, pa.array(list(map(wide, payloads(records), counts[at:to])), pa.binary())],
                                                 [*whole.schema.names, "payload"])
                at = to

    schema = StructType([*index.schema.fields]).add("payload", BinaryType())
    return index.mapInArrow(read, schema)
