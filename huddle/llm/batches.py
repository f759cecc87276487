"""Helpers shared by the operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 4 << 20


def columns_of(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, so that further columns of any name cannot interfere."""
    return df.select(*(F.col(f"`{n}`") for n in names))


def schema_like(df: DataFrame, name: str, **added: DataType) -> StructType:
    """The type of column ``name``, followed by the added columns."""
    return StructType([StructField(name, df.schema[name].dataType)]
                      + [StructField(k, t) for k, t in added.items()])


def by_bytes(batches: Iterator[pa.RecordBatch], column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``limit`` bytes together.

    A longer text makes a run of its own, so no row is ever split here.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``start .. start+count-1`` of every run, one run after the other."""
    total = int(counts.sum())
    shift = starts - np.concatenate(([0], np.cumsum(counts)[:-1])) if len(counts) else starts
    return np.repeat(shift, counts) + np.arange(total)


class WordIds(dict):
    """Token ids of distinct words, so that a repeated word is tokenized once per worker.

    ``tokenize`` turns a list of new words into (flat ids, ids per word). At most
    ``limit`` words are remembered; beyond it the memory starts afresh.
    """

    def __init__(self, tokenize, limit: int = 500_000):
        super().__init__()
        self._tokenize, self._limit = tokenize, limit
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self._new: list[str] = []
        self._ids, self._starts, self._counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        self._new.append(word)
        return code

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, given as lists of words, and the number of ids of each."""
        if len(self) > self._limit:
            self._reset()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
        if self._new:
            ids, counts = self._tokenize(self._new)
            self._starts = np.concatenate((self._starts, len(self._ids) + np.cumsum(counts) - counts))
            self._counts = np.concatenate((self._counts, counts))
            self._ids = np.concatenate((self._ids, ids.astype(np.int32)))
            self._new = []
        counts = self._counts[codes]
        ends = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(sizes)))]
        return self._ids[gather(self._starts[codes], counts)], np.diff(ends)


def list_array(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids, pa.int32()))
