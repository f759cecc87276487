"""Acyclic automata that map word sequences to counts, kept in flat numpy arrays.

States are prefixes. Sequences are added in sorted order, so one that shares its first
words with the sequence before it shares their states, and only what follows is new. The
weight of a path is its count; the count of a prefix is the sum over all paths through it.
"""

from __future__ import annotations

import json
from bisect import bisect_left

import numpy as np
import pyarrow as pa

CODEC = "zstd"


def _small(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in order, and the rows with places among them; column by column, to save memory."""
    known = np.unique(np.concatenate([np.unique(column) for column in rows.T]))
    small = np.empty(rows.shape, np.int32)
    for i, column in enumerate(rows.T):
        small[:, i] = np.searchsorted(known, column)
    return known, small


def _order(rows: np.ndarray, size: int) -> np.ndarray:
    """Positions that sort rows of places among ``size`` codes, which are so small that two numbers hold a row."""
    bits = max(1, size.bit_length())
    per_key = max(1, 63 // bits)
    keys = []
    for at in range(0, rows.shape[1], per_key):
        key = np.zeros(len(rows), np.int64)
        for column in rows[:, at:at + per_key].T:
            key = key << bits | column
        keys.append(key)
    return np.lexsort(keys[::-1])


class CountTransducer:
    """Counts of word sequences of equal length, over whole-number codes of words.

    ``rows`` are the sequences in sorted order without repeats, ``weights`` their counts. They are
    held as ``places`` in ``codes``, the different codes in order: 32 bits instead of 64 for every word.
    """

    def __init__(self, codes: np.ndarray, places: np.ndarray, weights: np.ndarray):
        self.codes, self.places, self.weights = codes, places, weights

    @property
    def rows(self) -> np.ndarray:
        return self.codes[self.places]

    @classmethod
    def build(cls, rows: np.ndarray, weights: np.ndarray | None = None) -> CountTransducer:
        """From sequences in any order; the weights of equal ones are summed."""
        return cls.of_places(*_small(rows), weights)

    @classmethod
    def of_places(cls, codes: np.ndarray, rows: np.ndarray, weights: np.ndarray | None = None) -> CountTransducer:
        """Like ``build``, from sequences of places in ``codes``."""
        weights = np.ones(len(rows), np.int64) if weights is None else weights
        order = _order(rows, len(codes))
        rows, weights = rows[order], weights[order]
        del order
        if not len(rows):
            return cls(codes, rows, weights)
        starts = np.flatnonzero(cls(codes, rows, weights).new_states(rows.shape[1]))
        return cls(codes, rows[starts], np.add.reduceat(weights, starts))

    @classmethod
    def union(cls, parts: list[CountTransducer]) -> CountTransducer:
        codes = np.unique(np.concatenate([p.codes for p in parts]))
        # Arrays are only passed on, so that they are freed once they are sorted.
        return cls.of_places(codes, np.concatenate([np.searchsorted(codes, p.codes).astype(np.int32)[p.places] for p in parts]),
                             np.concatenate([p.weights for p in parts]))

    def new_states(self, depth: int) -> np.ndarray:
        """Whether each sequence enters a new state at ``depth``, not one of the sequence before it."""
        new = np.ones(len(self.places), bool)
        new[1:] = False
        for column in self.places[:, :depth].T:
            new[1:] |= column[1:] != column[:-1]
        return new

    def prefixes(self, depth: int, least: int = 0, edges: list[list[int]] = ()) -> tuple[np.ndarray, np.ndarray]:
        """The states at ``depth`` as sequences of codes, and the count of each: those counted
        ``least`` times or more, and those on the path of one of ``edges``."""
        starts = np.flatnonzero(self.new_states(depth))
        f = np.add.reduceat(self.weights, starts) if len(starts) else starts
        found = f >= least
        for edge in edges:
            on_path = np.ones(len(starts), bool)
            for i in range(depth):
                on_path &= (self.codes == edge[i])[self.places[starts, i]]
            found |= on_path
        return self.codes[self.places[starts[found], :depth]], f[found]

    def cut(self, splitters: list[list[int]]) -> list[CountTransducer]:
        """One part per range: before the first splitter, from each one to the next, and the rest."""
        row = lambda i: self.codes[self.places[i]].tolist()
        ends = [bisect_left(range(len(self.places)), s, key=row) for s in splitters]
        return [CountTransducer(self.codes, self.places[a:b], self.weights[a:b]) for a, b in zip([0, *ends], [*ends, len(self.places)])]

    def to_bytes(self) -> bytes:
        """The labels of all new states, depth by depth, with the number of states after each."""
        used = np.zeros(len(self.codes), bool)
        used[self.places] = True
        number = np.cumsum(used) - 1
        # At once in as few bytes as their largest number needs, so that little is held.
        narrow = lambda a: a.astype(np.min_scalar_type(int(a.max(initial=0))))
        arrays = [narrow(np.diff(self.codes[used], prepend=0))]
        above = np.zeros(len(self.places), bool)
        above[:1] = True
        for depth in range(1, self.places.shape[1] + 1):
            new = self.new_states(depth)
            arrays += [narrow(number[self.places[new, depth - 1]]), narrow(np.diff(np.append(np.flatnonzero(above[new]), new.sum())))]
            above = new
        arrays.append(narrow(self.weights))
        head = json.dumps([[a.dtype.str, len(a)] for a in arrays]).encode()
        data = b"".join([len(head).to_bytes(4, "little"), head, *(a.tobytes() for a in arrays)])
        return len(data).to_bytes(8, "little") + pa.compress(data, CODEC, asbytes=True)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountTransducer:
        data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), CODEC, asbytes=True)
        at = 4 + int.from_bytes(data[:4], "little")
        arrays = []
        for kind, size in json.loads(data[4:at]):
            arrays.append(np.frombuffer(data, kind, size, at))
            at += arrays[-1].nbytes
        codes, weights = np.cumsum(arrays[0].astype(np.int64)), arrays[-1].astype(np.int64)
        columns: list[np.ndarray] = []
        for labels, states in zip(arrays[1:-1:2], arrays[2:-1:2]):
            states = states.astype(np.int64)
            columns = [np.repeat(c, states) for c in columns] + [labels.astype(np.int32)]
        return cls(codes, np.stack(columns, 1), weights)
