"""Near copies by SimHash fingerprints and a Gray-order index.

Equal fingerprints are one entry of the index. The entries are dealt by Gray rank into
groups of equal size. Each group stands in an upper index with the bits that its entries
share; through it a fingerprint also visits those later groups that can hold a neighbour.
Within a group a search tree finds the neighbours, and only the links of a spanning forest
leave the task, so a dense group of near copies gives as many links as it has members.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from huddle.config import storage_root
from huddle.llm.batches import by_bytes, columns_of, schema_like
from huddle.llm.components import components
from huddle.llm.copies import text_digest
from huddle.llm.gray_index import ALL, GrayTree, gray_rank, join_groups

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
WORDS_AT_ONCE = 50_000
GROUP_ROWS = 200_000
LEAST_GROUPS = 16  # so that a small table keeps several tasks busy; more groups mean more visits
QUERIES_AT_ONCE = 10_000
SEED = 42


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint whose bits are set where more than half of the shingle hashes have them.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text of fewer
    words than a shingle is one shingle; without words the fingerprint is zero.
    """
    import xxhash

    words = text.translate(LOWER).split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    ones, total = np.zeros(64, np.int64), len(words) - shingle + 1
    for at in range(0, total, WORDS_AT_ONCE):
        some = words[at:min(at + WORDS_AT_ONCE, total) + shingle - 1]
        grams = map(b" ".join, zip(*(some[k:] for k in range(shingle))))
        hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), grams), "<u8", len(some) - shingle + 1)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (``id_col``, fingerprint) for every row, the 64 bits as a signed number; null counts as empty."""
    def run(batches):
        for batch in by_bytes(batches, 1):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            prints = np.array([simhash(t or b"", shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], [id_col, "fingerprint"])

    return columns_of(docs, id_col, text_col).mapInArrow(run, schema_like(docs, id_col, fingerprint=LongType()))


def _group_patterns(splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leading bits that all fingerprints between two splitters share, as pattern and mask."""
    low = np.concatenate((np.zeros(1, np.uint64), splitters))
    high = np.concatenate((splitters - np.uint64(1), [ALL]))
    differ = low ^ high
    for shift in (1, 2, 4, 8, 16, 32):
        differ |= differ >> np.uint64(shift)
    return (low ^ (low >> np.uint64(1))) & ~differ, ~differ


def _links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect what is near: fingerprints at ``bits`` or fewer differing bits.

    ``prints`` has distinct fingerprints (fingerprint, node).
    """
    rank = F.col("fingerprint")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    signed = rank.bitwiseXOR(F.lit(-(1 << 63)))  # so that signed order is the order of ranks
    groups = max(LEAST_GROUPS, prints.count() // GROUP_ROWS)
    found = prints.agg(F.percentile_approx(signed, [i / groups for i in range(1, groups)] or [0.5], 20 * groups)).first()[0] or []
    splitters = np.unique((np.array(found, np.int64).view(np.uint64)) ^ np.uint64(1 << 63))
    splitters = splitters[splitters > 0]
    patterns, masks = _group_patterns(splitters)

    def visit(batches):
        upper = GrayTree(patterns, masks)
        for whole in batches:
            for at in range(0, whole.num_rows, QUERIES_AT_ONCE):
                batch = whole.slice(at, QUERIES_AT_ONCE)
                own = batch.column(0).to_numpy().view(np.uint64)
                home = np.searchsorted(splitters, gray_rank(own), side="right")
                query, group = upper.search(own, bits)
                there = group >= home[query]
                query, group = query[there], group[there]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group.astype(np.int32)), *(c.take(pa.array(query)) for c in batch.columns)],
                    ["part", "fingerprint", "node"])

    def connect(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        part, prints, nodes = (table.column(i).to_numpy() for i in range(3))
        prints = prints.view(np.uint64)
        rank = gray_rank(prints)
        order = np.argsort(rank, kind="stable")
        prints, nodes, rank = prints[order], nodes[order], rank[order]
        # Visitors seek neighbours among the members only: they meet each other in their own groups.
        member = np.flatnonzero(np.searchsorted(splitters, rank, side="right") == part[order])
        tree = GrayTree(prints[member]) if len(member) else None
        labels = np.arange(len(prints))
        for at in range(0, len(prints) if tree else 0, QUERIES_AT_ONCE):
            query, leaf = tree.search(prints[at:at + QUERIES_AT_ONCE], bits)
            labels = join_groups(labels, query + at, member[leaf])
        tied = np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[labels[tied]])], ["a", "b"])

    return (prints.mapInArrow(visit, "part int, fingerprint long, node long")
            .repartitionById(len(splitters) + 1, F.col("part")).mapInArrow(connect, "a long, b long"))


def _groups(prints: DataFrame, ident: Column, bits: int) -> DataFrame:
    """Add component_id, the smallest ``ident`` reachable over links, to rows with a fingerprint."""
    # Fingerprints are the nodes, not ids: rows with equal ids need not be near each other.
    distinct = prints.groupBy("fingerprint").agg(F.min(ident).alias("least")).checkpoint()
    found = components(_links(distinct.select("fingerprint", F.col("fingerprint").alias("node")), bits))
    grouped = (distinct.join(found, distinct["fingerprint"] == found["node"], "left")
               .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")).checkpoint())
    of_group = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.select("fingerprint", "component").join(of_group, "component").drop("component"), "fingerprint")


def near_copies(docs: DataFrame, shingle: int = 3, bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (``id_col``, fingerprint, component_id) for every row.

    Rows are linked where their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest id reachable over links, the row's own included. Ids
    are whole numbers. A row without an id has no component of its own: it gets that of
    its fingerprint, which is null if no other row has it.
    """
    storage_root(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    return _groups(prints, F.col(f"`{id_col}`").cast("long"), bits).select(F.col(f"`{id_col}`"), "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group, all columns as they were.

    Rows without id stay. Of rows with equal ids only those go whose own text is near a text with a smaller id.
    """
    storage_root(docs.sparkSession)
    ident, text = F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")
    rows = docs.select(F.struct(ident.alias("id"), text_digest(text).alias("digest")).alias("row"), text.alias("text"))
    found = _groups(fingerprints(rows, shingle, "row", "text").checkpoint(), F.col("row.id"), bits)
    dropped = found.where(F.col("row.id") != F.col("component_id")).select("row.*").distinct()
    same = (docs[f"`{id_col}`"].cast("long") == dropped["id"]) & (text_digest(docs[f"`{text_col}`"]) == dropped["digest"])
    return docs.join(dropped, same, "left_anti")
