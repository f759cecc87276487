"""A Merkle manifest of a table: one root, and for every row the proof that it is part of it.

Rows are leaves of one tree per source, in order of their id; the roots of the sources are
the leaves of the tree above. A node is the hash of up to 16 nodes in a row.

Trees are filled from left to right. A new node is given a witness at once: its siblings
so far. Each sibling completed later extends it, and so the witness of every leaf below. No
task needs a whole source: aligned blocks of 4,096 leaves are appended each by itself, and
the roots of the blocks are appended to the tree above them in the same way.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from huddle.config import storage_root

FAN_OUT = 16
HEIGHT = 3  # levels of a block
BLOCK = FAN_OUT ** HEIGHT


def digest(*fields: Column) -> Column:
    """Hash of the fields together: each its size in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class _Node:
    """A digest with its siblings before and after it, and the node made of them all."""

    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, value: str, before: str):
        self.digest, self.before, self.after, self.parent = value, before, "", None


class OpenTree:
    """A tree of ``levels`` levels that is filled from left to right."""

    def __init__(self, levels: int):
        self.runs: list[list[_Node]] = [[] for _ in range(levels + 1)]

    def append(self, value: str, level: int = 0) -> _Node:
        run = self.runs[level]
        if len(run) == FAN_OUT:
            self._close(level)
            run = self.runs[level]
        for sibling in run:
            sibling.after += value
        node = _Node(value, "".join([n.digest for n in run]))
        run.append(node)
        return node

    def _close(self, level: int) -> None:
        run = self.runs[level]
        parent = self.append(hashlib.sha256((run[0].digest + run[0].after).encode()).hexdigest(), level + 1)
        for node in run:
            node.parent = parent
        self.runs[level] = []

    def root(self) -> str:
        """Close all that is open; nothing can be appended after this."""
        for level in range(len(self.runs) - 1):
            self._close(level)
        return self.runs[-1][0].digest


def witness(node: _Node) -> list[dict]:
    """The siblings on the way up, level by level."""
    steps = []
    while node.parent is not None:
        steps.append({"before": node.before, "after": node.after})
        node = node.parent
    return steps


def _levels(nodes: int) -> int:
    """Levels of a block in a tree of so many nodes: enough to leave one node, if the block has all."""
    levels = 0
    while levels < HEIGHT and nodes > FAN_OUT ** levels:
        levels += 1
    return levels


STEPS = ArrayType(StructType().add("before", StringType()).add("after", StringType()))
ARROW_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _in_order(leaves: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree``, and ``nodes``, the size of the tree.

    Rows are sorted over all tasks; only the number of rows of each tree in each task is
    summed up in one place.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = leaves.checkpoint()  # drawing the ranges reads the rows once more
    rows = (leaves.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
            .withColumn("number", F.monotonically_increasing_id()).withColumn("part", F.shiftright("number", 33)).checkpoint())
    tree = Window.partitionBy("tree")
    runs = (rows.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("size"))
            .withColumn("before", F.sum("size").over(tree.orderBy("part")) - F.col("size"))
            .withColumn("nodes", F.sum("size").over(tree)))
    return (rows.join(runs, ["tree", "part"]).withColumn("at", F.col("number") - F.col("first") + F.col("before"))
            .drop("number", "part", "first", "size", "before"))


def _roots(nodes: DataFrame) -> DataFrame:
    """The root of every block of (tree, at, nodes, hash), numbered as the nodes of the tree above."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        nodes = block["nodes"][0].as_py()
        tree = OpenTree(_levels(nodes))
        for value in block["hash"].to_pylist():
            tree.append(value)
        return pa.Table.from_pylist([{"tree": block["tree"][0].as_py(), "at": block["at"][0].as_py() // BLOCK,
                                      "nodes": -(-nodes // BLOCK), "hash": tree.root()}])

    blocks = nodes.select("tree", "at", "nodes", "hash", F.floor(F.col("at") / BLOCK).alias("block"))
    return blocks.groupBy("tree", "block").applyInArrow(run, "tree string, at long, nodes long, hash string")


def _with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes with the witness in their block followed by that of the block, ``above.proof``.

    ``above`` has one row for each block: (tree, at, proof, and any columns to pass down).
    """
    passed = [c for c in above.columns if c not in ("tree", "at", "proof")]

    def run(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree = OpenTree(_levels(block["nodes"][0].as_py()))
        leaves = [tree.append(value) for value in block["hash"].to_pylist()]
        tree.root()
        rest = upper["proof"][0].as_py()
        out = block.drop(["block"]).append_column("proof", pa.array([witness(leaf) + rest for leaf in leaves], ARROW_STEPS))
        for name in passed:
            out = out.append_column(name, pa.array([upper[name][0].as_py()] * len(leaves), pa.string()))
        return out

    schema = StructType([*nodes.schema.fields]).add("proof", STEPS)
    for name in passed:
        schema.add(name, StringType())
    blocks = nodes.withColumn("block", F.floor(F.col("at") / BLOCK))
    return (blocks.groupBy("tree", "block").cogroup(above.withColumnRenamed("at", "block").groupBy("tree", "block"))
            .applyInArrow(run, schema))


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of blocks from the leaves up, and the root of each tree."""
    levels = [leaves]
    while True:
        roots = _roots(levels[-1]).checkpoint()
        if roots.where("nodes > 1").isEmpty():
            return levels, roots
        levels.append(roots)


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their whole proofs, from those of the roots on."""
    for nodes in reversed(levels):
        roots = _with_proofs(nodes, roots)
        if nodes is not levels[0]:
            roots = roots.drop("nodes", "hash")
    return roots


def proofs(leaves: DataFrame, id_col: str = "doc_id", source_col: str = "source", leaf_col: str = "leaf") -> DataFrame:
    """All columns of ``leaves`` followed by subroot, root and ``proof``.

    ``leaves`` has a digest for every row. Leaves of one source ascend by id, null first, and
    by digest where ids are equal; sources ascend by name in bytes, null first. ``proof`` lists, level by
    level, the digests before and after the node on the way from the leaf to the root, each
    as one text. ``folded`` recomputes the root from it. A table without rows has no proofs.
    """
    storage_root(leaves.sparkSession)
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`")), F.lit("")).alias("tree"), F.col(f"`{id_col}`").alias("id"),
                          F.col(f"`{leaf_col}`").alias("hash"), F.struct("*").alias("row"))
    levels, subroots = _grow(_in_order(named, "id", "hash").drop("id").checkpoint())
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    upper, root = _grow(_in_order(sources, "name").checkpoint())
    root = root.select("tree", "at", F.array().cast(STEPS).alias("proof"), F.col("hash").alias("root"))
    of_source = _descend(upper, root).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", "root", F.col("hash").alias("subroot"))
    return _descend(levels, of_source.checkpoint()).select("row.*", "subroot", "root", "proof")


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))
