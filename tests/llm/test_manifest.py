"""Manifest proofs against trees built from whole lists of leaves."""

from hashlib import sha256

from pyspark.sql import functions as F

from huddle.llm import manifest


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and for every leaf its siblings on the way up as one text."""
    level, paths, under = leaves, [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for i in run:
                others = "".join(level[j] for j in run if j != i)
                for leaf in under[i]:
                    paths[leaf] += others
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        level = [H(*(level[i] for i in run)) for run in runs]
    return level[0], paths


def check(spark, rows):
    """``rows``: (id, source, leaf). Compares roots and siblings, and folds every proof."""
    got = manifest.proofs(spark.createDataFrame([(*r, "kept", 7) for r in rows], "doc_id long, source string, leaf string, root_ string, at int"))
    got = got.select("doc_id", "source", "leaf", "subroot", "root", manifest.siblings(F.col("proof")), manifest.folded(F.col("leaf"), F.col("proof")),
                     manifest.folded(F.lit("0"), F.col("proof")), "root_", "at").collect()
    by_source = {}
    for ident, source, leaf in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        by_source.setdefault(source, []).append((ident, leaf))
    built = {s: tree([leaf for _, leaf in leaves]) for s, leaves in by_source.items()}
    root, paths = tree([r for r, _ in built.values()])
    expected = [(i, s, leaf, built[s][0], root, path + above) for (s, leaves), above in zip(by_source.items(), paths)
                for (i, leaf), path in zip(leaves, built[s][1])]
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r[:6]) for r in got), key=key) == sorted(expected, key=key)
    assert all(r[6] == root and r[7] != root and tuple(r[8:]) == ("kept", 7) for r in got if r[5])


def test_odd_sources_ids_and_repeated_rows(spark):
    rows = [(i, s, H(str(i), str(s))) for s, n in ((None, 17), ("", 1), ("b", 16), ("ä", 257), ("B", 2)) for i in range(n)]
    check(spark, rows + [(3, "b", H("other")), (3, "b", H("other")), (None, "b", H("no id"))])


def test_a_source_of_several_blocks(spark):
    check(spark, [(i * 7 % 9001, "hot", H(str(i))) for i in range(9001)] + [(1, f"s{i:03}", H("x")) for i in range(300)])


def test_one_row_and_none(spark):
    got = manifest.proofs(spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, leaf string")).first()
    assert (got.subroot, got.root, got.proof) == ("x", "x", [])
    assert manifest.proofs(spark.createDataFrame([], "doc_id long, source string, leaf string")).collect() == []


def test_digests_tell_nulls_and_borders_apart(spark):
    df = spark.createDataFrame([("ä", None, 12), ("", "-", None)], "a string, b string, c int")
    assert [r[0] for r in df.select(manifest.digest(*map(F.col, "abc"))).collect()] == [H("2:ä-2:12"), H("0:1:--")]
