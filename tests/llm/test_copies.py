"""Exact and near copies against plain Python."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from huddle.llm import copies, fingerprints
from huddle.llm.components import components
from huddle.llm.gray_index import GrayTree, gray_rank

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_copies(spark, keep):
    draw = random.Random(3)
    texts = [None, "", "Éa", "éa", "ÉA", "a" * 50 + "x", "A" * 50 + "y", *(draw.choice("abcAB") * draw.randint(1, 3) for _ in range(200))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, "Hot text") for i in range(400)]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(4)
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(A_TO_Z)].append(i)
    best = max if keep == "largest" else min
    found = copies.exact_copies(docs, keep=keep).collect()
    assert len(found) == len(rows)
    text_of = dict(rows)
    for row in found:
        group = groups[(text_of[row["doc_id"]] or "").translate(A_TO_Z)]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (best(group), len(group), row["doc_id"] == best(group))
    stay = copies.without_copies(docs, keep=keep)
    assert stay.columns == docs.columns
    assert sorted(r["doc_id"] for r in stay.collect()) == sorted(map(best, groups.values()))


def test_exact_copies_keep_one_of_repeated_rows_and_of_rows_without_id(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["doc_id"], r["text"]) for r in copies.without_copies(docs, keep="largest").collect() if r["doc_id"]) == [(5, "a")]
    assert copies.without_copies(docs).count() == 2
    assert copies.exact_copies(docs.limit(0)).count() == 0


def slow_fingerprint(text: str) -> int:
    words = [w for w in text.translate(A_TO_Z).replace("\n", " ").replace("\t", " ").split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "WORDS_AT_ONCE", 50)
    draw = random.Random(4)
    texts = [None, "", " \n", "One", "one", "two words", "\x85 odd\xa0space É"]
    for _ in range(60):
        words = [draw.choice(["alpha", "beta", "Gamma", "delta", "é", "x"]) + str(draw.randint(0, 40)) for _ in range(draw.randint(1, 400))]
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 3)):
            words = words[:]
            words[draw.randrange(len(words))] = "changed"
            texts.append("\t".join(words))
    docs = spark.createDataFrame([(i + 10, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    prints = [slow_fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in fingerprints.near_copies(docs).collect()}
    assert [found[i + 10]["fingerprint"] & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert [found[i + 10]["component_id"] for i in range(len(texts))] == [g + 10 for g in group]
    assert len(set(group)) < len(set(prints))
    stay = {r["doc_id"] - 10 for r in fingerprints.without_near_copies(docs).collect()}
    assert stay == set(group)


def test_near_copies_of_nothing_and_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c d")], "doc_id long, text string")
    assert [r["component_id"] for r in fingerprints.near_copies(docs).collect()] == [None]
    assert fingerprints.near_copies(docs.limit(0)).count() == 0


def test_gray_tree_finds_all_neighbours():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 1 << 63, 300, np.uint64)
    near = prints[draw.integers(0, 300, 600)] ^ (np.uint64(1) << draw.integers(0, 64, 600).astype(np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 600).astype(np.uint64))
    prints = np.unique(np.concatenate((prints, near)))
    prints = prints[np.argsort(gray_rank(prints))]
    for limit in (0, 1, 2, 4):
        query, leaf = GrayTree(prints).search(prints, limit)
        expected = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= limit)
        assert sorted(zip(query.tolist(), leaf.tolist())) == sorted(map(tuple, expected.tolist()))


def test_components_of_a_chain_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(120, 90), (7, 7), (300, 300), (0, 1)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 90 for i in [90, *range(100, 160)]}


def test_of_equal_ids_only_the_near_copy_goes(spark):
    long = " ".join(f"word{i}" for i in range(2000))
    docs = spark.createDataFrame([(1, long), (5, long + " end"), (5, "something else"), (None, long)], "doc_id long, text string")
    stay = fingerprints.without_near_copies(docs)
    assert sorted(((r["doc_id"] or 0), r["text"][-9:]) for r in stay.collect()) == [(0, " word1999"), (1, " word1999"), (5, "hing else")]
