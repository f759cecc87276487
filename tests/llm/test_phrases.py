"""Collocations against a plain count of all phrases."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from huddle.llm import phrases
from huddle.llm.count_transducer import CountTransducer

ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top, covered=100):
    """Every phrase counted one by one, as the docstrings define it."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(ASCII)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                f[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = {(p[i:j]) for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= covered * counts[p[i:j]]}
        rated = []
        for p, a in found.items():
            if p not in inside:
                cuts = [(1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rated.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rated)[:top], 1)]
    return sorted(out)


ODD = [("en", None), ("en", ""), (None, "Ab ab\tab  AB, ab. ab"), ("en", "ä Ä\xa0b, " * 9), (None, "ab ab"), ("en", "one two three four five six " * 7),
       ("en", "one two three four five six " * 7), ("de", "one two\nthree four\x0bfive\x85six"), ("de", ".,;:!?"), ("und", "ab ab ab")]


@pytest.mark.parametrize("shard, ranges", [(1_000_000, 2_000_000), (7, 3)])
def test_odd_rows_and_tiny_shards(spark, monkeypatch, shard, ranges):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    monkeypatch.setattr(phrases, "RANGE_WORDS", ranges)
    monkeypatch.setattr(phrases, "VOCABULARY_WORDS", shard)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in ODD], "lang string, text string, words int, phrase string")
    got = phrases.collocations(docs, least=3, top=6)
    assert sorted(map(tuple, got.collect())) == plain(ODD, 3, 6)


def test_words_that_share_a_code_get_others(spark, monkeypatch):
    codes = phrases.word_code
    monkeypatch.setattr(phrases, "word_code", lambda lang, word, seed: codes(lang, word, seed) if seed else 1 + len(word) % 3)
    monkeypatch.setattr(phrases, "BITMAP_BITS", phrases.BITMAP_ROW)
    docs = spark.createDataFrame(ODD, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs, least=3, top=6).collect())) == plain(ODD, 3, 6)


def test_all_documents_of_a_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    assert sorted(map(tuple, phrases.collocations(docs, least=10, top=300, covered=80).collect())) == plain(rows, 10, 300, 80)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_automata_keep_their_counts():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 5, (500, 5)) * 10 ** 10
    counts = Counter(map(tuple, rows.tolist()))
    built = CountTransducer.build(rows)
    again = CountTransducer.from_bytes(built.to_bytes())
    assert dict(zip(map(tuple, again.rows.tolist()), again.weights.tolist())) == counts
    parts = again.cut([rows[0].tolist(), [3 * 10 ** 10, 0, 0, 0, 1]] if rows[0, 0] < 3 * 10 ** 10 else [[0, 1, 0, 0, 0]])
    assert sum(len(p.rows) for p in parts) == len(counts)
    twice = CountTransducer.union([*parts, built])
    assert dict(zip(map(tuple, twice.rows.tolist()), twice.weights.tolist())) == {k: 2 * v for k, v in counts.items()}
    states, sums = built.prefixes(2)
    assert dict(zip(map(tuple, states.tolist()), sums.tolist())) == Counter(tuple(r[:2]) for r in rows.tolist())


def test_uniting_automata_takes_little_memory():
    rng = np.random.default_rng(2)
    parts = [CountTransducer.build(rng.integers(1, 1 << 62, 5000)[rng.integers(0, 5000, (100_000, 5))]) for _ in range(2)]
    tracemalloc.start()
    united = CountTransducer.union(parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(united.weights) == 200_000
    assert peak < 100 * len(united.weights)


def test_long_sequences_of_rare_pairs_are_not_held(spark, monkeypatch):
    kept = []
    sequences = phrases._sequences

    def watched(shards, frequent, pairs=None):
        found = sequences(shards, frequent, pairs)
        kept.append(sum(len(CountTransducer.from_bytes(bytes(r[0])).weights) for r in found.select("automaton").collect()))
        return found

    monkeypatch.setattr(phrases, "_sequences", watched)
    # Forty frequent words in an order that hardly repeats, and one phrase that does.
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 40, 200)) + ". of one mind" for _ in range(20)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").coalesce(1)
    found = phrases.collocations(docs, least=20)
    assert sorted(map(tuple, found.collect())) == plain([("en", t) for t in texts], 20, 2000)
    assert kept[1] < 10 and kept[0] <= 40 * 40 + 2
