"""Benchmark passages against a plain comparison of every window of words."""

import itertools
import random

import pytest

from huddle.llm import contamination
from huddle.llm.contamination import MASKS, SPAN, WINDOW


def slow_matching(text: list[str], item: list[str]) -> int:
    """The most equal words in any window of the item laid over any place of the text."""
    best = 0
    for shift in range(-WINDOW, len(text)):
        same = [0 <= k + shift < len(text) and text[k + shift] == w for k, w in enumerate(item)]
        best = max(best, *(sum(same[s:s + WINDOW]) for s in range(len(item) - WINDOW + 1)))
    return best


def test_some_seed_survives_any_two_changed_words():
    for changed in itertools.combinations(range(WINDOW), 2):
        assert any(not {at + m for m in mask} & set(changed) for mask in MASKS for at in range(WINDOW - SPAN + 1))


@pytest.mark.parametrize("at_once", [contamination.SEEDS_AT_ONCE, 50])
def test_leaks_equal_the_plain_comparison(spark, monkeypatch, at_once):
    monkeypatch.setattr(contamination, "SEEDS_AT_ONCE", at_once)
    draw = random.Random(8)
    new = lambda n: [f"w{draw.randint(0, 10_000)}" for _ in range(n)]
    items = [new(draw.randint(13, 40)) for _ in range(8)]
    texts = []
    for _ in range(80):
        item = draw.choice(items)
        start = draw.randint(0, len(item) - 13)
        passage = item[start:start + draw.randint(9, 20)]
        for place in draw.sample(range(len(passage)), draw.randint(0, 4)):
            passage[place] = "changed"
        texts.append(new(draw.randint(0, 30)) + passage + new(draw.randint(0, 30)))
    expected = {(i, k): m for i, t in enumerate(texts) for k, item in enumerate(items) if (m := slow_matching(t, item)) >= 11}
    docs = spark.createDataFrame([(i, ", ".join(t).upper(), 0) for i, t in enumerate(texts)], "doc_id long, text string, item long").repartition(3)
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item"]): r["n_matching"] for r in contamination.leaks(docs, bench).collect()}
    assert found == expected
    assert 10 < len(found) < 75
    stay = contamination.without_leaks(docs, bench)
    assert stay.columns == docs.columns
    assert {r["doc_id"] for r in stay.collect()} == set(range(len(texts))) - {i for i, _ in expected}


def test_short_items_with_every_change_that_counts_as_equal(spark):
    """Items of 1 to 12 words; one more changed word than allowed is no leak."""
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in range(1, 13)}
    texts, expected = [], set()
    for n, item in items.items():
        allowed = n - -(-n * 4 // 5) if n >= 8 else 0
        for changes in range(allowed + 2):
            for changed in itertools.combinations(range(n), changes):
                if changes <= allowed:
                    expected.add((len(texts), n))
                texts.append("before it " + " ".join("other" if k in changed else w for k, w in enumerate(item)) + " after")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    assert {(r["doc_id"], r["item"]) for r in contamination.leaks(docs, bench).collect()} == expected


def test_odd_rows(spark):
    short, tiny = "one two three four five six seven eight nine", "only a few words"
    bench = spark.createDataFrame([(1, short), (2, tiny), (3, None), (4, ""), (1, short)], "item_id long, text string")
    rows = [(1, "x " + short + " y"), (2, short), (2, short), (3, tiny), (4, None), (5, ""), (None, short), (6, "filler " * 50_000 + short)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r["doc_id"], r["item"], r["first_word"]) for r in contamination.leaks(docs, bench).collect()} == {(1, 1, 1), (2, 1, 0), (3, 2, 0), (None, 1, 0), (6, 1, 50_000)}
    assert {r["doc_id"] for r in contamination.without_leaks(docs, bench, least_words=1).collect()} == {4, 5}
    assert contamination.leaks(docs.limit(0), bench).count() == 0
    assert contamination.leaks(docs, bench.limit(0)).count() == 0


def test_short_items_and_equal_ids_drop_no_healthy_text(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    bench = spark.createDataFrame([(1, "yes"), (1, item), (2, "of the"), (None, None)], "item_id long, text string")
    rows = [(1, "yes, of the best"), (1, f"so {item} and so on"), (None, item), (None, "yes"), (2, None), (2, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    stay = contamination.without_leaks(docs, bench)
    assert stay.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in stay.collect()) == [(0, "yes"), (1, "yes, of the best"), (2, ""), (2, "")]
