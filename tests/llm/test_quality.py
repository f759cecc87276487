"""Quality measures and the promise that cutoffs keep."""

import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest

from huddle.llm import quality


def plain(text):
    """The measures that a quality query reports, counted one by one."""
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


TEXTS = [None, "", " \n\t", "a", "a a a", "a a a a", "ä\xa0b c\x85d\x1ce #*$ %&|<>", "x\ny\nx\n\n\nx \ny", "to be or not to be or not", "b " * 3000 + "Ä", "one\r\none\r\n"]


def test_measures(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").collect()
    texts = TEXTS + [r.text for r in docs]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r[0]: tuple(r[1:6]) for r in quality.measures(df).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("rejected, good, share", [(0, 0, .01), (0, 600, .01), (3, 1000, .01), (40, 1000, .05), (70, 1000, .05), (5, 5, .3)])
def test_exact_binomial(rejected, good, share):
    p = Fraction(share)
    exact = sum(comb(good, k) * p ** k * (1 - p) ** (good - k) for k in range(rejected + 1))
    assert quality.chance_of_so_few(rejected, good, share) == pytest.approx(float(exact), rel=1e-9)


def _corpus(spark):
    """Made-up texts: English ones are labelled, German ones hardly, those without language not at all."""
    good, shout, odd = "some plain words " + "of a text", "SOME LOUD WORDS", "a # b # c"
    rows = [(i, "en", good if i % 10 else shout) for i in range(3000)] + [(i, "de", shout) for i in range(3000, 3010)] + [(3010, None, odd), (3011, "en", odd), (3012, "en", None)]
    labels = [(i, 1 if i % 10 else 0) for i in range(3000)] + [(i, 0) for i in range(3000, 3010)] + [(0, None), (1, 1), (1, 0), (9999, 0), (None, 1)]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_only_tested_rules_reject(spark):
    docs, labels = _corpus(spark)
    passed = {r.doc_id: r.passed for r in quality.judge(docs, labels).collect()}
    assert len(passed) == 3013
    assert not any(passed[i] for i in range(0, 3000, 10))
    assert all(passed[i] for i in range(3013) if i >= 3000 or i % 10)  # too few German labels; no bad English text has symbols


def test_a_rule_that_rejects_good_texts_is_not_used(spark):
    docs, labels = _corpus(spark)
    some_good = labels.selectExpr("doc_id", "if(doc_id % 50 = 0, 1, quality) as quality")
    assert all(r.passed for r in quality.judge(docs, some_good).collect())


def test_no_rows_and_no_labels(spark):
    docs, labels = _corpus(spark)
    assert quality.judge(docs.limit(0), labels).collect() == []
    assert all(r.passed for r in quality.judge(docs, labels.limit(0)).collect())
