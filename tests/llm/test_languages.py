"""The byte network: its gradients, and what it makes of texts it has not seen."""

import random

import numpy as np

from huddle.llm import byte_network, languages

WORDS = {
    "en": "the house stands near a quiet river where children play with their dogs every evening after school".split(),
    "de": "das haus steht nahe einem ruhigen fluss wo kinder jeden abend nach der schule mit ihren hunden spielen".split(),
    "fi": "talo seisoo hiljaisen joen lähellä missä lapset leikkivät koiriensa kanssa joka ilta koulun jälkeen".split(),
}


def labelled(draw: random.Random, n: int) -> list[tuple[int, str, str]]:
    return [(i, " ".join(draw.choices(WORDS[lang], k=draw.randint(5, 60))), lang) for i, lang in enumerate(draw.choices(sorted(WORDS), k=n))]


def test_gradients_equal_small_differences():
    draw = np.random.default_rng(2)
    net = byte_network.train([b"abc", b"xyz"], ["a", "b"], rounds=1)
    for name in ("of_byte", "of_state", "out", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    steps, truth = draw.integers(97, 123, (6, 5)).astype(np.uint8), draw.integers(0, 2, 5)
    _, slopes = net.gradients(steps, truth)
    for weights, slope in zip((net.of_byte, net.of_state, net.out, net.bias), slopes):
        for at in map(tuple, np.argwhere(np.abs(slope) > 1e-4)[::7]):
            was, losses = weights[at], []
            for step in (1e-3, -1e-3):
                weights[at] = was + step
                losses.append(net.gradients(steps, truth)[0])
            weights[at] = was
            assert abs((losses[0] - losses[1]) / 2e-3 - slope[at]) < 1e-3 * max(1, abs(slope[at]))


def test_unseen_texts_and_odd_rows(spark):
    draw = random.Random(1)
    learned = spark.createDataFrame(labelled(draw, 300) + [(-1, None, "en"), (-2, "text", None)], "doc_id long, text string, lang string")
    model = languages.learn(learned)
    assert model.labels == ["de", "en", "fi"]
    fresh = labelled(draw, 200)
    long = (1000, " ".join(draw.choices(WORDS["fi"], k=100_000)), "fi")
    odd = [(2000, None, ""), (2001, "", ""), (2002, "12 345 -- !?", ""), (2003, "\n", "")]
    docs = spark.createDataFrame([*fresh, fresh[0], long, *odd], "doc_id long, text string, lang_pred string")
    found = languages.predict(docs, model).collect()
    assert len(found) == len(fresh) + 2 + len(odd)
    by_id = {r["doc_id"]: r for r in found}
    assert [(by_id[i]["lang_pred"], by_id[i]["score"]) for i, *_ in odd] == [("und", 0)] * len(odd)
    right = [by_id[i]["lang_pred"] == lang for i, _, lang in [*fresh, long]]
    assert right[-1] and sum(right) >= 0.97 * len(right)
    assert all(0 <= r["score"] <= 1 for r in found)
    stay = languages.with_known_language(docs, model)
    assert stay.columns == docs.columns
    assert stay.count() == len(fresh) + 2


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    model = languages.learn(docs)
    assert {r["doc_id"]: r["lang_pred"] for r in languages.predict(docs, model).collect()} == {1: None, 2: "und"}
    assert [r["doc_id"] for r in languages.with_known_language(docs, model).collect()] == [1]
    assert languages.predict(docs.limit(0), model).count() == 0


def test_of_equal_ids_only_the_text_without_language_goes(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (1, None, "en"), (1, "12", "en"), (None, "more words", "de")], "doc_id long, text string, lang string")
    stay = languages.with_known_language(docs, languages.learn(docs))
    assert sorted(r["text"] for r in stay.collect()) == ["more words", "some words"]
