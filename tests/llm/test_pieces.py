"""The piece encoder against the SentencePiece library itself."""

import os
import random

import pytest
import sentencepiece

from huddle.llm import pieces, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["the ", "ing", "ng", "i", "n", "g", " ", "  ", "a", "ab", "\n", "é", "ß", "漢", "😀", "\t", "0", "=", "--", "▁", "<s>", "<0x41>", "\x00", "to", "of ", "tion"]
LONG = ["aaaa" * 100, "in" * 300, "inging" * 200, "the" * 500, "=" * 1000, " " * 50 + "x", "x" + " " * 50, "zw" * 3000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    return ["", " ", "  ", " a", "a ", *LONG, *("".join(draw.choice(PARTS) for _ in range(draw.randint(0, 60))) for _ in range(1500))]


def test_ids_equal_the_library(spark, library, texts):
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["ids"] for r in pieces.encode(docs, MODEL).collect()}
    assert found.pop(-1) == []
    assert [found[i] for i in range(len(texts))] == library.encode(texts)


def test_long_texts_without_spaces_equal_the_library(library):
    draw = random.Random(7)
    parts = [p for p in PARTS if " " not in p] + ["the", "there", "ation", "er", "e", "re", "s", "st"]
    model = pieces.load(MODEL)
    long = ["".join(draw.choice(parts[start:]) for _ in range(15_000)) for start in range(0, len(parts) - 4, 3)]
    words = [pieces.words_of(text) for text in long]
    ids, counts = model.encode_words([w for found in words for w in found])
    assert ids.tolist() == [i for text in long for i in library.encode(text)]
    assert counts.sum() == len(ids)


def test_decoding_equals_the_library_even_for_random_ids(library, texts):
    model = pieces.load(MODEL)
    draw = random.Random(6)
    ids = [[draw.choice([draw.randint(0, 300), draw.randint(0, 31999)]) for _ in range(draw.randint(0, 12))] for _ in range(5000)]
    for sequence in ids + library.encode(texts):
        assert model.decode(sequence).decode() == library.decode(sequence)


def test_counts_equal_the_library_with_small_parts(spark, library, texts):
    long = "some words of a long text  and more ▁ of it " * 3000
    docs = spark.createDataFrame([*enumerate([*texts, long]), (-1, None)], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, MODEL).collect()}
    assert found.pop(-1) == (0, 0)
    assert found == {i: (len(t.encode()), len(library.encode(t))) for i, t in enumerate([*texts, long])}
    for text in texts:
        parts = token_counts.parts_of(text, 7)
        assert " ".join(parts) == text
        assert sum(map(len, library.encode(parts))) == len(library.encode(text))
