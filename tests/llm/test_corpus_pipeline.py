"""All stages on a few documents made up for the test."""

import os
import random

import sentencepiece

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, scratch_dir):
    draw = random.Random(9)
    new = lambda n=80: " ".join(f"{draw.choice('bcdfglmnprst')}{draw.choice('aeiou')}{draw.choice('bdglmnrst')}{draw.choice(['', 'en', 'ing', 'er'])}" for _ in range(n))
    item, copied, near = new(30), new(), new(3000)
    rows = {i: new() for i in range(20)}
    rows |= {30: copied, 31: copied.upper(), 32: copied, 40: near, 41: near + " end", 50: f"{new(20)} {item} {new(20)}", 60: None, 61: "", 62: "123 456"}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows.items()], SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(found) == {*range(20), 32, 40}
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, row in found.items():
        assert row["ids"] == library.encode(rows[i])
        assert row["text"] == rows[i]


def test_stages_keep_columns_and_take_empty_tables(spark, scratch_dir):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, scratch_dir)
        assert found.count() == 0, name
        assert found.columns == (docs.columns if name != "piece ids" else ["doc_id", "ids", "text"])
