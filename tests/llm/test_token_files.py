"""Token record files: framing, round trip through files, and damage."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from huddle.llm import record_format, token_files
from huddle.llm.shared_files import new_folder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["the ", "ing", "n", " ", "  ", "É", "'s", "'", "...", ".", ",", "\n", "ß", "漢", "😀", "0", "İ", "ΑΣ ", "\x1c", "\x85", "<|endoftext|>", "é", "́", "_", "'ll", "\r\n"]


def slow_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 * (crc & 1))
    return crc ^ 0xFFFFFFFF


def test_checksums_and_frames():
    draw = random.Random(1)
    data = [draw.randbytes(n) for n in (0, 1, 8, 255, 256, 257, 1025, 0)] + [b"123456789"]
    sizes = np.array([len(d) for d in data])
    found = record_format.crc32c(b"".join(data), np.cumsum(sizes) - sizes, sizes)
    assert [int(c) for c in found] == [slow_crc32c(d) for d in data]
    assert found[-1] == 0xE3069283  # the published check value
    stream, lengths = record_format.frame(b"".join(data), sizes)
    ends = np.cumsum(lengths).tolist()
    records = [stream[e - n:e] for e, n in zip(ends, lengths.tolist())]
    assert record_format.payloads(records) == data
    broken = bytearray(records[5])
    broken[40] ^= 1
    with pytest.raises(record_format.CorruptRecord):
        record_format.payloads([records[0], bytes(broken)])


def test_files_give_back_the_tokenizers_ids(spark):
    draw = random.Random(2)
    texts = ["", " ", *("".join(draw.choice(PARTS) for _ in range(draw.randint(0, 40))) for _ in range(1000)), None]
    docs = spark.createDataFrame([(7 * i % 1009, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, start string").repartition(5)
    index = token_files.write_token_files(docs, WORDS, new_folder(spark, "tokens"))
    read = token_files.read_token_files(index.orderBy(F.rand(3))).select("doc_id", "start", "n_tokens", "payload").orderBy("doc_id").collect()
    by_id = {7 * i % 1009: t or "" for i, t in enumerate(texts)}
    library = Tokenizer.from_file(WORDS)
    before = 0
    assert [r["doc_id"] for r in read] == sorted(by_id)
    for row in read:
        ids = library.encode(by_id[row["doc_id"]], add_special_tokens=False).ids + [1]
        assert np.frombuffer(row["payload"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (before, len(ids))
        before += len(ids)
    crc = token_files.read_token_files(index).where("doc_id = 7").select(F.crc32("payload")).first()[0]
    assert crc == zlib.crc32(next(r["payload"] for r in read if r["doc_id"] == 7))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = token_files.write_token_files(docs, WORDS, new_folder(spark, "tokens"))
    assert token_files.read_token_files(index).count() == 0
