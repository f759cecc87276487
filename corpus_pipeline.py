"""From raw documents to piece ids: a training corpus in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the last keep
the columns of ``docs`` and only leave out rows: documents in no language, all but one of
equal texts, all but one of near copies, and documents with benchmark passages. The last
encodes what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.llm import contamination, copies, fingerprints, languages, pieces
from huddle.llm.queries import BITS, PIECES, SHINGLE, table, tokenizer_file
from huddle.llm.shared_files import new_folder


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose text has no language."""
    return languages.with_known_language(docs, languages.learn(docs))


def no_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts keep the one with the largest id."""
    return copies.without_copies(docs, keep="largest")


def no_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    return fingerprints.without_near_copies(docs, SHINGLE, BITS)


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return contamination.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each document, and decode its ids again: columns doc_id, ids and text."""
    model = tokenizer_file(PIECES)
    return pieces.decode(pieces.encode(docs, model), model)


STAGES = [
    ("language", known_language),
    ("exact copies", no_exact_copies),
    ("near copies", no_near_copies),
    ("benchmark leaks", no_benchmark_leaks),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``tables_dir``, each written and read again."""
    docs = table(spark, tables_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
