"""One job per operator over a folder of Parquet tables: ``job(spark, tables_dir)``.

Tokenizer files are read from the folder that TOKENIZER_DIR names, which every executor
must see under the same path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from huddle.llm import articles, contamination, copies, fingerprints, languages, licences, manifest, phrases, pieces, quality, token_counts, token_files
from huddle.llm.shared_files import new_folder

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
TOKEN_LIMIT = 4096
SHINGLE, BITS = 3, 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence text or notice in the documents."""
    return licences.find_licences(table(spark, tables_dir, "documents"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    model = tokenizer_file(PIECES)
    decoded = pieces.decode(pieces.encode(table(spark, tables_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its address."""
    pages = table(spark, tables_dir, "pages")
    return articles.extract(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page").select("page.page_id", "page.url", "text", "n_chars")


def token_record_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to record files and describe what is read back."""
    index = token_files.write_token_files(table(spark, tables_dir, "documents"), tokenizer_file(WORDS), new_folder(spark, "token-files"))
    return token_files.read_token_files(index).select("doc_id", "start", "n_tokens", F.crc32("payload").alias("ids_crc32"))


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = languages.learn(docs.where(~_held_out()))
    return languages.predict(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = fingerprints.near_copies(table(spark, tables_dir, "documents"), SHINGLE, BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, one row per document and item."""
    return contamination.leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text: the one with the largest id."""
    return copies.exact_copies(table(spark, tables_dir, "documents"), keep="largest")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is over the usual context length."""
    counted = token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file(PIECES))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def phrase_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.collocations(table(spark, tables_dir, "documents"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proof for every document that it is part of the table, tried on documents of which some were tampered with.

    Tampering is tried out on a fifth of the documents, whose text is put in lower case.
    """
    docs = table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select("doc_id", "source", manifest.digest(*map(F.col, fields), F.col("text")).alias("leaf"),
                         F.when(tampered, manifest.digest(*map(F.col, fields), copies.lower_ascii(F.col("text")))).alias("other"))
    proven = manifest.proofs(leaves)
    return (proven.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
                          manifest.folded(F.coalesce("other", "leaf"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is good enough to keep.

    Very short and very repetitive documents go in any case, others by the rules whose
    cutoffs the labelled documents allow.
    """
    judged = quality.judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & F.col("passed")).alias("kept"))
