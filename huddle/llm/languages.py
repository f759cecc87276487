"""Language of whole texts, by a recurrent network trained on labelled rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType

from huddle.llm.batches import by_bytes, columns_of, schema_like
from huddle.llm.byte_network import ByteNetwork, train
from huddle.llm.copies import text_digest, without_texts

UNKNOWN = "und"
PER_LANGUAGE = 400  # rows to learn from; the sample's bound, whatever the size of the table
CHARACTERS = 600  # of each such row


def learn(labelled: DataFrame, per_language: int = PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> ByteNetwork:
    """Train on at most ``per_language`` rows of each language, a stretch of each.

    Which rows and where is drawn by a hash of the id, so a rerun learns the same. Rows
    without text or language do not count; if there are no others, no language is learned.
    """
    rows = (columns_of(labelled, id_col, text_col, lang_col).toDF("id", "text", "lang")
            .where("text is not null and text != '' and lang is not null").withColumn("draw", F.xxhash64("id")))
    drawn = rows.groupBy("lang", F.pmod("draw", F.lit(per_language)).alias("place")).agg(F.min("draw").alias("draw")).select("lang", "draw")
    start = F.pmod("draw", F.greatest(F.length("text") - CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    sample = (rows.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "draw")
              .agg(F.min(F.substring("text", start, F.lit(CHARACTERS))).alias("text")).orderBy("lang", "draw").collect())
    return train([r["text"].encode() for r in sample], [r["lang"] for r in sample])


def predict(docs: DataFrame, model: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (``id_col``, lang_pred, score) for every row, from every byte of its text.

    ``lang_pred`` is a learned language, or ``und`` with score 0 for a null text or one
    without any letter. Where no language was learned it is null for all other texts.
    """
    def run(batches):
        names = np.array([*(model.labels or [None]), UNKNOWN], object)
        for batch in by_bytes(batches, 1):
            texts = [t if t and any(map(str.isalpha, t)) else "" for t in batch.column(1).to_pylist()]
            found = model.probabilities([t.encode() for t in texts]) if model.labels else np.zeros((len(texts), 1))
            best = found.argmax(1)
            score = np.clip(found[np.arange(len(best)), best], 0, 1)
            best[[not t for t in texts]] = len(names) - 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                                             [id_col, "lang_pred", "score"])

    return columns_of(docs, id_col, text_col).mapInArrow(run, schema_like(docs, id_col, lang_pred=StringType(), score=DoubleType()))


def with_known_language(docs: DataFrame, model: ByteNetwork, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in some language, all columns as they were."""
    texts = docs.select(text_digest(F.col(f"`{text_col}`")).alias("digest"), F.col(f"`{text_col}`").alias("text"))
    rejected = predict(texts, model, "digest").where(F.col("lang_pred") == UNKNOWN)
    return without_texts(docs, rejected.select("digest").distinct(), text_col)
