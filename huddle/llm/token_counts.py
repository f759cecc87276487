"""Token counts of whole texts, without keeping any token.

Texts reach the tokenizer in runs of about equal bytes, and a long text in parts, so that
memory follows the run and never the longest text. Only the counts leave the workers.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from huddle.llm.batches import by_bytes, columns_of, schema_like

PART = 50_000  # characters
#: A single space between two words: the model starts each word with that space anyway, so
#: the parts on both sides have together as many tokens as the whole.
BOUNDARY = re.compile("(?<=[^ ▁]) (?=[^ ▁])")


def parts_of(text: str, size: int = PART) -> list[str]:
    """Cut a text at safe boundaries into parts of about ``size`` characters.

    Where no boundary follows, as in a text without spaces, the part is longer.
    """
    parts, at = [], 0
    while len(text) - at > size and (cut := BOUNDARY.search(text, at + size)):
        parts.append(text[at:cut.start()])
        at = cut.end()
    return [*parts, text[at:]]


@lru_cache(maxsize=2)
def _sentencepiece(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (``id_col``, n_bytes, n_tokens) for every row; null counts as an empty text.

    ``model_path`` names a SentencePiece model file that every executor can read.
    """
    def run(batches):
        model = _sentencepiece(model_path)
        for batch in by_bytes(batches, 1):
            texts = batch.column(1).to_pylist()
            parts = [parts_of(t or "") for t in texts]
            counts = np.fromiter(map(len, model.encode([p for ps in parts for p in ps], num_threads=1)), np.int64)
            n_tokens = np.add.reduceat(counts, np.cumsum([0, *map(len, parts[:-1])]))
            n_bytes = pc.binary_length(batch.column(1)).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(n_tokens)], [id_col, "n_bytes", "n_tokens"])

    return columns_of(docs, id_col, text_col).mapInArrow(run, schema_like(docs, id_col, n_bytes=LongType(), n_tokens=LongType()))
