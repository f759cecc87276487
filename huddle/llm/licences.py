"""Known licences in a corpus, found by the digests of canonical texts.

Only whole texts count: a document that is a licence, or a line that is a licence notice.
Both are brought to one canonical form and looked up by digest. Only DataFrame operations
are used, and the corpus is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from huddle.llm.licence_texts import known_licences

#: Lines that name the holder and not the terms.
HOLDER = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b(?! (?:holder|owner|notice))|\(c\)|©|all rights reserved)[^\n]*$"
#: Spellings that count as equal. They are applied to both sides, so it does no harm that they also change other words.
SPELLINGS = ((r"licenc", "licens"), (r"is(e[ds]?|ing|ations?)\b", "iz$1"), (r"our\b", "or"), (r"\bsub license", "sublicense"),
             (r"\bnon (?=commercial|infringement)", "non"))


def canonical(text: Column) -> Column:
    """Letters and digits in lower case with single spaces; line ends stay where lines have words."""
    text = F.regexp_replace(F.lower(text), HOLDER, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, same in SPELLINGS:
        text = F.regexp_replace(text, spelling, same)
    return text


def _squeezed(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[ \n]+", " "))


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (``id_col``, licence, line): one row for each licence text or notice found.

    ``line`` is the number of the matching line, from 1, or null where the whole document
    is the licence. ``known`` has rows (licence, text); without it a built-in list is
    used. Null and empty texts match nothing; repeated rows match each.
    """
    spark = docs.sparkSession
    bounded = known is None
    known = spark.createDataFrame(known_licences(), "licence string, text string") if bounded else known.select("licence", "text")
    digests = known.select("licence", F.sha2(_squeezed(canonical(F.col("text"))), 256).alias("digest")).distinct()
    digests = F.broadcast(digests) if bounded else digests  # the built-in list has a few hundred rows

    lines = F.transform(F.split(canonical(F.col(f"`{text_col}`")), "\n"), lambda line: F.trim(line))
    texts = docs.where(F.col(f"`{text_col}`").isNotNull()).select(F.col(f"`{id_col}`").alias("id"), lines.alias("lines"))
    # The whole text comes first, unless it has only one line.
    whole = F.when(F.size("lines") > 1, F.array_join(F.filter("lines", lambda line: line != ""), " ")).otherwise("")
    units = texts.select("id", F.posexplode(F.concat(F.array(whole), "lines")).alias("line", "text"))
    return (units.where("text != ''").withColumn("digest", F.sha2("text", 256)).join(digests, "digest")
            .select(F.col("id").alias(id_col), "licence", F.when(F.col("line") > 0, F.col("line")).alias("line")))
