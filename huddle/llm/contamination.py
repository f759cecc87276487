"""Benchmark passages inside training texts, found by spaced seeds.

A seed is the hash of six words of which a fixed mask ignores some in between, so a changed
word spoils only the seeds that use it. Seeds of the benchmark items are joined with those
at every word of every text; around each hit the words are then compared one by one. Only
DataFrame operations are used. The texts are never shuffled: the benchmark's seeds go to
every executor, in blocks of bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from huddle.llm.copies import text_digest, without_texts

#: Positions that count, from the first word of a seed. Whichever two of thirteen words in a
#: row are changed, one of these three finds the place.
MASKS = ((0, 1, 2, 5, 6, 7), (0, 1, 2, 3, 5, 7), (0, 2, 3, 5, 6, 7))
SPAN = 1 + max(m[-1] for m in MASKS)
WINDOW = 13
MATCHING = 0.8
WHOLE = 8  # items with fewer words must be there word for word
SEEDS_AT_ONCE = 200_000  # rows of about 250 bytes that are broadcast together


def word_hashes(text: Column) -> Column:
    """One hash per word: letters and digits in lower case, anything between them ignored."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _span(size: Column) -> Column:
    """Words that a seed of an item spans.

    Items under twelve words have too few places for the masks. Their seeds are words in a
    row, as many as stay together wherever the words that may differ are.
    """
    return F.when(size < WHOLE, size).when(size < 10, 4).when(size < 12, 3).otherwise(SPAN)


def _seeds(hashed: DataFrame, span: int) -> DataFrame:
    """One row per word position ``at`` and mask whose words lie within the text.

    ``around`` has the words that can lie in one window with the seed, from ``WINDOW - span``
    before the position to the end of its window, null where there is none. The whole text
    stays behind: a row of a long text is no larger than any other.
    """
    masks, before = MASKS if span == SPAN else (range(span),), WINDOW - span
    padded = hashed.withColumn("hashes", F.concat(F.array_repeat(F.lit(None).cast("long"), before), "hashes"))
    positions = F.when(F.size("hashes") >= before + span, F.sequence(F.lit(0), F.size("hashes") - before - span))
    around = F.slice("hashes", F.col("at") + 1, before + WINDOW)
    places = padded.withColumn("at", F.explode(positions)).withColumn("around", around).drop("hashes")
    seeds = F.array(*(F.xxhash64(F.lit(k), *(F.get("around", F.lit(before + o)) for o in mask)) for k, mask in enumerate(masks)))
    return places.withColumn("seed", F.explode(seeds))


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Columns (``id_col``, item, n_places, n_matching, first_word): one row per leaked item and text.

    An item leaks into a text where at least four fifths of thirteen words in a row are the
    same. Items shorter than that are compared whole, and items under eight words must be
    there without a change. ``n_places`` counts the seeds
    around which that holds, ``n_matching`` is the most equal words at one of them, and
    ``first_word`` is the word of the text at which the item would begin. Null texts hold
    nothing; repeated rows count together.
    """
    items = benchmark.select(F.col(f"`{item_col}`").alias("item"), word_hashes(F.col(f"`{item_text_col}`")).alias("hashes"))
    size = F.size("hashes")
    needed = F.when(size < WHOLE, size).otherwise(F.ceil(F.least(F.lit(WINDOW), size) * MATCHING))
    items = items.where(size > 0).select("*", needed.alias("needed"), _span(size).alias("span"))
    found = []
    # The texts are gone through once for each span that the items need, of which there are eight at most.
    for span in sorted(items.agg(F.collect_set("span")).first()[0]) or [SPAN]:
        known = (_seeds(items.where(F.col("span") == span), span)
                 .select("seed", "item", "needed", F.col("at").alias("item_at"), F.col("around").alias("expected")))
        blocks = 1 + known.count() // SEEDS_AT_ONCE
        # Hits are rare, so every window around them is tried.
        equal = F.zip_with("around", "expected", lambda a, b: F.when(a == b, 1).otherwise(0))
        windows = F.transform(F.sequence(F.lit(0), F.lit(WINDOW - span)),
                              lambda s: F.aggregate(F.slice(equal, s + 1, WINDOW), F.lit(0), lambda n, e: n + e))
        for block in range(blocks):
            texts = docs.select(F.col(f"`{id_col}`").alias("id"), word_hashes(F.col(f"`{text_col}`")).alias("hashes"))
            hits = _seeds(texts, span).join(F.broadcast(known.where(F.pmod("seed", F.lit(blocks)) == block)), "seed")
            found.append(hits.select("id", "item", "needed", (F.col("at") - F.col("item_at")).alias("first_word"), F.array_max(windows).alias("same")))
    # The sums leave out hits with too few equal words. As a filter this would run inside the join, once for every seed.
    enough = F.col("same") >= F.col("needed")
    return (reduce(DataFrame.union, found).groupBy("id", "item")
            .agg(F.count_if(enough).alias("n_places"), F.max("same").alias("n_matching"), F.min(F.when(enough, F.col("first_word"))).alias("first_word"))
            .where("n_places > 0").withColumnRenamed("id", id_col))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text", least_words: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, all columns as they were.

    Only items of ``least_words`` words or more count: shorter ones stand in many texts by chance.
    """
    items = benchmark.select(F.monotonically_increasing_id().alias("item_id"), F.col(f"`{item_text_col}`").alias("text"))
    texts = docs.select(text_digest(F.col(f"`{text_col}`")).alias("digest"), F.col(f"`{text_col}`").alias("text"))
    found = leaks(texts, items.where(F.size(word_hashes(F.col("text"))) >= least_words), "digest")
    return without_texts(docs, found.select("digest").distinct(), text_col)
