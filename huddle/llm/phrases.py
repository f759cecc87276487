"""Collocations: phrases whose words stand together far more often than apart.

1. Texts become word numbers, in shards of bounded size that are stored once, with a code for
   every word: a hash that stands for the word in all shards. Should two words that matter share
   a code, the shards are made again with other hashes. Counting the words over all
   vocabularies tells which are frequent; a phrase with any other word is too rare. A bitmap
   of fixed size tells the shards which codes may be frequent ones. It may let others
   through, which costs work but changes no result.
2. Every shard counts its pairs of frequent words in an automaton (``count_transducer``),
   which is cut into prefix ranges. Ranges are of equal size by a sample, and may split after
   any word, so no common beginning falls to one task.
3. One task per range takes the union of the shards' parts, summing weights. A prefix that
   reaches over the edge of a range is reported by both sides whatever its count there, and
   summed up afterwards.
4. Sequences of three to five words are counted in the same way, but end at every pair that
   is too rare, since no phrase with such a pair is frequent. Most sequences fall away, so far
   less is held, stored and sent. A second bitmap tells the shards which pairs may be frequent.
5. Each phrase is cut into two parts at every word, and composed with the counts: a join
   that gives both parts theirs.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from huddle.llm.batches import columns_of
from huddle.llm.count_transducer import CODEC, CountTransducer
from huddle.llm.shared_files import new_folder

LONGEST = 5
SHARD_WORDS = 1_000_000
VOCABULARY_WORDS = 1_000_000  # different words after which the next shard starts a new vocabulary
RANGE_WORDS = 2_000_000  # of the corpus for each prefix range
SAMPLES = 50  # sequences of a shard that stand for it when ranges are drawn
SAMPLED_SHARDS = 2_000
TEXT_BYTES = 4 << 20  # split into words at once
WORDS_IN_ROW = 10_000  # of a vocabulary
BITMAP_BITS = 1 << 26  # of the codes of frequent words, or pairs
BITMAP_ROW = 1 << 15  # bits that Spark's bitmap functions put into one row
RANKED_PARTS = 64  # of a language's phrases
BREAK = b"\xff"  # no byte of UTF-8
LETTERS = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
CLEAN = LETTERS.translate(bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + BREAK * 10))
SPACE = re.compile(rb"[ \xff]")


def words_of(text: bytes):
    """Lists of the text's words in lower case (A-Z), ``BREAK`` between pieces and at the end."""
    text = text.translate(CLEAN)
    at = 0
    while at < len(text):
        cut = SPACE.search(text, at + TEXT_BYTES)
        to = cut.start() if cut else len(text)
        yield text[at:to].replace(BREAK, b" \xff ").split()
        at = to
    yield [BREAK]


def word_code(lang: str, word: bytes, seed: int) -> int:
    """A positive number of 63 bits that stands for a word of a language in all shards."""
    return xxhash.xxh64_intdigest(lang.encode() + BREAK + word, seed) >> 1 or 1


class _Numbers(dict):
    """Numbers of one language's words; a new word gets the next number of the whole vocabulary."""

    def __init__(self, lang: str, vocabulary: _Vocabulary):
        super().__init__({BREAK: 0})
        self.lang, self.vocabulary = lang, vocabulary

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.vocabulary.add(self.lang, word)
        return number


class _Vocabulary:
    """Words numbered from 1, each language with words of its own; 0 is where a piece ends."""

    def __init__(self, code_of: Callable[[str, bytes], int]):
        self.code_of = code_of
        self.known: dict[str, _Numbers] = {}
        self.langs: list[str] = []
        self.words: list[bytes] = []
        self.codes = array("q", [0])
        self.counts = np.zeros(1, np.int64)

    def add(self, lang: str, word: bytes) -> int:
        self.langs.append(lang)
        self.words.append(word)
        self.codes.append(self.code_of(lang, word))
        return len(self.words)

    def numbers(self, lang: str, words: list[bytes]) -> np.ndarray:
        if lang not in self.known:
            self.known[lang] = _Numbers(lang, self)
        return np.fromiter(map(self.known[lang].__getitem__, words), np.int32, len(words))

    def shard(self, parts: list[np.ndarray], following: np.ndarray) -> pa.RecordBatch:
        """A shard as a row, its words numbered by their place in its own list of codes.

        Phrases may reach into the words that follow, which are not its own."""
        tokens = np.concatenate([*parts, following])
        own = len(tokens) - len(following)
        counts = np.bincount(tokens[:own], minlength=len(self.codes))
        counts[:len(self.counts)] += self.counts
        self.counts = counts
        used = np.bincount(tokens, minlength=len(self.codes)) > 0
        places = (np.cumsum(used) - 1).astype(np.int32)
        return pa.RecordBatch.from_pylist([{"own": own, "size": len(tokens), "tokens": pa.compress(places[tokens].tobytes(), CODEC, asbytes=True),
                                            "codes": np.array(self.codes)[used].tobytes()}], SHARD)

    def rows(self) -> pa.RecordBatch:
        """All words with their counts, as rows of bounded size."""
        columns = [pa.array(self.langs, pa.string()), pa.array(self.words, pa.binary()).cast(pa.string()), pa.array(np.array(self.codes)[1:]), pa.array(self.counts[1:])]
        starts = [*range(0, len(self.words), WORDS_IN_ROW), len(self.words)]
        words = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(WORD)))
        return pa.RecordBatch.from_arrays([*(pa.nulls(len(words), t) for t in SHARD.types[:-1]), words], schema=SHARD)


WORD = pa.struct({"lang": pa.string(), "word": pa.string(), "code": pa.int64(), "count": pa.int64()})
SHARD = pa.schema({"own": pa.int64(), "size": pa.int64(), "tokens": pa.binary(), "codes": pa.binary(), "words": pa.list_(WORD)})


def _store_shards(docs: DataFrame, folder: str, seed: int) -> DataFrame:
    """Rows with the tokens of a shard, and after those of one vocabulary rows with its words."""
    code_of = partial(word_code, seed=seed)

    def run(batches):
        vocabulary, parts, size = _Vocabulary(code_of), [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for words in words_of((text.as_py() or "").encode()):
                    for at in range(0, len(words), SHARD_WORDS):
                        if size >= SHARD_WORDS and (len(words) - at >= LONGEST - 1 or words[-1] == BREAK):
                            # The text goes on in the next shard; its next words complete phrases begun here.
                            yield vocabulary.shard(parts, vocabulary.numbers(lang, words[at:at + LONGEST - 1]))
                            parts, size = [], 0
                            if len(vocabulary.words) >= VOCABULARY_WORDS:
                                yield vocabulary.rows()
                                vocabulary = _Vocabulary(code_of)
                        parts.append(vocabulary.numbers(lang, words[at:at + SHARD_WORDS]))
                        size += len(parts[-1])
        if size:
            yield vocabulary.shard(parts, np.empty(0, np.int32))
            yield vocabulary.rows()

    columns = "own long, size long, tokens binary, codes binary, words array<struct<lang string, word string, code long, count long>>"
    docs.mapInArrow(run, columns).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _count_words(docs: DataFrame, folder: str, least: int) -> tuple[DataFrame, DataFrame]:
    """The shards, and (lang, word, code, f) of all words.

    No word shares its code with another one if they occur ``least`` times together."""
    for seed in count():
        shards = _store_shards(docs, f"{folder}/shards{seed}", seed)
        listed = shards.where("words is not null").select(F.inline("words"))
        listed.groupBy("lang", "word", "code").agg(F.sum("count").alias("f")).write.parquet(f"{folder}/words{seed}")
        counted = docs.sparkSession.read.parquet(f"{folder}/words{seed}")
        shared = counted.groupBy("code").agg(F.count("*").alias("words"), F.sum("f").alias("f")).where((F.col("words") > 1) & (F.col("f") >= least))
        if shared.isEmpty():
            return shards, counted


def _bitmap(codes: DataFrame) -> np.ndarray:
    """A bit for every remainder of a code; at most ``BITMAP_BITS / BITMAP_ROW`` rows are gathered."""
    bit = codes.select((F.col("code") % BITMAP_BITS).alias("bit"))
    rows = bit.groupBy(F.expr(f"bit div {BITMAP_ROW}").alias("at")).agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_ROW).alias("bits"))
    found = np.zeros((BITMAP_BITS // BITMAP_ROW, BITMAP_ROW // 8), np.uint8)
    for at, bits in rows.collect():
        found[at] = np.frombuffer(bits, np.uint8)
    return found.reshape(-1)


def _pair_code(first, second):
    """A number that stands for two words with these codes, as columns or arrays. Their order matters."""
    return first % (1 << 56) * 31 + second % (1 << 56)


def _may_have(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = codes % (8 * len(bitmap))
    return (bitmap[bit >> 3] >> (bit & 7) & 1).astype(bool)


def _sequences(shards: DataFrame, frequent: np.ndarray, pairs: np.ndarray | None = None) -> DataFrame:
    """One automaton per shard, with codes for words: all pairs of frequent words or, where
    frequent ``pairs`` are known, all sequences of three to five words made of them."""
    shortest, longest = (2, 2) if pairs is None else (3, LONGEST)

    def run(batches):
        for batch in batches:
            for size, own, tokens, codes in zip(*(batch.column(i) for i in range(4))):
                tokens = np.frombuffer(pa.decompress(tokens.as_py(), size.as_py() * 4, CODEC, asbytes=True), np.int32)
                codes = np.frombuffer(codes.as_py(), np.int64)
                codes = np.where(_may_have(frequent, codes), codes, 0)
                known, places = np.unique(np.append(codes, 0), return_inverse=True)  # no word stays first
                tokens = np.append(places.astype(np.int32)[tokens], np.zeros(longest - 1, np.int32))
                tied = (tokens[:-1] > 0) & (tokens[1:] > 0)  # each word to the next one
                if pairs is not None:
                    at = np.flatnonzero(tied)
                    tied[at] = _may_have(pairs, _pair_code(known[tokens[at]], known[tokens[at + 1]]))
                tied = np.lib.stride_tricks.sliding_window_view(tied, longest - 1)[:own.as_py()]
                found = np.flatnonzero(tied[:, :shortest - 1].all(axis=1))
                sequences = np.lib.stride_tricks.sliding_window_view(tokens, longest)[found]
                sequences[:, 1:] *= np.logical_and.accumulate(tied[found], axis=1)
                built = CountTransducer.of_places(known, sequences)
                del tokens, tied, found, sequences
                drawn = np.linspace(0, len(built.places) - 1, SAMPLES if len(built.places) else 0).astype(int)
                sample = built.codes[built.places[drawn]]
                yield pa.RecordBatch.from_arrays([pa.array([built.to_bytes()], pa.binary()), pa.array([sample.tolist()], pa.list_(pa.list_(pa.int64())))],
                                                 ["automaton", "sample"])

    coded = shards.where("tokens is not null").select("size", "own", "tokens", "codes")
    return coded.mapInArrow(run, "automaton binary, sample array<array<long>>")


def _count_ranges(automata: DataFrame, splitters: list[list[int]], least: int, lengths: range) -> DataFrame:
    """Columns (codes, f) of all sequences of these lengths counted ``least`` times or more."""
    def parts_of(automata):
        parts = [(i, p.to_bytes()) for i, p in enumerate(CountTransducer.union(automata).cut(splitters)) if len(p.weights)]
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.binary())], ["range", "part"])

    def cut(batches):
        # Automata of one task are united before they are sent, as far as they fit one range.
        waiting, size = [], 0
        for batch in batches:
            for automaton in batch.column(0):
                waiting.append(CountTransducer.from_bytes(automaton.as_py()))
                size += len(waiting[-1].weights)
                if size >= RANGE_WORDS:
                    yield parts_of(waiting)
                    waiting, size = [], 0
        if waiting:
            yield parts_of(waiting)

    def unite(batches):
        of_range: dict[int, list[CountTransducer]] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                of_range.setdefault(i, []).append(CountTransducer.from_bytes(part.as_py()))
        for i, parts in of_range.items():
            counted = CountTransducer.union(parts)
            edges = splitters[max(i - 1, 0):i + 1]
            for depth in lengths:
                codes, f = counted.prefixes(depth, least, edges)
                found = codes[:, -1] > 0
                yield pa.RecordBatch.from_arrays([pa.array(codes[found].tolist(), pa.list_(pa.int64())), pa.array(f[found])], ["codes", "f"])

    parts = automata.select("automaton").mapInArrow(cut, "range int, part binary").repartitionById(len(splitters) + 1, F.col("range"))
    return parts.mapInArrow(unite, "codes array<long>, f long").groupBy("codes").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _count_sequences(shards: DataFrame, folder: str, least: int, frequent: np.ndarray, pairs: np.ndarray | None = None) -> DataFrame:
    """Columns (codes, f) of the sequences that ``_sequences`` finds, if counted ``least`` times or more."""
    spark = shards.sparkSession
    _sequences(shards, frequent, pairs).write.parquet(f"{folder}/automata")
    automata = spark.read.parquet(f"{folder}/automata")
    n_shards, total = shards.agg(F.count("tokens"), F.sum("own")).first()
    drawn = automata.select("sample").sample(min(1.0, SAMPLED_SHARDS / max(n_shards, 1)), seed=1).collect()
    sample = sorted(s for row in drawn for s in row[0])
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (total or 0) // RANGE_WORDS)
    splitters = sorted({tuple(sample[i * len(sample) // ranges]) for i in range(1, ranges)}) if sample else []
    lengths = range(2, 3) if pairs is None else range(3, LONGEST + 1)
    _count_ranges(automata, [list(s) for s in splitters], least, lengths).write.parquet(f"{folder}/counted")
    return spark.read.parquet(f"{folder}/counted")


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def count_phrases(docs: DataFrame, least: int = 100, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words that occur ``least`` times or more, and the size of each language.

    Returns (lang, words, f) and (lang, n). Occurrences within a piece count, overlapping ones
    too; a piece ends at ``.,;:!?`` and line ends. Words are separated by spaces and tabs,
    A-Z in lower case. Null texts are empty, a null language is ``und``, and each of
    repeated rows counts.
    """
    folder = new_folder(docs.sparkSession, "phrases")
    texts = columns_of(docs, lang_col, text_col).toDF("lang", "text").select(F.coalesce("lang", F.lit("und")), "text")
    shards, counted = _count_words(texts, folder, least)
    frequent = counted.where(F.col("f") >= least)

    words = _bitmap(frequent)
    pairs = _count_sequences(shards, f"{folder}/pairs", least, words)
    tied = _bitmap(pairs.select(_pair_code(F.col("codes")[0], F.col("codes")[1]).alias("code")))
    sequences = pairs.union(_count_sequences(shards, f"{folder}/longer", least, words, tied))

    longer = sequences.select("codes", "f", F.posexplode("codes").alias("pos", "code"))
    longer = (longer.join(frequent.drop("f"), "code").groupBy("codes")
              .agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("pos", "word")))["word"].alias("words"), F.first("f").alias("f")))
    found = longer.select("lang", "words", "f").union(frequent.select("lang", F.array("word"), "f"))
    return found, counted.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, covered: int = 100, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases: (lang, rank, phrase, a, l, r, n, score).

    A phrase of two to five words counted ``a`` times, in a language of ``n`` words, scores
    ``floor(1000 * a * n / (l * r))`` where it is cut into parts counted ``l`` and ``r``
    times; its worst cut counts, the first of equal ones. A phrase inside a longer one that
    has at least ``covered`` percent of its count is left out. See ``count_phrases`` for
    what a word and an occurrence is. An empty table has no phrases.
    """
    found, sizes = count_phrases(docs, least, text_col, lang_col)
    folder = new_folder(docs.sparkSession, "phrases")
    found.withColumn("phrase", _phrase(F.col("words"))).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    longer = counts.where(F.size("words") > 1)

    # A longer phrase contains this one together with one further word, which is no rarer than it is.
    size = F.size("words")
    inside = F.array(_phrase(F.slice("words", F.lit(1), size - 1)), _phrase(F.slice("words", F.lit(2), size - 1)))
    covers = longer.where(size > 2).select("lang", F.explode(inside).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = longer.join(covers, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("f")))

    parts = kept.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _phrase(F.slice("words", F.lit(1), F.col("k"))).alias("first"), _phrase(F.slice("words", F.col("k") + 1, size - F.col("k"))).alias("rest"))
    of = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))
    composed = parts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
    # Products of two counts can pass 64 bits; decimals hold them exactly.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    worst = composed.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Parts of a language are ranked first, so that only the best of each part meet in one task.
    order = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    in_part = Window.partitionBy("lang", F.expr(f"pmod(hash(phrase), {RANKED_PARTS})")).orderBy(*order)
    best_of_parts = worst.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= top)
    return (best_of_parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
