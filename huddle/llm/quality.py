"""Quality rules whose cutoffs are chosen so that good texts are rarely rejected.

Each rule rejects texts with a measure at or above a cutoff. Labelled texts decide which
cutoffs may be used: an exact binomial test must show that a cutoff rejects no more than an
allowed share of the good texts of a stratum. The cutoffs of a rule are tested from the
mildest to the strictest and the first that fails ends the row, which needs no correction;
over rules and strata the error rate is divided (Bonferroni). So all cutoffs in use keep
their promise together, with the chosen confidence. A stratum with too few labels gets no
cutoff, and loses no text.
"""

from __future__ import annotations

import re
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from huddle.config import storage_root
from huddle.llm.batches import by_bytes, columns_of, schema_like

SPACES = b" \t\n\x0b\x0c\r"
SPACE = re.compile(rb"[ \t-\r]")
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORDS_BYTES = 4 << 20  # split at once
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals")

#: Rules with their cutoffs, mildest first: the share or mean of what a text has.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1)),
    "repeated words": ("try_divide(n_repeat_words, n_words)", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2)),
    "repeated lines": ("try_divide(n_dup_lines, n_lines)", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2)),
    "capitals": ("try_divide(n_capitals, n_letters)", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2)),
    "long words": ("try_divide(word_chars, n_words)", (20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.5, 7.0, 6.5)),
}
STEPS = max(len(cutoffs) for _, cutoffs in RULES.values())
FALSE_REJECTIONS = 0.05  # of the good texts of a stratum, by all rules together
ERROR = 0.05  # chance that any promise is broken


def _removed(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _word_numbers(text: bytes) -> np.ndarray:
    known: dict[bytes, int] = {}
    parts, at = [np.empty(0, np.int64)], 0
    while at < len(text):
        cut = SPACE.search(text, at + WORDS_BYTES)
        to = cut.start() if cut else len(text)
        parts.append(np.array([known.setdefault(w, len(known)) for w in text[at:to].split()], np.int64))
        at = to
    return np.concatenate(parts)


def repeated_words(words: np.ndarray) -> int:
    """Words that stand in some three words in a row which the text has twice or more."""
    if len(words) < 4:
        return 0
    pairs = words[:-1] * (int(words.max()) + 1) + words[1:]
    if words.max() >= 1 << 20:  # three numbers would not fit one key
        pairs = np.unique(pairs, return_inverse=True)[1]
    keys = pairs[:-1] * (int(words.max()) + 1) + words[2:]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(words), bool)
    for at in (order[1:][same], order[:-1][same]):
        found[at] = found[at + 1] = found[at + 2] = True
    return int(found.sum())


def _measure(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words = _word_numbers(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    capitals = _removed(data, CAPITALS)
    return (len(words), len(text or "") - _removed(data, SPACES), _removed(data, SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), capitals + _removed(data, CAPITALS.lower()), capitals)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (``id_col``, n_words, word_chars, ...) for every row; a null text has no words.

    Words are runs of anything but ASCII white space. Repeated lines are lines with a word
    that equal an earlier one; letters and capitals are those of ASCII.
    """
    def run(batches):
        for batch in by_bytes(batches, 1):
            found = np.array([_measure(t.as_py()) for t in batch.column(1)], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], [id_col, *MEASURES])

    return columns_of(docs, id_col, text_col).mapInArrow(run, schema_like(docs, id_col, **{m: LongType() for m in MEASURES}))


def chance_of_so_few(rejected: int, good: int, share: float) -> float:
    """Probability that at most ``rejected`` of ``good`` texts go if each does with probability ``share``."""
    whole = lgamma(good + 1)
    total = 0.0
    for k in range(rejected, -1, -1):
        term = exp(whole - lgamma(k + 1) - lgamma(good - k + 1) + k * log(share) + (good - k) * log1p(-share))
        total += term
        if k < good * share and term < total * 1e-17:  # the rest is smaller still
            break
    return min(total, 1.0)


def choose_cutoffs(labelled: DataFrame, stratum_col: str = "stratum", good_col: str = "good", limit: float = FALSE_REJECTIONS,
                   error: float = ERROR) -> DataFrame:
    """Columns (stratum, rule, cutoff) of the cutoffs to use, from measured and labelled rows.

    Of the cutoffs that passed their test, the one that rejects most bad texts above the
    good ones it takes along is used, the mildest of equals; none if it rejects no more bad than good ones.
    """
    share = limit / len(RULES)
    tests = [F.struct(F.lit(rule).alias("rule"), F.lit(step).alias("step"), F.lit(cutoff).alias("cutoff"), F.coalesce(F.expr(measure) >= cutoff, F.lit(False)).alias("hit"))
             for rule, (measure, cutoffs) in RULES.items() for step, cutoff in enumerate(cutoffs)]
    good = F.col(f"`{good_col}`")
    counts = (labelled.where(good.isNotNull()).select(F.col(f"`{stratum_col}`").alias("stratum"), good.alias("good"), F.explode(F.array(*tests)).alias("test"))
              .select("stratum", "good", "test.*").groupBy("stratum", "rule")
              .agg(*(F.count_if((F.col("step") == s) & F.col("hit") & F.col("good")).alias(f"good_{s}") for s in range(STEPS)),
                   *(F.count_if((F.col("step") == s) & F.col("hit") & ~F.col("good")).alias(f"bad_{s}") for s in range(STEPS)),
                   F.count_if((F.col("step") == 0) & F.col("good")).alias("good")))
    strata = labelled.select(F.col(f"`{stratum_col}`")).distinct().count()
    allowed = error / max(1, strata * len(RULES))

    def run(batches):
        for batch in batches:
            chosen = []
            for row in batch.to_pylist():
                best = (0, None)
                for step, cutoff in enumerate(RULES[row["rule"]][1]):
                    if chance_of_so_few(row[f"good_{step}"], row["good"], share) > allowed:
                        break
                    best = max(best, (row[f"bad_{step}"] - row[f"good_{step}"], cutoff), key=lambda b: b[0])
                if best[1] is not None:
                    chosen.append({"stratum": row["stratum"], "rule": row["rule"], "cutoff": best[1]})
            yield pa.RecordBatch.from_pylist(chosen, pa.schema({"stratum": pa.string(), "rule": pa.string(), "cutoff": pa.float64()}))

    return counts.mapInArrow(run, "stratum string, rule string, cutoff double")


def breaks_a_rule(cutoffs: Column) -> Column:
    """Whether measured rows reach a cutoff of ``cutoffs``, a map from rules to cutoffs; null for none."""
    broken = F.lit(False)
    for rule, (measure, _) in RULES.items():
        broken = broken | F.coalesce(F.expr(measure) >= F.element_at(cutoffs, F.lit(rule)), F.lit(False))
    return broken


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
          quality_col: str = "quality") -> DataFrame:
    """Columns (``id_col``, the measures, passed) for every row of ``docs``.

    ``labels`` has ``id_col`` and ``quality_col``, 1 for good and 0 for bad texts; null labels
    do not count, and a text with several labels counts as good if any says so. A null stratum is one of its own.
    """
    storage_root(docs.sparkSession)
    stratum = F.coalesce(F.concat(F.lit("="), F.col(f"`{stratum_col}`").cast("string")), F.lit(""))
    keyed = docs.select(F.struct(F.col(f"`{id_col}`").alias("id"), stratum.alias("stratum")).alias("key"), F.col(f"`{text_col}`").alias("text"))
    measured = measures(keyed, "key", "text").select("key.*", *MEASURES).checkpoint()
    known = (labels.groupBy(F.col(f"`{id_col}`").alias("id")).agg(F.max(F.col(f"`{quality_col}`")).alias("quality"))
             .select("id", (F.col("quality") > 0).alias("good")))
    # Texts of no length break no rule, and would only make the good ones look better.
    cutoffs = choose_cutoffs(measured.where("n_words > 0").join(known, "id"))
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    judged = measured.join(by_stratum, "stratum", "left")
    return judged.select(F.col("id").alias(id_col), *MEASURES, (~breaks_a_rule(F.col("cutoffs"))).alias("passed"))
