"""SentencePiece encoding and decoding with merge rounds over flat numpy arrays.

A byte-pair model merges, again and again, the adjacent pair whose merged piece scores
best, leftmost first. No piece has a space mark after another character, so the words of
a text never merge with each other and each distinct word is encoded once. All new words
are encoded together: in one array of symbols, every round takes the best pair of each
word, merges its occurrences at once and closes the gaps, until no word has a pair left.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from huddle.llm.batches import WordIds, by_bytes, columns_of, list_array, schema_like

MARK = "▁"  # stands for a space inside pieces
ID_BITS = 21
NONE = np.int64(1 << 50)  # value of a pair that makes no piece
ROUNDS = 64  # over all words at once; the few that are longer go on by themselves


class PieceModel:
    """The vocabulary of one SentencePiece byte-pair model file with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = n = model.vocab_size()
        texts = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(n)]
        self.byte_ids = {int(texts[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        symbols = {t: i for i, t in enumerate(texts) if not special[i]}
        if any(MARK in t.lstrip(MARK) for t in symbols):
            raise ValueError("the model has pieces that reach over a space")
        scores = {t: model.get_score(i) for t, i in symbols.items() if len(t) > 1}
        # Characters that occur only inside longer pieces are symbols too, with ids above the vocabulary.
        for c in sorted({c for t in list(symbols) for c in t} - symbols.keys()):
            symbols[c] = len(texts)
            texts.append(c)
        self.texts = texts
        self.longest = max(map(len, symbols))
        order = {s: rank for rank, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = {}
        self.one_at_a_time = np.zeros(len(order), bool)
        width = self.width = len(texts) + 0x110000
        for text, score in scores.items():
            value = order[score] << ID_BITS | symbols[text]
            for i in range(1, len(text)):
                left, right = text[:i], text[i:]
                # Merging a part can make a better-scored piece possible, which then goes first.
                for part in (left, right):
                    if part in scores and scores[part] <= score:
                        self.one_at_a_time[order[scores[part]]] = True
                if left in symbols and right in symbols:
                    pairs[symbols[left] * width + symbols[right]] = value
        self._keys = np.array(sorted(pairs), np.int64)
        self._values = np.array([pairs[k] for k in self._keys.tolist()], np.int64)
        self._of_char = np.arange(0x110000, dtype=np.int64) + len(texts)
        for t, i in symbols.items():
            if len(t) == 1:
                self._of_char[ord(t)] = i
        self._bytes = [self._output(i, model) for i in range(n)]
        self._controls = {i for i in range(n) if model.is_control(i)}

    def _output(self, i: int, model) -> bytes:
        if model.is_control(i):
            return b""
        if model.is_unknown(i):
            return " ⁇ ".encode()
        if model.is_byte(i):
            return bytes([int(self.texts[i][3:5], 16)])
        return self.texts[i].replace(MARK, " ").encode()

    def pair_values(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged piece of each pair in one number, so that the best pair has the least."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._values[at], NONE)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all words and the number of ids of each; no word is empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._of_char[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        names = np.arange(len(words))  # of the words still in work
        done: list[tuple[np.ndarray, np.ndarray]] = []
        values = np.full(len(symbols), NONE)
        values[:-1] = self.pair_values(symbols[:-1], symbols[1:])
        values[np.cumsum(lengths) - 1] = NONE
        for _ in range(ROUNDS):
            best = np.minimum.reduceat(values, np.cumsum(lengths) - lengths) if len(names) else names
            ended = best == NONE
            if ended.any():
                out = np.repeat(ended, lengths)
                done.append((np.repeat(names[ended], lengths[ended]), symbols[out]))
                symbols, values = symbols[~out], values[~out]
                names, lengths, best = names[~ended], lengths[~ended], best[~ended]
            if not len(names):
                break
            word = np.repeat(np.arange(len(names)), lengths)
            best >>= ID_BITS
            hits = np.flatnonzero(values >> ID_BITS == best[word])
            of = word[hits]
            first = np.ones(len(hits), bool)
            first[1:] = of[1:] != of[:-1]
            # In a row of overlapping pairs, as in "aaaa", the leftmost wins: every second one.
            run = np.ones(len(hits), bool)
            run[1:] = hits[1:] != hits[:-1] + 1
            even = (np.arange(len(hits)) - np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0))) % 2 == 0
            take = first | (even & ~self.one_at_a_time[best[of]])
            hits, of = hits[take], of[take]
            symbols[hits] = values[hits] & ((1 << ID_BITS) - 1)
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            fresh = np.zeros(len(symbols), bool)
            fresh[hits] = True
            last = np.zeros(len(symbols), bool)
            lengths -= np.bincount(of, minlength=len(names))
            symbols, values, fresh, last = symbols[keep], values[keep], fresh[keep], last[keep]
            last[np.cumsum(lengths) - 1] = True
            fresh[:-1] |= fresh[1:]
            at = np.flatnonzero(fresh & ~last)
            values[at] = self.pair_values(symbols[at], symbols[at + 1])
            values[last] = NONE
        if len(names):
            word, symbols = self._merge_long(symbols, values, np.repeat(np.arange(len(names)), lengths))
            done.append((names[word], symbols))
        word = np.concatenate([w for w, _ in done]) if done else np.empty(0, np.int64)
        symbols = np.concatenate([s for _, s in done]) if done else np.empty(0, np.int64)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(word[order], symbols[order], len(words))

    def _merge_long(self, symbols: np.ndarray, values: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Finish long words, as the rounds left them, in rounds that touch one rank's pairs only.

        Pairs wait under their rank. Words do not touch each other, so taking the least rank of
        all takes the least of each word in turn. Returns the word and the symbol of all that stay.
        """
        end = len(symbols)  # stands for the symbol beyond either end of a word
        symbols, values = np.append(symbols, 0), np.append(values, NONE)
        before, after = np.arange(-1, end), np.arange(1, end + 2)
        edge = np.flatnonzero(np.diff(word)) + 1
        before[np.append(0, edge)] = after[np.append(edge, end) - 1] = end
        stays = np.ones(end, bool)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def wait(at: np.ndarray) -> None:
            at = at[values[at] != NONE]
            at = at[np.argsort(values[at], kind="stable")]
            found, starts = np.unique(values[at] >> ID_BITS, return_index=True)
            for rank, start, stop in zip(found.tolist(), starts.tolist(), [*starts.tolist()[1:], len(at)]):
                if rank not in waiting:
                    waiting[rank] = []
                    heapq.heappush(ranks, rank)
                waiting[rank].append(at[start:stop])

        wait(np.arange(end))
        while ranks:
            rank = heapq.heappop(ranks)
            hits = np.unique(np.concatenate(waiting.pop(rank)))
            hits = hits[values[hits] >> ID_BITS == rank]  # the others have changed since
            first = np.ones(len(hits), bool)
            if self.one_at_a_time[rank]:
                # What follows from a merge stays within a piece's length, so distant merges do not meet.
                first[1:] = (word[hits[1:]] != word[hits[:-1]]) | (np.diff(hits) >= 2 * self.longest)
            else:
                first[1:] = after[hits[:-1]] != hits[1:]
                places = np.arange(len(hits))
                first = (places - np.maximum.accumulate(np.where(first, places, 0))) % 2 == 0
            left, later = hits[first], hits[~first]
            right = after[left]
            symbols[left] = values[left] & ((1 << ID_BITS) - 1)
            values[right], stays[right] = NONE, False
            after[left] = after[right]
            before[after[left]] = left
            changed = np.concatenate([left, before[left]])
            changed = changed[changed < end]
            values[changed] = np.where(after[changed] < end, self.pair_values(symbols[changed], symbols[after[changed]]), NONE)
            wait(np.concatenate([changed, later]))
        return word[stays], symbols[:-1][stays]

    def _with_bytes(self, word: np.ndarray, symbols: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if len(odd):
            spelled = []
            for s in symbols[odd].tolist():
                text = self.texts[s] if s < len(self.texts) else chr(s - len(self.texts))
                spelled.append([self.byte_ids[b] for b in text.encode("utf-8", "replace")])
            sizes = np.ones(len(symbols), np.int64)
            sizes[odd] = [len(x) for x in spelled]
            at = (np.cumsum(sizes) - sizes)[odd]
            word, symbols = np.repeat(word, sizes), np.repeat(symbols, sizes)
            for i, ids in zip(at.tolist(), spelled):
                symbols[i:i + len(ids)] = ids
        return symbols, np.bincount(word, minlength=n)

    def decode(self, ids: list[int]) -> bytes:
        """The text of a sequence of ids in UTF-8, without the space added before the first word."""
        if not self._controls.isdisjoint(ids):  # these have no text, and end a run of bytes
            runs = [[]]
            for i in ids:
                runs.append([]) if i in self._controls else runs[-1].append(i)
            runs = [run for run in runs if run]
            return b"".join([self._text(run, k == 0) for k, run in enumerate(runs)])
        return self._text(ids, True)

    def _text(self, ids: list[int], leading: bool) -> bytes:
        text = b"".join(map(self._bytes.__getitem__, ids))
        if leading and len(ids) and self.texts[ids[0]].startswith(MARK):
            text = text[1:]
        try:
            text.decode()
            return text
        except UnicodeDecodeError:
            return re.sub(b"|".join((rb"[\x00-\x7f]+", rb"[\xc2-\xdf][\x80-\xbf]", rb"\xe0[\xa0-\xbf][\x80-\xbf]",
                                     rb"[\xe1-\xec\xee\xef][\x80-\xbf]{2}", rb"\xed[\x80-\x9f][\x80-\xbf]",
                                     rb"\xf0[\x90-\xbf][\x80-\xbf]{2}", rb"[\xf1-\xf3][\x80-\xbf]{3}",
                                     rb"\xf4[\x80-\x8f][\x80-\xbf]{2}", rb"([\x80-\xff])")),
                          lambda m: b"\xef\xbf\xbd" if m[1] else m[0], text)


def words_of(text: str) -> list[str]:
    """The text's words, each with the marks of the spaces before it."""
    if not text:
        return []
    if "  " in text or MARK in text or text[-1] == " " or text[0] == " ":
        return re.findall(f"{MARK}*[^{MARK}]+|{MARK}+", MARK + text.replace(" ", MARK))
    return (MARK + text.replace(" ", " " + MARK)).split(" ")


@lru_cache(maxsize=2)
def load(path: str) -> PieceModel:
    return PieceModel(path)


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (``id_col``, ids): the ids of every whole text; null and empty texts have none.

    ``model_path`` must be readable on every executor. Repeated rows are encoded each.
    """
    def run(batches):
        known = WordIds(load(model_path).encode_words)
        for batch in by_bytes(batches, 1):
            ids, counts = known.encode([words_of(t or "") for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), list_array(ids, counts)], [id_col, "ids"])

    return columns_of(docs, id_col, text_col).mapInArrow(run, schema_like(docs, id_col, ids=ArrayType(IntegerType())))


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Columns (``id_col``, ids, text): the text that every sequence of ids stands for; null for null."""
    def run(batches):
        model = load(model_path)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [None if ids is None else model.decode(ids) for ids in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary()).cast(pa.string())],
                                                 [id_col, "ids", "text"])

    schema = schema_like(encoded, id_col, ids=ArrayType(IntegerType()), text=StringType())
    return columns_of(encoded, id_col, ids_col).mapInArrow(run, schema)
