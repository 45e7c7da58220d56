"""Find benchmark items that leaked into training documents.

A copy that scores s shares at least s - 1 pairs of neighbouring words with its item: the
words kept stand in at most one run more than there are edits. So an item's seeds are all
its word pairs but the s - 2 that most documents hold, and every copy that scores enough
holds a seed. Around a seed, a document that shares enough pairs with the item is compared
with it by Smith-Waterman alignment, so copies with changed, missing or added words are
found and scored.
"""

import math
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.shared import plain_words, saved

NGRAM = 2
MIN_WORDS = 3           # words that the alignment must keep, less its edits, however short the item
MIN_SCORE = 0.5         # share of an item's words that the alignment must keep, less its edits
BLOCK_BYTES = 32 << 20  # text of the items that are compared at once

MATCHES = "array<struct<item_id:bigint,score:double,first_word:int,last_word:int>>"


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word id arrays: (score, end in ``text``).

    A shared word counts 1; a changed, missing or added one costs 1.
    """
    row, best, end = np.zeros(len(text) + 1, "i4"), 0, 0
    steps = np.arange(len(text) + 1, dtype="i4")
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps        # added words in the text
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


class Items:
    """The benchmark items of one block, with their n-grams and seeds."""

    def __init__(self, items: list[tuple]):
        self.ids, texts = [i for i, _ in items], [plain_words(t) for _, t in items]
        self.vocabulary = {word: k for k, word in enumerate(sorted({w for t in texts for w in t}), 1)}
        self.words = [np.array([self.vocabulary[w] for w in t], "i8") for t in texts]
        self.least = [max(MIN_WORDS, math.ceil(MIN_SCORE * len(words))) for words in self.words]
        self.item_grams = [np.unique(self.ngrams(words)) for words in self.words]
        self.grams = np.unique(np.concatenate([*self.item_grams, np.empty(0, "i8")]))
        self.seeds = self.grams

    def ngrams(self, words: np.ndarray) -> np.ndarray:
        """One number for each n-gram; 0 where it holds a word that no item has."""
        if len(words) < NGRAM:
            return np.empty(0, "i8")
        code, known, base = 0, True, len(self.vocabulary) + 1
        for k in range(NGRAM):
            part = words[k:len(words) - NGRAM + 1 + k]
            code, known = code * base + part, known & (part > 0)
        return np.where(known, code, 0)

    def read(self, text: str) -> np.ndarray:
        """A text's words as numbers, 0 for words that no item has."""
        words = plain_words(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), "i8", len(words))

    def shared_ngrams(self, text: str) -> np.ndarray:
        """The distinct n-grams that a text has in common with any item."""
        grams = self.ngrams(self.read(text))
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.unique(grams[self.grams[at] == grams]) if len(self.grams) else grams[:0]

    def choose_seeds(self, counts: dict) -> None:
        """Choose all n-grams of an item but the commonest ones that every copy can do without; ``counts`` has documents by n-gram number."""
        seeds, places = [], []
        for item, words in enumerate(self.words):
            grams = self.ngrams(words)
            if len(words) < MIN_WORDS:
                continue
            documents = np.array([counts.get(int(gram), 0) for gram in grams])
            chosen = np.argsort(documents, kind="stable")[:len(grams) - (self.least[item] - 2)].tolist()
            seeds += [grams[k] for k in chosen]
            places += [(item, k) for k in chosen]
        order = np.argsort(seeds, kind="stable")
        self.seeds = np.array(seeds, "i8")[order]
        self.places = np.array(places, "i8").reshape(-1, 2)[order]

    def matches(self, text: str) -> list[dict]:
        """Items found in a text: the best alignment of each that reaches ``MIN_SCORE``."""
        words = self.read(text)
        grams = self.ngrams(words)
        begin, end = np.searchsorted(self.seeds, grams, "left"), np.searchsorted(self.seeds, grams, "right")
        tried, found = set(), {}
        for at in np.flatnonzero(end > begin):
            for item, place in self.places[begin[at]:end[at]].tolist():
                length = len(self.words[item])
                region = (int(at) - place) // length        # alignments that begin within the same item length
                if (item, region) in tried:
                    continue
                tried.add((item, region))
                first = max(0, (region - 1) * length)
                part, near, own = words[first:(region + 3) * length], grams[first:(region + 3) * length], self.item_grams[item]
                shared = own[np.minimum(np.searchsorted(own, near), len(own) - 1)] == near
                if np.count_nonzero(shared) < self.least[item] - 1:
                    continue
                score, stop = align(self.words[item], part)
                if score >= self.least[item] and score > found.get(item, (0,))[0]:
                    back = align(self.words[item][::-1], part[:stop][::-1])[1]
                    found[item] = (score, first + stop - back, first + stop)
        return [{"item_id": self.ids[item], "score": score / len(self.words[item]), "first_word": a, "last_word": b}
                for item, (score, a, b) in sorted(found.items())]


def item_blocks(benchmark: DataFrame):
    """Read the benchmark in blocks of at most ``BLOCK_BYTES`` of text, however large it is."""
    rows, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        rows.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def leaked_items(docs: DataFrame, rows: list[tuple], text_col: str = "text") -> F.Column:
    """A column with those of the benchmark items ``rows`` that each text of ``docs`` holds, as an array of ``MATCHES``.

    ``first_word`` and ``last_word`` bound the copy in the document's words. The array is
    empty for null, empty and clean texts. Items of fewer than ``MIN_WORDS`` words have
    no seeds and are never reported. Documents are counted in full to find common n-grams.
    """
    text, items = F.coalesce(F.col(text_col), F.lit("")), Items(rows)
    held = _for_each_text(items.shared_ngrams, "array<bigint>")
    counts = docs.select(F.explode(held(text)).alias("gram")).groupBy("gram").count()
    items.choose_seeds({row["gram"]: row["count"] for row in counts.toLocalIterator()})
    return _for_each_text(items.matches, MATCHES)(text)


def _for_each_text(find, kind: str):
    """A pandas UDF that applies ``find`` to every text."""
    def each(texts: pd.Series) -> pd.Series:
        return texts.map(find)
    return F.pandas_udf(each, kind)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item found in a document: ``doc_id``, ``item_id``, ``score``, ``first_word``, ``last_word``.

    The benchmark is compared block by block, and each block's finds are written before the
    next begins, so no task ever holds more than one block. Repeated rows are each reported.
    """
    found = docs.select("doc_id", F.explode(F.array().cast(MATCHES)).alias("leak")).limit(0)
    for rows in item_blocks(benchmark):
        found = found.union(saved(docs.select("doc_id", F.explode(leaked_items(docs, rows)).alias("leak")), "leaks"))
    return found.select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item, with the same columns; of repeated rows all stay or go.

    What each block of the benchmark leaves is written before the next begins.
    """
    for block, rows in enumerate(item_blocks(benchmark)):
        docs = saved(docs, "without-leaks") if block else docs
        docs = docs.filter(F.size(leaked_items(docs, rows)) == 0)
    return docs
