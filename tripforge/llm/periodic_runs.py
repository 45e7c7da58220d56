"""Find stretches of text that repeat with a period, such as a sentence or a list that loops.

A run is a stretch of words in which words one period apart are equal, at least two
periods long and as long as possible. Every run is found, in four steps:

- Periods below ``SHORT`` are scanned directly, one lag after the other.
- Longer ones are searched by scale, for periods from ``w`` up to twice that. In every window of
  ``w`` words, the n-gram with the smallest hash is picked. Inside a run the windows repeat, so the
  same n-gram is picked again one period on. Two equal picks at such a distance are a seed.
- N-grams that are themselves a run of a far shorter period are never picked, since they would pair
  with all their neighbours. Only where two runs of one period touch can this hide a
  longer run; the lags that can do so are seeds as well.
- A seed is extended both ways with hashes of 1, 2, 4, ... words.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12              # shorter stretches are no run
SHORT = 32                  # periods below this are scanned directly
PORTION_WORDS = 250_000     # words that are searched at once; a longer text is searched alone

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)


def _hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the n-grams at every place, for n = 1, 2, 4, ... up to ``longest``."""
    levels = [_mixed(words.astype("u8") + np.uint64(0x9E3779B97F4A7C15))]
    while 2 << len(levels) - 1 <= longest:
        half, size = levels[-1], 1 << len(levels) - 1
        levels.append(_mixed(half[:-size] * np.uint64(3) + half[size:]))
    return levels


def _shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, or those before them if not ``ahead``; a < b."""
    total = np.zeros(len(a), "i8")
    for level in reversed(range(len(levels))):
        size, table = 1 << level, levels[level]
        first, second = (a + total, b + total) if ahead else (a - total - size, b - total - size)
        inside = (first >= 0) & (second < len(table))
        same = table[np.where(inside, first, 0)] == table[np.where(inside, second, 0)]
        total += size * (same & inside)
    return total


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Rows (start, stop, period), each stretch once with its smallest period, in order of start, then period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _short_runs(words: np.ndarray, period: int, least: int) -> np.ndarray:
    same = np.zeros(max(len(words) - period, 0) + 2, bool)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(same[1:] != same[:-1])
    begin, end = edges[::2], edges[1::2] + period
    long_enough = end - begin >= max(2 * period, least)
    return np.stack([begin, end, np.full(len(begin), period)], axis=1)[long_enough]


def _picks(grams: np.ndarray, allowed: np.ndarray, width: int) -> np.ndarray:
    """Places of the allowed n-grams with the smallest hash in any ``width`` neighbouring places; the first of equals."""
    low = np.uint64((1 << int(len(grams)).bit_length()) - 1)
    least = np.where(allowed, grams & ~low | np.arange(len(grams), dtype="u8"), ~np.uint64(0))
    span, n_windows = 1, len(grams) - width + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:n_windows], least[width - span:])
    least = least[np.r_[True, least[1:] != least[:-1]]]
    return (least[least != ~np.uint64(0)] & low).astype("i8")


def _equal_picks(hashes: np.ndarray, places: np.ndarray, scale: int):
    """Pairs (place, distance) of equal picks that are ``scale`` up to twice that apart."""
    order = np.lexsort((places, hashes))
    hashes, places = hashes[order], places[order]
    for step in count(1):
        distance = places[step:] - places[:-step]
        near = (hashes[step:] == hashes[:-step]) & (distance < 2 * scale)
        if not near.any():
            return
        far_enough = near & (distance >= scale)
        yield np.stack([places[:-step][far_enough], distance[far_enough]], axis=1)


def _touching(runs: np.ndarray, scale: int, period: int) -> np.ndarray:
    """Pairs (place, distance) across the border of two runs of one period, at most ``period``, that touch or overlap."""
    long_runs = runs[(runs[:, 2] <= period) & (runs[:, 1] - runs[:, 0] >= scale)]
    long_runs = long_runs[np.lexsort((long_runs[:, 0], long_runs[:, 2]))]
    one, two = long_runs[:-1], long_runs[1:]
    most = np.minimum(np.minimum(one[:, 1] - one[:, 0], two[:, 1] - two[:, 0]), 2 * scale - 1)
    n_lags = np.where((one[:, 2] == two[:, 2]) & (two[:, 0] <= one[:, 1]), most - scale + 1, 0)
    lags = np.arange(n_lags.sum()) - np.repeat(np.cumsum(n_lags) - n_lags, n_lags) + scale
    return np.stack([np.repeat(one[:, 1], n_lags) - lags, lags], axis=1)


def maximal_runs(words: np.ndarray, longest: int, least: int = MIN_WORDS) -> np.ndarray:
    """All runs of at least ``least`` words in ``words`` (numbers), as rows (start, stop, period).

    No run may be longer than ``longest``. Each has its smallest period; they stand in order of start, then period.
    """
    gram = SHORT // 4
    runs = _distinct(np.concatenate([_short_runs(words, period, min(least, gram)) for period in range(1, SHORT)]))
    levels = _hashes(words, longest) if longest >= 2 * SHORT else []
    scale = SHORT
    while 2 * scale <= longest:
        gram = scale // 4
        grams = levels[gram.bit_length() - 1]
        covered = np.zeros(len(words) + 1, "i8")        # n-grams within a run of at most half their length
        inner = runs[(runs[:, 2] <= gram // 2) & (runs[:, 1] - runs[:, 0] >= gram)]
        np.add.at(covered, inner[:, 0], 1)
        np.add.at(covered, inner[:, 1] - gram + 1, -1)
        places = _picks(grams, np.cumsum(covered)[:len(grams)] == 0, scale - gram + 1)
        seeds = np.concatenate([*_equal_picks(grams[places], places, scale), _touching(runs, scale, gram // 2)])
        a, period = seeds[:, 0], seeds[:, 1]
        before, after = _shared(levels, a, a + period, False), _shared(levels, a, a + period, True)
        found = np.stack([a - before, a + after + period, period], axis=1)[before + after >= period]
        runs = _distinct(np.concatenate([runs, found]))
        scale *= 2
    return runs[runs[:, 1] - runs[:, 0] >= least]


def _search(texts: list[list[bytes]]):
    """For texts given as words: (number of runs of each, all runs in order, each text without its repeats)."""
    known: dict = {}
    lengths = np.array([len(words) for words in texts])
    begins = np.cumsum(lengths + 1) - lengths - 1
    ids = np.fromiter((known.setdefault(word, len(known)) for words in texts for word in (*words, None)), "i4", lengths.sum() + len(texts))
    ids[begins + lengths] = -1 - np.arange(len(texts))      # no two texts end alike, so no run crosses from one into the next
    runs = maximal_runs(ids, int(lengths.max()))
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1

    repeats = np.zeros(len(ids) + 1, "i8")
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats) == 0
    counts = np.bincount(owner, minlength=len(texts))
    left = [b" ".join([words[k] for k in np.flatnonzero(kept[begin:begin + len(words)])] if n else words)
            for words, begin, n in zip(texts, begins, counts, strict=True)]
    starts = runs[:, 0] - begins[owner]
    return counts, np.stack([starts, runs[:, 1] - runs[:, 0], runs[:, 2]]), left


def _find(batches):
    """(doc_id, text) to (doc_id, n_words, runs, collapsed)."""
    def result(ids, texts):
        counts, runs, left = _search(texts)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()),
                                         pa.StructArray.from_arrays([pa.array(part) for part in runs], fields=list(_RUN)))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()), lists, pa.array(left, pa.string())],
                                          names=["doc_id", "n_words", "runs", "collapsed"])

    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            words = (text.as_py() or "").encode().split()
            if texts and size + len(words) > PORTION_WORDS:
                yield result(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(doc_id.as_py())
            texts.append(words)
            size += len(words)
        if texts:
            yield result(ids, texts)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All runs of every text, and the text with one period of each left.

    One row per input row: ``doc_id``, ``n_words``, ``runs`` (start word, length and period, in
    order of start, then period) and ``collapsed``, the words joined by single spaces without
    those that repeat an earlier period. Words are separated by white space and compared exactly.
    Null and empty texts have no words and no runs. Repeated rows give equal results. Each text is
    searched on its own, so equal texts in many documents cost no more than others.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _find, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
