"""Periodic runs against a plain search of every lag. All texts are made up."""

import random

import numpy as np
import pytest

from tripforge.llm import periodic_runs


def plain_search(words, least=12):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - p:
            j = i
            while j < len(words) - p and words[j] == words[j + p]:
                j += 1
            if j - i >= p and j - i + p >= least:
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((i, p, j) for (i, j), p in found.items())


def made_up(rng):
    """Few different words, loops within loops, and loops that touch."""
    part = rng.choices("ab", k=rng.randint(1, 6)) * rng.randint(1, 50)
    part = part[rng.randint(0, len(part) - 1):]
    kind = rng.randrange(4)
    if kind == 0:
        return rng.choices("ab", k=400)
    if kind == 1:
        return part * 2 + part[::-1] + part
    if kind == 2:
        return [*part * rng.randint(2, 4), "c", *part * 2]
    frame, loop = rng.choices("abcdefgh", k=100), rng.choices("abcdefgh", k=rng.randint(30, 150))
    return frame + loop * rng.randint(2, 4) + frame


@pytest.mark.parametrize("short", [8, 32])
def test_every_run_is_found(monkeypatch, short):
    monkeypatch.setattr(periodic_runs, "SHORT", short)
    rng = random.Random(short)
    for _ in range(150):
        words = made_up(rng)
        got = periodic_runs.maximal_runs(np.array([ord(w) for w in words], "i4"), len(words))
        assert [(i, p, j) for i, j, p in got.tolist()] == plain_search(words)


def test_runs_of_documents(spark, monkeypatch):
    loop = "one two  three\n" * 5
    rows = [(1, loop, "x"), (2, f"start {loop}end", "x"), (2, f"start {loop}end", "x"), (3, None, "x"), (4, "", "x"), (None, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs.find_runs(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in got] == [
        (None, 2, [], "a b"), (1, 15, [(0, 15, 3)], "one two three"), (2, 17, [(1, 15, 3)], "start one two three end"),
        (2, 17, [(1, 15, 3)], "start one two three end"), (3, 0, [], ""), (4, 0, [], "")]
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
