"""Recurring lines against a plain version that holds all lines in memory. All texts are made up."""

import random
from collections import Counter, defaultdict

import pytest

from tripforge.llm import line_templates

NAMES = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "so", "ti", "vu", "xe", "yo", "zi")]


def plain(texts):
    """Texts without recurring lines; only words of letters are used, so there are no fields to mark."""
    docs, leaves = defaultdict(set), defaultdict(Counter)
    for text in set(texts):
        for line in text.split("\n"):
            if line.strip(" "):
                docs[line].add(text)
    for line, holders in docs.items():
        words = line.split(" ")
        for place, word in enumerate(words):
            leaves[len(words), *words[:2]][place, word] += len(holders)
    shapes = {}
    for line in docs:
        words = line.split(" ")
        fixed = [(k, w) for k, w in enumerate(words) if leaves[len(words), *words[:2]][k, w] >= 10]
        shapes[line] = (len(words), *words[:2], *fixed) if len(fixed) >= 0.75 * len(words) else line
    total = Counter()
    for line, holders in docs.items():
        total[shapes[line]] += len(holders)
    return ["\n".join(line for line in text.split("\n") if not line.strip(" ") or total[shapes[line]] < 10) for text in texts]


def test_matches_a_plain_version(spark):
    rng = random.Random(7)

    def line():
        kind = rng.randrange(6)
        name = rng.choice(NAMES)
        return (f"Posted by {name} in news", f"Posted by all {name} news", " ".join(rng.choices(NAMES, k=rng.randint(1, 9))), "", "  ",
                " ".join(["See", "also", *("the rest of this long story that goes on and on about".split()), name, "and", rng.choice(NAMES), "here", "now"]))[kind]

    texts = ["\n".join(line() for _ in range(rng.randint(1, 5))) for _ in range(150)]
    texts += texts[:20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    want = plain(texts)
    assert [got[k] for k in range(len(texts))] == want and 50 < sum(a != b for a, b in zip(texts, want, strict=True))


@pytest.mark.parametrize("template", ["Welcome to {} and more", "Welcome to our {} shop",
                                      "This is a long line of twenty words that some {} site puts below each of its many pages for you"])
def test_templates_of_one_leaf_and_long_ones_go(spark, template):
    rng = random.Random(1)
    others = ["Welcome to {} and more", "Welcome to our {} shop"]
    texts = [f"{' '.join(rng.choices(NAMES, k=12))}\n{t.format(name)}\n{' '.join(rng.choices(NAMES, k=25))}" for t in {*others, template} for name in NAMES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.n_lines, r.n_dropped, r.text == "\n".join(texts[r.doc_id].split("\n")[::2])) for r in line_templates.drop_recurring_lines(docs).collect()} == {(3, 1, True)}
