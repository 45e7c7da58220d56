"""Address rules and the learned model. All addresses are made up."""

import random

import pytest

from tripforge.llm import url_filter
from tripforge.llm.url_filter import Rule

RULES = [Rule("net", "/", "block"), Rule("a.net", "/en/", "allow"), Rule("b.com", "/de/", "block")]
LABELLED = "url string, blocked int"


def test_the_longest_rule_decides(spark):
    urls = {"http://x.net/": ("x.net", "/", "net/", "block"), "HTTPS://www.A.Net/en/1?q#f": ("www.a.net", "/en/1", "a.net/en/", "allow"),
            "http://a.net/EN/": ("a.net", "/EN/", "net/", "block"), "http://xa.net/en/": ("xa.net", "/en/", "net/", "block"),
            "http://b.com/de/?a=://c/d": ("b.com", "/de/", "b.com/de/", "block"), "http://bb.com/de/": ("bb.com", "/de/", None, "allow"),
            "http://x.net": ("x.net", "", None, "allow"), "http://x.net?/": ("x.net", "", None, "allow"), "x.net/": ("", "", None, "allow"),
            "": ("", "", None, "allow"), None: ("", "", None, "allow"), "a\n://\u00c4B/\n#": ("\u00c4b", "/\n", None, "allow")}
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls)], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages, spark.createDataFrame([], LABELLED), RULES)
    assert [tuple(r)[1:5] for r in got.orderBy("page_id").collect()] == list(urls.values())
    assert url_filter.judge_urls(pages.limit(0), spark.createDataFrame([], LABELLED), RULES).count() == 0


def test_the_model_judges_unseen_addresses(spark):
    rng = random.Random(2)

    def address(blocked):
        word = rng.choice(["casino", "pills"] if blocked else ["garden", "museum"])
        return f"https://{''.join(rng.choices('aeiort', k=4))}-{word}.test/{rng.randint(1, 999)}"

    rows = [(address(k % 2), k % 2) for k in range(60)]
    labelled = spark.createDataFrame([*rows, *rows[:5], (None, 0), ("http://a/", None)], LABELLED)
    unseen = spark.createDataFrame([(k, address(k % 2)) for k in range(100)], "page_id long, url string")
    got = url_filter.judge_urls(unseen, labelled, []).collect()
    assert sum((r.verdict == "block") == r.page_id % 2 for r in got) >= 98


@pytest.mark.parametrize("label", [0, 1])
def test_labels_of_one_kind_block_nothing(spark, label):
    labelled = spark.createDataFrame([("http://a.test/", label)], LABELLED)
    assert url_filter.judge_urls(labelled.withColumnRenamed("blocked", "page_id"), labelled, []).first().verdict == "allow"
