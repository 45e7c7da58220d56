"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up."""

import gzip
import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripforge.llm import (archives, decontaminate, exact_dedup, html_text, line_templates, mixing, repeated_text, simhash,
                           token_planes, toxicity)
from tripforge.llm.shared import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, row string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, repeated rows and a long text."""
    rng = random.Random(5)
    passage, texts = words(rng, 40), [words(rng, rng.randint(1, 60)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[4] + " x", passage + texts[5], words(rng, 9) + passage, None, "", " \n ", "Ünï" * 90, "ab" * 150]
    texts += [words(rng, 20_000), words(rng, 300).replace(" ", "\n")]
    made = [(k * 3 % 101, text, "en", None if k % 7 == 0 else f"s{k % 3}", 1, "extra", None) for k, text in enumerate(texts)]
    return made + [made[5], (None, texts[3], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_and_later_batches(spark, docs, none, rows):
    got = exact_dedup.deduplicate_once(docs).collect()
    texts = Counter(r[1] or "" for r in rows)
    assert Counter((r.text_sha256, r.group_size) for r in got) == Counter(
        (hashlib.sha256((r[1] or "").encode()).hexdigest(), texts[r[1] or ""]) for r in rows)
    assert sum(r.kept for r in got) == len(texts)
    index = exact_dedup.open_index(spark, "digests_of_test", new_folder(spark, "digests"), 4)
    first = {tuple(r) for r in exact_dedup.deduplicate(docs, index, "first").collect()}
    best = {text: max((r[0] for r in rows if (r[1] or "") == text and r[0] is not None), default=None) for text in texts}
    assert {(r[4], r[1]) for r in first} == {(hashlib.sha256(text.encode()).hexdigest(), doc_id) for text, doc_id in best.items()}
    assert {tuple(r) for r in exact_dedup.deduplicate(docs, index, "first").collect()} == first      # as after a lost result
    later = exact_dedup.deduplicate(docs, index, "second")
    assert later.filter("kept").count() == 0 and {(r[4], r[1]) for r in later.collect()} == {(r[4], r[1]) for r in first}
    assert exact_dedup.deduplicate(none, index, "third").count() == 0


def test_near_duplicates_match_all_pairs(docs, none, rows):
    prints = {simhash.fingerprint(r[1]) for r in rows}
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    first = {}
    for r in rows:
        group = root[simhash.fingerprint(r[1])]
        first[group] = min((x for x in (first.get(group), r[0]) if x is not None), default=None)
    want = Counter((r[0], f"{simhash.fingerprint(r[1]):016x}", first[root[simhash.fingerprint(r[1])]]) for r in rows)
    assert Counter(tuple(r)[:3] for r in simhash.near_duplicates(docs).collect()) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root.values()))
    assert simhash.near_duplicates(none).count() == 0


def test_trie_join_finds_every_close_pair():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 20, dtype="u8")
    values = np.unique([int(c) ^ sum({1 << int(b) for b in rng.integers(0, 64, 3)}) for c in centres for _ in range(40)]).astype("u8")
    found = {tuple(sorted(pair)) for a, b in simhash.close_pairs(values, 0 + 1, 2) for pair in zip(a.tolist(), b.tolist(), strict=True)}
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                     if int(values[i] ^ values[j]).bit_count() <= 2 and values[i] >> np.uint64(63) == values[j] >> np.uint64(63)}


def test_repeated_bytes_match_brute_force(docs, none, rows):
    seen, want = set(), Counter()
    distinct = {(r[0], r[1]): r for r in rows}
    for (doc_id, text) in sorted(distinct, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        n_spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want[(doc_id, len(data), int(gone.sum()), n_spans, kept)] += sum(r[:2] == (doc_id, text) for r in rows)
    assert Counter((*r[:4], bytes(r[4])) for r in repeated_text.remove_repeats(docs).collect()) == want
    assert repeated_text.remove_repeats(none).count() == 0


def test_shards_merge_to_the_same_windows():
    rng = random.Random(8)
    base = bytes(rng.choices(b"ab\0", k=600))
    texts = [base[k:k + rng.randint(50, 400)] for k in rng.sample(range(300), 30)]
    one, many = repeated_text.repeated_windows(texts), repeated_text.repeated_windows(texts, 900)
    assert [a.tolist() for a in one] == [b.tolist() for b in many] and sum(map(len, one)) > 0


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_round_trip(spark, docs, none, rows, bits):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    written = token_planes.write_tokens(docs, new_folder(spark, "tokens"), path, plane_bits=bits)
    got = sorted(token_planes.read_tokens(spark, written).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    assert all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:], strict=False))
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter(
        (r[0], np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in rows)
    portions = token_planes.write_tokens(docs, new_folder(spark, "tokens"), path, plane_bits=bits, known_words=10, portion=3)
    assert sorted(token_planes.read_tokens(spark, portions).collect(), key=lambda r: r.start) == got
    empty = token_planes.write_tokens(none, new_folder(spark, "tokens"), path)
    assert token_planes.read_tokens(spark, empty).count() == 0


def test_words_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, rng = token_planes.WordEncoder(path, 1, known_words=500), random.Random(3)
    texts = ["".join(rng.choices("abIT\u00e9\u03a3\u0308\u2026 \n'.,s%7-_\")", k=rng.randint(0, 60))) for _ in range(3000)]
    whole = [np.array([*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for t in texts]
    assert sum((encoder.encode(pa.array(texts[k:k + 100])) for k in range(0, len(texts), 100)), []) == whole
    assert encoder.encode(pa.array([None, "", " "])) == [b"\1\0\0\0"] * 3 and encoder.encode(pa.array([], "string")) == []


def test_mix_reaches_targets_without_over_repeating(docs, none, rows):
    got = mixing.mixed_words(docs).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((r[0], len((r[1] or "").encode().split())) for r in rows)
    assert all(r.taken <= 3 * r["size"] for r in got)
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 0.5
    assert sorted(got, key=str) == sorted(mixing.mixed_words(docs).collect(), key=str)
    assert mixing.mixed_words(none).count() == 0 and mixing.apply_mix(none).count() == 0
    assert mixing.apply_mix(docs).columns == docs.columns


def test_mix_keeps_one_python_worker_per_task(docs, capsys):
    mixing.mixed_words(docs).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython [") == 2 and "source_size" in plan       # once in each of two stages
    assert not [line for line in plan.splitlines() if "ExistingRDD" in line and "source_size" in line]


def test_small_sources_get_their_share(spark):
    rows = [(k, words(random.Random(k), 120), f"s{k:02}") for k in range(60)] + [(60, "one two three", "tiny")]
    got = mixing.mixed_words(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(abs(r.taken - r.target) <= 0.5 for r in got) and min(r.taken for r in got) > 0


def test_targets_stop_at_three_times_a_source():
    assert mixing.target_words([("b", 100), (None, 1), ("a", 100)]) == [("a", 100, 66.0), ("b", 100, 132.0), (None, 1, 3.0)]
    assert mixing.target_words([]) == [] and mixing.target_words([("a", 0)]) == [("a", 0, 0.0)]


def test_leaks_with_edits_are_found_and_clean_texts_are_not(spark, docs, none, monkeypatch):
    rng = random.Random(4)
    item = words(rng, 40)
    edited = " ".join(w if k % 9 else "changed" for k, w in enumerate(item.split()))
    benchmark = spark.createDataFrame([(1, item), (2, words(rng, 30)), (3, None), (4, "two words")], "item_id long, text string")
    dirty = spark.createDataFrame([(900, f"{words(rng, 50)} {item.upper()}, and more", "en", "s", 1, "", ""),
                                   (901, f"{edited} {words(rng, 70)}", "en", "s", 1, "", "")], SCHEMA)
    found = decontaminate.leaks(docs.union(dirty), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(900, 1), (901, 1)}
    assert [(r.score, r.first_word, r.last_word) for r in found if r.doc_id == 900] == [(1.0, 50, 90)]
    assert decontaminate.drop_leaks(docs.union(dirty), benchmark).count() == docs.count()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 1)       # a block for each item
    assert sorted(decontaminate.leaks(docs.union(dirty), benchmark).collect()) == sorted(found)
    assert decontaminate.drop_leaks(docs.union(dirty), benchmark).count() == docs.count()
    assert decontaminate.leaks(none, benchmark).count() == 0 and decontaminate.leaks(docs, benchmark.limit(0)).count() == 0


def test_every_copy_that_scores_enough_has_a_seed():
    rng = random.Random(12)
    items = [(k, words(rng, n)) for k, n in enumerate([8, 15, 16, 17, 20, 31])]
    found = decontaminate.Items(items)
    # Each pair that an edit leaves whole counts as common, so that the rarest seeds are those of the edited places.
    for every in (3, 4, 5):
        for item_id, text in items:
            item = text.split()
            changed = [w if k % every != every - 1 else "other" for k, w in enumerate(item)]
            added = [part for k, w in enumerate(item) for part in ([w, "added"] if k % every == every - 1 else [w])]
            for copy in (changed, added):
                found.choose_seeds(Counter({int(gram): 9 for gram in found.shared_ngrams(" ".join(copy))}))
                page = " ".join([words(rng, 25), *copy, words(rng, 25)])
                score = decontaminate.align(found.words[item_id], found.read(page))[0]
                assert [m["item_id"] for m in found.matches(page)] == [item_id] * (score >= len(item) / 2)


def test_toxicity_holds_on_unseen_documents(spark, none):
    rng = random.Random(6)
    # The marker words stand for insults; texts and labels are made up for the test.
    made = [(k, " ".join([words(rng, 30), *rng.choices(["zonk", "blarg", "frump"], k=2)] if k % 5 == 0 else [words(rng, 30)])) for k in range(1500)]
    docs = spark.createDataFrame([*made, (None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 1500, 2)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    scored = [r for r in toxicity.toxicity_scores(docs, labels).collect() if r.held_out and r.doc_id < 1500]
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in scored]) > 0.95
    assert toxicity.toxicity_scores(docs, labels.limit(0)).filter("score between 0 and 1").count() == docs.count()
    assert toxicity.drop_toxic(none, labels).count() == 0
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels.filter("toxic = 1")).collect() if r.doc_id is not None and r.doc_id < 1500}
    assert np.mean([k in kept for k in range(1500) if k % 5]) > 0.99 and np.mean([k in kept for k in range(0, 1500, 5)]) < 0.5


def test_rare_toxic_words_do_not_lower_the_share_of_toxic_texts():
    rng = np.random.default_rng(3)

    def text(toxic):      # word numbers; 0 to 9 stand for common insults and 10 to 409 for rare ones
        insults = np.r_[rng.choice(10, 2, replace=False), rng.choice(np.arange(10, 410), 4, replace=False)] if toxic else []
        return np.unique(np.r_[insults, rng.integers(1000, 3000, 30)].astype("u4"))

    weights, bias = toxicity.fit([text(True) for _ in range(800)], [text(k % 10 == 0) for k in range(6000)], prior=0.1)
    caught, alarms = (np.mean([1 / (1 + np.exp(-weights[text(toxic)].sum() - bias)) >= toxicity.THRESHOLD for _ in range(500)])
                      for toxic in (True, False))
    assert caught > 0.97 and alarms < 0.01


def test_recurring_templates_go_and_prose_stays(spark, none):
    rng = random.Random(9)
    texts = [f"{words(rng, 12)}\nPosted by user{k} on 2024-01-{k:02}\n{words(rng, 20)}" for k in range(1, 21)]
    docs = spark.createDataFrame([*enumerate(texts), (98, None), (99, texts[0])], "doc_id long, text string")
    for row in line_templates.drop_recurring_lines(docs).collect():
        whole = dict(enumerate(texts)).get(row.doc_id, texts[0] if row.doc_id == 99 else "").split("\n")
        assert row.text == "\n".join(line for line in whole if not line.startswith("Posted")) and row.n_dropped == (len(whole) > 1)
    assert line_templates.drop_recurring_lines(none).count() == 0


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><p>menu</p></nav><header>Site</header>
      <article><h1>Head &amp; more</h1><p>One<b> two</b><br>three<p class="ad">buy<p>Short.</p>
      <section id="comments"><p>I like it</p></section></article><footer>&copy;</footer></body></html>"""
    assert html_text.main_text(page) == "Head & more\nOne two\nthree\nShort."
    plain = f"<div class=menu>x</div><div><p>{'long text ' * 20}</p><form><input>name</form><p>{'more of it ' * 20}</p></div>"
    assert html_text.main_text(plain) == f"{'long text ' * 20}".strip() + "\n" + f"{'more of it ' * 20}".strip()
    pages = spark.createDataFrame([(1, None, page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    assert [r.n_chars for r in html_text.page_texts(pages).orderBy("page_id").collect()] == [32, 0, 0]


def test_short_and_oddly_named_blocks_are_kept():
    text = "long text " * 20
    page = f"<p>Opening.</p><div class='ad'>buy</div><p>{text}</p><form>name</form><p>The end.</p>"
    assert html_text.main_text(page) == f"Opening.\n{text.strip()}\nThe end."
    assert html_text.main_text("<div class='sidebar-left'>x</div><p>Short article.</p>") == "Short article."
    for wrapper in ("div class='no-sidebar'", "article class='comments-open'", "div class='widget'", "form"):
        page = f"<{wrapper}><nav><a>menu</a></nav><p>{text}</p></{wrapper.split()[0]}><p class=ad>x</p>"
        assert html_text.main_text(page) == text.strip()


def test_the_article_is_found_on_careless_pages():
    text = ("long text " * 20).strip()
    assert html_text.main_text(f"<div><p>{text}</p><p>End.</p></div><article>Read next</article>") == f"{text}\nEnd."
    assert html_text.main_text(f"<div class=ad>{text}</div><article>Short.</article><footer>{text}</footer>") == "Short."
    assert html_text.main_text("""<p data-x=don't>one</p><p title="5" tall">two</p><p title="a > b">it's</p>""") == "one\ntwo\nit's"
    assert html_text.main_text(f"<ul>{'<li><a href=x>menu</a>' * 20}</ul><p>{text}<p>End.") == "\n".join([*["menu"] * 3, text, "End."])
    assert html_text.main_text("<div class=widget>" * 2000 + text + "</div>" * 2000) == text


@pytest.mark.parametrize("part", ["<a ", '<a =">"', "<p x='", "<!-", "<title>", "<b></i>", "<span class=ad><p>"])
def test_broken_pages_are_read_in_linear_time(part):
    began = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 10


def test_arc_files_become_warc_records(spark):
    payload = b"\xff\x00<p>" + b"x" * 200
    block = b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + payload
    lines = "URL IP-address Archive-date Content-type Archive-length\n"
    about = f"1 0 maker\n{lines}".encode()
    head = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n%b" % (len(about), about)
    one = head + b"\nhttp://a/ 1.2.3.4 20010203040506 text/html %d\n%b\n" % (len(block), block) + b"broken line\n" \
        + b"http://b/ 1.2.3.4 20010203040507 text/html %d\n%b\n" % (len(block), block) + b"http://c/ 1.2.3.4 20010203040508 text/html 999\ncut"
    files = spark.createDataFrame([("a.arc", gzip.compress(one)), ("empty.arc", b"")], "path string, content binary")
    path = new_folder(spark, "warc")
    problems = archives.convert(files, path).collect()
    assert sorted(r.problem for r in problems) == ["bad header line", "cut short"]
    first, second = archives.read_warc(spark, path).orderBy("date").collect()
    assert (first.warc_type, first.url, first.date, bytes(first.payload)) == ("response", "http://a/", "2001-02-03T04:05:06Z", payload)
    assert (second.warc_type, second.refers_to, second.payload_digest) == ("revisit", first.record_id, hashlib.sha256(payload).hexdigest())
    assert {r.payload_bytes for r in archives.payload_summary(spark, path).collect()} == {len(payload)}


def test_each_warc_record_is_a_gzip_member(spark, tmp_path):
    payloads = [b"", b"WARC/1.1\r\n\r\n" * 30, os.urandom(17 << 20)]
    records = spark.createDataFrame([("a", k, f"http://a/{k}", None, "20010203040506", None, b"", p, None) for k, p in enumerate(payloads)],
                                    archives.ARC_RECORD).coalesce(1)
    path = archives.write_warc(archives.with_warc_fields(records), f"{tmp_path}/warc", file_bytes=1)
    files = sorted(tmp_path.glob("warc/volume=*/part-*"))
    assert len(files) >= 2
    for file in files:
        data = file.read_bytes()
        while data:
            member = zlib.decompressobj(31)
            assert member.decompress(data)[:5] in {b"WARC/", b""} and member.eof
            data = member.unused_data
    assert {(r.url, bytes(r.payload)) for r in archives.read_warc(spark, path).collect()} == {(f"http://a/{k}", p) for k, p in enumerate(payloads)}
