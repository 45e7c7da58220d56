"""Remove repeated passages: every byte that lies in a 100-byte string which also starts earlier.

Equal strings must meet before they can be compared. Each 100-byte window is filed under
the ``GRAM``-byte piece in it with the smallest hash, which depends on its bytes alone.
Neighbouring windows mostly share that piece, so a text falls into a few runs per hundred
bytes. A run whose hash no other run has cannot repeat and is dropped. The others are cut
out of their texts and grouped by hash into shards. A shard sorts its suffixes
(Larsson-Sadakane refinement) and finds equal windows by their common prefixes (Kasai).
Where one hash fills several shards, they are merged by binary search.
"""

from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.shared import saved, whole_groups

WINDOW = 100
GRAM = 32
SHARD_BYTES = 1 << 20       # text whose suffixes are sorted at once
PIECE_BYTES = 1 << 23       # part of a very long text that is searched for runs at once
GAP = 256                   # symbol between the texts of a shard

_BYTE_HASH = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype="u8")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def window_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share their piece of smallest hash: (hash, first start, start after the last)."""
    n_windows = len(data) - WINDOW + 1
    if n_windows <= 0:
        return np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, "i8")
    hashes, size = _BYTE_HASH[data], 1
    while size < GRAM:
        left = hashes[:-size] * _MIX
        hashes, size = (left ^ left >> np.uint64(29)) + hashes[size:], 2 * size
    hashes = (hashes ^ hashes >> np.uint64(31)) * _MIX
    low = np.uint64(PIECE_BYTES * 2 - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype="u8")      # the place decides between equal pieces
    span, width = 1, WINDOW - GRAM + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:n_windows], least[width - span:])
    starts = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
    return hashes[least[starts] & low].view("i8"), starts, np.r_[starts[1:], n_windows]


def suffix_array(text: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """Start of every suffix of ``text`` (symbols 0 to 256), in order of at least their first ``depth`` symbols.

    Larsson-Sadakane: suffixes are grouped by their first h symbols; groups of more than
    one are then sorted by the group of the suffix h places on, which doubles h.
    """
    n, h = len(text), 7
    padded = np.r_[text.astype("i8") + 1, np.zeros(h, "i8")]
    code = padded[:n]
    for k in range(1, h):
        code = code * 258 + padded[k:n + k]
    order = np.argsort(code, kind="stable")
    opens = np.r_[True, np.diff(code[order]) != 0]      # places where a group begins
    rank = np.full(n + 1, -1)
    while True:
        heads = np.flatnonzero(opens)
        rank[order] = np.repeat(heads, np.diff(np.r_[heads, n]))
        places = np.flatnonzero(~(opens & np.r_[opens[1:], True]))
        if h >= depth or not len(places):
            return order
        members = order[places]
        key = rank[members] * (n + 1) + rank[np.minimum(members + h, n)] + 1
        by = np.argsort(key, kind="stable")
        order[places], key = members[by], key[by]
        opens[places] |= np.r_[True, np.diff(key) != 0]
        h *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Symbols that each suffix in ``order`` shares with the one before it.

    Kasai: if the suffix at i - 1 shares l symbols with its neighbour, the one at i shares
    l - 1 with the place after that neighbour. So only suffixes whose neighbour moved are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    moved = np.r_[True, (before[1:] != before[:-1] + 1) | (before[:-1] < 0) | (text[:-1] != text[before[:-1]])]
    heads = np.flatnonzero(moved)
    shared, live = np.zeros(len(heads), "i8"), np.flatnonzero(before[heads] >= 0)
    a, b = heads[live], before[heads[live]]
    while len(live):
        same = (np.maximum(a, b) < n) & (text[np.minimum(a, n - 1)] == text[np.minimum(b, n - 1)])
        live, a, b = live[same], a[same] + 1, b[same] + 1
        shared[live] += 1
    lengths = np.repeat(shared + heads, np.diff(np.r_[heads, n])) - np.arange(n)
    return lengths[order]


def repeated_windows(texts: list[bytes], shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each text, the starts of the windows that also start earlier: in an earlier text, or before in the same."""
    shards, cut, size = [], 0, 0
    for k, text in enumerate(texts, 1):
        size += len(text)
        if size >= shard_bytes or k == len(texts):
            shards.append(texts[cut:k])
            cut, size = k, 0
    earlier, found = [], []
    for shard in shards:
        lengths = np.array([len(text) for text in shard])
        begins = np.cumsum(lengths + 1) - lengths - 1
        text = np.full(lengths.sum() + len(shard), GAP, "i2")
        inside = np.ones(len(text), bool)
        inside[begins + lengths] = False
        text[inside] = np.frombuffer(b"".join(shard), "u1")
        whole = np.zeros(len(text), bool)                       # windows that end within their text
        left = np.repeat(begins + lengths, lengths + 1) - np.arange(len(text))
        whole[left >= WINDOW] = True

        order = suffix_array(text)
        group = np.cumsum(common_prefixes(text, order) < WINDOW)
        order, group = order[whole[order]], group[whole[order]]
        by_age = np.lexsort((order, group))                     # texts stand in order of age
        order, group = order[by_age], group[by_age]
        first = np.r_[True, group[1:] != group[:-1]] if len(group) else np.empty(0, bool)
        repeats = ~first
        if len(shards) > 1:
            mine = _strings(text, order[first])
            known = np.zeros(len(mine), bool)
            for other in earlier:
                strings = _strings(*other)
                at = np.minimum(np.searchsorted(strings, mine), max(len(strings) - 1, 0))
                known |= strings[at] == mine if len(strings) else False
            repeats[np.flatnonzero(first)[known]] = True
            earlier.append((text, order[first][np.argsort(mine, kind="stable")]))
        starts = np.sort(order[repeats])
        owner = np.searchsorted(begins, starts, "right") - 1
        cuts = np.searchsorted(owner, np.arange(1, len(shard)))
        found += [part - begin for part, begin in zip(np.split(starts, cuts), begins, strict=True)]
    return found


def _strings(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The windows at ``starts`` as fixed-length byte strings."""
    if not len(starts):
        return np.empty(0, f"S{WINDOW}")
    windows = np.lib.stride_tricks.sliding_window_view(text.astype("u1"), WINDOW)[starts]
    return np.ascontiguousarray(windows).view(f"S{WINDOW}").reshape(-1)


def spans_of(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join windows, given by their sorted starts, that overlap or touch: (begins, ends)."""
    new = np.flatnonzero(np.diff(starts) > WINDOW) + 1
    return starts[np.r_[0, new]], starts[np.r_[new - 1, len(starts) - 1]] + WINDOW


def _batches(rows, schema: pa.Schema, size: int):
    """Arrow batches of at most ``size`` rows from an iterator of tuples."""
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held, strict=True), schema.types, strict=True)],
                                         schema=schema)


def _find_runs(batches):
    """(doc_id, text_hash, text) to one row per run: doc_id, text_hash, key, begin, stop."""
    for batch in batches:
        places, parts = [], []
        for k, text in enumerate(batch.column("text")):
            data = np.frombuffer(text.as_buffer(), "u1")
            for at in range(0, max(len(data) - WINDOW + 1, 0), PIECE_BYTES):
                key, begin, stop = window_runs(data[at:at + PIECE_BYTES + WINDOW - 1])
                places.append(np.full(len(key), k))
                parts.append((key, begin + at, stop + at))
        if parts:
            rows = pa.array(np.concatenate(places))
            columns = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), *columns],
                                             names=["doc_id", "text_hash", "key", "begin", "stop"])


def _cut_runs(batches):
    """(doc_id, text_hash, text, runs) to one row per run with its bytes."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("key", pa.int64()), ("begin", pa.int64()), ("data", pa.binary())])
    yield from _batches(((doc_id, text_hash, run["key"], run["begin"], text[run["begin"]:run["stop"] + WINDOW - 1])
                         for batch in batches
                         for doc_id, text_hash, text, runs in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                         for run in runs), schema, 5000)


def _match_shards(frames):
    """Runs sorted by key to the spans of their texts that repeat."""
    for frame in whole_groups(frames, ["key"], rows=SHARD_BYTES // WINDOW):
        frame = frame.sort_values(["doc_id", "text_hash", "begin"], ignore_index=True)
        found = [(k, *spans_of(starts)) for k, starts in enumerate(repeated_windows(frame["data"].tolist())) if len(starts)]
        if found:
            texts, begins, stops = zip(*found, strict=True)
            rows = frame.loc[np.repeat(texts, [len(part) for part in begins]), ["doc_id", "text_hash", "begin"]].reset_index(drop=True)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "text_hash": rows["text_hash"],
                                "begin": rows["begin"] + np.concatenate(begins), "stop": rows["begin"] + np.concatenate(stops)})


def cut(text: bytes, spans: list[tuple]) -> tuple[int, int, bytes]:
    """Remove ``spans`` (begin, stop), which may overlap: (bytes removed, stretches removed, bytes left)."""
    kept, at, removed, stretches = [], 0, 0, 0
    for begin, stop in sorted(spans):
        if begin > at or not stretches:
            kept.append(text[at:begin])
            at, stretches = begin, stretches + 1
        removed, at = removed + max(stop - at, 0), max(at, stop)
    return removed, stretches, b"".join([*kept, text[at:]])


def _cut_spans(batches):
    """(doc_id, text, spans) to (doc_id, n_bytes, n_removed, n_spans, kept)."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    yield from _batches(((doc_id, len(text), *cut(text, [(span["begin"], span["stop"]) for span in spans or ()]))
                         for batch in batches
                         for doc_id, text, spans in zip(*(column.to_pylist() for column in batch.columns), strict=True)), schema, 1000)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """The spans of ``texts`` (doc_id, text_hash, text) that start earlier as well: doc_id, text_hash, begin, stop.

    Identical texts enter the search once, for the lowest id, and so do identical runs;
    their later copies repeat whole. Both are combined before the shuffle, so a passage
    that a third of all documents share burdens no single task.
    """
    prints = saved(texts.select("doc_id", "text_hash", F.unhex(F.sha2("text", 256)).alias("digest"),
                                F.octet_length("text").cast("long").alias("stop")), "texts")
    firsts = prints.groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    copies = (prints.join(firsts, "digest").filter(f"stop >= {WINDOW} and doc_id > first.doc_id").distinct()
              .select("doc_id", "text_hash", F.lit(0).cast("long").alias("begin"), "stop"))

    runs = texts.mapInArrow(_find_runs, "doc_id long, text_hash long, key long, begin long, stop long")
    shared = runs.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    by_text = saved(runs.join(shared, "key").join(firsts.select("first.*"), ["doc_id", "text_hash"])
                    .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("key", "begin", "stop")).alias("runs")), "runs-by-text")
    pieces = saved(texts.join(by_text, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "runs")
                   .mapInArrow(_cut_runs, "doc_id long, text_hash long, key long, begin long, data binary")
                   .withColumn("data_hash", F.xxhash64("data")), "run-bytes")

    place = F.struct("doc_id", "text_hash", "begin")
    variants = pieces.groupBy("key", "data_hash").agg(F.min(place).alias("first"), F.min_by("data", place).alias("data"))
    variants = saved(variants, "variants")
    later = (pieces.select("doc_id", "text_hash", "begin", (F.col("begin") + F.octet_length("data")).alias("stop"), "key", "data_hash")
             .join(variants.select("key", "data_hash", "first"), ["key", "data_hash"]).filter(place > F.col("first"))
             .select("doc_id", "text_hash", "begin", "stop"))
    several = variants.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    matched = (variants.join(several, "key").select("key", "first.*", "data").repartition("key").sortWithinPartitions("key")
               .mapInPandas(_match_shards, "doc_id long, text_hash long, begin long, stop long"))
    return saved(copies.unionByName(later).unionByName(matched), "repeated-spans")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut repeated passages out of every text.

    One row per input row: ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``n_removed``,
    ``n_spans`` (maximal removed stretches) and ``kept``, the bytes left. Texts stand in
    order of id, null first; texts with the same id go by a hash. Null and empty texts stay
    as they are. Repeated rows with the same id and text count as one document.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    no_id = F.lit(-(1 << 63))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        text.cast("binary").alias("text"))
    spans = repeated_spans(texts).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("begin", "stop")).alias("spans"))
    left = (texts.join(spans, ["doc_id", "text_hash"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
    return left.withColumn("doc_id", F.nullif("doc_id", no_id))
