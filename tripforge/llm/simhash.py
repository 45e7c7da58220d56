"""Near-duplicates by SimHash: a self-join of binary tries within a Hamming distance.

Fingerprints are the leaves of a binary trie. The join walks pairs of its nodes
together, adds one for every bit in which their paths differ, and drops a pair as soon
as the sum exceeds the allowed distance. To spread the work, a fingerprint enters one
trie per choice of 16-bit blocks that two close fingerprints must share; those bits
come first and are matched by Spark's shuffle, and each task walks its subtries.
"""

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripforge.llm.shared import saved, whole_groups

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 4              # blocks of a fingerprint, 16 bits each
FRONTIER = 500_000      # node pairs that are expanded at once


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit b is set if more than half of its shingles' XXH64 hashes have it.

    ASCII letters are lower-cased. A text shorter than a shingle counts as one; without words the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8", n)
    ones = sum(np.unpackbits(hashes[k:k + 65536].view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="i8")
               for k in range(0, n, 65536))
    return int(np.packbits(2 * ones > n).view(">u8")[0])


def close_pairs(values: np.ndarray, shared: int, max_bits: int):
    """Index pairs of sorted, distinct uint64 ``values`` that differ in at most ``max_bits`` bits.

    Only values that agree in their first ``shared`` bits are paired. Yields (first, second)
    arrays; pairs are walked depth first in portions, so memory stays bounded.
    """
    starts = np.flatnonzero(np.r_[True, np.diff(values >> np.uint64(64 - shared)) != 0])
    ends = np.r_[starts[1:], len(values)]
    todo = [(shared, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differ = pairs
        if depth == 64:
            yield a, b
            continue
        bit = np.uint64(1 << (63 - depth))
        a_one, b_one = (np.searchsorted(values, (values[node] | bit) & ~(bit - np.uint64(1))) for node in (a, b))
        a_one, b_one = np.minimum(a_one, a_end), np.minimum(b_one, b_end)
        twin = a == b
        children = np.concatenate([
            np.stack([a, a_one, b, b_one, differ]), np.stack([a_one, a_end, b_one, b_end, differ]),
            np.stack([a, a_one, b_one, b_end, differ + 1]),
            np.stack([a_one, a_end, b, b_one, differ + 1])[:, ~twin]], axis=1)
        a, a_end, b, b_end, differ = children
        pairable = (a < a_end) & (b < b_end) & (differ <= max_bits) & ~((a == b) & (a_end - a == 1))
        if pairable.any():
            todo.append((depth + 1, children[:, pairable]))


def lowest_linked(n: int, pairs) -> np.ndarray:
    """For each of ``n`` nodes, the lowest node that it is connected to by ``pairs``."""
    label = np.arange(n)
    for a, b in pairs:
        a, b = np.r_[a, np.arange(n)], np.r_[b, label]      # earlier links stay in force
        while True:
            low = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
            if (label == before).all():
                break
    return label


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of ``fingerprint`` within ``max_bits`` bits.

    Close fingerprints end up connected, directly or through others; not every close
    pair is listed. Of ``BLOCKS`` blocks, ``max_bits`` errors leave the others alone, so
    each choice of that many blocks gets a trie.
    """
    orders = [[*head, *(k for k in range(BLOCKS) if k not in head)] for head in combinations(range(BLOCKS), BLOCKS - max_bits)]
    shared = 16 * (BLOCKS - max_bits)

    def block(k):
        return F.shiftrightunsigned("fingerprint", 48 - 16 * k).bitwiseAND(F.lit(0xFFFF))

    def reordered(order):
        parts = [F.shiftleft(block(k), 48 - 16 * place) for place, k in enumerate(order)]
        value = parts[0]
        for part in parts[1:]:
            value = value.bitwiseOR(part)
        return value

    entries = prints.select("fingerprint", F.posexplode(F.array(*map(reordered, orders))).alias("trie", "value"))
    keyed = entries.withColumn("head", F.shiftrightunsigned("value", 64 - shared))

    def walk(frames):
        for frame in whole_groups(frames, ["trie", "head"]):
            for _, trie in frame.groupby("trie"):
                values = trie["value"].to_numpy().view("u8")
                order = np.argsort(values)
                prints = trie["fingerprint"].to_numpy()[order]
                lowest = lowest_linked(len(order), close_pairs(values[order], shared, max_bits))
                linked = lowest != np.arange(len(order))
                yield pd.DataFrame({"a": prints[linked], "b": prints[lowest[linked]]})

    return (keyed.repartition("trie", "head").sortWithinPartitions("trie", "head")
            .mapInPandas(walk, "a long, b long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): ``node`` and ``root``, the lowest node it reaches.

    Alternates two steps until nothing changes: every node hands its higher neighbours
    to its lowest one, then its lower neighbours. Each round is written to the shared
    folder; no link reaches the driver, only a count and a checksum.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        handed = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = handed.groupBy("a").agg(F.min("b").alias("low"))
        edges = saved(handed.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .filter("a <> b").union(lowest).distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, the
    lowest id in its group, ``root``, the group's lowest fingerprint, and ``text_hash``.
    Null and empty texts have fingerprint 0 and are linked like any other. Null ids name a
    group only if all its ids are null.
    """
    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in text], "u8").view("i8"))

    text = F.coalesce(F.col(text_col), F.lit(""))
    prints = saved(docs.select(F.col(id_col).alias("doc_id"), simhash(text).alias("fingerprint"),
                               F.xxhash64(text).alias("text_hash")), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(fingerprint_links(distinct, max_bits))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "root", "text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates: the one with the lowest id.

    Of repeated rows one stays. The columns are those of ``docs``.
    """
    kept = (near_duplicates(docs).filter("doc_id <=> component_id").groupBy("root")
            .agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept.*"))
    kept = saved(kept, "kept")
    hashed = docs.select(F.struct("*").alias("document"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    one = Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0))
    return (hashed.join(kept, F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
            .withColumn("copy", F.row_number().over(one)).filter("copy = 1").select("document.*"))
