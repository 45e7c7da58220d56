"""Mix text sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots that each take one block of equally many words. Slot
``i`` gets the point ``i * golden ratio mod 1``; the source whose share of the
cumulative weights holds the point fills the slot. Such points spread evenly at every
length, so any stretch of the mix is close to the targets. Each source's documents
are shuffled, laid end to end and cut into blocks, and its ``k``-th slot takes its
``k``-th block, starting again from the front when the source is used up. Blocks beyond a source's
target stay out, and blocks for which its slots don't suffice follow at the end of the mix, so
that also the smallest source gets its share.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.shared import WORD, running_total, saved

BLOCK_WORDS = 128
REPEATS = 3              # a document enters the mix at most this often
MAX_SOURCES = 100_000    # the table of sources is broadcast; this bounds it
BUCKETS = 4096           # parts in which a source's documents, or the slots, are ordered
GOLDEN = 1327217885      # 2**31 divided by the golden ratio, made odd: steps visit all 2**31 points


def target_words(sizes: list[tuple], weights=(1, 2, 3), repeats: int = REPEATS) -> list[tuple]:
    """(source, size, target) per source, for (source, size) rows.

    Sources take the weights in turn, in code point order with null last. The targets
    share the sum of all sizes by weight; none exceeds ``repeats`` times its source's
    size, and what it would exceed goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda row: (row[0] is None, row[0] or ""))
    shares = [(weights[k % len(weights)], repeats * size) for k, (_, size) in enumerate(ordered)]
    words, weight, level = float(sum(size for _, size in ordered)), sum(w for w, _ in shares), 0.0
    for w, most in sorted(shares, key=lambda share: share[1] / share[0]):
        level = words / weight          # words per unit of weight, once smaller sources are full
        if most > level * w:
            break
        words, weight = words - most, weight - w
    return [(source, size, min(float(most), level * w))
            for (source, size), (w, most) in zip(ordered, shares, strict=True)]


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights=(1, 2, 3), seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Schedule ``docs``; returns (documents, schedule).

    ``documents`` has one row per document: ``row`` (its number in this run), ``doc_id``,
    ``source``, ``tie`` (a hash of the text), ``size`` in words, ``source_size`` and
    ``target``. ``schedule`` has a row for each piece of a document in a slot: ``slot``,
    ``row``, ``copy`` (the pass over the source), and the document's words from
    ``first`` up to ``last``.

    Null and empty texts have size 0 and never enter the schedule. Null sources form a
    source of their own. A source's order depends only on ids, texts and ``seed``, so
    reruns agree; repeated rows are interchangeable. More than ``MAX_SOURCES`` sources
    raise a ValueError.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), place.alias("place"),
        F.pmod(place, F.lit(BUCKETS)).alias("bucket"), F.xxhash64(text).alias("tie")), "sizes")

    sizes = rows.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    plan = target_words([tuple(row) for row in sizes], weights)
    kind = rows.schema["source"].dataType.simpleString()
    names, source_sizes, goals = zip(*plan, strict=True) if plan else ([], [], [])
    table = pa.table({"number": range(len(plan)), "name": names, "source_size": source_sizes, "target": goals})    # unlike a list, needs no Python workers
    sources = F.broadcast(spark.createDataFrame(table, f"number int, name {kind}, source_size long, target double"))
    documents = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    targets = np.array([target for _, _, target in plan])
    share_ends = np.cumsum(targets) / max(targets.sum(), 1.0)
    last = int(np.flatnonzero(targets)[-1]) if targets.any() else 0

    @F.pandas_udf("int")
    def source_at(point: pd.Series) -> pd.Series:
        return pd.Series(np.minimum(np.searchsorted(share_ends, point, "right"), last).astype("int32"))

    # Otherwise Spark repeats the call in a filter for the join below, and each task keeps two Python workers at once.
    source_at = source_at.asNondeterministic()

    n_slots = -int(-targets.sum() // BLOCK_WORDS)
    point = F.pmod(F.pmod("id", F.lit(1 << 31)) * F.lit(GOLDEN), F.lit(1 << 31)) / F.lit(float(1 << 31))
    slots = spark.range(n_slots).select(
        F.col("id").alias("slot"), source_at(point).alias("number"), F.lit(1).alias("one"),
        F.floor(F.col("id") / F.lit(max(n_slots, 1)) * BUCKETS).alias("part"))
    ranked = running_total(slots, "number", "part", ["slot"], "one", "block").select("slot", "number", "block")

    placed = running_total(documents.filter("size > 0"), "number", "bucket", ["place", "tie", "row"], "size", "begin")
    copies = F.sequence(F.lit(0), F.least(F.lit(REPEATS - 1), F.ceil(F.col("target") / F.col("source_size")).cast("int")))
    laid = (placed.withColumn("copy", F.explode(copies))
            .withColumn("begin", F.col("begin") + F.col("copy") * F.col("source_size"))
            .withColumn("end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("long"))).filter("begin < end"))
    blocks = F.sequence(F.floor(F.col("begin") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))
    at_end = F.lit(n_slots) + F.col("block") * len(plan) + F.col("number")
    schedule = laid.withColumn("block", F.explode(blocks)).join(ranked, ["number", "block"], "left").select(
        F.coalesce("slot", at_end).alias("slot"), "row", "copy",
        (F.greatest("begin", F.col("block") * BLOCK_WORDS) - F.col("begin")).alias("first"),
        (F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.col("begin")).alias("last"))
    return documents, schedule


def mixed_words(docs: DataFrame) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` (of its
    source), ``taken`` and ``source``.
    """
    documents, schedule = mix(docs)
    taken = schedule.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def apply_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the schedule takes it, with the columns of ``docs``.

    A copy enters if the schedule takes more than half of its words. Only the last
    document of a source is ever cut, so this differs from the schedule by less than one
    document per source. Documents without words are left out.
    """
    documents, schedule = mix(docs)
    copies = (schedule.groupBy("row", "copy").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
              .join(documents, "row").filter("2 * taken > size")
              .groupBy("doc_id", "tie").agg(F.count("*").alias("copies"), F.countDistinct("row").alias("rows")))
    keyed = docs.select(F.struct("*").alias("document"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    times = F.ceil(F.col("copies") / F.col("rows")).cast("int")
    return (keyed.join(copies, F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("text_hash") == F.col("tie")))
            .select("document", F.explode(F.sequence(F.lit(1), times))).select("document.*"))
