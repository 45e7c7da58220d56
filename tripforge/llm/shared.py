"""Helpers that several corpus operators use."""

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripforge.session import workspace_dir

SPACE = r"[ \t-\r]"     # white space between words: U+0020 and U+0009 to U+000D
WORD = r"[^ \t-\r]+"

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Maps ASCII capitals to small letters and ASCII signs to spaces.
_PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of ASCII letters, lower-cased, digits and any non-ASCII characters."""
    return (text or "").encode().translate(_PLAIN).split()


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the cluster's shared workspace; nothing is created yet."""
    return f"{workspace_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to the shared workspace and read it back.

    This cuts the lineage: several consumers share one computation, and a lost
    executor costs a re-read of files that all machines can reach. The job's shuffle
    files are freed as soon as the table stands. ``options`` are those of Spark's parquet writer.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, group: str, bucket: str, order: list, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same ``group``.

    Rows are ordered by ``bucket``, then ``order``. A hot group is never sorted in
    one task: each (group, bucket) is summed on its own, and only the buckets'
    totals are accumulated per group. Null groups form a group of their own.
    """
    sums = df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(F.col(group).alias("_group"), F.col(bucket).alias("_bucket"),
                        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = local.join(bases, F.col(group).eqNullSafe(F.col("_group")) & (F.col(bucket) == F.col("_bucket")))
    return joined.withColumn(name, F.col("_base") + F.col("_local")).drop("_group", "_bucket", "_base", "_local")


def whole_groups(frames, keys: list, rows: int = 200_000):
    """Regroup a sorted stream of pandas frames so that no group of ``keys`` is cut.

    Yields frames of about ``rows`` rows, longer only where one group is longer.
    """
    held, size, wanted = [], 0, rows
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size < wanted:
            continue
        frame = pd.concat(held, ignore_index=True)
        other = np.flatnonzero((frame[keys] != frame[keys].iloc[-1]).any(axis=1).to_numpy())
        cut = other[-1] + 1 if len(other) else 0
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held = [frame.iloc[cut:]]
        size = len(frame) - cut
        wanted = max(rows, 2 * size)
    if size:
        yield pd.concat(held, ignore_index=True)
