"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by SHA-256 digest. A batch is reduced to
one row per text, compared with the index by a sort-merge anti-join that leaves the
index where it lies, and its new digests are appended. Only digests are shuffled,
never texts.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.shared import new_folder, saved


def open_index(spark: SparkSession, table: str, path: str, buckets: int = 200) -> str:
    """Register the digest index at ``path`` under the name ``table``, creating it if it is new.

    Open an existing index with the bucket count it was made with.
    """
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table}
                  (digest BINARY, keep_id BIGINT, batch STRING)
                  USING parquet LOCATION '{path}'
                  CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS""")
    return table


def deduplicate(docs: DataFrame, index: str, batch: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row of ``docs`` whether its text is new, and append new texts to ``index``.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document that stands for
    the text), ``group_size`` (rows of this batch with the text), ``kept`` and
    ``text_sha256``. Texts are equal when they are identical; a null text equals the
    empty one. Within a batch the row with the largest id stays, and null ids come
    last. Of repeated rows with the same id and text exactly one is kept. If an earlier
    batch already holds a text, its document stays and the whole group is dropped.

    ``batch`` names these rows. Texts that the index has from the same batch count as new, so a
    batch whose result was lost can be given again and gets the same answer.
    """
    spark = docs.sparkSession
    digests = saved(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row")), "digests")
    groups = digests.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                           F.count("*").alias("group_size"))
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").filter("col_name = 'Num Buckets'").first()[1])
    (new.select("digest", F.col("keep.doc_id").alias("keep_id"), F.lit(batch).alias("batch"))
        .repartition(buckets, "digest").write.insertInto(index))
    earlier = spark.table(index).filter(F.col("batch") != batch).select("digest", F.struct("keep_id").alias("earlier"))
    standing = groups.join(earlier, "digest", "left")
    keep_id = F.when(F.col("earlier").isNull(), F.col("keep.doc_id")).otherwise(F.col("earlier.keep_id"))
    return digests.join(standing, "digest").select(
        "doc_id", keep_id.alias("keep_id"), "group_size", (F.col("earlier").isNull() & (F.col("row") == F.col("keep.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_once(docs: DataFrame) -> DataFrame:
    """Apply ``deduplicate`` with a new index made for this corpus alone."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = open_index(spark, f"digest_index_{uuid.uuid4().hex}", new_folder(spark, "digest-index"), buckets)
    return deduplicate(docs, table, "all")
