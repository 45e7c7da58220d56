"""Where jobs keep their durable intermediate output."""

from pyspark.sql import DataFrame, SparkSession


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write tables and streaming checkpoints below it, so they survive the
    loss of an executor. The setting is read, never invented: a job that needs
    it fails loudly when it is missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their output")
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's checkpoint folder and read it from there.

    Used where one expensive intermediate (parsed, shuffled and windowed
    events) feeds two branches of a plan: without it, each branch would redo
    the scan, parse and shuffle. The checkpoint also cuts the lineage, so a
    lost executor costs a re-read rather than a recomputation, and it keeps the
    intermediate's partitioning. Sessions without a checkpoint folder get
    ``df`` back unchanged.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        return df
    return df.checkpoint(eager=True)
