"""One central table of all events, whichever way they reached the fleet's records.

Layout below a ``store`` folder:

- ``received/source=<s>/load=<l>``: every row of a load as it was read, once and in the order it came in. Its ``status`` is
  ``valid``, ``rejected`` (with ``reasons``) or ``undecodable`` (with its ``content``); each row has its ``place`` in the source.
- ``events``: the central table, one row per different event, by day.

A load that is received again replaces its own rows. The days that it touches, now or before, are then
rebuilt from all that was received. So repeating a load, or a job that broke off, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripforge.functions import utc_day
from tripforge.operators.prepare import normalize_events, validate_events, with_event_time
from tripforge.operators.tracks import slice_of
from tripforge.schema import EVENT_FIELDS, MESSAGE_FIELDS, TELEMETRY_SCHEMA
from tripforge.sources.landing import parse_json_lines
from tripforge.sources.messages import decode_messages

# Name of each source and of the column that counts its copies of an event.
SOURCES = {"telemetry": "n_telemetry", "messages": "n_messages", "lines": "n_lines"}

_FIELDS = ", ".join(f"{new} {TELEMETRY_SCHEMA[old].dataType.simpleString()}" for old, new in zip(MESSAGE_FIELDS, EVENT_FIELDS, strict=True))
RECEIVED = f"{_FIELDS}, event_ts timestamp, reasons array<string>, place string, content string, status string, day date, source string, load string"

# Rows of one day that are compared in one task; busier days are split.
PART_ROWS = 250_000


def table_rows(telemetry: DataFrame) -> DataFrame:
    """Rows of the typed table; they have no place of their own."""
    return telemetry.select(*MESSAGE_FIELDS, F.lit(None).cast("string").alias("place"), F.lit(None).cast("string").alias("content"))


def message_rows(records: DataFrame) -> DataFrame:
    """Decoded queue records, with partition and offset as their place; ``content`` is set if a record can't be decoded."""
    decoded = decode_messages(records, keep=("partition", "offset", "value"))
    return decoded.select(*MESSAGE_FIELDS, F.concat_ws("/", "partition", "offset").alias("place"), _undecoded("decoded", F.col("value").cast("string")))


def line_rows(lines: DataFrame) -> DataFrame:
    """Events of gateway lines, with file and line number as their place; ``content`` is set if a line can't be parsed."""
    parsed = parse_json_lines(lines, position=("file", "line_no", "line"))
    return parsed.select(*MESSAGE_FIELDS, F.concat_ws(":", "file", "line_no").alias("place"), _undecoded("parse_ok", F.col("line")))


def _undecoded(flag: str, content: Column) -> Column:
    """A record without any value has empty content, so that it still counts as undecodable."""
    return F.when(~F.col(flag), F.coalesce(content, F.lit(""))).alias("content")


def receive(rows: DataFrame, source: str, load: str, store: str) -> DataFrame:
    """Check ``rows`` (message fields, ``place``, ``content``) and store them as ``load`` of ``source``, replacing an earlier version.

    Returns the days of valid events that the load touches or touched before, as a column ``day``.
    """
    spark, path = rows.sparkSession, f"{store}/received/source={source}/load={load}"
    before = touched_days(spark, store, source, load).collect()      # one row for each calendar day
    checked = validate_events(with_event_time(normalize_events(rows)))
    status = F.when(F.col("content").isNotNull(), "undecodable").when(F.col("rejected"), "rejected").otherwise("valid")
    day = F.when(status == "valid", utc_day(F.col("event_ts")))
    (checked.select(*EVENT_FIELDS, "event_ts", F.when(status == "rejected", F.col("reasons")).alias("reasons"), "place", "content",
                    status.alias("status"), day.alias("day"))
     .write.mode("overwrite").option("compression", "zstd").parquet(path))
    return touched_days(spark, store, source, load).union(spark.createDataFrame(before, "day date")).distinct()


def received_rows(spark: SparkSession, store: str) -> DataFrame:
    """Everything received so far; filters on ``source`` and ``load`` skip whole folders, one on ``day`` the files that hold other days."""
    spark.createDataFrame([], RECEIVED).write.mode("ignore").partitionBy("source", "load").parquet(f"{store}/received")
    return spark.read.schema(RECEIVED).parquet(f"{store}/received")


def touched_days(spark: SparkSession, store: str, source: str, load: str) -> DataFrame:
    """The days on which a load has valid events."""
    rows = received_rows(spark, store)
    return rows.filter((F.col("source") == source) & (F.col("load") == load) & (F.col("status") == "valid")).select("day").distinct()


def merged_events(received: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """One row per ``day`` and different event, with its number of copies from each source.

    Equal events meet in the part of a day that their bus and hour belong to. Rows are shuffled once, so that
    each part can also be written from where it is. Days with more than ``part_rows`` rows have several parts.
    """
    busiest = received.groupBy("day").count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.hash("busId", slice_of(F.col("event_ts"))), F.lit(1 + busiest // part_rows))
    copies = [F.count_if(F.col("source") == source).alias(name) for source, name in SOURCES.items()]
    return (received.withColumn("_part", part).repartition("day", "_part")
            .groupBy("day", "_part", *EVENT_FIELDS, "event_ts").agg(*copies).drop("_part"))


def rebuild_days(spark: SparkSession, store: str, days: list) -> None:
    """Write the central table's partitions of ``days`` anew; others keep their files.

    Events that are equal in all 16 fields are one. Every day also gets a row without a bus, which
    readers pass over: it lets a day that lost all its events be written too.
    """
    received = received_rows(spark, store).filter((F.col("status") == "valid") & F.col("day").isin(days))
    marks = spark.createDataFrame([(day,) for day in days], "day date")
    (merged_events(received.unionByName(marks, allowMissingColumns=True))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy("day").parquet(f"{store}/events"))


def central_events(spark: SparkSession, store: str) -> DataFrame:
    """The central table: the 16 fields, ``event_ts`` and the number of copies from each source."""
    layout = f"{_FIELDS}, event_ts timestamp, {', '.join(f'{name} bigint' for name in SOURCES.values())}, day date"
    events = spark.read.schema(layout).parquet(f"{store}/events").filter("busId is not null")
    return events.select(*[F.col(new).alias(old) for old, new in zip(MESSAGE_FIELDS, EVENT_FIELDS, strict=True)], "event_ts", *SOURCES.values())


def merge_loads(spark: SparkSession, loads: dict[str, DataFrame], load: str, store: str) -> DataFrame:
    """Receive one load from each source in ``loads`` (rows by source name) and bring the central table up to date."""
    days = set()
    for source, rows in loads.items():
        days |= {row.day for row in receive(rows, source, load, store).collect()}
    rebuild_days(spark, store, sorted(days))
    return central_events(spark, store)
