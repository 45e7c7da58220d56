"""Typed telemetry tables and JSON-lines files read with the fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripforge.schema import MESSAGE_FIELDS, TELEMETRY_SCHEMA


def read_telemetry(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load telemetry rows with the fixed 16-field schema.

    Parquet and other typed formats are read with the declared schema so a
    drifting file fails fast instead of silently changing types; ``fmt='json'``
    reads JSON lines (unknown keys ignored, missing keys null).
    """
    reader = spark.read.schema(TELEMETRY_SCHEMA)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE").option("allowNonNumericNumbers", "true")
    return reader.format(fmt).load(path).select(*MESSAGE_FIELDS)


def telemetry_profile(events: DataFrame) -> DataFrame:
    """Record count and schema of a load: one row per column.

    All counts come from one aggregation pass (partial per task); the per-column
    rows are then unpivoted from that single result row.
    """
    fields = events.schema.fields
    counts = events.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                 F.col(f"_n{i}").cast("long").alias("null_count"))
        for i, f in enumerate(fields)
    ])
    return (counts.select(F.col("_rows").cast("long").alias("row_count"), F.explode(rows).alias("c"))
            .select("c.position", "c.column_name", "c.data_type", "row_count", "c.null_count"))
