"""Typing, time parsing and validation of raw telemetry rows.

``normalize_events`` -> ``with_event_time`` -> ``validate_events`` is the common
front of every job. ``valid_events`` chains them and keeps the usable rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripforge.functions import is_blank, is_finite, finite_or_null, iso_instant
from tripforge.schema import DOUBLE_FIELDS, LOCATION_EVENT, MESSAGE_FIELDS

# Reasons a row can be rejected, in the order they are reported. The first
# three make an event unusable; the others are flagged and rejected only in
# strict mode.
REJECT_REASONS = ("missing_bus", "bad_time", "missing_position",
                  "missing_driver", "missing_event_id", "other_type")
HARD_REASONS = REJECT_REASONS[:3]


def normalize_events(raw: DataFrame) -> DataFrame:
    """Project onto the typed event record.

    ``long`` becomes ``lon``; NaN and infinite readings in the nine double
    columns become null; strings are kept exactly as sent. No row is dropped.
    Extra input columns are carried through after the 16 fields.
    """
    extra = [c for c in raw.columns if c not in MESSAGE_FIELDS]
    cols = []
    for name in MESSAGE_FIELDS:
        c = F.col(name)
        if name in DOUBLE_FIELDS:
            c = finite_or_null(c.cast("double"))
        else:
            c = c.cast("string")
        cols.append(c.alias("lon" if name == "long" else name))
    return raw.select(*cols, *extra)


def with_event_time(events: DataFrame, text_col: str = "eventTime") -> DataFrame:
    """Add ``event_ts``, the UTC instant of the ISO 8601 text; the text is kept."""
    return events.withColumn("event_ts", iso_instant(F.col(text_col)))


def reason_flags(lon_col: str = "lon") -> dict[str, Column]:
    """One boolean column per rejection reason, over normalised events with ``event_ts``."""
    return {
        "missing_bus": is_blank(F.col("busId")),
        "bad_time": F.col("event_ts").isNull(),
        "missing_position": ~(is_finite(F.col("lat")) & is_finite(F.col(lon_col))),
        "missing_driver": is_blank(F.col("driverId")),
        "missing_event_id": is_blank(F.col("eventId")),
        "other_type": ~F.coalesce(F.col("eventType") == F.lit(LOCATION_EVENT), F.lit(False)),
    }


def is_valid_event(lon_col: str = "lon") -> Column:
    """True for an event every trip job can use: bus, time and position present."""
    flags = reason_flags(lon_col)
    return ~(flags["missing_bus"] | flags["bad_time"] | flags["missing_position"])


def validate_events(events: DataFrame) -> DataFrame:
    """Attach ``reasons``, ``rejected`` (bus, time or position unusable) and
    ``strict_rejected`` (any reason) to normalised events with ``event_ts``.

    The decision reads field values only, never a parser's corrupt-record
    column, so it does not depend on which columns a query happens to read.
    """
    flags = reason_flags()
    reasons = F.filter(
        F.array(*[F.when(flags[r], F.lit(r)) for r in REJECT_REASONS]), lambda x: x.isNotNull()
    )
    hard = flags["missing_bus"] | flags["bad_time"] | flags["missing_position"]
    return (events
            .withColumn("reasons", reasons)
            .withColumn("rejected", hard)
            .withColumn("strict_rejected", F.size("reasons") > 0))


def split_valid(events: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split validated events into (valid, rejected) by the chosen rule."""
    checked = validate_events(events)
    flag = F.col("strict_rejected") if strict else F.col("rejected")
    return checked.filter(~flag), checked.filter(flag)


def valid_events(raw: DataFrame) -> DataFrame:
    """Normalised, time-parsed telemetry restricted to usable events."""
    return with_event_time(normalize_events(raw)).filter(is_valid_event())
