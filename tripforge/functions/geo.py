"""Leg geometry: great-circle distance, elapsed time and average speed."""

from pyspark.sql import Column, functions as F

from tripforge.schema import EARTH_RADIUS_M


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle metres between two points given in degrees.

    The haversine form is exactly 0 for identical points. The inner term is
    clamped to 1 with ``when`` rather than ``least`` so that a null stays null.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(h))


def elapsed_seconds(ts_from: Column, ts_to: Column) -> Column:
    """Seconds between two instants, each truncated to whole milliseconds."""
    return (F.unix_millis(ts_to) - F.unix_millis(ts_from)) / F.lit(1000.0)


def leg_speed_kph(distance_m: Column, elapsed_s: Column) -> Column:
    """Average km/h over a leg; null when no time passed (0/0 and x/0 alike)."""
    return F.when(elapsed_s != 0, distance_m / elapsed_s * F.lit(3.6))
