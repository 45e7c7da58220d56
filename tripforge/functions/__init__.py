"""Column expressions shared by every operator: time parsing, geometry, checks."""

from tripforge.functions.checks import is_blank, is_finite, finite_or_null
from tripforge.functions.geo import haversine_m, leg_speed_kph, elapsed_seconds
from tripforge.functions.timeparse import ISO_8601_PATTERN, iso_instant, utc_day

__all__ = [
    "is_blank", "is_finite", "finite_or_null", "haversine_m", "leg_speed_kph", "elapsed_seconds",
    "ISO_8601_PATTERN", "iso_instant", "utc_day",
]
