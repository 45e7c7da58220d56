"""ISO 8601 time text to a UTC instant, entirely as Spark expressions.

Accepted: ``YYYY-MM-DD``, optionally ``Thh:mm``, then optionally ``:ss`` and a
fraction after ``.`` or ``,`` (the first six digits are kept), then optionally
``Z``, ``+hh:mm`` or ``+hhmm`` (or ``-``). Text without an offset is UTC whatever
the session time zone. Anything else, including impossible calendar dates,
time-only text, week and ordinal dates and surrounding white space, gives null.
"""

from pyspark.sql import Column, functions as F

ISO_8601_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:T(\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?)?"
    r"(Z|[+-]\d{2}:\d{2}|[+-]\d{4})?$"
)


_DATE = r"\d{4}-\d{2}-\d{2}"
_ZONE = r"(Z|[+-]\d{2}:?\d{2})?$"

# Rewrites, applied in order, that bring every accepted form to
# yyyy-MM-ddTHH:mm:ss.ffffff followed by Z or +hh:mm. In "$2000000" Java reads
# group 2 followed by six zeros, since no group 20 exists.
_CANONICAL_STEPS = (
    (rf"^({_DATE}){_ZONE}", "$1T00:00$2"),                                 # date only: midnight
    (rf"^({_DATE}T\d{{2}}:\d{{2}}){_ZONE}", "$1:00$2"),                    # minutes only: 00 seconds
    (rf"^({_DATE}T\d{{2}}:\d{{2}}:\d{{2}}){_ZONE}", "$1.0$2"),            # no fraction
    (rf"^({_DATE}T\d{{2}}:\d{{2}}:\d{{2}})[.,](\d+){_ZONE}", "$1.$2000000$3"),  # pad the fraction
    (r"^(.{20}\d{6})\d*", "$1"),                                          # keep six fraction digits
    (r"(\.\d{6})$", "$1Z"),                                               # no offset: UTC
    (r"([+-]\d{2})(\d{2})$", "$1:$2"),                                    # +hhmm to +hh:mm
)
# The form that most devices send. Spark's own cast reads it, far faster than the rewrites.
_COMMON_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})\z"
_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def iso_instant(text: Column) -> Column:
    """Parse ISO 8601 text into a ``timestamp``; null when it does not match.

    Text in the common form is cast as it is. Other text is checked once against the
    full pattern, rewritten by a short chain of anchored replacements into one canonical
    form with an explicit offset, and parsed with a strict formatter. Both reject impossible
    dates and times. The expression stays small and linear, so it stays
    cheap even where Spark copies it into a pushed-down filter.
    """
    canon = text
    for pattern, replacement in _CANONICAL_STEPS:
        canon = F.regexp_replace(canon, pattern, replacement)
    return (F.when(text.rlike(_COMMON_PATTERN), text.try_cast("timestamp"))
            .when(text.rlike(ISO_8601_PATTERN), F.try_to_timestamp(canon, F.lit(_CANONICAL_FORMAT))))


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).try_cast("int"))
