"""Time expressions: text to UTC wall-clock, hour flooring and formatting.

All timestamps are ``TIMESTAMP_NTZ`` values holding UTC wall-clock time, so
none of these expressions depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: date, a space or 'T', time to the second, then
# optionally 'Z' or a +HH:MM / -HH:MM offset.
UTC_TEXT_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?$"
)
EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_utc_text(c: Column | str) -> Column:
    """Parse trimmed timestamp text to UTC wall-clock ``TIMESTAMP_NTZ``.

    Offsets are converted to UTC ('...T02:00:00+02:00' is 00:00 UTC).  Text in
    any other form, impossible dates and NULL give NULL.
    """
    s = strip_ws(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, UTC_TEXT_PATTERN, i).cast("int")

    suffix = F.regexp_extract(s, UTC_TEXT_PATTERN, 7)
    offset_min = (
        F.when((suffix == "") | (suffix == "Z"), F.lit(0))
        .otherwise(
            F.when(F.substring(suffix, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
            * (
                F.substring(suffix, 2, 2).cast("int") * 60
                + F.substring(suffix, 5, 2).cast("int")
            )
        )
    )
    local = F.try_make_timestamp_ntz(
        years=part(1), months=part(2), days=part(3),
        hours=part(4), mins=part(5), secs=part(6),
    )
    valid = s.rlike(UTC_TEXT_PATTERN) & (part(6) < 60)
    return F.when(valid, F.timestamp_add("MINUTE", -offset_min, local))


def floor_hour(c: Column | str) -> Column:
    """Zero minutes, seconds and fractions of a ``TIMESTAMP_NTZ``."""
    t = _col(c)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def wall_clock(value: datetime | None) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; ``F.lit`` would convert the value between
    the time zones of Python and the session."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def hour_index(c: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 (a BIGINT ordering key for windows)."""
    return F.timestamp_diff("HOUR", F.lit(EPOCH).cast("timestamp_ntz"), _col(c))


def format_utc(c: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ssZ``."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")
