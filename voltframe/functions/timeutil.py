"""Time helpers: minute bins, day offsets and zone-aware text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Pattern of zone-aware timestamp text, such as 2032-03-28 02:00:30.000000+02:00.
ZONED_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
# Accepted zone-aware forms: with or without fractional seconds, space or T separator.
ZONED_TEXT_PATTERNS = (ZONED_TEXT_PATTERN, "yyyy-MM-dd HH:mm:ssXXX",
                       "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "yyyy-MM-dd'T'HH:mm:ssXXX")


def floor_minute(ts: Column) -> Column:
    """Truncate to the UTC minute (left-closed, left-labelled one-minute bins)."""
    return F.date_trunc("minute", ts)


def add_days(ts: Column, days: float) -> Column:
    """Add ``days`` times 24 hours; fractional days allowed."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(days * MICROS_PER_DAY))))


def to_utc(text: Column, patterns=ZONED_TEXT_PATTERNS) -> Column:
    """Zone-aware timestamp text to the UTC instant; unparseable text is null."""
    if isinstance(patterns, str):
        patterns = (patterns,)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in patterns])


def zoned_text(ts: Column, zone: Column) -> Column:
    """Render an instant in an IANA zone with that zone's offset at that instant."""
    local = F.from_utc_timestamp(ts, zone)
    offset_secs = (F.unix_micros(local) - F.unix_micros(ts)) / F.lit(1_000_000)
    offset_min = F.round(offset_secs / 60).cast("long")
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    mins = F.abs(offset_min)
    offset = F.concat(sign, F.lpad((mins / 60).cast("long").cast("string"), 2, "0"), F.lit(":"),
                      F.lpad((mins % 60).cast("string"), 2, "0"))
    return F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss.SSSSSS"), offset)
