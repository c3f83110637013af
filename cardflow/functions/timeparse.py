"""Time parsing and UTC calendar parts that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted transaction time text: date, a space or 'T', then the time of day.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
MICROS_PER_DAY = 86_400_000_000


def normalized_time_text(text: Column) -> Column:
    """Trimmed text with a 'T' separator replaced by a space; null if malformed."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(TIMESTAMP_TEXT),
                  F.concat(F.substring(trimmed, 1, 10), F.lit(" "), F.substring(trimmed, 12, 8)))


def parse_utc_timestamp(text: Column) -> Column:
    """Text read as UTC ``yyyy-MM-dd HH:mm:ss``; other text or impossible dates give null."""
    norm = normalized_time_text(text)
    return F.try_to_timestamp(F.concat(norm, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a zoned timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a zoned timestamp in UTC."""
    micros = F.unix_micros(ts)
    secs_of_day = (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("long")
    return F.concat(
        utc_date(ts).cast("string"), F.lit(" "),
        F.lpad((secs_of_day / 3600).cast("long").cast("string"), 2, "0"), F.lit(":"),
        F.lpad(((secs_of_day % 3600) / 60).cast("long").cast("string"), 2, "0"), F.lit(":"),
        F.lpad((secs_of_day % 60).cast("string"), 2, "0"))
