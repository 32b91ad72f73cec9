"""Time column expressions. Timestamps are read and rendered in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with an optional fraction and a 'Z' or +-hh:mm offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
EPOCH_SECONDS = r"^[0-9]+$"
LAST_EPOCH_SECOND = (2**63 - 1) // 10**6  # the last that a timestamp can hold


def iso_utc_millis(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def parse_event_time(text: Column) -> Column:
    """Read an envelope's event-time text as an instant, or null.

    ISO instants with 'Z' or an offset are read as that instant; digits only are
    epoch seconds; anything else (null included) is unparseable.
    """
    fraction = F.regexp_extract(text, r"\.([0-9]+)", 1)
    # Spark keeps microseconds; longer fractions are truncated to six digits.
    iso = F.when(F.length(fraction) > 6,
                 F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")).otherwise(text)
    return (
        F.when(text.rlike(ISO_INSTANT), iso.try_cast("timestamp"))
        .when(text.rlike(EPOCH_SECONDS) & (text.try_cast("bigint") <= F.lit(LAST_EPOCH_SECOND)),
              F.timestamp_seconds(text.try_cast("bigint")))
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3.6e9)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(3_600_000_000)))


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)
