"""Time helpers that stay inside Spark's built-in expressions.

The feeds store instants as ISO-8601 strings with an offset and days as
``yyyy-MM-dd`` strings.  Every helper here is time-zone independent: UTC days
and hours are derived from epoch seconds, never from the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str, what: str = "stamp") -> Column:
    """ISO-8601 string (any offset, optional fraction) -> TimestampType.

    A non-null string that does not parse fails the job instead of turning
    into NULL, whatever the session's ANSI setting.
    """
    raw = _col(c)
    parsed = raw.try_cast("timestamp")
    return F.when(raw.isNull(), F.lit(None).cast("timestamp")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), raw)).cast("timestamp"),
    ).otherwise(parsed)


def parse_day(c: Column | str, what: str = "date") -> Column:
    """``yyyy-MM-dd`` string -> DateType, failing on malformed text."""
    raw = _col(c)
    parsed = raw.try_cast("date")
    return F.when(raw.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), raw)).cast("date"),
    ).otherwise(parsed)


def as_instant(c: Column | str) -> Column:
    """Accept either a timestamp column or an ISO string column."""
    return _col(c).cast("timestamp")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant, rounded down."""
    return F.unix_seconds(_col(ts))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the instant's UTC date."""
    return F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    secs = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    return F.timestamp_seconds(secs)


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing: the cleaning steps count NaN as NULL."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
