"""Timestamp arithmetic that is independent of the session time zone.

A slot is the index of an epoch-aligned five-minute window; integer indexes make series easier to shift and compare.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from cartwheel.functions.columns import as_column, floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
SLOT = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

SLOTS_PER_DAY = DAY // SLOT
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO 8601 date and time with optional fractional seconds, and the supported offset formats.
_ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
# Normalize less common variants to the format above: basic format, omitted seconds and decimal comma.
_ISO_REWRITES = {
    r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})": "$1-$2-$3T$4:$5:$6",
    r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(?!:)": "$1-$2-$3T$4:$5",
    r"(T\d{2}:\d{2})(?=[Z+-]|\z)": "$1:00",
    ",": ".",
}


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the epoch-aligned period of length ``period_micros`` that contains the timestamp."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(period: Column | str, period_micros: int) -> Column:
    return timestamp_micros(as_column(period).cast("long") * period_micros)


def slot_index(timestamp: Column | str) -> Column:
    return period_index(timestamp, SLOT)


def ceil_slot_index(timestamp: Column | str) -> Column:
    """Return the first slot that starts at or after the timestamp."""
    return floor_div(unix_micros(timestamp) + (SLOT - 1), SLOT)


def slot_start(slot: Column | str) -> Column:
    return period_start(slot, SLOT)


def slot_to_datetime(slot: int) -> datetime:
    return EPOCH + timedelta(microseconds=slot * SLOT)


def datetime_to_slot(dt: datetime) -> int:
    return (to_utc(dt) - EPOCH) // timedelta(microseconds=SLOT)


def hour_start(timestamp: Column | str) -> Column:
    return period_start(period_index(timestamp, HOUR), HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def from_iso(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Invalid input yields null."""

    def ensure_offset(iso_text: Column) -> Column:
        return when(iso_text.rlike(rf"{_ISO_LOCAL}{_ISO_OFFSET}\z"), iso_text).when(
            iso_text.rlike(rf"{_ISO_LOCAL}\z"), concat(iso_text, lit("Z"))
        )

    normalized = as_column(text)
    for pattern, replacement in _ISO_REWRITES.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return coalesce(ensure_offset(as_column(text)), ensure_offset(normalized)).try_cast(
        "timestamp"
    )


def within_days(time_col: str, first_day: date | None, last_day: date | None) -> Column:
    """Build a filter for an inclusive UTC date range that supports predicate pushdown. Either bound may be None."""
    condition = lit(True)
    if first_day:
        condition &= col(time_col) >= midnight(first_day)
    if last_day:
        condition &= col(time_col) < midnight(last_day + timedelta(days=1))
    return condition


def latest(df: DataFrame, time_col: str) -> datetime | None:
    """Return the maximum of a timestamp column as a UTC datetime, or None if it has no non-null values."""
    micros = df.agg(unix_micros(F.max(time_col))).first()[0]
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to timezone-aware UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)
