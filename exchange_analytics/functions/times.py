"""Time helpers computed on epoch microseconds.

Calendar days, hours and minutes are taken in UTC whatever the session time
zone, by integer arithmetic on ``unix_micros``; this stays inside code
generation and keeps filters on raw timestamps pushable to Parquet.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _floor_multiple(micros: Column, step: int) -> Column:
    step_lit = F.lit(step).cast("long")
    return micros - F.pmod(micros, step_lit)


def utc_floor(col: Column | str, seconds: int) -> Column:
    """Timestamp cut down to a multiple of ``seconds`` since the epoch (UTC aligned)."""
    return F.timestamp_micros(_floor_multiple(F.unix_micros(_c(col)), seconds * MICROS_PER_SECOND))


def utc_day(col: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    micros = _floor_multiple(F.unix_micros(_c(col)), MICROS_PER_DAY)
    return F.date_from_unix_date((micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(col: Column | str) -> Column:
    """UTC hour of the day, 0 to 23."""
    hour = 3_600 * MICROS_PER_SECOND
    hours = (_floor_multiple(F.unix_micros(_c(col)), hour) / F.lit(hour)).cast("long")
    return F.pmod(hours, F.lit(24)).cast("int")


def day_start(col: Column | str) -> Column:
    """UTC midnight starting a date."""
    return F.timestamp_micros(F.unix_date(_c(col)).cast("long") * F.lit(MICROS_PER_DAY))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(col), "month")


def week_start(col: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week holding a date."""
    d = _c(col)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)).cast("int"))


def ts_literal(value: str | datetime | date) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(to_utc_datetime(value))


def to_utc_datetime(value: str | datetime | date) -> datetime:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[.ffffff]]`` (or a date/datetime) as a UTC instant.

    A malformed value raises ``ValueError`` before any job starts.
    """
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    text = value.strip().replace("T", " ")
    for pattern in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, pattern).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"not a date or timestamp: {value!r}")


def to_date(value: str | date) -> date:
    """A calendar day from ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return datetime.strptime(value.strip(), "%Y-%m-%d").date()


def lookback_bounds(pivot_date: str | date, offset_days: int) -> tuple[datetime, datetime]:
    """Half-open window ``[pivot - offset_days, pivot)`` as UTC instants."""
    if offset_days < 0:
        raise ValueError("offset_days must not be negative")
    pivot = to_utc_datetime(to_date(pivot_date))
    return pivot - timedelta(days=offset_days), pivot


def load_stamp(value: str | datetime | None = None) -> datetime:
    """One wall-clock value per build, to the second (UTC)."""
    stamp = datetime.now(timezone.utc) if value is None else to_utc_datetime(value)
    return stamp.replace(microsecond=0)


def parse_timestamp(col: Column | str, fmt: str | None = None) -> Column:
    """Lenient parse: text that is not a timestamp becomes NULL."""
    c = _c(col)
    return F.try_to_timestamp(c, F.lit(fmt)) if fmt else F.try_to_timestamp(c)


def format_timestamp(col: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as UTC text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(_c(col), F.current_timezone()), pattern)
