"""UTC timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch_seconds(value: datetime) -> int:
    """Convert a UTC datetime to whole seconds since the Unix epoch."""
    return int(value.replace(tzinfo=UTC).timestamp())


def iso_utc(value: datetime) -> str:
    """A moment as reports write it, such as ``2025-01-15T00:00:00Z``."""
    return f"{value:%Y-%m-%dT%H:%M:%SZ}"


def recent_months(today: datetime) -> tuple[str, str]:
    """Return the current and previous months as ``YYYY/MM``."""
    last_month = today.replace(day=1) - timedelta(days=1)
    return f"{today:%Y/%m}", f"{last_month:%Y/%m}"


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the complete 24-hour periods between two timestamps."""
    return F.extract(F.lit("day"), end - start).cast("long")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    date = timestamp.cast("date")
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.day(date), F.hour(timestamp), F.lit(0), F.lit(0)
    )
