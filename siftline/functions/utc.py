"""Date and time arithmetic in UTC, independent of the session time zone. Arguments are SQL expressions."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_MINUTE = 60_000_000


def _utc_date_sql(timestamp: str) -> str:
    micros = f"unix_micros({timestamp})"
    micros_per_day = 24 * 60 * MICROS_PER_MINUTE
    return f"date_from_unix_date(CAST(({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day} AS int))"


def utc_date(timestamp: str) -> Column:
    return expr(_utc_date_sql(timestamp))


def utc_week(timestamp: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return expr(f"trunc({_utc_date_sql(timestamp)}, 'week')")


def utc_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return expr(f"trunc({_utc_date_sql(timestamp)}, 'month')")


def utc_floor(timestamp: str, minutes: int) -> Column:
    """Round the timestamp down to the start of its epoch-aligned window of length ``minutes``."""
    micros = f"unix_micros({timestamp})"
    return expr(
        f"timestamp_micros({micros} - pmod({micros}, {minutes * MICROS_PER_MINUTE}))"
    )


def format_utc(timestamp: str) -> Column:
    """Format the timestamp as ``YYYY-MM-DDTHH:MM:SSZ``."""
    timestamp_ntz = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_seconds({timestamp}) * INTERVAL 1 SECOND"
    return expr(f"concat(replace(CAST({timestamp_ntz} AS string), ' ', 'T'), 'Z')")


def format_utc_now() -> str:
    """Format the current time as ``YYYY-MM-DDTHH:MM:SSZ``."""
    return datetime.now(UTC).isoformat(timespec="seconds").replace("+00:00", "Z")
