"""Date and time arithmetic on UTC ``timestamp_ntz`` columns.

``date_trunc`` and ``unix_micros`` convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    hour,
    lit,
    make_dt_interval,
    to_date,
    to_timestamp_ntz,
    trunc,
    unix_micros,
)

from tillwatch.functions.numbers import integer_divide

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# ISO-8601 without an offset. Spark's default pattern would truncate timestamps to milliseconds.
ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def time_literal(dt: datetime) -> Column:
    """Return the wall-clock time of ``dt`` as a ``timestamp_ntz`` literal."""
    return lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that a retried task writes the same value."""
    return time_literal(datetime.now(UTC))


def utc_minute() -> Column:
    """Return the current UTC time as a literal, truncated to the minute."""
    return time_literal(datetime.now(UTC).replace(second=0, microsecond=0))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return time_literal(_EPOCH) + unix_micros(timestamp) * expr(_MICROSECOND)


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return integer_divide(
        to_timestamp_ntz(timestamp) - time_literal(_EPOCH), expr(_MICROSECOND)
    )


def add_micros(timestamp: str, micros: int) -> Column:
    """Add ``micros`` microseconds to a timestamp column. Negative values subtract."""
    return col(timestamp) + micros * expr(_MICROSECOND)


def date_of(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_date(timestamp)


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return trunc(date_of(timestamp), "week")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def explode_window_end_dates(date: Column | str, days: int) -> Column:
    """Explode ``date`` into the end dates of all sliding windows of ``days`` days that contain it."""
    return explode(array(*[date_add(date, offset) for offset in range(days)]))
