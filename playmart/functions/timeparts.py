"""Derive timestamps, dates and calendar parts from epoch milliseconds.

Results are independent of the host and session time zones. Null inputs return null, as do values
outside the years 1 to 9999, such as timestamps logged in nanoseconds.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    convert_timezone,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    hour,
    isnull,
    lit,
    make_date,
    pmod,
    timestamp_millis,
    unix_date,
    weekday,
    weekofyear,
    when,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
FIRST_MS = -719_162 * DAY_MS
LAST_MS = 2_932_897 * DAY_MS - 1

# A (year, month) pair; (None, None) represents rows with a null or invalid timestamp.
YearMonth = tuple[int, int] | tuple[None, None]


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_epoch_ms(ts: Column | str) -> Column:
    """True if ``ts`` falls within the years 1 to 9999."""
    return _column(ts).between(FIRST_MS, LAST_MS)


def _valid_epoch_ms_or_null(ts: Column | str) -> Column:
    return when(is_valid_epoch_ms(ts), _column(ts))


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """Convert ``ts`` to a timestamp with millisecond precision."""
    return timestamp_millis(_valid_epoch_ms_or_null(ts))


def period_index(ts: Column | str, period_ms: int) -> Column:
    """Return the number of whole periods of ``period_ms`` between the epoch and ``ts``."""
    return floor(_valid_epoch_ms_or_null(ts) / period_ms)


def period_start(ts: Column | str, period_ms: int) -> Column:
    """Truncate ``ts`` to the start of its period, in epoch milliseconds."""
    return period_index(ts, period_ms) * period_ms


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY_MS).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return pmod(period_index(ts, HOUR_MS), lit(24)).cast("int")


def utc_year_month(ts: Column | str) -> list[Column]:
    """Return the UTC ``year`` and ``month`` columns for ``ts``."""
    date = utc_date(ts)
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def _date_to_epoch_ms(date: Column) -> Column:
    return unix_date(date).cast("long") * DAY_MS


def in_months(ts: str, months: Iterable[YearMonth]) -> Column:
    """True if ``ts`` is in one of the UTC ``months``. Uses range predicates for data skipping."""
    condition = lit(False)
    for year, month in months:
        if year is None:
            condition |= isnull(ts) | ~is_valid_epoch_ms(ts)
        else:
            first_day = make_date(lit(year), lit(month), lit(1))
            start = _date_to_epoch_ms(first_day)
            end = _date_to_epoch_ms(add_months(first_day, 1))
            condition |= (F.col(ts) >= start) & (F.col(ts) < end)
    return condition


def week_start_date(date: Column | str) -> Column:
    """Return the Monday of the week containing ``date``."""
    return date_sub(date, weekday(date))


def to_local_timestamp(ts: Column | str, time_zone: str = "UTC") -> Column:
    """Convert ``ts`` to a local ``TIMESTAMP_NTZ`` in ``time_zone``, truncated to the second."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ts = epoch + period_index(ts, SECOND_MS) * expr("INTERVAL 1 SECOND")
    return (
        utc_ts
        if time_zone == "UTC"
        else convert_timezone(lit("UTC"), lit(time_zone), utc_ts)
    )


def format_local_timestamp(local_ts: Column | str) -> Column:
    """Format a local timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Avoids ``date_format``, which converts via the session time zone and shifts times in DST gaps.
    """
    return _column(local_ts).cast("string")


def calendar_parts(local_ts: Column | str) -> list[Column]:
    """Extract hour, day of month, ISO week, month, calendar year and weekday (1 is Sunday)."""
    return [
        hour(local_ts).alias("hour"),
        dayofmonth(local_ts).alias("day"),
        weekofyear(local_ts).alias("week"),
        F.month(local_ts).alias("month"),
        F.year(local_ts).alias("year"),
        dayofweek(local_ts).alias("weekday"),
    ]
