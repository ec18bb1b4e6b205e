"""Column expressions for dates and timezone-naive timestamps (``timestamp_ntz``).

No value is converted to a timezone-aware timestamp, so results are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    floor,
    lit,
    month,
    replace,
    rpad,
    split_part,
    substring_index,
    when,
    year,
)

from airside.functions.columns import ColumnOrName, to_column
from airside.functions.text import regexp_extract_or_null

_DATE_FRAGMENT = r"(?!0000)\d{4}-\d\d-\d\d"
DATE_PATTERN = rf"^({_DATE_FRAGMENT})\z"
TIMESTAMP_PATTERN = (
    rf"^({_DATE_FRAGMENT}[ T]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?)?)(?:Z|[+-]\d\d:\d\d)?\z"
)


def timestamp_literal(value: str | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a ``datetime`` or ISO 8601 string."""
    return lit(datetime.fromisoformat(str(value)).isoformat(" ")).cast("timestamp_ntz")


def date_literal(value: str | date) -> Column:
    """Create a date literal from a ``date`` or ISO 8601 string."""
    return lit(date.fromisoformat(str(value)).isoformat()).cast("date")


def extract_date(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return to_column(time).cast("date")


def try_parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null if it is not a valid date."""
    return regexp_extract_or_null(text, DATE_PATTERN).try_cast("date")


def readable_time(text: ColumnOrName) -> Column:
    """Parse a timestamp with at least minute precision, ignoring any UTC offset. Return null if invalid."""
    return regexp_extract_or_null(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(19,6)").cast("double")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return interval_to_seconds(to_column(end) - to_column(start))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end`` in fractional minutes."""
    return seconds_between(start, end) / 60


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp. Buckets are aligned to midnight."""
    elapsed_seconds = (to_column(time) - timestamp_literal(datetime.min)).cast("long")
    return floor(elapsed_seconds / width.total_seconds())


def time_bucket_start(bucket: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index produced by ``time_bucket``."""
    return timestamp_literal(datetime.min) + lit(width) * to_column(bucket)


def age_in_years(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age on a date, or null before birth. A 29 February birthday falls on 1 March in non-leap years."""

    def to_yyyymmdd(date_col: ColumnOrName) -> Column:
        return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)

    return when(
        to_column(birth_date) <= to_column(as_of),
        floor((to_yyyymmdd(as_of) - to_yyyymmdd(birth_date)) / 10000).cast("int"),
    )


def format_date(time: ColumnOrName) -> Column:
    """Format a timestamp as an ISO date, e.g. ``2025-01-02``."""
    return extract_date(time).cast("string")


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp with second precision, e.g. ``2025-01-02 15:04:05``."""
    return substring_index(to_column(time).cast("string"), ".", 1)


def minute_text(time: ColumnOrName) -> Column:
    """Format a timestamp with minute precision, e.g. ``2025-01-02 15:04``."""
    return substring_index(to_column(time).cast("string"), ":", 2)


def format_iso_timestamp(time: ColumnOrName, decimals: int = 6) -> Column:
    """Format a timestamp as ISO 8601, truncated to ``decimals`` places, e.g. ``2025-01-02T15:04:05.000000``."""
    fraction = split_part(to_column(time).cast("string"), lit("."), lit(2))
    iso_seconds = replace(format_timestamp(time), lit(" "), lit("T"))
    return concat(iso_seconds, lit("."), rpad(fraction, decimals, "0"))


def format_long_date(time: ColumnOrName) -> Column:
    """Format a timestamp as a long date, e.g. ``January 2, 2025``."""
    return date_format(extract_date(time), "MMMM d, yyyy")
