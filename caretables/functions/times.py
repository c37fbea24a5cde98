"""UTC date and timestamp helpers. No expression here depends on the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretables.functions.text import cast_if_matching

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DAYS_PER_YEAR = 365.25

# The hour (UTC) of the scheduled daily run, at which that day's versions take effect.
RUN_HOUR = 6

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_PARTIAL_DATE_PATTERN = r"\d{4}(?:-\d\d){0,2}"
_TIME_PATTERN = r"[T ]\d\d(?::\d\d(?::[0-5]\d(?:\.\d++)?+)?+)?+"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_MIN_TIMESTAMP = "0000-01-01T00:00:00"

# Less common timestamp formats: no separators, a decimal comma, or a leap second.
_FALLBACK_TIMESTAMP_PATTERN = rf"^(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?(\d\d)(?:[.,](\d++))?+({_OFFSET_PATTERN})?\z"


def parse_time(column: str) -> Column:
    """Parse an ISO 8601 string as a timestamp, or null if it is invalid.

    A missing offset means UTC, and a bare year, month or date maps to the start of that period. A leap
    second maps to the preceding second. The format is validated first because a plain cast also accepts
    a time-only string, which it assigns to the current date.
    """
    column_sql = f"`{column}`"
    return F.expr(rf"""try_cast(CASE
            WHEN {column_sql} RLIKE r'^{_DATE_PATTERN}[T ]\d\d:\d\d:[0-5]\d(?:\.\d++)?+{_OFFSET_PATTERN}\z' THEN {column_sql}
            WHEN {column_sql} RLIKE r'^(?:{_DATE_PATTERN}{_TIME_PATTERN}|{_PARTIAL_DATE_PATTERN})\z' THEN overlay('{_MIN_TIMESTAMP}', {column_sql}, 1) || 'Z'
            WHEN {column_sql} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z'
                THEN overlay('{_MIN_TIMESTAMP}', regexp_extract({column_sql}, r'^{_DATE_PATTERN}{_TIME_PATTERN}', 0), 1)
                     || regexp_extract({column_sql}, r'{_OFFSET_PATTERN}\z', 0)
            WHEN {column_sql} RLIKE r'{_FALLBACK_TIMESTAMP_PATTERN}' THEN regexp_replace(
                replace(regexp_replace({column_sql}, r'{_FALLBACK_TIMESTAMP_PATTERN}', r'$1-$2-$3T$4:$5:$6.$7\0$8'), '59:60.', '59:59.'),
                r'\.\d++\z', '$0Z')
        END AS TIMESTAMP_LTZ)""")


def parse_day(column: str) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; anything else is null."""
    return cast_if_matching(column, _DATE_PATTERN, "date")


def is_date_only(column: str) -> Column:
    """Check whether the string is a year, month or date with no time component."""
    return F.col(column).rlike(rf"^{_PARTIAL_DATE_PATTERN}\z")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-width bucket containing the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def to_utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(to_utc_date(timestamp), "month")


def to_month_index(date_column: Column | str) -> Column:
    """Return an index that increases by one per calendar month, for range window frames over months."""
    return F.year(date_column) * 12 + F.month(date_column)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, truncating both to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def to_rounded_hours(seconds: Column) -> Column:
    """Convert whole seconds to hours with two decimal places, rounding half away from zero."""
    step_seconds = SECONDS_PER_HOUR // 100
    return (
        F.floor(
            (
                seconds
                + F.when(seconds < 0, step_seconds // 2 - 1).otherwise(
                    step_seconds // 2
                )
            )
            / step_seconds
        )
        / 100
    )


def age_in_years(birth_date: Column | str, as_of: date) -> Column:
    """Return the age on ``as_of`` in whole average-length years; negative for a future birth date."""
    return F.floor(F.datediff(F.lit(as_of), birth_date) / DAYS_PER_YEAR)


def get_run_time_column(date_column: Column | str) -> Column:
    """Return the scheduled run timestamp for each row's date."""
    return F.timestamp_seconds(
        F.unix_date(date_column).cast("long") * SECONDS_PER_DAY
        + RUN_HOUR * SECONDS_PER_HOUR
    )


def get_run_time(run_date: date) -> datetime:
    """Return the scheduled run timestamp for a date."""
    return datetime.combine(run_date, time(RUN_HOUR), timezone.utc)


def get_start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time(), timezone.utc)
