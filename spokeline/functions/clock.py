"""Time keys, durations and calendar features for local (wall-clock) timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` are avoided because they convert ``timestamp_ntz`` values
through the session time zone, which shifts any value that falls in a daylight saving time gap.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, ln, when

# Rush hours apply on every day of the week and last until 09:59 and 19:59.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
# Maps each time-of-day bucket to its last hour (inclusive).
HOUR_BUCKETS = {"night": 5, "morning": 10, "midday": 15, "evening": 23}


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return expr(
        f"timestampadd(HOUR, hour({time_col}), cast(date({time_col}) AS timestamp_ntz))"
    )


def to_epoch_hour(time_col: str) -> Column:
    """Convert a timestamp to whole wall-clock hours since 1970-01-01 00:00."""
    return expr(f"bigint(unix_date(date({time_col}))) * 24 + hour({time_col})")


def from_epoch_hour(epoch_hour_col: str) -> Column:
    """Convert an epoch hour from :func:`to_epoch_hour` to the timestamp at the start of that hour."""
    return expr(
        f"timestampadd(HOUR, {epoch_hour_col}, timestamp_ntz '1970-01-01 00:00:00')"
    )


def month_label(time_col: str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return expr(f"substring(string(date({time_col})), 1, 7)")


def elapsed_seconds(start_col: str, end_col: str) -> Column:
    """Return the fractional seconds between two local timestamps, negative if the end precedes the start."""
    return expr(f"double(cast({end_col} - {start_col} AS decimal(18, 6)))")


def log_duration(start_col: str, end_col: str) -> Column:
    """Return the natural log of the duration in seconds, clamping the duration to a minimum of one second."""
    seconds = greatest(elapsed_seconds(start_col, end_col), expr("1D"))
    return when(expr(f"{start_col} IS NOT NULL AND {end_col} IS NOT NULL"), ln(seconds))


def is_weekend(time_col: str) -> Column:
    """Return true for Saturday and Sunday, and false for other days and null timestamps."""
    return expr(f"(weekday({time_col}) >= 5) IS TRUE")


def calendar_features(time_col: str) -> dict[str, Column]:
    """Return the ``hour``, ``month``, ``is_weekend`` and ``is_rush_hour`` expressions for ``withColumns``."""
    return {
        "hour": expr(f"bigint(hour({time_col}))"),
        "month": expr(f"bigint(month({time_col}))"),
        "is_weekend": is_weekend(time_col),
        "is_rush_hour": expr(f"(hour({time_col}) IN {RUSH_HOURS}) IS TRUE"),
    }


def hour_bucket(hour_col: str) -> Column:
    """Map an hour from 0 to 23 to its time-of-day bucket."""
    return expr(hour_bucket_sql(hour_col))


def hour_bucket_sql(hour_col: str) -> str:
    """Return :func:`hour_bucket` as a SQL string for use in view definitions."""
    cases = " ".join(
        f"WHEN {hour_col} <= {last_hour} THEN '{name}'"
        for name, last_hour in HOUR_BUCKETS.items()
    )
    return f"CASE {cases} END"


def month_range(first: str, last: str | None = None) -> list[str]:
    """Return the ``yyyy-MM`` labels from ``first`` to ``last`` inclusive. ``last`` defaults to ``first``."""
    start, end = (date.fromisoformat(f"{label}-01") for label in (first, last or first))
    if start > end:
        raise ValueError(f"the first month, {first}, is after the last, {last}")
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]
