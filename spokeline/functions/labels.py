"""Flags and buckets that classify riders, rain and trip lengths."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# An hour is rainy when its precipitation is strictly above this many millimetres.
RAIN_THRESHOLD_MM = 0.1
# Maps each trip-length bucket to its exclusive upper bound in minutes. Range labels use en dashes.
TRIP_LENGTH_BUCKETS = {
    "under 5 min": 5,
    "5–10 min": 10,
    "10–20 min": 20,
    "20–40 min": 40,
}
LONGEST_TRIP_BUCKET = "over 40 min"


def rider_flags() -> dict[str, Column]:
    """Return the ``is_member`` and ``is_ebike`` flags. Matching is case- and whitespace-sensitive; null is false."""
    return {
        "is_member": expr("member_casual <=> 'member'"),
        "is_ebike": expr("rideable_type <=> 'electric_bike'"),
    }


def rain_flag(
    precipitation_col: str, threshold_mm: float = RAIN_THRESHOLD_MM
) -> Column:
    """Return whether precipitation exceeds the threshold, treating a null reading as false."""
    return expr(f"({precipitation_col} > {threshold_mm}D) IS TRUE")


def trip_length_bucket(log_seconds_col: str) -> Column:
    """Map a trip's log duration to its length bucket."""
    cases = " ".join(
        f"WHEN exp({log_seconds_col}) / 60 < {limit} THEN '{name}'"
        for name, limit in TRIP_LENGTH_BUCKETS.items()
    )
    return expr(f"CASE {cases} ELSE '{LONGEST_TRIP_BUCKET}' END")
