"""Station validation, version history, name directory, and joins to trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokeline.operators.deliveries import Screening, validate_deliveries
from spokeline.operators.grouping import aggregate, with_text_rank
from spokeline.operators.validation import all_not_null

SIDES = ("start", "end")
STATION_VALUE_COLUMNS = ("name", "lat", "lon")
STATION_CHECKS = {
    "no_short_name": "short_name != ''",
    "no_position": all_not_null(["lat", "lon"]),
}

# Columns that identify a delivery, listed in the sort order used to find the latest one.
FEED_DELIVERY_COLUMNS = ("fetched_at", "feed_id")
FILE_DELIVERY_COLUMNS = ("landed_at", "file_id")


def validate_stations(
    df: DataFrame, delivery_columns: Sequence[str] = FEED_DELIVERY_COLUMNS
) -> Screening:
    """Reject stations with a missing key or coordinates, or with conflicting records within a delivery."""
    return validate_deliveries(
        df, "short_name", STATION_VALUE_COLUMNS, delivery_columns, STATION_CHECKS
    )


def deduplicate_stations_by_name(stations: DataFrame) -> DataFrame:
    """Keep the station with the highest id per display name, and count stations per name as ``station_count``."""
    deduplicated = aggregate(
        stations.filter("name != ''"),
        ["name"],
        "max(struct(short_name, lat, lon)) AS station",
        "count(*) AS station_count",
    )
    return deduplicated.select("name", "station.*", "station_count")


def station_directory(stations: DataFrame) -> DataFrame:
    """Return the station names that riders choose from, numbered in code-point order."""
    ranked = with_text_rank(
        deduplicate_stations_by_name(stations), [], "name", prefix_length=2
    )
    columns = (
        "name",
        "rank + 1 AS list_position",
        "short_name",
        "lat",
        "lon",
        "station_count",
    )
    return ranked.selectExpr(*columns).orderBy("list_position")


def prefix_station_columns(
    stations: DataFrame, side: str, key: str, join_key: str
) -> DataFrame:
    """Rename ``key`` to ``join_key`` and prefix all other station columns with ``side``."""
    prefixed_columns = (
        f"{name} AS {side}_{name}" for name in stations.columns if name != key
    )
    return stations.selectExpr(f"{key} AS {join_key}", *prefixed_columns)


def attach_stations(
    trips: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``stations`` to both trip endpoints, adding its columns as ``start_<column>`` and ``end_<column>``."""
    for side in SIDES:
        trips = trips.join(
            prefix_station_columns(stations, side, "short_name", f"{side}_station_id"),
            f"{side}_station_id",
            how,
        )
    return trips


def filter_known_station_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep trips whose start and end station ids both exactly match a known station."""
    return attach_stations(trips, stations.select("short_name"))


def build_station_versions(accepted_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, starting a new version whenever a station's name or coordinates change.

    A station's absence from a feed does not close its version. Each station has at most one accepted row
    per feed, which bounds the window partition size.
    """
    feed_window = (
        f"OVER (PARTITION BY short_name ORDER BY {', '.join(FEED_DELIVERY_COLUMNS)})"
    )
    values = f"struct({', '.join(STATION_VALUE_COLUMNS)})"
    versioned = accepted_df.selectExpr(
        "*", f"NOT {values} <=> lag({values}) {feed_window} AS changed"
    ).selectExpr("*", f"count_if(changed) {feed_window} AS version_no")
    versions = aggregate(
        versioned,
        ["short_name", "version_no", *STATION_VALUE_COLUMNS],
        "min(fetched_at) AS valid_from",
        "max(fetched_at) AS last_seen",
    )
    valid_to = "lead(valid_from) OVER (PARTITION BY short_name ORDER BY version_no) AS valid_to"
    return versions.selectExpr(
        "short_name",
        "version_no",
        *STATION_VALUE_COLUMNS,
        "valid_from",
        valid_to,
        "last_seen",
    )


def attach_positions_as_of(
    trips: DataFrame, stations: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add ``version_no``, ``lat`` and ``lon`` for both stations as of the trip's start time.

    A station's row in ``stations`` is version 0 and is valid until its first recorded version. Trips
    without a matching position for both endpoints are dropped.
    """
    columns = ("short_name", "version_no", "lat", "lon", "valid_from")
    baseline = stations.selectExpr(
        "*", "0L AS version_no", "cast(NULL AS timestamp_ntz) AS valid_from"
    )
    history = baseline.select(*columns).unionByName(versions.select(*columns))
    history = history.selectExpr(
        "*",
        "lead(valid_from) OVER (PARTITION BY short_name ORDER BY version_no) AS valid_to",
    )

    joined = trips.filter("started_at IS NOT NULL")
    for side in SIDES:
        join_condition = (
            f"{side}_station_id = {side}_key"
            f" AND (started_at < {side}_valid_from) IS NOT TRUE AND (started_at >= {side}_valid_to) IS NOT TRUE"
        )
        joined = joined.join(
            prefix_station_columns(history, side, "short_name", f"{side}_key"),
            expr(join_condition),
        )
        joined = joined.drop(f"{side}_key", f"{side}_valid_from", f"{side}_valid_to")
    return joined
