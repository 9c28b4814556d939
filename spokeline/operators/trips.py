"""Cleaning, validation and load auditing of delivered trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from spokeline.functions.clock import month_label
from spokeline.operators.deliveries import (
    Screening,
    get_latest_per_key,
    validate_deliveries,
)
from spokeline.operators.grouping import aggregate
from spokeline.operators.key_filter import KeyFilter
from spokeline.operators.validation import all_not_null, with_failure_reason
from spokeline.schemas import TRIP_SCHEMA

STATION_ID_COLUMNS = ("start_station_id", "end_station_id")
TRIP_VALUE_COLUMNS = tuple(name for name in TRIP_SCHEMA.names if name != "ride_id")
TRIP_CHECKS = {
    "no_station": all_not_null(STATION_ID_COLUMNS),
    "missing_value": all_not_null(TRIP_SCHEMA.names),
}

# Columns that identify a delivery, listed in the sort order used to find the latest one.
MONTHLY_DELIVERY_COLUMNS = ("source_month",)
ARCHIVE_DELIVERY_COLUMNS = ("landed_at", "archive_id", "source_month")


def clean_trips(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select available trip columns in schema order, convert empty strings to null, and require both station ids."""
    dtypes = dict(raw_df.dtypes)
    columns = [name for name in (*TRIP_SCHEMA.names, "source_month") if name in dtypes]
    cleaned_columns = (
        f"nullif({name}, '') AS {name}" if dtypes[name] == "string" else name
        for name in columns
    )
    return raw_df.selectExpr(*cleaned_columns, *extra_columns).filter(
        all_not_null(STATION_ID_COLUMNS)
    )


def explode_trip_endpoints(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each trip into a departure row and an arrival row with ``short_name``, ``time`` and ``is_departure``."""
    stack_expr = (
        "stack(2, start_station_id, started_at, true, end_station_id, ended_at, false)"
    )
    return trips.selectExpr(
        *extra_columns, f"{stack_expr} AS (short_name, time, is_departure)"
    )


def validate_trips(
    trips: DataFrame, delivery_columns: Sequence[str] = MONTHLY_DELIVERY_COLUMNS
) -> Screening:
    """Reject incomplete rows and rides with conflicting records within a delivery. Duration outliers are kept."""
    return validate_deliveries(
        trips, "ride_id", TRIP_VALUE_COLUMNS, delivery_columns, TRIP_CHECKS
    )


def get_latest_rides(
    trips: DataFrame, delivery_columns: Sequence[str] = MONTHLY_DELIVERY_COLUMNS
) -> DataFrame:
    """Return the latest accepted record for each ride, equivalent to upserting the deliveries in order."""
    return get_latest_per_key(
        validate_trips(trips, delivery_columns).accepted(),
        ["ride_id"],
        delivery_columns,
    )


def build_load_audit(trips: DataFrame) -> DataFrame:
    """Count delivered rows by load outcome for each source month, assuming months are merged in order."""
    valid_trip_expr = (
        f"if(reason IS NULL, struct({', '.join(TRIP_SCHEMA.names)}), NULL) AS trip"
    )
    # Invalid rows get a null struct, so they aggregate to one row per month and reason.
    deduplicated = aggregate(
        with_failure_reason(trips, TRIP_CHECKS),
        ["source_month", "reason", expr(valid_trip_expr)],
        "count(*) AS copies",
        "count_if(date(started_at) < try_cast(source_month AS date)) AS late",
    )
    ride_counts = aggregate(
        deduplicated,
        ["trip.ride_id", "source_month", "reason"],
        "sum(copies) AS copies",
        "count(trip) AS versions",
        "sum(late) AS late",
    ).selectExpr(
        "*",
        "min(if(versions = 1, source_month, NULL)) OVER (PARTITION BY ride_id) AS first_month",
    )
    return aggregate(
        ride_counts,
        ["source_month"],
        "sum(copies) AS delivered",
        *(
            f"sum(if(reason = '{reason}', copies, 0)) AS {reason}"
            for reason in TRIP_CHECKS
        ),
        "sum(if(reason IS NULL, copies - versions, 0)) AS repeated",
        "sum(if(versions > 1, versions, 0)) AS conflicting",
        "count_if(versions = 1 AND source_month > first_month) AS updated",
        "count_if(versions = 1 AND source_month = first_month) AS inserted",
        "sum(late) AS late_rows",
    )


def classify_ride_changes(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the upsert ``outcome`` of each ride in ``batch_df``, with its old and new start month."""

    def pack_values(rides: DataFrame, alias: str) -> DataFrame:
        month = month_label("started_at").alias(f"{alias}_month")
        return rides.select("ride_id", struct(*TRIP_VALUE_COLUMNS).alias(alias), month)

    # A left join can only broadcast its right side, so first filter the stored rides to the keys of a small batch.
    candidates, _ = KeyFilter.of(batch_df, ["ride_id"]).split(stored_df)
    matches = candidates.join(batch_df, "ride_id", "left_semi")
    return (
        pack_values(batch_df, "new")
        .join(pack_values(matches, "old"), "ride_id", "left")
        .selectExpr(
            "ride_id",
            "CASE WHEN old IS NULL THEN 'inserted' WHEN old = new THEN 'unchanged' ELSE 'updated' END AS outcome",
            "old_month",
            "new_month",
        )
    )
