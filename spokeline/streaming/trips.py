"""Streaming jobs for trip archives and trip rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokeline.execution import materialize, run_concurrently
from spokeline.functions.clock import to_epoch_hour, truncate_to_hour, month_label
from spokeline.functions.labels import rider_flags
from spokeline.jobs.trips import ingest_archives
from spokeline.operators.features import FeatureBuilder
from spokeline.operators.grouping import aggregate
from spokeline.operators.trips import TRIP_CHECKS
from spokeline.operators.validation import with_failure_reason
from spokeline.schemas import (
    DEPARTURE_COUNT_TABLE,
    DEPARTURE_LOG_TABLE,
    LIVE_FEATURE_TABLE,
    STATION_HOUR_SCHEMA,
    TRIP_TABLE,
)
from spokeline.storage.store import Store
from spokeline.storage.tables import Table
from spokeline.streaming.runner import get_batch_load_id, start_stream

# Individual rows have no source delivery to order by, so a ride's latest version is the greatest by these columns.
ROW_PRECEDENCE = (
    "source_month",
    "ended_at",
    "started_at",
    "start_station_id",
    "end_station_id",
    "rideable_type",
    "member_casual",
)


def stream_archives(
    store: Store, archives: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stage and merge archives as they land. A late-arriving archive never overwrites a newer one."""
    store.table(TRIP_TABLE).create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_archives(store, batch_df, get_batch_load_id("archives", batch_id))

    return start_stream(store, "archives", archives, process_batch, every)


def stream_trip_rows(
    store: Store, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each ride into the trip table. Rows with nulls are quarantined."""
    table = store.table(TRIP_TABLE)
    table.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = with_failure_reason(batch_df, TRIP_CHECKS)
        run_concurrently(
            store.spark,
            lambda: store.set_aside(
                "trip_rows",
                checked_df.filter("reason IS NOT NULL"),
                get_batch_load_id("trips", batch_id),
            ),
            lambda: table.upsert(
                checked_df.filter("reason IS NULL"), newer_by=ROW_PRECEDENCE
            ),
        )

    return start_stream(store, "trips", trips, process_batch, every)


def stream_features(
    store: Store, trips: DataFrame, builder: FeatureBuilder, every: str | None = None
) -> StreamingQuery:
    """Append features for incoming trips to the live feature table, exactly once per input row."""
    table, builder = store.table(LIVE_FEATURE_TABLE), builder.materialized()
    table.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            store.spark,
            lambda: store.set_aside(
                "features",
                builder.rejected(batch_df),
                get_batch_load_id("features", batch_id),
            ),
            lambda: table.append_batch(builder.features(batch_df), batch_id),
        )

    return start_stream(store, "features", trips, process_batch, every)


def _read_log_range(log_table: Table, hours_df: DataFrame) -> DataFrame:
    """Read the log between each month's min and max hour in ``hours_df``, using range filters for file skipping."""
    month_col = month_label("hour_start")
    ranges = aggregate(hours_df, [month_col], "min(hour_no)", "max(hour_no)").collect()
    predicates = [
        f"hour_no BETWEEN {min_hour} AND {max_hour}" for _, min_hour, max_hour in ranges
    ]
    return log_table.read([month for month, _, _ in ranges]).filter(
        " OR ".join(predicates) or "false"
    )


def stream_departures(
    store: Store, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain an exact count of distinct rides departing each station in each hour.

    Counts cannot be incremented because a ride may be redelivered. Instead, departures are appended to a log,
    and the station-hours affected by each batch are recomputed from it.
    """
    log_table = store.table(DEPARTURE_LOG_TABLE)
    counts_table = store.table(DEPARTURE_COUNT_TABLE)
    counts_table.create()
    station_hour_key = STATION_HOUR_SCHEMA.names

    def deduplicate_rides(departures: DataFrame) -> DataFrame:
        return aggregate(
            departures,
            [*station_hour_key, "hour_no", "ride_id"],
            "bool_or(is_ebike) AS is_ebike",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _, affected_hours = run_concurrently(
            store.spark,
            lambda: log_table.append_batch(deduplicate_rides(batch_df), batch_id),
            lambda: materialize(
                batch_df.select(*station_hour_key, "hour_no").distinct()
            ),
        )
        rides = deduplicate_rides(
            _read_log_range(log_table, affected_hours).join(
                affected_hours, station_hour_key, "left_semi"
            )
        )
        counts_df = aggregate(
            rides,
            station_hour_key,
            "count(*) AS departures",
            "count_if(is_ebike) AS ebike_departures",
        )
        counts_table.upsert(counts_df, is_unique=True)

    hour_columns = {
        "hour_start": truncate_to_hour("started_at"),
        "hour_no": to_epoch_hour("started_at"),
    }
    departures = trips.withColumns(hour_columns | rider_flags())
    return start_stream(
        store,
        "departures",
        departures.select(log_table.spec.schema.names).dropna(),
        process_batch,
        every,
    )
