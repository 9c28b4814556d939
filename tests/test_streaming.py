"""Streaming tests: feed shuffled rows one file per micro-batch and restart between a write and its checkpoint commit."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from spokeline.jobs.features import builder_from_landed
from spokeline.operators.weather import with_rain_history
from spokeline.schemas import (
    DELIVERED_TRIP_SCHEMA,
    DEPARTURE_COUNT_TABLE,
    LIVE_FEATURE_TABLE,
    RAIN_HISTORY_TABLE,
    RAIN_READING_SCHEMA,
    STAGED_TRIPS,
    TRIP_TABLE,
)
from spokeline.sources.landed import Landed
from spokeline.storage.tables import MAX_WAITING_BATCHES, Table
from spokeline.streaming import trips, weather
from tests import brute_force
from tests.dirty_tables import FILES_PER_TABLE
from tests.event_log import recording
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_timestamp,
    expected_rows,
    make_dataframe,
    stopping,
    trip,
    values,
)


@pytest.fixture
def landed(spark, dirty_dir):
    return Landed(spark, dirty_dir)


def run_with_restart(start_query, write_method: str) -> None:
    with stopping(Table, write_method, after=getattr(Table, write_method)):
        start_query().awaitTermination()
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert restarted_query.lastProgress.batchId == FILES_PER_TABLE - 1


def read_stored_rides(store):
    return store.table(TRIP_TABLE).read().select(DELIVERED_TRIP_SCHEMA.names)


def test_archives(store, landed, dirty_dir):
    run_with_restart(
        lambda: trips.stream_archives(store, landed.stream("trip_archives", 1)),
        "upsert",
    )
    parsed_batches = brute_force.read_archive_batches(dirty_dir)
    expected = brute_force.upsert_batches(parsed_batches, DELIVERED_TRIP_SCHEMA.names)
    assert_same_rows(
        read_stored_rides(store),
        make_arrow_table(expected.values(), DELIVERED_TRIP_SCHEMA),
    )
    assert store.rejected("archives").count() == landed["trip_archives"].count() - len(
        parsed_batches
    )
    rows_with_stations = [
        row
        for batch in parsed_batches
        for row in batch
        if row["start_station_id"] and row["end_station_id"]
    ]
    assert store.staged(STAGED_TRIPS).read().count() == len(rows_with_stations)


def test_trip_rows(store, landed, dirty_dir):
    run_with_restart(
        lambda: trips.stream_trip_rows(store, landed.stream("trips", 1)), "upsert"
    )
    assert_same_rows(
        read_stored_rides(store), expected_rows("stream_trip_upsert", dirty_dir)
    )
    assert (
        store.rejected("trip_rows").count()
        == landed["trips"].count() - landed["trips"].dropna().count()
    )


def test_features(store, landed, dirty_dir):
    builder = builder_from_landed(landed)
    run_with_restart(
        lambda: trips.stream_features(store, landed.stream("trips", 1), builder),
        "append_batch",
    )
    expected = expected_rows("build_trip_features", dirty_dir)
    assert_same_rows(store.table(LIVE_FEATURE_TABLE).read(), expected)
    assert (
        store.rejected("features").count()
        == landed["trips"].count() - expected.num_rows
    )


def test_departures(store, landed, dirty_dir):
    run_with_restart(
        lambda: trips.stream_departures(store, landed.stream("trips", 1)),
        "append_batch",
    )
    counts_df = store.table(DEPARTURE_COUNT_TABLE).read()
    assert_same_rows(counts_df, expected_rows("stream_station_departures", dirty_dir))


def test_rain_history(store, landed, dirty_dir):
    run_with_restart(
        lambda: weather.stream_rain_history(store, landed.stream("weather_hours", 1)),
        "upsert",
    )
    history_df = store.table(RAIN_HISTORY_TABLE).read().drop("hour_no")
    assert_same_rows(history_df, expected_rows("weather_rolling_features", dirty_dir))


def test_running_stream_picks_up_new_files(spark, store, tmp_path):
    def write_input_file(*rows: dict) -> None:
        make_dataframe(spark, rows, DELIVERED_TRIP_SCHEMA).coalesce(1).write.parquet(
            str(tmp_path / "trips.parquet"), mode="append"
        )

    write_input_file(trip("A"))
    query = trips.stream_departures(
        store, Landed(spark, str(tmp_path)).stream("trips"), every="1 second"
    )
    try:
        query.processAllAvailable()
        write_input_file(trip("A", rideable_type="electric_bike"), trip("B"))
        query.processAllAvailable()
        write_input_file(trip(None))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        store.table(DEPARTURE_COUNT_TABLE).read(), "departures", "ebike_departures"
    ) == [(2, 1)]


def count_input_rows_per_batch(
    spark, input_dir, schema, batches, start_query
) -> list[int]:
    input_dir.mkdir()
    counts = []
    for batch_index, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table(batch, schema), input_dir / f"{batch_index}.parquet"
        )
        with recording(spark) as activity:
            start_query(
                spark.readStream.schema(schema).parquet(str(input_dir))
            ).awaitTermination()
        counts.append(activity.rows_read())
    return counts


def test_trip_upsert_does_not_scan_base_table(spark, store, tmp_path):
    batches = [
        [trip(str(batch_index * 90 + n)) for n in range(100)]
        for batch_index in range(30)
    ]
    counts = count_input_rows_per_batch(
        spark,
        tmp_path / "in",
        DELIVERED_TRIP_SCHEMA,
        batches,
        lambda df: trips.stream_trip_rows(store, df),
    )
    consolidation_rows_read = counts.pop(MAX_WAITING_BATCHES)
    assert (
        max(counts) == counts[0] <= 200
        and consolidation_rows_read == counts[0] + 100 * MAX_WAITING_BATCHES
    )
    assert (
        len(list(tmp_path.glob("store/tables/*/*/batch_id=*")))
        == 30 - MAX_WAITING_BATCHES
    )
    assert read_stored_rides(store).count() == 30 * 90 + 10


def test_departure_counts_read_only_affected_hours(spark, store, tmp_path):
    batches = [
        [trip(str(n), f"2025-01-10 0{hour}:00") for n in range(100)]
        for hour in range(4)
    ]
    counts = count_input_rows_per_batch(
        spark,
        tmp_path / "in",
        DELIVERED_TRIP_SCHEMA,
        batches,
        lambda df: trips.stream_departures(store, df),
    )
    assert len(set(counts)) == 1


def test_incremental_rain_history_reads_only_latest_state(spark, store, tmp_path):
    def make_readings(hours):
        start = parse_timestamp("2025-01-01")
        rain_overrides = {("wet", 5): 1.0}
        return [
            (site, start + timedelta(hours=n), rain_overrides.get((site, n), 0.05))
            for site in ("wet", "dry")
            for n in hours
        ]

    batches = [
        make_readings(range(8761)),
        make_readings([8761]),
        make_readings([8762]),
        make_readings([9000]),
        make_readings([8990]),
    ]
    counts = count_input_rows_per_batch(
        spark,
        tmp_path / "in",
        RAIN_READING_SCHEMA,
        batches,
        lambda df: weather.stream_rain_history(store, df),
    )
    assert max(counts[1:3]) < len(batches[0]) / 4
    all_readings_df = make_dataframe(
        spark, [row for batch in batches for row in batch], RAIN_READING_SCHEMA
    )
    assert_same_rows(
        store.table(RAIN_HISTORY_TABLE).read().drop("hour_no"),
        with_rain_history(all_readings_df),
    )
