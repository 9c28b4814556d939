"""Test batch job reruns, partial runs and failure recovery on synthetic input."""

import json
from unittest import mock

import pytest

from spokeline import schemas
from spokeline.errors import MissingInputError
from spokeline.jobs import features as feature_jobs
from spokeline.jobs.holidays import refresh_holidays
from spokeline.jobs.stations import (
    load_station_csv,
    refresh_stations,
    read_stored_stations,
)
from spokeline.jobs.trips import (
    apply_corrections,
    get_archive_load_name,
    ingest_trips,
    merge_trips,
    stage_trips,
)
from spokeline.jobs.weather import refresh_weather, read_staged_weather
from spokeline.operators.holidays import get_new_york_rules
from spokeline.storage.staging import StagedCsv
from spokeline.storage.tables import Table
from tests.event_log import recording
from tests.support import (
    make_trip_archive,
    make_archive_df,
    parse_timestamp,
    make_document_df,
    make_dataframe,
    make_feature_builder,
    stopping,
    trip,
    values,
    make_weather_document,
)

MONTHS = ["2025-01", "2025-02", "2025-03"]


def make_station_feed(*stations: tuple) -> str:
    return json.dumps(
        {
            "data": {
                "stations": [
                    dict(zip(schemas.STATION_SCHEMA.names, station))
                    for station in stations
                ]
            }
        }
    )


def test_monthly_ingestion_is_order_independent_and_idempotent(spark, store):
    invalid_trips = [
        trip("C"),
        trip("C", member_casual="casual"),
        trip("D", end_station_id=None),
    ]
    january_df = make_archive_df(
        spark, make_trip_archive(trip("A"), trip("B"), trip("B"), *invalid_trips), None
    )
    archives_df = january_df.union(
        make_archive_df(
            spark,
            make_trip_archive(trip("A", "2025-02-10 08:00")),
            month="202502",
            first_id=5,
        )
    )
    ingest_trips(store, archives_df, "2025-02")
    assert store.staged(schemas.STAGED_TRIPS).parts() == ["2025-02"]
    for months in (("2025-01",), ("2025-01", "2025-02")):
        ingest_trips(store, archives_df, *months)
        stored_df = store.table(schemas.TRIP_TABLE).read()
        assert values(stored_df, "ride_id", "source_month") == [
            ("A", "2025-02"),
            ("B", "2025-01"),
        ]

    assert values(store.staged(schemas.STAGED_TRIPS).read(), "ride_id") == [
        "A",
        "A",
        "B",
        "B",
        "C",
        "C",
    ]
    rejected_df = store.rejected("trips").filter(
        f"load = '{get_archive_load_name(january_df)}'"
    )
    assert values(rejected_df, "ride_id", "reason") == [
        ("C", "conflicting"),
        ("C", "conflicting"),
        ("D", "no_station"),
    ]
    assert set(values(store.rejected("archives"), "archive_id", "reason")) == {
        (1, "unpublished")
    }


def test_all_archives_for_a_month_contribute_features_and_retain_rejected_rows(
    spark, store
):
    for first_id, ride_ids in ((2, "C"), (1, "AX"), (1, "AB")):
        ingest_trips(
            store,
            make_archive_df(
                spark,
                make_trip_archive(*map(trip, ride_ids), trip(None)),
                first_id=first_id,
            ),
        )
    apply_corrections(
        store, make_archive_df(spark, make_trip_archive(trip("D")), first_id=3)
    )
    feature_jobs.backfill_features(
        store,
        make_feature_builder(spark),
        store.staged(schemas.STAGED_TRIPS).read(),
        MONTHS[:1],
    )
    assert values(store.table(schemas.FEATURE_TABLE).read(), "ride_id") == [
        "A",
        "B",
        "C",
        "D",
    ]
    assert values(store.rejected("trips"), "archive_id") == [1, 2]


def test_restaging_month_without_valid_rows_clears_it(spark, store):
    stage_trips(
        store, make_dataframe(spark, [trip("A")], schemas.DELIVERED_TRIP_SCHEMA)
    )
    stage_trips(
        store,
        make_dataframe(
            spark, [trip("A", start_station_id=None)], schemas.DELIVERED_TRIP_SCHEMA
        ),
    )
    assert store.staged(schemas.STAGED_TRIPS).read(["2025-01"]).count() == 0


def test_corrections_override_only_matching_rides_and_report_survives_failure(
    spark, store
):
    merge_trips(
        store,
        make_dataframe(
            spark,
            [trip("A", source_month="2026-03"), trip("B"), trip("C")],
            schemas.DELIVERED_TRIP_SCHEMA,
        ),
    )
    corrections_df = make_archive_df(
        spark, make_trip_archive(trip("A", "2025-02-10 08:00"), trip("B"), trip("D"))
    )
    with stopping(Table, "upsert", after=Table.upsert):
        apply_corrections(store, corrections_df)
    assert sorted(apply_corrections(store, corrections_df).collect()) == [
        ("A", "updated", "2025-01", "2025-02"),
        ("B", "unchanged", "2025-01", "2025-01"),
        ("D", "inserted", None, "2025-01"),
    ]
    stored_df = store.table(schemas.TRIP_TABLE).read()
    assert values(stored_df, "ride_id", "month(started_at)") == [
        ("A", 2),
        ("B", 1),
        ("C", 1),
        ("D", 1),
    ]


def test_snapshot_uses_latest_nonempty_feed_and_table_retains_all_stations(
    spark, store
):
    existing_df = make_dataframe(
        spark,
        [("9", "Retired", 9.0, 9.0), ("1", "Known", 0.0, 0.0)],
        schemas.STATION_SCHEMA,
    )
    older_feed = make_station_feed(("1", "Old", 1.0, 1.0), ("2", "Closed", 2.0, 2.0))
    newer_feed = make_station_feed(
        ("1", None, 1.5, 1.0),
        ("3", "No place", None, 3.0),
        ("4", "One", 4.0, 4.0),
        ("4", "Other", 4.0, 4.0),
    )
    refresh_stations(
        store,
        make_document_df(
            spark, "station_feeds", older_feed, newer_feed, make_station_feed()
        ),
        existing_df,
    )
    assert values(store.rejected("feed_stations"), "reason") == [
        "conflicting",
        "conflicting",
        "no_position",
    ]
    refresh_stations(
        store,
        make_document_df(spark, "station_feeds", "cut off", first_id=9),
        existing_df,
    )
    refresh_stations(
        store, make_document_df(spark, "station_feeds", older_feed), existing_df
    )

    assert values(
        store.staged(schemas.STAGED_STATIONS).read(), "short_name", "lat"
    ) == [("1", 1.5)]
    stored_df = read_stored_stations(store)
    assert values(stored_df, "short_name", "name") == [
        ("1", None),
        ("2", "Closed"),
        ("9", "Retired"),
    ]
    assert values(store.rejected("station_feeds"), "feed_id") == [9]
    assert store.rejected("feed_stations").count() == 3
    store.table(schemas.STATION_TABLE).compact()
    assert values(read_stored_stations(store), "short_name", "lat") == [
        ("1", 1.5),
        ("2", 2),
        ("9", 9),
    ]


def test_load_station_csv(store, tmp_path):
    path = tmp_path / "stations.csv"
    with pytest.raises(MissingInputError, match="stations.csv"):
        load_station_csv(store, str(path))
    path.write_text("lat,lon,short_name\n40.7,-74,1990.10\n40.8,-74,\n")
    load_station_csv(store, str(path))
    assert read_stored_stations(store).collect() == [("1990.10", None, 40.7, -74)]
    assert values(store.rejected("file_stations"), "reason") == ["no_short_name"]


def test_shorter_weather_series_fully_overwrites_only_its_location(spark, store):
    times = ["2025-01-31T23:00", "2025-02-01T00:00", "2025-02-01T01:00"]
    existing_df = make_dataframe(
        spark,
        [(parse_timestamp(times[0]), name, *[1.0] * 8) for name in ("a/b", "c")],
        schemas.WEATHER_READING_SCHEMA,
    )
    full_documents = [
        make_weather_document(name, times, [1, None, 0]) for name in ("a/b", "a_b")
    ]
    older_df = make_document_df(spark, "weather_archives", *full_documents)
    shorter_df = make_document_df(
        spark,
        "weather_archives",
        make_weather_document("a/b", times[2:], [0]),
        first_id=5,
    )

    for fetches_df in (older_df, shorter_df, older_df):
        refresh_weather(store, fetches_df, existing_df)
    stored_df = store.table(schemas.WEATHER_TABLE).read()
    assert values(
        stored_df, "location", "datetime", "precip_last_3h", "mins_since_rain"
    ) == [
        ("a/b", parse_timestamp(times[2]), 0, 0),
        ("a_b", parse_timestamp(times[0]), 0, 0),
        ("a_b", parse_timestamp(times[2]), 1, 120),
        ("c", parse_timestamp(times[0]), 0, 0),
    ]
    assert values(read_staged_weather(store), "location") == [
        "a/b",
        "a_b",
        "a_b",
        "a_b",
        "c",
    ]
    assert values(store.rejected("weather"), "location", "datetime") == [
        ("a_b", parse_timestamp(times[1]))
    ]


def test_refresh_holidays_writes_single_sorted_csv_and_overwrites_table(
    spark, store, tmp_path
):
    for years in ([2024, 2025], [2026]):
        refresh_holidays(store, get_new_york_rules(spark), years)
    (csv_path,) = (tmp_path / "store/staged/holidays").glob("*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert (header, lines) == ("date,name,year,holiday_type", sorted(lines))
    assert values(store.table(schemas.HOLIDAY_TABLE).read(), "year") == [2026] * len(
        lines
    )


def test_feature_builder_requires_staged_sources(store):
    with pytest.raises(MissingInputError, match="refresh-stations"):
        feature_jobs.builder_from_staged(store)


def test_interrupted_backfill_resumes_and_empty_month_is_cleared(spark, store):
    builder = make_feature_builder(spark)
    trips_df = make_dataframe(
        spark,
        [trip(month, f"{month}-10 08:00") for month in MONTHS],
        schemas.DELIVERED_TRIP_SCHEMA,
    )
    feature_jobs.backfill_features(
        store, builder, trips_df, MONTHS[:2], months_per_step=2, run_id="first"
    )
    with stopping(Table, "replace_months"):
        feature_jobs.backfill_features(
            store, builder, trips_df, MONTHS, months_per_step=2, run_id="first"
        )

    with mock.patch.object(
        feature_jobs,
        "replace_feature_months",
        wraps=feature_jobs.replace_feature_months,
    ) as replace_spy:
        feature_jobs.backfill_features(
            store, builder, trips_df, MONTHS, months_per_step=2, run_id="first"
        )
    assert [call.args[-1] for call in replace_spy.call_args_list] == [MONTHS[2:]]
    assert values(store.table(schemas.FEATURE_TABLE).read(), "ride_id") == MONTHS

    feature_jobs.replace_feature_months(store, builder, trips_df.limit(0), ["2025-02"])
    summary_df = feature_jobs.summarize_features(store, MONTHS)
    assert values(summary_df, "month_label", "feature_rows") == list(
        zip(MONTHS, [1, 0, 1])
    )


def test_archives_in_same_load_share_files_and_can_be_replaced_individually(
    spark, store, tmp_path
):
    def stage_rows(*rows):
        stage_trips(
            store, make_dataframe(spark, rows, schemas.TRIP_TABLE.schema).coalesce(1)
        )

    staged = store.staged(schemas.STAGED_TRIPS)
    stage_rows(
        *(trip(ride_id, archive_id=n) for n, ride_id in enumerate("ABCD")),
        trip("E", "2025-02-10 08:00", archive_id=4),
    )
    assert len(list((tmp_path / "store/staged").rglob("*.csv"))) == 2
    with stopping(StagedCsv, "write", after=StagedCsv.write):
        stage_rows(trip("X", archive_id=0))
    stage_rows(
        trip("X", archive_id=0),
        trip("E", "2025-02-10 08:00", archive_id=4, end_station_id=None),
    )
    assert values(staged.read(MONTHS[:2]), "ride_id") == ["B", "C", "D", "X"]
    stage_rows(trip("Y", archive_id=1))
    assert values(staged.read(), "ride_id") == ["C", "D", "X", "Y"]


def test_read_staged_weather_scans_only_requested_locations(spark, store):
    documents = [
        make_weather_document(name, ["2025-01-31T23:00"], [0]) for name in "abcdefghij"
    ]
    refresh_weather(store, make_document_df(spark, "weather_archives", *documents))
    weather_df = read_staged_weather(
        store, make_dataframe(spark, [("b",), ("unknown",), (None,)], "location string")
    )
    with recording(spark) as activity:
        assert values(weather_df, "location") == ["b"]
    assert (len(weather_df.inputFiles()), activity.rows_read()) == (1, 1)
