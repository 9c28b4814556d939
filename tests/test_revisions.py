"""Tests for late-arriving archives, weather revisions and persistent views over the stored feature table."""

import pyarrow as pa

from spokeline.jobs import revisions
from spokeline.jobs.views import publish_training_views
from spokeline.jobs.weather import refresh_weather, read_staged_weather
from spokeline.operators.features import FeatureBuilder
from spokeline.plans import features
from spokeline.schemas import DELIVERED_TRIP_SCHEMA, FEATURE_SCHEMA, FEATURE_TABLE
from spokeline.storage.store import Store
from spokeline.storage.tables import Table
from tests import brute_force
from tests.support import (
    make_trip_archive,
    make_archive_df,
    make_arrow_table,
    assert_same_rows,
    make_document_df,
    expected_rows,
    make_dataframe,
    make_feature_builder,
    stopping,
    trip,
    values,
    make_weather_document,
)

FEBRUARY_TIMESTAMP = "2025-02-10 08:00"


def test_archive_update_replaces_features_for_matching_rides_only(spark, dirty_dir):
    rides = brute_force.upsert_batches(
        brute_force.read_archive_batches(dirty_dir), DELIVERED_TRIP_SCHEMA.names
    )
    original = expected_rows("build_trip_features", dirty_dir)
    unchanged = original.filter(
        [ride_id not in rides for ride_id in original["ride_id"].to_pylist()]
    )
    replaced = expected_rows(
        "build_trip_features",
        dirty_dir,
        trips=make_arrow_table(rides.values(), DELIVERED_TRIP_SCHEMA),
    )
    assert len(unchanged) < len(original)
    assert_same_rows(
        features.update_features_from_archives(spark, dirty_dir),
        pa.concat_tables([unchanged, replaced]),
    )


def test_interrupted_update_can_be_retried_and_older_archive_does_not_overwrite_newer(
    spark, store
):
    builder = make_feature_builder(spark).materialized()
    table = store.table(FEATURE_TABLE)
    table.overwrite(
        builder.features(
            make_dataframe(
                spark,
                [*map(trip, ["moved", "lost", "other"] * 2)],
                DELIVERED_TRIP_SCHEMA,
            )
        )
    )
    corrected_trips = (
        trip("moved", FEBRUARY_TIMESTAMP),
        trip("lost", FEBRUARY_TIMESTAMP, end_station_id="9"),
        trip("other", ended_at=None),
    )
    newer_df = make_archive_df(
        spark, make_trip_archive(*corrected_trips), month="202502", first_id=5
    )
    older_df = make_archive_df(
        spark, make_trip_archive(trip("moved"), trip("lost"), trip("late"), trip(None))
    )

    with stopping(FeatureBuilder, "classified"):
        revisions.update_features(store, builder, newer_df)
    for archives_df in (newer_df, older_df):
        revisions.update_features(store, builder, archives_df)
    expected = [("late", 1), ("moved", 2), ("other", 1), ("other", 1)]
    assert values(table.read(), "ride_id", "month") == expected
    assert store.rejected("trips").count() == 2
    table.compact()
    assert values(spark.table(table.base_name), "ride_id", "month") == expected


def test_weather_revision_skips_month_with_missing_site_and_rebuilds_others(
    spark, store, caplog
):
    months = ["2025-01", "2025-02", "2025-03"]
    builder = make_feature_builder(spark)
    table = store.table(FEATURE_TABLE)
    trips_df = make_dataframe(
        spark,
        [trip(month, f"{month}-10 08:00") for month in months],
        DELIVERED_TRIP_SCHEMA,
    )
    table.overwrite(builder.features(trips_df))
    hours = [f"{month}-10T08:00" for month in months]
    east_document = make_weather_document(
        "east", hours, [2] * 3, temperature_2m=[5, 5, None]
    )
    west_document = make_weather_document(
        "west", hours[::2], [2] * 2, temperature_2m=[7, None]
    )
    refresh_weather(
        store, make_document_df(spark, "weather_archives", east_document, west_document)
    )

    def apply_revision():
        lookups = builder.stations, builder.holidays, read_staged_weather(store)
        return revisions.apply_weather_revision(
            store, trips_df, *lookups, months, run_id="spring"
        )

    with stopping(Table, "replace_months", after=Table.replace_months):
        apply_revision()
    assert apply_revision().collect() == [
        ("2025-01", "rebuilt", 0, 1, 1, 1, 6, 0),
        ("2025-02", "stopped", 1, 1, 1, 1, 1, 0),
        ("2025-03", "rebuilt", 0, 1, 0, 0, None, None),
    ]
    assert store.report("missing_weather", "revise-weather").collect() == [
        ("2025-02", "west", "refresh-weather")
    ]
    assert "2025-02 is stopped" in caplog.text


def test_views_reflect_table_updates_when_reopened_in_new_database(
    spark, store, dirty_dir
):
    table = store.table(FEATURE_TABLE)
    table.create()
    publish_training_views(store, train_year=2020)
    publish_training_views(store)
    table.overwrite(
        spark.createDataFrame(
            expected_rows("build_trip_features", dirty_dir), FEATURE_SCHEMA
        )
    )

    new_session = Store.open(spark.newSession(), store.root.path, "anew").spark
    expected_sample = expected_rows("stratified_tuning_sample", dirty_dir).drop_columns(
        "ride_id"
    )
    assert_same_rows(new_session.table("anew.tuning_sample"), expected_sample)
    assert_same_rows(
        new_session.table("anew.sample_distribution"),
        expected_rows("sample_distribution", dirty_dir),
    )
    assert new_session.table("anew.test").columns == FEATURE_SCHEMA.names
    assert new_session.table("anew.train_input").columns == [
        "ride_id",
        *new_session.table("anew.test_input").columns,
    ]
