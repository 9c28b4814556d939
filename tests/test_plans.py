"""Check every exact query against its reference SQL or a brute-force implementation, using tables with injected dirty data."""

import re

import pyarrow as pa
import pytest

from spokeline.plans import features, ingestion, sql, streams
from spokeline.plans.catalogue import discover_queries
from spokeline.schemas import DELIVERED_TRIP_SCHEMA, FEATURE_SCHEMA, STATION_SCHEMA
from tests import brute_force
from tests.event_log import recording
from tests.support import make_arrow_table, assert_same_rows, expected_rows, run_sql

QUERIES_WITH_SQL = {
    name: plan for name, plan in discover_queries().items() if name in sql.names()
}
EXPECTED_TRIP_SCANS = {
    "build_trip_features": 2,
    "backfill_feature_store": 1,
    "feature_row_funnel": 1,
}
BASELINE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module")
def archive_records(dirty_dir):
    return [
        record
        for batch in brute_force.read_archive_batches(dirty_dir)
        for record in batch
    ]


@pytest.fixture(scope="module")
def archived_rides(dirty_dir):
    return brute_force.upsert_batches(
        brute_force.read_archive_batches(dirty_dir), DELIVERED_TRIP_SCHEMA.names
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_plan_matches_sql_and_avoids_cross_joins_and_python_udfs(
    spark, dirty_dir, name
):
    with recording(spark) as activity:
        assert_same_rows(
            QUERIES_WITH_SQL[name](spark, dirty_dir), expected_rows(name, dirty_dir)
        )
    assert activity.scans(dirty_dir) or name.startswith("stream_")
    assert not any(
        re.search("Cartesian|NestedLoop|BatchEvalPython", node["nodeName"])
        for node in activity.nodes()
    )
    if name in EXPECTED_TRIP_SCANS:
        assert activity.scans("/trips.parquet") == EXPECTED_TRIP_SCANS[name]


@pytest.mark.parametrize(
    "name", ["build_trip_features", "request_weather_asof", "stage_monthly_trips"]
)
def test_result_does_not_depend_on_broadcasts_adaptive_execution_or_ansi_mode(
    spark, dirty_dir, configure, name
):
    configure(BASELINE_SPARK_CONF)
    assert_same_rows(
        QUERIES_WITH_SQL[name](spark, dirty_dir), expected_rows(name, dirty_dir)
    )


def test_global_grid_changes_only_zone_features(spark, dirty_dir):
    zone_columns = [
        name
        for name in FEATURE_SCHEMA.names
        if "_h3_" in name or name.startswith("od_")
    ]
    global_features_df = features.global_trip_features(spark, dirty_dir)
    assert_same_rows(
        global_features_df.drop(*zone_columns),
        expected_rows("build_trip_features", dirty_dir).drop_columns(zone_columns),
    )

    cells_df = features.global_hex_cells(spark, dirty_dir)
    assert (
        cells_df.filter("origin_h3_r9 LIKE '892a1%'").count()
        == expected_rows("trip_zone_pairs", dirty_dir).num_rows
    )
    assert global_features_df.select(cells_df.columns).exceptAll(cells_df).count() == 0


def test_read_trip_archives(spark, dirty_dir, archive_records):
    assert_same_rows(
        ingestion.read_trip_archives(spark, dirty_dir),
        pa.Table.from_pylist(archive_records),
    )


@pytest.mark.parametrize(
    "plan", [ingestion.ingest_trip_archives, streams.stream_archive_ingest]
)
def test_archive_ingestion_matches_sequential_upserts(
    spark, dirty_dir, archived_rides, plan
):
    assert_same_rows(
        plan(spark, dirty_dir),
        make_arrow_table(archived_rides.values(), DELIVERED_TRIP_SCHEMA),
    )


def test_apply_trip_corrections(spark, dirty_dir, archived_rides):
    stored_rides = {
        row["ride_id"]: row
        for row in expected_rows("upsert_monthly_trips", dirty_dir).to_pylist()
    }
    expected = []
    for ride_id, new in archived_rides.items():
        old = stored_rides.get(ride_id)
        unchanged = old and old | {"source_month": new["source_month"]} == new
        expected.append(
            {
                "ride_id": ride_id,
                "outcome": (
                    "unchanged" if unchanged else "updated" if old else "inserted"
                ),
                "old_month": old and f"{old['started_at']:%Y-%m}",
                "new_month": f"{new['started_at']:%Y-%m}",
            }
        )
    assert {row["outcome"] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_same_rows(
        ingestion.apply_trip_corrections(spark, dirty_dir),
        pa.Table.from_pylist(expected),
    )


def test_load_station_files(spark, dirty_dir):
    batches = [
        brute_force.read_landed_rows(dirty_dir, "stations"),
        *brute_force.read_station_file_batches(dirty_dir),
    ]
    expected = brute_force.upsert_batches(
        batches, STATION_SCHEMA.names, optional=["name"]
    )
    assert_same_rows(
        ingestion.load_station_files(spark, dirty_dir),
        make_arrow_table(expected.values(), STATION_SCHEMA),
    )


def test_rebuild_uses_archives_latest_feed_and_refreshed_city_weather(
    spark, dirty_dir, archive_records
):
    city_weather = run_sql(
        f"""SELECT * EXCLUDE (fetch_id, fetched_at)
            FROM (FROM ({sql.statement("read_weather_archives")}) UNION ALL BY NAME FROM weather_hours)
            WHERE location IN (SELECT location FROM weather_hours)
            QUALIFY rank() OVER (PARTITION BY location ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1""",
        dirty_dir,
    )
    expected = expected_rows(
        "build_trip_features",
        dirty_dir,
        trips=make_arrow_table(archive_records, DELIVERED_TRIP_SCHEMA),
        stations=expected_rows("open_station_snapshot", dirty_dir),
        weather_hours=city_weather,
    )
    assert expected.num_rows > 2000
    assert_same_rows(features.rebuild_from_landed_files(spark, dirty_dir), expected)
