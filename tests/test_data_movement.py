"""Tests for the shuffle and write volume of load jobs, using synthetic trips."""

import gzip

import pytest

from spokeline import schemas
from spokeline.jobs import features as feature_jobs
from spokeline.jobs.trips import merge_trips
from spokeline.operators import features, key_filter
from spokeline.operators.trips import classify_ride_changes
from spokeline.storage import tables
from tests.event_log import recording
from tests.support import assert_same_rows, make_feature_builder

RIDE_COUNT = 30_000


@pytest.fixture
def trips(spark):
    return spark.range(0, RIDE_COUNT, numPartitions=2).selectExpr(
        "left(md5(string(id)), 16) AS ride_id",
        "if(id % 5 = 0, 'electric_bike', 'classic_bike') AS rideable_type",
        "make_timestamp_ntz(2025, 1 + id % 3, 10, 8, id % 59, pmod(hash(id), 59999) / 1000) AS started_at",
        "timestampadd(MILLISECOND, pmod(hash(id, 1), 3000000), started_at) AS ended_at",
        "'1.10' AS start_station_id",
        "'2.20' AS end_station_id",
        "'member' AS member_casual",
        "concat('2025-0', 1 + id % 3) AS source_month",
    )


def measure_shuffle_bytes(df) -> int:
    with recording(df.sparkSession) as metrics:
        df.repartition("ride_id").write.format("noop").mode("overwrite").save()
    return metrics.bytes_shuffled()


def test_large_compaction_does_not_shuffle_unchanged_rows(
    spark, store, trips, configure, monkeypatch
):
    table = store.table(schemas.FEATURE_TABLE)
    builder = make_feature_builder(spark).materialized()
    is_changed = "ride_id LIKE '0%' AND source_month < '2025-03'"
    updated = trips.filter(f"{is_changed} AND ride_id >= '04'").replace(
        "member", "casual", "member_casual"
    )
    table.overwrite(builder.features(trips.union(trips.filter("ride_id LIKE '_7%'"))))
    expected = (
        table.read()
        .filter("ride_id NOT LIKE '0%' OR month = 3")
        .union(builder.features(updated))
        .toArrow()
    )
    full_shuffle_bytes = measure_shuffle_bytes(table.read())
    march_files = set((table.folder / "month_label=2025-03").children())
    table.upsert(
        builder.features(updated),
        removed=trips.filter(f"{is_changed} AND ride_id < '04'"),
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "MAX_WAITING_BYTES", 0)
    # Shrink the key filter so that unchanged rows pass as false positives, as they do with many millions of keys.
    monkeypatch.setattr(key_filter, "MAX_WORDS", 128)
    with recording(spark) as metrics:
        table.compact()
    assert metrics.bytes_shuffled() < full_shuffle_bytes
    assert_same_rows(table.read(), expected)
    assert set((table.folder / "month_label=2025-03").children()) == march_files


def test_rebalance_scan_preserves_rows_without_shuffle(spark, trips, monkeypatch):
    monkeypatch.setattr(features, "MAX_TRIPS_PER_TASK", RIDE_COUNT // 6)
    trips = trips.selectExpr(
        "ride_id", "if(ride_id < '1', NULL, started_at) AS started_at"
    )
    rebalanced = features.rebalance_scan(trips)
    with recording(spark) as metrics:
        assert_same_rows(rebalanced, trips)
    assert (rebalanced.rdd.getNumPartitions(), metrics.bytes_shuffled()) == (6, 0)


def test_large_noop_upsert_does_not_rewrite_files(store, trips, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_WAITING_BYTES", 0)
    table = store.table(schemas.TRIP_TABLE)
    table.upsert(trips)
    files_before = sorted((tmp_path / "store/tables").rglob("*.parquet"))
    table.upsert(trips, newer_by=["source_month"])
    assert sorted((tmp_path / "store/tables").rglob("*.parquet")) == files_before


def test_month_overwrite_stages_gzipped_csv_without_shuffling_features(
    spark, store, trips, tmp_path
):
    builder = make_feature_builder(spark).materialized()
    months = ["2025-01", "2025-02", "2025-03", "2025-04"]
    with recording(spark) as metrics:
        feature_jobs.replace_feature_months(store, builder, trips, months)
    assert metrics.bytes_shuffled() < 0.1 * measure_shuffle_bytes(trips)
    assert_same_rows(store.table(schemas.FEATURE_TABLE).read(), builder.features(trips))
    csv_texts = [
        gzip.decompress(file.read_bytes()).decode()
        for file in (tmp_path / "store/staged").rglob("*.csv.gz")
    ]
    assert {text.partition("\n")[0] for text in csv_texts} == {
        ",".join(schemas.FEATURE_SCHEMA.names)
    }
    assert sum(text.count("\n") - 1 for text in csv_texts) == RIDE_COUNT


def test_monthly_summary_shuffles_mostly_ride_ids(spark, store, trips):
    store.table(schemas.FEATURE_TABLE).overwrite(
        make_feature_builder(spark).features(trips)
    )
    with recording(spark) as metrics:
        summary = feature_jobs.summarize_features(
            store, ["2025-01", "2025-02", "2025-03"]
        ).collect()
    assert [(month.feature_rows, month.rides) for month in summary] == [
        (RIDE_COUNT // 3, RIDE_COUNT // 3)
    ] * 3
    assert metrics.bytes_shuffled() < 1.2 * measure_shuffle_bytes(
        trips.select("source_month", "ride_id")
    )


def test_trip_merge_and_change_detection_shuffle_only_affected_rides(
    spark, store, trips, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicates = trips.filter("ride_id LIKE '00%'")
    with recording(spark) as metrics:
        merge_trips(store, trips.union(duplicates))
        stored = store.table(schemas.TRIP_TABLE).read()
        outcomes = classify_ride_changes(
            stored, duplicates.replace("member", "casual", "member_casual")
        ).collect()
    assert [row.outcome for row in outcomes] == ["updated"] * duplicates.count()
    assert metrics.bytes_shuffled() < 0.6 * measure_shuffle_bytes(trips)
    assert_same_rows(stored.select(trips.columns), trips)
