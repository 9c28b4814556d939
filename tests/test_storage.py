import itertools

import pyarrow.parquet as pq
import pytest

from spokeline.errors import MissingInputError, SchemaError, UnfinishedMergeError
from spokeline.files import Location
from spokeline.functions.clock import month_range
from spokeline.schemas import (
    DELIVERED_TRIP_SCHEMA,
    STAGED_TRIPS,
    STATION_SCHEMA,
    STATION_TABLE,
    TRIP_SCHEMA,
    TRIP_TABLE,
)
from spokeline.storage import tables
from spokeline.storage.changes import ChangeLog
from spokeline.storage.store import Store
from spokeline.storage.tables import MONTH_COLUMN, Table
from tests.dirty_tables import EDGE_CASE_TEXTS
from tests.event_log import recording
from tests.support import BOM, assert_same_rows, make_dataframe, stopping, trip, values

JANUARY = "2025-01-10 08:00"
FEBRUARY = "2025-02-10 08:00"
MARCH = "2025-03-10 08:00"


@pytest.fixture
def trips(spark):
    return lambda *rows: make_dataframe(spark, rows, DELIVERED_TRIP_SCHEMA)


def files(folder, pattern="*.parquet"):
    return sorted(folder.rglob(pattern))


def test_create_registers_partitioned_catalog_table(spark, store):
    table = store.table(TRIP_TABLE)
    with pytest.raises(MissingInputError, match="ingest-trips"):
        table.read()
    table.create()
    table.create()
    assert [
        column.name
        for column in spark.catalog.listColumns(table.base_name)
        if column.isPartition
    ] == [MONTH_COLUMN]
    assert table.read().collect() == []


def test_files_are_clustered_and_readable_from_another_database(
    spark, store, trips, tmp_path
):
    bike_types = ["electric_bike", "classic_bike"] * 5
    store.table(TRIP_TABLE).upsert(
        trips(
            *(
                trip(str(n), rideable_type=bike_type)
                for n, bike_type in enumerate(bike_types)
            )
        )
    )
    (file,) = files(tmp_path / "store/tables/trips/month_label=2025-01")
    assert pq.ParquetFile(file).read()["rideable_type"].to_pylist() == sorted(
        bike_types
    )
    assert (
        Store(spark, store.root.path, "reopened").table(TRIP_TABLE).read().count() == 10
    )


def test_two_stores_cannot_share_a_table_name(spark, tmp_path):
    Store(spark, str(tmp_path / "one"), "contested").table(TRIP_TABLE).create()
    with pytest.raises(SchemaError, match="contested.trips already exists"):
        Store(spark, str(tmp_path / "other"), "contested").table(TRIP_TABLE).create()


def test_upsert_overwrites_with_nulls_inserts_new_keys_and_keeps_unmatched_rows(
    spark, store
):
    table = store.table(STATION_TABLE)
    table.upsert(
        make_dataframe(
            spark, [("1.10", "Old", 1.0, 1.0), ("2", "Stays", 2.0, 2.0)], STATION_SCHEMA
        )
    )
    for _ in range(2):
        table.upsert(
            make_dataframe(
                spark,
                [("1.10", None, 3.0, 3.0), *[("1.1", "New", 4.0, 4.0)] * 2],
                STATION_SCHEMA,
            )
        )
        stored_rows = values(table.read(), *STATION_SCHEMA.names)
        assert stored_rows == [
            ("1.1", "New", 4, 4),
            ("1.10", None, 3, 3),
            ("2", "Stays", 2, 2),
        ]


def test_upsert_moves_ride_between_partitions_without_rewriting_others(
    spark, store, trips, tmp_path
):
    table = store.table(TRIP_TABLE)
    march_partition = tmp_path / "store/tables/trips/month_label=2025-03"
    table.upsert(trips(trip("A", JANUARY), trip("B", FEBRUARY), trip("C", MARCH)))
    files_before = files(march_partition)
    table.upsert(trips(trip("A", FEBRUARY)))
    for _ in range(2):
        assert values(spark.table(table.name), "ride_id", "month(started_at)") == [
            ("A", 2),
            ("B", 2),
            ("C", 3),
        ]
        assert values(table.read(["2025-01", "2025-03"]), "ride_id") == ["C"]
        table.compact()
    assert files(march_partition) == files_before
    assert (
        files(tmp_path / "store/pending")
        == files(tmp_path / "store/tables/trips_changes")
        == []
    )


def test_sparse_upsert_writes_only_changed_rows_and_compaction_writes_each_partition_once(
    spark, store, trips
):
    table = store.table(TRIP_TABLE)
    start_times = [f"{month}-10 08:00" for month in month_range("2025-01", "2026-04")]
    table.upsert(
        trips(
            *(trip(f"{start} {n}", start) for start in start_times for n in range(100))
        )
    )
    with recording(spark) as merge_metrics:
        table.upsert(
            trips(
                *(
                    trip(f"{start} 0", start, member_casual="casual")
                    for start in start_times
                )
            )
        )
    assert (merge_metrics.rows_read(), merge_metrics.rows_written()) == (0, 16)
    assert table.read().filter("member_casual = 'casual'").count() == 16

    table.upsert(trips(*(trip(f"{start} 0", start) for start in start_times[2:])))
    with recording(spark) as compaction_metrics:
        table.compact()
    assert compaction_metrics.rows_written() == 2 * 100 + 2 * 16
    assert values(table.read().groupBy("member_casual").count(), "count") == [2, 1598]


def test_each_upsert_applies_its_own_precedence_rule(spark, store, trips):
    table = store.table(TRIP_TABLE)
    table.upsert(trips(trip("A", FEBRUARY), trip("B", FEBRUARY)))
    table.upsert(trips(trip("A", MARCH), trip("B", JANUARY)), newer_by=["source_month"])
    table.upsert(trips(trip("A", JANUARY)))
    reopened_df = Store.open(
        spark.newSession(), store.root.path, "with_changes"
    ).spark.table("with_changes.trips")
    assert values(reopened_df, "ride_id", "source_month") == [
        ("A", "2025-01"),
        ("B", "2025-02"),
    ]


def test_repeated_upsert_does_not_rewrite_files(store, trips, tmp_path):
    table = store.table(TRIP_TABLE)
    batch_df = trips(trip("A", JANUARY), trip("B", FEBRUARY))
    table.upsert(batch_df)
    files_before = files(tmp_path / "store/tables")
    table.upsert(batch_df)
    table.compact()
    assert files(tmp_path / "store/tables") == files_before


def test_older_record_does_not_overwrite_newer_record(store, trips):
    table = store.table(TRIP_TABLE)
    table.upsert(trips(trip("A", MARCH)), newer_by=["source_month"])
    table.upsert(
        trips(trip("A", JANUARY), trip("B", JANUARY), trip("B", FEBRUARY)),
        newer_by=["source_month"],
    )
    assert values(table.read(), "ride_id", "source_month") == [
        ("A", "2025-03"),
        ("B", "2025-02"),
    ]


def test_invalid_batches_raise_and_leave_table_unchanged(store, trips):
    table = store.table(TRIP_TABLE)
    table.upsert(trips(trip("A")))
    with pytest.raises(Exception, match="differing rows for the key B"):
        table.upsert(trips(trip("B", JANUARY), trip("B", MARCH)))
    with pytest.raises(Exception, match="trips.member_casual is required"):
        table.upsert(trips(trip("B", member_casual=None)))
    with pytest.raises(SchemaError, match="ride_id"):
        table.upsert(trips(trip("B")).drop("ride_id"))
    with pytest.raises(Exception, match="outside the months being replaced"):
        table.replace_months(trips(trip("B", JANUARY)), ["2025-02"])
    assert values(table.read(), "ride_id") == ["A"]


@pytest.mark.parametrize(
    "owner, step",
    [(Table, "_empty"), (ChangeLog, "clear"), (Location, "move_data_into")],
)
def test_interrupted_compaction_recovers_without_data_loss(store, trips, owner, step):
    table = store.table(TRIP_TABLE)
    table.upsert(trips(trip("A", JANUARY), trip("B", JANUARY)))
    table.upsert(trips(trip("A", FEBRUARY)))
    with stopping(owner, step, after=getattr(owner, step)):
        table.compact()
    with pytest.raises(UnfinishedMergeError):
        table.read()

    table.upsert(trips(trip("C", JANUARY)))
    table.create()
    assert values(table.read(), "ride_id", "month(started_at)") == [
        ("A", 2),
        ("B", 1),
        ("C", 1),
    ]


def test_interrupted_change_log_compaction_preserves_changes(
    spark, store, trips, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WAITING_BATCHES", 2)
    table = store.table(TRIP_TABLE)
    table.upsert(trips(trip("A"), trip("B")))
    table.upsert(trips(trip("A", MARCH), trip("C")), removed=trips(trip("B")))
    with stopping(ChangeLog, "clear", after=ChangeLog.clear):
        table.upsert(trips(trip("A", FEBRUARY)))
    table.upsert(trips(trip("C", MARCH)))
    assert values(spark.table(table.name), "ride_id", "month(started_at)") == [
        ("A", 2),
        ("C", 3),
    ]
    assert values(spark.table(table.base_name), "ride_id") == ["A", "B"]

    monkeypatch.setattr(tables, "MAX_WAITING_BYTES", 0)
    table.upsert(trips(trip("D")))
    assert values(spark.table(table.base_name), "ride_id") == ["A", "C", "D"]


def test_replace_months_clears_listed_partition_without_new_rows_and_preserves_others(
    store, trips
):
    table = store.table(TRIP_TABLE)
    table.overwrite(trips(trip("A", JANUARY), trip("B", FEBRUARY), trip("C", MARCH)))
    table.replace_months(
        trips(trip("D", JANUARY), trip("D", JANUARY)), ["2025-01", "2025-02"]
    )
    assert values(table.read(), "ride_id") == ["C", "D", "D"]
    table.overwrite(trips(trip("E", FEBRUARY)))
    assert values(table.read(), "ride_id") == ["E"]


def test_append_batch_is_idempotent_and_compacts_earlier_batches(
    store, trips, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WAITING_BATCHES", 2)
    table = store.table(TRIP_TABLE)
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.append_batch(trips(trip("A")), batch_id)
        assert (table.read(before_batch=batch_id).count(), table.read().count()) == (
            batch_id,
            batch_id + 1,
        )
    assert [
        folder.name for folder in files(tmp_path / "store/tables", "batch_id=*")
    ] == ["batch_id=4"]
    assert len(files(tmp_path / "store/tables/trips/month_label=2025-01")) == 2


def test_staged_csv_round_trips_exactly(store, trips):
    # Synthetic strings that incorrect CSV quoting, escaping or trimming options would alter.
    char_triples = map("".join, itertools.product(f'a ,"\\\r\n\t\0#{BOM}', repeat=3))
    texts = [*EDGE_CASE_TEXTS, *char_triples, None, '"', '""', "1975.10"]
    trips_df = trips(
        *(
            trip(
                text,
                "2025-03-09 02:30:00.123456",
                rideable_type=text,
                member_casual=text,
            )
            for text in texts
        )
    )
    store.staged(STAGED_TRIPS).write(trips_df)
    assert_same_rows(store.staged(STAGED_TRIPS).read(), trips_df)


def test_restaging_month_overwrites_only_that_partition(spark, store, trips, tmp_path):
    staged = store.staged(STAGED_TRIPS)
    staged.write(trips(trip("A", JANUARY), trip("B", FEBRUARY), trip("C", MARCH)))
    staged.write(trips(trip("D", JANUARY)))
    staged.clear(make_dataframe(spark, [("2025-03",)], "source_month string"))
    assert values(staged.read(), "ride_id") == ["B", "D"]
    assert values(staged.read(["2025-02", "2025-03"]), "ride_id", "source_month") == [
        ("B", "2025-02")
    ]
    headers = [
        file.read_text().splitlines()[0]
        for file in files(tmp_path / "store/staged", "part-*")
    ]
    assert headers == [",".join(TRIP_SCHEMA.names)] * 3
    with pytest.raises(MissingInputError, match="2025-04.*ingest-trips"):
        staged.read(["2025-04"])


def test_interrupted_staged_output_without_data_files_is_treated_as_missing(
    store, tmp_path
):
    (tmp_path / "store/staged/trips/_temporary").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="ingest-trips"):
        store.staged(STAGED_TRIPS).read()


def test_published_report_can_be_queried_by_name(spark, store):
    for size in (5, 3):
        store.publish(
            "numbers", spark.range(size).selectExpr("-id AS number"), "number"
        )
    assert [row.number for row in spark.sql("SELECT * FROM numbers").collect()] == [
        -2,
        -1,
        0,
    ]
    assert spark.newSession().table(f"{store.database}.numbers").count() == 3
    assert (
        Store.open(spark.newSession(), store.root.path, "later")
        .spark.table("later.numbers")
        .count()
        == 3
    )


def test_step_executes_once_per_run_id(store):
    executed_runs = []
    for run_id in ("monday", "monday", "tuesday", None, None):
        store.once(run_id, "step", lambda run_id=run_id: executed_runs.append(run_id))
    assert executed_runs == ["monday", "tuesday", None, None]
