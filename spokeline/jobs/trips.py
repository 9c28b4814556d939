"""Ingest trip deliveries: unpack the archives, stage them as CSV, and upsert into the trip table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

from spokeline.execution import materialize, run_concurrently
from spokeline.functions.clock import month_range
from spokeline.operators.deliveries import get_latest_per_key
from spokeline.operators.grouping import aggregate
from spokeline.operators.key_filter import KeyFilter
from spokeline.operators.trips import (
    ARCHIVE_DELIVERY_COLUMNS,
    MONTHLY_DELIVERY_COLUMNS,
    TRIP_CHECKS,
    clean_trips,
    classify_ride_changes,
    validate_trips,
)
from spokeline.operators.validation import with_failure_reason
from spokeline.schemas import STAGED_TRIPS, TRIP_TABLE
from spokeline.sources.trip_archives import unpack_archives
from spokeline.storage.bundles import DeliveryBundles
from spokeline.storage.store import Store, compute_load_id


def get_archive_load_name(archives: DataFrame) -> str:
    """Return the load ID under which rejected rows from these archives are quarantined."""
    return compute_load_id(archives, "landed_at", "archive_id")


def read_archives(
    store: Store, archives: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Parse ``archives`` into typed records, quarantining skipped archives and unparseable timestamps."""
    unpacked, load_id = unpack_archives(archives), load_id or get_archive_load_name(
        archives
    )
    run_concurrently(
        store.spark,
        lambda: store.set_aside("archives", unpacked.skipped, load_id),
        lambda: store.set_aside("archive_times", unpacked.unreadable_times, load_id),
    )
    return unpacked.records


def stage_trips(store: Store, trips: DataFrame) -> None:
    """Write each delivery's cleaned rows to its source month's CSV output, overwriting only that delivery.

    A delivery is one archive if ``trips`` has an ``archive_id`` column, and one month otherwise.
    """
    if "archive_id" in trips.columns:
        DeliveryBundles(store, STAGED_TRIPS).write(
            clean_trips(trips, "archive_id"), trips.select("source_month", "archive_id")
        )
        return
    staged = store.staged(STAGED_TRIPS)
    valid_count_expr = (
        "count_if(start_station_id != '' AND end_station_id != '') AS usable"
    )
    empty_months = aggregate(trips, ["source_month"], valid_count_expr).filter(
        "usable = 0"
    )
    _, all_months_have_rows = run_concurrently(
        store.spark, lambda: staged.write(clean_trips(trips)), empty_months.isEmpty
    )
    if not all_months_have_rows:
        staged.clear(empty_months)


def merge_trips(
    store: Store,
    trips: DataFrame,
    delivery_columns: Sequence[str] = MONTHLY_DELIVERY_COLUMNS,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert any number of deliveries into the trip table in one pass, with the same result as merging in order.

    Each ride keeps the values of its latest delivery, whether incoming or already stored. Returns the accepted rows.
    """
    table = store.table(TRIP_TABLE)
    if not table.folder.has_data():
        return _run_initial_load(store, trips, delivery_columns, load_id)
    validated, delivery_count, _ = run_concurrently(
        store.spark,
        validate_trips(trips, delivery_columns).checkpointed,
        trips.select(*delivery_columns).distinct().count,
        table.create,
    )
    run_concurrently(
        store.spark,
        lambda: store.set_aside(
            "trips",
            validated.rejected(),
            load_id or compute_load_id(trips, *delivery_columns),
        ),
        lambda: table.upsert(
            validated.accepted(),
            newer_by=delivery_columns,
            is_unique=delivery_count == 1,
        ),
    )
    return validated.accepted()


def _run_initial_load(
    store: Store, trips: DataFrame, delivery_columns: Sequence[str], load_id: str | None
) -> DataFrame:
    """Run the first and largest load. Rides that appear only once skip deduplication, avoiding a shuffle."""
    table = store.table(TRIP_TABLE)
    key_columns = ["ride_id"]
    duplicate_filter, _ = run_concurrently(
        store.spark, lambda: KeyFilter.of_repeats(trips, key_columns), table.create
    )
    duplicates_df, unique_df = duplicate_filter.split(trips)
    validated, unique_df = validate_trips(
        duplicates_df, delivery_columns
    ).checkpointed(), with_failure_reason(unique_df, TRIP_CHECKS)
    valid_unique_df = unique_df.filter("reason IS NULL").select(
        validated.accepted().columns
    )
    rides = get_latest_per_key(
        validated.accepted(), key_columns, delivery_columns
    ).unionByName(valid_unique_df)

    def quarantine_rejected() -> None:
        rejected_df = validated.rejected().unionByName(
            unique_df.filter("reason IS NOT NULL")
        )
        store.set_aside(
            "trips", rejected_df, load_id or compute_load_id(trips, *delivery_columns)
        )

    run_concurrently(
        store.spark,
        quarantine_rejected,
        lambda: table.upsert(rides, delivery_columns, is_unique=True, is_balanced=True),
    )
    return validated.accepted().unionByName(valid_unique_df)


def ingest_archives(store: Store, archives: DataFrame, load_id: str) -> DataFrame:
    """Incrementally stage and merge ``archives``, and return their accepted records."""
    records = read_archives(store, archives, load_id)
    _, accepted_df = run_concurrently(
        store.spark,
        lambda: stage_trips(store, records),
        lambda: merge_trips(store, records, ARCHIVE_DELIVERY_COLUMNS, load_id),
    )
    return accepted_df


def ingest_trips(
    store: Store,
    archives: DataFrame,
    first_month: str | None = None,
    last_month: str | None = None,
) -> None:
    """Stage and merge all archives, or only a month or range of months. Load order and batching do not matter."""
    if first_month:
        months = month_range(first_month, last_month)
        archives = archives.filter(
            substring("file_name", 1, 6).isin(
                [month.replace("-", "") for month in months]
            )
        )
    ingest_archives(store, archives, get_archive_load_name(archives))


def apply_corrections(store: Store, archives: DataFrame) -> DataFrame:
    """Stage ``archives``, upsert them regardless of the stored version, and publish the outcome for each ride.

    The report is saved before the table changes, so rerunning the same archives reports the same outcomes.
    """
    load_id = get_archive_load_name(archives)
    records = read_archives(store, archives, load_id)
    validated = validate_trips(records, ARCHIVE_DELIVERY_COLUMNS).checkpointed()
    batch = materialize(
        get_latest_per_key(validated.accepted(), ["ride_id"], ARCHIVE_DELIVERY_COLUMNS)
    )
    table = store.table(TRIP_TABLE)
    table.create()
    outcomes, *_ = run_concurrently(
        store.spark,
        lambda: store.first_outcome(
            "trip_corrections",
            load_id,
            lambda: classify_ride_changes(table.read(), batch),
        ),
        lambda: store.set_aside("trips", validated.rejected(), load_id),
        lambda: stage_trips(store, records),
    )
    table.upsert(batch, is_unique=True)
    return store.publish("trip_corrections", outcomes)
