"""Queries for the per-trip feature table, its intermediate datasets, and the jobs that write it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spokeline.execution import materialize, run_concurrently
from spokeline.functions.clock import month_range
from spokeline.jobs import revisions
from spokeline.jobs.features import (
    quarantine_and_count_trips,
    backfill_features,
    builder_from_landed,
    summarize_features,
    replace_feature_months,
    list_source_months,
)
from spokeline.jobs.rebuild import rebuild
from spokeline.jobs.stations import refresh_stations, read_stored_stations
from spokeline.jobs.weather import refresh_weather
from spokeline.operators.features import (
    CELL_COLUMNS,
    FeatureBuilder,
    rebalance_scan,
    locate_stations,
    get_rejected_trips,
    compute_row_funnel,
    with_distances,
    with_rejection_reasons,
    with_time_features,
    with_zone_pairs,
)
from spokeline.operators.grouping import aggregate
from spokeline.operators.holidays import build_holiday_calendar
from spokeline.operators.stations import attach_positions_as_of, attach_stations
from spokeline.operators.trips import STATION_ID_COLUMNS
from spokeline.operators.weather import city_weather, with_rain_history
from spokeline.operators.world_zones import with_world_cells
from spokeline.operators.zones import Grid, with_city_cells
from spokeline.plans.ingestion import station_change_history
from spokeline.schemas import FEATURE_TABLE
from spokeline.sources.landed import Landed
from spokeline.storage.store import Store

FEATURE_INPUTS = ("trips", "stations", "weather_hours", "holiday_rules")
FIRST_MONTH, LAST_MONTH = "2025-01", "2026-03"


def _classify_trips(landing: Landed) -> DataFrame:
    return with_rejection_reasons(
        landing["trips"], landing["stations"], city_weather(landing["weather_hours"])
    )


def _populate_feature_table(store: Store, landing: Landed) -> FeatureBuilder:
    """Populate the feature table from the landing zone, and return the builder with its materialised lookups."""
    builder = builder_from_landed(landing).materialized()
    store.table(FEATURE_TABLE).overwrite(
        builder.features(rebalance_scan(landing["trips"])), is_balanced=True
    )
    return builder


def weather_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly precipitation per site, with a rain flag, the prior three-hour total, and minutes since rain."""
    readings = Landed(spark, data_dir)["weather_hours"]
    return with_rain_history(
        readings.select("location", "datetime", "precipitation_mm")
    )


def city_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one city-wide weather record per hour, averaged across sites."""
    return city_weather(Landed(spark, data_dir)["weather_hours"])


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered trip's log duration, rider flags and calendar features."""
    landing = Landed(spark, data_dir)
    return with_time_features(
        landing["trips"], build_holiday_calendar(landing["holiday_rules"])
    ).selectExpr(
        "ride_id",
        "started_at",
        "log_duration",
        "is_member",
        "is_ebike",
        "hour",
        "month",
        "is_weekend",
        "is_rush_hour",
        "is_holiday",
    )


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Euclidean and Manhattan distances of each trip between two known stations."""
    landing = Landed(spark, data_dir)
    return with_distances(
        attach_stations(landing["trips"], landing["stations"])
    ).selectExpr(
        "ride_id",
        "started_at",
        *STATION_ID_COLUMNS,
        "euclidean_dist_m",
        "manhattan_dist_m",
        "dist_ratio",
    )


def trip_distances_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's Euclidean distance, using station coordinates as of the trip's start time."""
    landing = Landed(spark, data_dir)
    joined = attach_positions_as_of(
        landing["trips"], landing["stations"], station_change_history(spark, data_dir)
    )
    version_columns = (
        "start_version_no AS start_version",
        "end_version_no AS end_version",
    )
    return with_distances(joined).selectExpr(
        "ride_id", "started_at", *version_columns, "euclidean_dist_m"
    )


def station_hex_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's district, neighbourhood and pickup zone on the city grid."""
    return with_city_cells(Landed(spark, data_dir)["stations"]).select(
        "short_name", *CELL_COLUMNS
    )


def trip_zone_pairs(
    spark: SparkSession, data_dir: str, grid: Grid = with_city_cells
) -> DataFrame:
    """Return each trip's origin and destination zones, their directed pairs, and the pair's numeric code."""
    landing = Landed(spark, data_dir)
    zone_pairs = with_zone_pairs(
        attach_stations(landing["trips"], locate_stations(landing["stations"], grid))
    )
    cell_columns = (
        f"{side}_h3_r{resolution}"
        for side in ("origin", "dest")
        for resolution in (9, 8, 7)
    )
    return zone_pairs.selectExpr(
        "ride_id", "started_at", *cell_columns, "od_pair_r9", "od_pair_r8", "od_encoded"
    )


def global_hex_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`trip_zone_pairs` with global H3 cell ids, as used by external data and other cities."""
    return trip_zone_pairs(spark, data_dir, with_world_cells)


def rejected_feature_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered trips excluded from the feature table, each with its first rejection reason."""
    return get_rejected_trips(_classify_trips(Landed(spark, data_dir)))


def feature_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips remaining after each stage of the feature pipeline, per source month."""
    return compute_row_funnel(_classify_trips(Landed(spark, data_dir)))


def build_trip_features(
    spark: SparkSession, data_dir: str, grid: Grid = with_city_cells
) -> DataFrame:
    """Build the 32 features for every valid trip. Rejected trips are quarantined and counted."""
    landing = Landed(spark, data_dir)
    landing.verify(*FEATURE_INPUTS)
    builder = builder_from_landed(landing, grid).materialized()
    trips = landing["trips"]
    quarantine_and_count_trips(Store.scratch(spark), builder, trips, load="landed")
    return builder.features(trips)


def global_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_trip_features` with zones, pairs and pair codes from the global H3 grid."""
    return build_trip_features(spark, data_dir, with_world_cells)


def backfill_feature_store(
    spark: SparkSession,
    data_dir: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Backfill the feature table for a range of months via staged CSV, and summarise each stored month."""
    store = Store.scratch(spark)
    landing = Landed(spark, data_dir)
    months = month_range(first_month, last_month)
    landing.verify(*FEATURE_INPUTS)
    backfill_features(
        store,
        builder_from_landed(landing),
        landing["trips"],
        months,
        check_lookups=False,
    )
    return summarize_features(store, months)


def replace_feature_month(
    spark: SparkSession, data_dir: str, month: str = "2026-02"
) -> DataFrame:
    """Recompute one month with refreshed stations and return the feature table. Other months are unchanged."""
    store = Store.scratch(spark)
    landing = Landed(spark, data_dir)
    builder, _ = run_concurrently(
        spark,
        lambda: _populate_feature_table(store, landing),
        lambda: refresh_stations(store, landing["station_feeds"], landing["stations"]),
    )
    refreshed_builder = replace(
        builder, stations=locate_stations(read_stored_stations(store))
    )
    replace_feature_months(store, refreshed_builder, landing["trips"], [month])
    features = store.table(FEATURE_TABLE).read()
    return features.select(
        "ride_id", "started_at", "log_duration", "od_pair_r9", "euclidean_dist_m"
    )


def update_features_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after two incremental updates: each month's earliest archive, then the rest."""
    store = Store.scratch(spark)
    landing = Landed(spark, data_dir)
    builder = _populate_feature_table(store, landing)
    archives = landing["trip_archives"]
    monthly_archives = archives.selectExpr("*", "substring(file_name, 1, 6) AS month")
    earliest_id_expr = "min(struct(landed_at, archive_id)).archive_id AS archive_id"
    earliest_archives = materialize(
        aggregate(monthly_archives, ["month"], earliest_id_expr)
    )
    for join_type in ("left_semi", "left_anti"):
        revisions.update_features(
            store, builder, archives.join(earliest_archives, "archive_id", join_type)
        )
    return store.table(FEATURE_TABLE).read()


def apply_weather_revision(
    spark: SparkSession,
    data_dir: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Apply revised weather to the feature table and report changes per month. Months missing a site are skipped."""
    store = Store.scratch(spark)
    landing = Landed(spark, data_dir)
    trips = landing["trips"]
    readings = landing["weather_hours"]
    builder, _ = run_concurrently(
        spark,
        lambda: _populate_feature_table(store, landing),
        lambda: refresh_weather(store, landing["weather_archives"], readings),
    )
    months = (
        month_range(first_month, last_month)
        if first_month
        else list_source_months(trips)
    )
    return revisions.apply_weather_revision(
        store, trips, builder.stations, builder.holidays, readings, months
    )


def rebuild_from_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five load jobs on the raw archives, feeds and weather documents, and return the feature table."""
    store = Store.scratch(spark)
    rebuild(store, Landed(spark, data_dir))
    return store.table(FEATURE_TABLE).read()
