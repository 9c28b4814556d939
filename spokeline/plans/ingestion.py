"""Reading the landed inputs and loading them into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.jobs import holidays, scoring, stations, trips, weather
from spokeline.operators.stations import validate_stations, build_station_versions
from spokeline.operators.trips import build_load_audit
from spokeline.schemas import (
    DELIVERED_TRIP_SCHEMA,
    HOLIDAY_TABLE,
    STAGED_TRIPS,
    TRIP_SCHEMA,
    TRIP_TABLE,
    WEATHER_READING_SCHEMA,
    WEATHER_TABLE,
)
from spokeline.sources.landed import Landed
from spokeline.sources.stations import feed_stations, parse_station_feeds
from spokeline.sources.weather import forecast_hours, history_hours
from spokeline.storage.store import Store


def read_trip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every readable ZIP archive as one typed table, whatever each file's header."""
    records = trips.read_archives(
        Store.scratch(spark), Landed(spark, data_dir)["trip_archives"]
    )
    return records.select(
        "archive_id", "member_name", "source_month", *TRIP_SCHEMA.names
    )


def read_station_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stations listed in each JSON feed, one row per listing."""
    return stations.read_feeds(
        Store.scratch(spark), Landed(spark, data_dir)["station_feeds"]
    )


def read_weather_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly rows of every valid weather history document."""
    parsed = weather.read_history(
        Store.scratch(spark), Landed(spark, data_dir)["weather_archives"]
    )
    return history_hours(parsed).select(
        "fetch_id", "fetched_at", *WEATHER_READING_SCHEMA.names
    )


def read_weather_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly rows of every valid forecast."""
    return forecast_hours(
        scoring.read_forecasts(
            Store.scratch(spark), Landed(spark, data_dir)["weather_forecasts"]
        )
    )


def stage_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips as read back from one staged CSV output per source month."""
    store = Store.scratch(spark)
    trips.stage_trips(store, Landed(spark, data_dir)["trips"])
    return store.staged(STAGED_TRIPS).read()


def upsert_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table after merging every source month, so that later corrections replace earlier rows."""
    store = Store.scratch(spark)
    trips.merge_trips(store, Landed(spark, data_dir)["trips"])
    return store.table(TRIP_TABLE).read().select(DELIVERED_TRIP_SCHEMA.names)


def ingest_trip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table after unpacking, staging and merging all archives: one row per ride."""
    store = Store.scratch(spark)
    trips.ingest_trips(store, Landed(spark, data_dir)["trip_archives"])
    return store.table(TRIP_TABLE).read().select(DELIVERED_TRIP_SCHEMA.names)


def apply_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archives into a trip table filled from the monthly trips, and report each ride's outcome."""
    store = Store.scratch(spark)
    landed = Landed(spark, data_dir)
    trips.merge_trips(store, landed["trips"])
    return trips.apply_corrections(store, landed["trip_archives"])


def trip_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source month, how many delivered rows were dropped, repeated, in conflict, updates or inserts."""
    return build_load_audit(Landed(spark, data_dir)["trips"])


def refresh_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station table after applying all feeds to the known stations."""
    store = Store.scratch(spark)
    landed = Landed(spark, data_dir)
    stations.refresh_stations(store, landed["station_feeds"], landed["stations"])
    return stations.read_stored_stations(store)


def load_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station table after applying the CSV files delivered by hand to the known stations."""
    store = Store.scratch(spark)
    landed = Landed(spark, data_dir)
    stations.load_station_files(store, landed["station_files"], landed["stations"])
    return stations.read_stored_stations(store)


def station_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moves and renames that merging overwrites: one row per version of each station."""
    listed = feed_stations(
        parse_station_feeds(Landed(spark, data_dir)["station_feeds"])
    )
    return build_station_versions(validate_stations(listed).accepted())


def refresh_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather table after replacing each site's series by its newest valid document."""
    store = Store.scratch(spark)
    landed = Landed(spark, data_dir)
    weather.refresh_weather(store, landed["weather_archives"], landed["weather_hours"])
    return store.table(WEATHER_TABLE).read()


def refresh_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holiday table for 2025 and 2026, observed days included."""
    store = Store.scratch(spark)
    holidays.refresh_holidays(store, Landed(spark, data_dir)["holiday_rules"])
    return store.table(HOLIDAY_TABLE).read()
