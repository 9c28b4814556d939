"""Streaming queries that process all available data in a landed table and return their sink table."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.jobs.features import builder_from_landed
from spokeline.plans.requests import create_service_with_model
from spokeline.schemas import (
    RESPONSE_TABLE,
    DELIVERED_TRIP_SCHEMA,
    DEPARTURE_COUNT_TABLE,
    LIVE_FEATURE_TABLE,
    RAIN_HISTORY_TABLE,
    TRIP_TABLE,
)
from spokeline.sources.landed import Landed
from spokeline.storage.store import Store
from spokeline.streaming import requests, trips, weather


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest archives into the trip table as they land."""
    store = Store.scratch(spark)
    trips.stream_archives(
        store, Landed(spark, data_dir).stream("trip_archives")
    ).awaitTermination()
    return store.table(TRIP_TABLE).read().select(DELIVERED_TRIP_SCHEMA.names)


def stream_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each ride from a stream with duplicates and late corrections."""
    store = Store.scratch(spark)
    trips.stream_trip_rows(
        store, Landed(spark, data_dir).stream("trips")
    ).awaitTermination()
    return store.table(TRIP_TABLE).read().select(DELIVERED_TRIP_SCHEMA.names)


def stream_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the 32 feature columns for each valid trip as it arrives."""
    store = Store.scratch(spark)
    landing_zone = Landed(spark, data_dir)
    trips.stream_features(
        store, landing_zone.stream("trips"), builder_from_landed(landing_zone)
    ).awaitTermination()
    return store.table(LIVE_FEATURE_TABLE).read()


def stream_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and hour from a stream of trips, deduplicating rides."""
    store = Store.scratch(spark)
    trips.stream_departures(
        store, Landed(spark, data_dir).stream("trips")
    ).awaitTermination()
    return store.table(DEPARTURE_COUNT_TABLE).read()


def stream_weather_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each site's rain history from hourly readings that may arrive out of order."""
    store = Store.scratch(spark)
    weather.stream_rain_history(
        store, Landed(spark, data_dir).stream("weather_hours")
    ).awaitTermination()
    return store.table(RAIN_HISTORY_TABLE).read().drop("hour_no")


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of requests with the saved final model, predicting one duration per valid request."""
    landing_zone = Landed(spark, data_dir)
    service, model_path = create_service_with_model(landing_zone)
    requests.stream_responses(
        service, landing_zone.stream("trip_requests"), model_path
    ).awaitTermination()
    return service.store.table(RESPONSE_TABLE).read()
