"""Trip request queries, from station lookup and validation to duration scoring."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.execution import materialize, run_concurrently
from spokeline.jobs import training
from spokeline.jobs.features import build_landed_features
from spokeline.jobs.scoring import RequestDesk, score_points, score_requests
from spokeline.operators import requests, stations
from spokeline.operators.datasets import split_by_year
from spokeline.operators.holidays import build_holiday_calendar
from spokeline.sources.landed import Landed
from spokeline.sources.weather import (
    forecast_hours,
    extract_forecast_coordinates,
    parse_forecasts,
)
from spokeline.storage.store import Store


def _validate_landed_requests(landing_zone: Landed) -> DataFrame:
    return requests.validate_requests(
        landing_zone["trip_requests"],
        stations.deduplicate_stations_by_name(landing_zone["stations"]),
    )


def _load_requests_and_forecasts(landing_zone: Landed) -> tuple[DataFrame, DataFrame]:
    requests_df = (
        landing_zone["trip_requests"]
        .select("request_id", *requests.FORECAST_KEYS)
        .distinct()
    )
    return requests_df, forecast_hours(
        parse_forecasts(landing_zone["weather_forecasts"])
    )


def _desk(store: Store, landing_zone: Landed) -> RequestDesk:
    holidays_df = build_holiday_calendar(landing_zone["holiday_rules"])
    return RequestDesk.prepare(
        store, landing_zone["stations"], landing_zone["weather_forecasts"], holidays_df
    )


def create_service_with_model(landing_zone: Landed) -> tuple[RequestDesk, str]:
    """Prepare a request service and train the final model in a new store. Return the service and model path."""
    store = Store.scratch(landing_zone.spark)
    train_df, _ = split_by_year(build_landed_features(landing_zone))
    service, _ = run_concurrently(
        landing_zone.spark,
        lambda: _desk(store, landing_zone),
        lambda: training.train(store, train_df),
    )
    return service, store.model_path(training.MODEL_NAME)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted station names that riders choose from, with one pair of coordinates per name."""
    return stations.station_directory(Landed(spark, data_dir)["stations"])


def validate_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and the coordinates resolved from its station names."""
    validated_df = _validate_landed_requests(Landed(spark, data_dir))
    return validated_df.select(
        "request_id", "status", "start_lat", "start_lon", "end_lat", "end_lon"
    )


def route_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labels, straight-line path and centre point needed to draw each valid request on a map."""
    return requests.build_route_geometry(
        requests.get_valid_requests(_validate_landed_requests(Landed(spark, data_dir)))
    )


def request_weather_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the forecast over the 24 hours up to each requested start time."""
    requests_df, forecasts_df = _load_requests_and_forecasts(Landed(spark, data_dir))
    return requests.attach_forecast_summary(requests_df, forecasts_df).drop(
        *requests.FORECAST_KEYS
    )


def request_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each request to the latest forecast hour at or before its start, with 24 hours of rain history."""
    requests_df, forecasts_df = _load_requests_and_forecasts(Landed(spark, data_dir))
    return requests.attach_forecast(requests_df, forecasts_df).drop(
        *requests.FORECAST_KEYS
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 19 model features for every valid request."""
    landing_zone = Landed(spark, data_dir)
    return _desk(Store.scratch(spark), landing_zone).features(
        landing_zone["trip_requests"]
    )


def score_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request with the saved final model, returning predicted minutes, distance and weather."""
    landing_zone = Landed(spark, data_dir)
    service, model_path = create_service_with_model(landing_zone)
    return score_requests(service, landing_zone["trip_requests"], model_path)


def score_between_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the seconds from each request's forecast coordinates to its end station, for a date in any year."""
    store = Store.scratch(spark)
    landing_zone = Landed(spark, data_dir)
    forecasts_df, (train_df, _) = landing_zone["weather_forecasts"], split_by_year(
        build_landed_features(landing_zone)
    )
    origins_df = extract_forecast_coordinates(forecasts_df).toDF(
        "forecast_id", "start_lat", "start_lon"
    )
    requests_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            _validate_landed_requests(landing_zone)
            .drop("start_lat", "start_lon")
            .join(origins_df, "forecast_id", "left")
        ),
        lambda: training.train(store, train_df),
    )
    predictions_df = score_points(
        store,
        requests_df,
        forecasts_df,
        landing_zone["holiday_rules"],
        store.model_path(training.MODEL_NAME),
    )
    feature_columns = (
        "is_holiday",
        "origin_h3_r8",
        "dest_h3_r8",
        "od_encoded",
        "euclidean_dist_m",
        "dist_ratio",
        "actual_temp",
    )
    return predictions_df.select("request_id", *feature_columns, "predicted_seconds")
