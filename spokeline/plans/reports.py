"""Reports on data quality, demand, routes, the fleet and the station network."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import data_quality, demand, estimates, fleet, network, routes
from spokeline.jobs.features import build_landed_features
from spokeline.learning.demand_forecast import forecast_departures
from spokeline.learning.station_clusters import cluster_stations, build_usage_profiles
from spokeline.operators.holidays import build_holiday_calendar
from spokeline.operators.trips import get_latest_rides
from spokeline.operators.weather import city_weather
from spokeline.operators.zones import with_city_cells
from spokeline.sources.landed import Landed
from spokeline.sources.weather import forecast_hours, parse_forecasts

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2026, 3, 31)


def unknown_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station IDs used by trips but missing from the station table, each with its most likely match."""
    landing_zone = Landed(spark, data_dir)
    return data_quality.find_unknown_stations(
        landing_zone["trips"], landing_zone["stations"]
    )


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly city temperature series and count the trips that start in each."""
    landing_zone = Landed(spark, data_dir)
    return data_quality.find_weather_gaps(
        landing_zone["weather_hours"], landing_zone["trips"]
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecasts used in scoring with the observed weather used in training, by lead time in days."""
    landing_zone = Landed(spark, data_dir)
    forecasts_df = forecast_hours(parse_forecasts(landing_zone["weather_forecasts"]))
    return data_quality.compute_forecast_errors(
        forecasts_df, city_weather(landing_zone["weather_hours"])
    )


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per district and hour, including zero-trip hours, with weather and holidays."""
    landing_zone = Landed(spark, data_dir)
    return demand.zone_hourly_demand(
        landing_zone["trips"],
        with_city_cells(landing_zone["stations"]).selectExpr(
            "short_name", "cell_r7 AS zone"
        ),
        city_weather(landing_zone["weather_hours"]),
        build_holiday_calendar(landing_zone["holiday_rules"]),
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly departures per district for the test year from calendar and weather features."""
    return forecast_departures(zone_hourly_demand(spark, data_dir))


def daily_ridership(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count daily trips, with weather, holidays, a seven-day moving average and the same weekday a year earlier."""
    landing_zone = Landed(spark, data_dir)
    weather_df = city_weather(landing_zone["weather_hours"])
    holidays_df = build_holiday_calendar(landing_zone["holiday_rules"])
    return demand.compute_daily_ridership(
        landing_zone["trips"], weather_df, holidays_df, first, last
    )


def weather_effect_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much snow, rain and wet streets reduce demand relative to comparable dry hours."""
    landing_zone = Landed(spark, data_dir)
    return demand.compute_weather_effect(
        landing_zone["trips"], city_weather(landing_zone["weather_hours"])
    )


def rider_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip volume, duration and speed by rider type, bike type and time of day, with all subtotals."""
    return demand.summarize_rider_segments(
        build_landed_features(Landed(spark, data_dir))
    )


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of trips between neighbourhoods, with travel times and reverse flows."""
    return routes.compute_zone_flows(build_landed_features(Landed(spark, data_dir)))


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per month, separately for members and non-members."""
    landing_zone = Landed(spark, data_dir)
    return routes.get_top_routes(landing_zone["trips"], landing_zone["stations"])


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides more than three times slower or faster than is typical for their route."""
    return routes.find_duration_outliers(
        get_latest_rides(Landed(spark, data_dir)["trips"])
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.1% of all trips."""
    return routes.find_frequent_routes(Landed(spark, data_dir)["trips"])


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles for each start station."""
    return estimates.estimate_duration_quantiles(Landed(spark, data_dir)["trips"])


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct routes."""
    return estimates.estimate_distinct_routes(Landed(spark, data_dir)["trips"])


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's net bike flow over each day, for planning rebalancing."""
    landing_zone = Landed(spark, data_dir)
    return fleet.compute_station_balances(
        landing_zone["trips"], landing_zone["stations"]
    )


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides per day and when it occurred."""
    return fleet.compute_peak_concurrent_rides(
        get_latest_rides(Landed(spark, data_dir)["trips"])
    )


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank over the graph of observed trips."""
    landing_zone = Landed(spark, data_dir)
    return network.compute_pagerank(landing_zone["trips"], landing_zone["stations"])


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service areas, the connected components of the trip graph."""
    landing_zone = Landed(spark, data_dir)
    return network.find_service_areas(landing_zone["trips"], landing_zone["stations"])


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest station to every other station over observed routes."""
    landing_zone = Landed(spark, data_dir)
    return network.compute_shortest_times_from_hub(
        landing_zone["trips"], landing_zone["stations"]
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups by their departure time profiles."""
    landing_zone = Landed(spark, data_dir)
    return cluster_stations(
        build_usage_profiles(landing_zone["trips"], landing_zone["stations"])
    )
