"""Trip prediction requests: validation, route geometry, model features and output formatting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokeline.functions.clock import calendar_features
from spokeline.operators.features import (
    CELL_COLUMNS,
    locate_stations,
    with_distances,
    with_zone_pairs,
)
from spokeline.operators.holidays import flag_holidays
from spokeline.operators.stations import (
    SIDES,
    prefix_station_columns,
    deduplicate_stations_by_name,
)
from spokeline.operators.validation import all_not_null, with_failure_reason
from spokeline.operators.weather import (
    LOOKBACK_HOURS,
    attach_weather_as_of,
    attach_weather_window,
)
from spokeline.operators.zones import Grid, with_city_cells
from spokeline.schemas import (
    MODEL_FEATURES,
    POINT_REQUEST_SCHEMA,
    PREDICTION_COLUMN,
    REQUEST_SCHEMA,
)

FORECAST_KEYS = ("forecast_id", "selected_time")
REQUEST_CHECKS = {
    "missing_station": "start_station != '' AND end_station != ''",
    "same_station": "start_station != end_station",
    "unknown_station": all_not_null(["start_lat", "end_lat"]),
    "missing_time": "selected_time IS NOT NULL",
    "past_date": "date(selected_time) >= date(requested_at)",
}
POINT_CHECKS = {
    "missing_start": all_not_null(["start_lat", "start_lon"]),
    "missing_end": all_not_null(["end_lat", "end_lon"]),
    "not_a_position": " AND ".join(
        f"abs({side}_lat) <= 90 AND abs({side}_lon) <= 360" for side in SIDES
    ),
    "missing_time": "selected_time IS NOT NULL",
}


def validate_point_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate coordinate-based requests and add the first failed check in :data:`POINT_CHECKS` as ``reason``."""
    return with_failure_reason(
        requests.select(POINT_REQUEST_SCHEMA.names).distinct(), POINT_CHECKS
    )


def with_endpoint_cells(routes: DataFrame, grid: Grid = with_city_cells) -> DataFrame:
    """Add the start and end H3 cells of each route, computed directly from its coordinates."""
    for side in SIDES:
        with_cells_df = grid(
            routes.selectExpr("*", f"{side}_lat AS lat", f"{side}_lon AS lon")
        )
        routes = with_cells_df.selectExpr(
            *routes.columns,
            *(f"{cell_col} AS {side}_{cell_col}" for cell_col in CELL_COLUMNS),
        )
    return routes


def build_station_lookup(
    stations: DataFrame, grid: Grid = with_city_cells
) -> DataFrame:
    """Build a lookup table of coordinates and H3 cells, keyed by station name."""
    return locate_stations(deduplicate_stations_by_name(stations), grid, key="name")


def validate_requests(requests: DataFrame, station_lookup: DataFrame) -> DataFrame:
    """Deduplicate requests, join both stations from :func:`build_station_lookup` and add a ``status``.

    The status is ``ok`` or the first failed check in :data:`REQUEST_CHECKS`.
    """
    resolved_df = requests.distinct()
    for side in SIDES:
        resolved_df = resolved_df.join(
            prefix_station_columns(station_lookup, side, "name", f"{side}_station"),
            f"{side}_station",
            "left",
        )
    return with_failure_reason(resolved_df, REQUEST_CHECKS).selectExpr(
        "* EXCEPT (reason)", "coalesce(reason, 'ok') AS status"
    )


def get_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated_df.filter("status = 'ok'")


def get_invalid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their original columns and the ``reason``."""
    return validated_df.filter("status != 'ok'").selectExpr(
        *REQUEST_SCHEMA.names, "status AS reason"
    )


def build_route_geometry(routes: DataFrame) -> DataFrame:
    """Build the labels, straight ``[longitude, latitude]`` path and midpoint used to draw each route on a map."""
    return routes.selectExpr(
        "request_id",
        "concat('Start: ', start_station) AS start_label",
        "concat('End: ', end_station) AS end_label",
        "array(array(start_lon, start_lat), array(end_lon, end_lat)) AS path",
        "(start_lat + end_lat) / 2 AS mid_lat",
        "(start_lon + end_lon) / 2 AS mid_lon",
    )


def _with_shuffle_hint(forecast_hours: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark estimates size from the compressed source and could broadcast too many rows."""
    return forecast_hours.hint("merge")


def attach_forecast(
    requests: DataFrame, forecast_hours: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Add weather features from each request's forecast as of its planned start time."""
    return attach_weather_as_of(
        requests, _with_shuffle_hint(forecast_hours), *FORECAST_KEYS, lookback_hours
    )


def attach_forecast_summary(
    requests: DataFrame, forecast_hours: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Add a summary of each request's forecast over the lookback window ending at its planned start time."""
    return attach_weather_window(
        requests, _with_shuffle_hint(forecast_hours), *FORECAST_KEYS, lookback_hours
    )


def request_features(
    routes: DataFrame,
    forecast_hours: DataFrame,
    holidays: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Build the model features for each valid request, using the same expressions as training.

    Weather comes from the request's forecast. Requests without a usable forecast are kept with null weather.
    """
    with_forecast_df = attach_forecast(routes, forecast_hours, lookback_hours)
    flag_cols = {name: expr(f"{name} IS TRUE") for name in ("is_member", "is_ebike")}
    features_df = flag_holidays(
        with_forecast_df, holidays, "selected_time"
    ).withColumns(flag_cols | calendar_features("selected_time"))
    return with_zone_pairs(with_distances(features_df)).selectExpr(
        "request_id", *MODEL_FEATURES
    )


def answers(scored_df: DataFrame) -> DataFrame:
    """Format scored requests in minutes and kilometres. The log transform is inverted without bias correction."""
    return scored_df.selectExpr(
        "request_id",
        f"round(exp({PREDICTION_COLUMN}) / 60, 2) AS predicted_minutes",
        "round(euclidean_dist_m / 1000, 2) AS distance_km",
        "actual_temp",
        "precipitation_mm",
        "windspeed",
        "snowfall",
    )
