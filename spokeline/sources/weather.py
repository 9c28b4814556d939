"""Parse weather documents, which hold one parallel array per measure, into hourly rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from spokeline.sources.documents import STRICT_JSON_OPTIONS, parse_documents

# Maps each array in a history document to its output column.
HISTORY_ARRAYS = {
    "temperature_2m": "temperature_2m",
    "apparent_temperature": "apparent_temp",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "windspeed",
    "snowfall": "snowfall",
    "snow_depth": "snow_depth",
}
FORECAST_ARRAYS = {
    name: column for name, column in HISTORY_ARRAYS.items() if column != "apparent_temp"
}

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def _build_hourly_schema(arrays: Mapping[str, str]) -> str:
    return f"hourly STRUCT<time ARRAY<STRING>, {', '.join(f'{name} ARRAY<DOUBLE>' for name in arrays)}>"


def _build_hourly_checks(arrays: Mapping[str, str]) -> dict[str, str]:
    time_field = "document.hourly.time"
    return {
        "no hourly times": f"size({time_field}) > 0",
        # arrays_zip pads shorter arrays with nulls, which would produce hourly rows with no readings.
        "an array is absent or of another length": " AND ".join(
            f"size(document.hourly.{name}) = size({time_field})" for name in arrays
        ),
        "an unreadable time": (
            f"forall({time_field}, t -> t RLIKE r'{_TIME_PATTERN}' AND try_cast(t AS timestamp_ntz) IS NOT NULL)"
        ),
        "a repeated time": f"size(array_distinct({time_field})) = size({time_field})",
    }


def _explode_hourly_rows(valid_df: DataFrame, arrays: Mapping[str, str]) -> DataFrame:
    array_fields = ", ".join(f"hourly.{name}" for name in ("time", *arrays))
    passthrough_columns = [name for name in valid_df.columns if name != "hourly"]
    return valid_df.selectExpr(
        *passthrough_columns, f"inline(arrays_zip({array_fields}))"
    ).selectExpr(
        *passthrough_columns,
        "cast(time AS timestamp_ntz) AS datetime",
        *(f"{name} AS {column}" for name, column in arrays.items()),
    )


def parse_weather_history(fetches: DataFrame) -> DataFrame:
    """Parse and validate history documents. Each needs a location name, coordinates and seven equal-length arrays."""
    location_check = " AND ".join(
        f"document.location.{field} IS NOT NULL" for field in ("name", "lat", "lon")
    )
    return parse_documents(
        fetches,
        f"location STRUCT<name STRING, lat DOUBLE, lon DOUBLE>, {_build_hourly_schema(HISTORY_ARRAYS)}",
        {**_build_hourly_checks(HISTORY_ARRAYS), "no location": location_check},
    )


def extract_history_locations(parsed: DataFrame) -> DataFrame:
    """Return the ``location`` of each valid history document."""
    return parsed.filter("reason IS NULL").selectExpr(
        "document.location.name AS location", "fetched_at", "fetch_id"
    )


def history_hours(parsed: DataFrame) -> DataFrame:
    """Explode each valid history document into one row per hour."""
    valid_df = parsed.filter("reason IS NULL").selectExpr(
        "fetch_id",
        "fetched_at",
        "document.location.name AS location",
        "document.location.lat",
        "document.location.lon",
        "document.hourly",
    )
    return _explode_hourly_rows(valid_df, HISTORY_ARRAYS)


def parse_forecasts(fetches: DataFrame) -> DataFrame:
    """Parse and validate forecast documents. Each needs six equal-length arrays."""
    return parse_documents(
        fetches,
        _build_hourly_schema(FORECAST_ARRAYS),
        _build_hourly_checks(FORECAST_ARRAYS),
    )


def forecast_hours(parsed: DataFrame) -> DataFrame:
    """Explode each valid forecast into one row per hour."""
    valid_df = parsed.filter("reason IS NULL").selectExpr(
        "forecast_id", "fetched_at", "document.hourly"
    )
    return _explode_hourly_rows(valid_df, FORECAST_ARRAYS)


def extract_forecast_coordinates(fetches: DataFrame) -> DataFrame:
    """Return the ``latitude`` and ``longitude`` of each valid forecast. Non-numeric values become null."""
    point = from_json("body", "latitude DOUBLE, longitude DOUBLE", STRICT_JSON_OPTIONS)
    return (
        parse_forecasts(fetches.withColumn("point", point))
        .filter("reason IS NULL")
        .select("forecast_id", "point.*")
    )
