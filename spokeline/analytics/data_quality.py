"""Data quality checks for input issues that silently drop feature rows or reduce accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokeline.functions.clock import from_epoch_hour, to_epoch_hour
from spokeline.functions.labels import rain_flag
from spokeline.operators.grouping import aggregate, with_prefix_sums
from spokeline.operators.trips import explode_trip_endpoints

_NUMERIC_ID_PATTERN = r"\A *[0-9]{1,9}(\.[0-9]{1,9})? *\z"
_HOURS_PER_BAND = 1000


def _with_numeric_id(df: DataFrame) -> DataFrame:
    numeric_id_expr = f"if(short_name RLIKE r'{_NUMERIC_ID_PATTERN}', try_cast(short_name AS decimal(18, 9)), NULL)"
    return df.withColumn("value", expr(numeric_id_expr))


def find_unknown_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return station IDs that appear in trips but not in the stations table.

    An ID parsed as a number upstream loses its leading or trailing zeros, so if exactly one station has the
    same numeric value, it is returned as ``likely_station``.
    """
    monthly_counts = aggregate(
        explode_trip_endpoints(trips, "source_month").filter("short_name IS NOT NULL"),
        ["short_name", "source_month"],
        "count_if(is_departure) AS starts",
        "count_if(NOT is_departure) AS ends",
    )
    unknown_stations = aggregate(
        monthly_counts.join(stations, "short_name", "left_anti"),
        ["short_name"],
        "sum(starts) AS starts",
        "sum(ends) AS ends",
        "min(source_month) AS first_month",
        "max(source_month) AS last_month",
    )
    unique_match_expr = "if(count(*) = 1, min(short_name), NULL) AS likely_station"
    numeric_id_lookup = aggregate(
        _with_numeric_id(stations), ["value"], unique_match_expr
    )
    matched = _with_numeric_id(unknown_stations).join(
        numeric_id_lookup, "value", "left"
    )
    return matched.drop("value").withColumnRenamed("short_name", "station_id")


def find_weather_gaps(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each run of consecutive hours with no temperature at any site, and the number of trips starting in it."""
    reading_counts = aggregate(
        readings,
        [to_epoch_hour("datetime").alias("hour_no")],
        "count(temperature_2m) AS temperatures",
    )
    hour_spine = (
        reading_counts.selectExpr(
            "min(hour_no) AS first_hour", "max(hour_no) AS last_hour"
        )
        .selectExpr(
            "last_hour",
            f"explode(sequence(first_hour, last_hour, {_HOURS_PER_BAND})) AS band",
        )
        .selectExpr(
            "band",
            f"explode(sequence(band, least(band + {_HOURS_PER_BAND - 1}, last_hour))) AS hour_no",
        )
    )
    coverage = hour_spine.join(reading_counts, "hour_no", "left").selectExpr(
        "*", "int((temperatures > 0) IS TRUE) AS covered"
    )
    # Gaps and islands: all hours in a gap share the same count of preceding covered hours.
    uncovered_hours = with_prefix_sums(
        coverage, [], ["band", "hour_no"], "covered"
    ).filter("covered = 0")
    trip_counts = aggregate(
        trips, [to_epoch_hour("started_at").alias("hour_no")], "count(*) AS trips"
    )
    gaps = aggregate(
        uncovered_hours.join(trip_counts, "hour_no", "left"),
        ["covered_before"],
        "min(hour_no) AS first_hour",
        "count(*) AS gap_hours",
        "count_if(temperatures IS NULL) AS absent_hours",
        "coalesce(sum(trips), 0) AS trips",
    )
    bounds = {
        "gap_start": from_epoch_hour("first_hour"),
        "gap_end": from_epoch_hour("first_hour + gap_hours"),
    }
    return gaps.withColumns(bounds).select(
        *bounds, "gap_hours", "absent_hours", "trips"
    )


def compute_forecast_errors(
    forecast_hours: DataFrame, city_weather: DataFrame
) -> DataFrame:
    """Compute temperature and rain forecast errors against observations, grouped by lead time in days."""
    required_cols = ["temperature_2m", "precipitation_mm"]
    forecasts = forecast_hours.filter("datetime >= fetched_at").dropna(
        subset=required_cols
    )
    observations = city_weather.dropna(subset=required_cols).selectExpr(
        "datetime", "temperature_2m AS observed_temp", "is_raining"
    )
    return aggregate(
        forecasts.withColumn("says_rain", rain_flag("precipitation_mm")).join(
            observations, "datetime"
        ),
        [expr("bigint(datediff(date(datetime), date(fetched_at))) AS lead_days")],
        "count(*) AS hours",
        "avg(temperature_2m - observed_temp) AS temp_bias",
        "avg(abs(temperature_2m - observed_temp)) AS temp_mae",
        "count_if(says_rain AND is_raining) AS rain_hits",
        "count_if(NOT says_rain AND is_raining) AS rain_misses",
        "count_if(says_rain AND NOT is_raining) AS false_alarms",
    )
