"""Trip demand by time, location and weather. Trips are aggregated before joining weather and calendar data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spokeline.functions.clock import hour_bucket, to_epoch_hour, is_weekend
from spokeline.functions.labels import rider_flags
from spokeline.operators.grouping import aggregate
from spokeline.operators.holidays import flag_holidays
from spokeline.operators.trips import explode_trip_endpoints

# A whole number of weeks, so that a day is compared with the same weekday.
YOY_LAG_DAYS = 364


def zone_hourly_demand(
    trips: DataFrame, zones: DataFrame, city_weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Count departures and arrivals per zone for every hour with a weather record, including zero counts.

    ``zones`` maps each ``short_name`` to its ``zone``.
    """
    trip_counts = aggregate(
        explode_trip_endpoints(trips)
        .join(zones, "short_name")
        .withColumn("hour_no", to_epoch_hour("time")),
        ["zone", "hour_no"],
        "count_if(is_departure) AS departures",
        "count_if(NOT is_departure) AS arrivals",
    )
    hourly_weather = flag_holidays(city_weather, holidays, "datetime").withColumns(
        {
            "hour_no": to_epoch_hour("datetime"),
            "day_no": expr("unix_date(date(datetime))"),
        }
    )
    # Explode each zone over the weather date range, then join on the day to expand it to hours.
    day_range = city_weather.selectExpr(
        "sequence(unix_date(date(min(datetime))), unix_date(date(max(datetime))))"
    ).scalar()
    zone_days = (
        zones.select("zone")
        .distinct()
        .withColumn("days", day_range)
        .selectExpr("zone", "explode(days) AS day_no")
    )
    return (
        zone_days.join(hourly_weather, "day_no")
        .join(trip_counts, ["zone", "hour_no"], "left")
        .fillna(0, ["departures", "arrivals"])
        .select(
            "zone",
            "datetime",
            "departures",
            "arrivals",
            "temperature_2m",
            "precipitation_mm",
            "is_holiday",
        )
    )


def compute_daily_ridership(
    trips: DataFrame,
    city_weather: DataFrame,
    holidays: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return one row per date in the inclusive range, with a 7-day rolling mean, prior-year trips and weather."""
    date_spine = trips.sparkSession.range((end_date - start_date).days + 1).selectExpr(
        f"date '{start_date}' + int(id) AS trip_date"
    )
    daily_counts = aggregate(
        trips.withColumns(rider_flags()),
        [expr("date(started_at) AS trip_date")],
        "count(*) AS trips",
        "count_if(is_member) AS member_trips",
        "count_if(is_ebike) AS ebike_trips",
    )
    # Fan out each day's counts to that date and to the later dates whose rolling mean or year-over-year lag uses them.
    lagged_counts = date_spine.join(daily_counts, "trip_date", "left").fillna(0)
    lagged_counts = lagged_counts.selectExpr(
        "*", f"explode(array_append(sequence(0, 6), {YOY_LAG_DAYS})) AS days_ago"
    )
    trends = aggregate(
        lagged_counts.withColumn("trip_date", expr("trip_date + days_ago")).filter(
            f"trip_date <= date '{end_date}'"
        ),
        ["trip_date"],
        *(
            f"sum({name}) FILTER (WHERE days_ago = 0) AS {name}"
            for name in ("trips", "member_trips", "ebike_trips")
        ),
        "avg(trips) FILTER (WHERE days_ago < 7) AS trips_7d_mean",
        f"sum(trips) FILTER (WHERE days_ago = {YOY_LAG_DAYS}) AS trips_year_before",
    )
    daily_weather = aggregate(
        city_weather,
        [expr("date(datetime) AS trip_date")],
        "avg(temperature_2m) AS mean_temp",
        "sum(precipitation_mm) AS total_precipitation_mm",
    )
    holiday_types = holidays.selectExpr("date AS trip_date", "holiday_type").distinct()
    return trends.join(holiday_types, "trip_date", "left").join(
        daily_weather, "trip_date", "left"
    )


def compute_weather_effect(trips: DataFrame, city_weather: DataFrame) -> DataFrame:
    """Compare trips in snow, rain and after rain with a dry baseline for the same month, hour and day type."""
    trip_counts = aggregate(
        trips, [to_epoch_hour("started_at").alias("hour_no")], "count(*) AS trips"
    )
    weather_category = expr(
        "CASE WHEN snowfall > 0 THEN 'snow' WHEN is_raining THEN 'rain'"
        " WHEN precip_last_3h > 0 THEN 'after_rain' ELSE 'dry' END"
    )
    baseline_window = (
        "PARTITION BY year(datetime), month(datetime), hour(datetime), is_weekend"
    )
    hourly_demand = (
        city_weather.dropna(subset=["precipitation_mm", "snowfall"])
        .withColumns(
            {
                "weather": weather_category,
                "is_weekend": is_weekend("datetime"),
                "hour_no": to_epoch_hour("datetime"),
            }
        )
        .join(trip_counts, "hour_no", "left")
        .fillna(0, ["trips"])
        .selectExpr(
            "*",
            f"avg(if(weather = 'dry', trips, NULL)) OVER ({baseline_window}) AS expected",
        )
    )
    return aggregate(
        hourly_demand.filter("expected IS NOT NULL"),
        ["weather", "is_weekend"],
        "count(*) AS hours",
        "sum(trips) AS trips",
        "sum(expected) AS expected_trips",
        "try_divide(sum(trips), sum(expected)) AS demand_ratio",
    )


def summarize_rider_segments(features: DataFrame) -> DataFrame:
    """Summarize volume, duration and speed by rider type, bike type and time of day, labeling subtotals ``all``.

    Trips are pre-aggregated into the 16 finest-grained segments, so the cube expands those instead of every trip.
    """
    dimensions = {
        "rider": expr("if(is_member, 'member', 'other')"),
        "bike": expr("if(is_ebike, 'electric', 'other')"),
        "hour_bucket": hour_bucket("hour"),
    }
    segment_totals = aggregate(
        features.withColumns(dimensions),
        list(dimensions),
        "count(*) AS trips",
        "sum(exp(log_duration)) AS seconds",
        "sum(euclidean_dist_m) AS metres",
    )
    cube_totals = segment_totals.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in ("trips", "seconds", "metres"))
    )
    return cube_totals.selectExpr(
        *(f"coalesce({name}, 'all') AS {name}" for name in dimensions),
        "trips",
        "100D * trips / max(trips) OVER () AS pct_of_trips",
        "seconds / trips / 60 AS mean_minutes",
        "metres / 1000 AS total_km",
        "metres / 1000 / (seconds / 3600) AS speed_kmh",
    )
