"""Per-site rain history, city-wide hourly weather, and point-in-time weather joins.

A series has at most one row per hour (under 9,000 a year), so window partition sizes are bounded regardless of
the number of trips or sites. Rain history uses row-based windows, so missing hours are not detected.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, xxhash64

from spokeline.execution import get_shuffle_partitions
from spokeline.functions.clock import to_epoch_hour
from spokeline.functions.labels import RAIN_THRESHOLD_MM, rain_flag
from spokeline.operators.grouping import aggregate
from spokeline.schemas import WEATHER_MEASURES

RECENT_RAIN_ROWS = 3
LOOKBACK_HOURS = 24
CITY_MEASURES = (*WEATHER_MEASURES, "precip_last_3h", "mins_since_rain")

_LATEST_MEASURES = ("precipitation_mm", "windspeed", "snowfall", "snow_depth")


def with_rain_history(
    readings: DataFrame, threshold_mm: float = RAIN_THRESHOLD_MM
) -> DataFrame:
    """Add three rain history columns, computed over each location's full time series.

    ``is_rainy`` flags rainy rows, ``precip_last_3h`` sums the three preceding rows, and ``mins_since_rain``
    adds 60 per row since the latest rainy row. It is 0 both during rain and before the first rainy row.
    """
    window = "PARTITION BY location ORDER BY datetime"
    rolling_sum = f"sum(precipitation_mm) OVER ({window} ROWS BETWEEN {RECENT_RAIN_ROWS} PRECEDING AND 1 PRECEDING)"
    last_rainy_row = (
        f"max(if(is_rainy, position, NULL)) OVER ({window} ROWS UNBOUNDED PRECEDING)"
    )
    numbered = readings.withColumns(
        {
            "is_rainy": rain_flag("precipitation_mm", threshold_mm),
            "position": expr(f"row_number() OVER ({window})"),
        }
    )
    return numbered.selectExpr(
        "* EXCEPT (position)",
        f"round(coalesce({rolling_sum}, 0D), 2) AS precip_last_3h",
        f"60D * coalesce(position - {last_rainy_row}, 0) AS mins_since_rain",
    )


def extend_rain_history(previous_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Apply :func:`with_rain_history` incrementally, given each series' last three computed rows in ``previous_df``."""
    window = "OVER (PARTITION BY location ORDER BY datetime ROWS UNBOUNDED PRECEDING)"
    seed_df = previous_df.selectExpr(*readings.columns, "mins_since_rain AS known_mins")
    history = with_rain_history(seed_df.unionByName(readings, allowMissingColumns=True))
    still_dry = f"first(known_mins) {window} > 0 AND NOT any(is_rainy) {window}"
    minutes = f"if({still_dry}, first(known_mins) {window} + 60 * (count(*) {window} - 1), mins_since_rain)"
    return (
        history.withColumn("mins_since_rain", expr(minutes))
        .filter("known_mins IS NULL")
        .drop("known_mins")
    )


def average_across_sites(weather: DataFrame) -> DataFrame:
    """Average each measure across sites per hour, ignoring nulls. ``is_raining`` uses the unrounded mean."""
    # Readings that cancel out leave a floating-point error whose sign depends on summation order.
    means = (
        f"if(abs(avg({name})) <= 1e-12, 0D, avg({name})) AS {name}"
        for name in CITY_MEASURES
    )
    return aggregate(weather, ["datetime"], *means).withColumn(
        "is_raining", rain_flag("precipitation_mm")
    )


def city_weather(readings: DataFrame) -> DataFrame:
    """Build city-wide hourly weather from raw readings. Rain history is computed per site and then averaged."""
    return average_across_sites(with_rain_history(readings))


def attach_weather_as_of(
    events: DataFrame,
    readings: DataFrame,
    series: str,
    time: str,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Add the seven weather features from the latest reading at or before each event's ``time``.

    Only readings in the event's ``series`` within ``lookback_hours`` are used, including for rain history.
    Events without a matching reading are kept, with null features.

    History is computed once per reading rather than per event. Each reading is then exploded into the hourly
    buckets in which it is the latest, so the as-of join runs as an equi-join without duplicating events. Events are
    salted to spread skewed hours across all tasks, and each reading is replicated only to the salts that need it.
    """
    lookback = f"INTERVAL {lookback_hours} HOURS"
    window = f"OVER (PARTITION BY {series} ORDER BY datetime)"
    lags = range(RECENT_RAIN_ROWS, 0, -1)
    numbered = readings.withColumns(
        {
            "is_rainy": rain_flag("precipitation_mm"),
            "position": expr(f"row_number() {window}"),
        }
    )
    history = numbered.selectExpr(
        f"{series} AS reading_series",
        "datetime AS read_at",
        f"least(lead(datetime) {window}, datetime + {lookback}) - INTERVAL 1 MICROSECOND AS latest_until",
        "temperature_2m AS actual_temp",
        *_LATEST_MEASURES,
        *(f"lag(datetime, {lag}) {window} AS read_at_{lag}" for lag in lags),
        *(f"lag(precipitation_mm, {lag}) {window} AS rain_{lag}" for lag in lags),
        f"max(if(is_rainy, datetime, NULL)) {window} AS rained_at",
        f"position - max(if(is_rainy, position, NULL)) {window} AS rows_since_rain",
    )
    bucketed = history.withColumn(
        "slot",
        explode(sequence(to_epoch_hour("read_at"), to_epoch_hour("latest_until"))),
    )
    salted = events.withColumn(
        "salt", pmod(xxhash64(*events.columns), lit(get_shuffle_partitions(events)))
    )
    join_keys = (
        salted.select(series, to_epoch_hour(time), "salt")
        .toDF("reading_series", "slot", "asked_salt")
        .distinct()
    )
    bucketed = bucketed.join(join_keys, ["reading_series", "slot"])
    is_latest = expr(
        f"{series} = reading_series AND salt = asked_salt AND {time} BETWEEN read_at AND latest_until"
    )

    rolling_sum = " + ".join(
        f"if(read_at_{lag} > {time} - {lookback}, coalesce(rain_{lag}, 0), 0)"
        for lag in lags
    )
    return salted.join(
        bucketed, is_latest & (to_epoch_hour(time) == col("slot")), "left"
    ).selectExpr(
        *events.columns,
        "actual_temp",
        *_LATEST_MEASURES,
        f"if(read_at IS NULL, NULL, {rolling_sum}) AS precip_last_3h",
        f"if(read_at IS NULL, NULL, if(rained_at > {time} - {lookback}, 60D * rows_since_rain, 0)) AS mins_since_rain",
    )


def attach_weather_window(
    events: DataFrame,
    readings: DataFrame,
    series: str,
    time: str,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Add aggregates of the readings in the ``lookback_hours`` up to each event's ``time``.

    Reading timestamps have minute precision, so events with the same series and minute share a window. Each
    window is aggregated once and is joined only to readings from the dates it overlaps.
    """
    window_start = f"closes - INTERVAL {lookback_hours} HOURS"
    window_end = f"timestampadd(MINUTE, hour({time}) * 60 + minute({time}), cast(date({time}) AS timestamp_ntz))"
    windowed = events.selectExpr("*", f"{window_end} AS closes")
    windows = windowed.select(series, "closes").distinct()
    window_readings = (
        windows.selectExpr(
            "*",
            f"explode(sequence(unix_date(date({window_start})), unix_date(date(closes)))) AS day",
        )
        .join(
            readings.selectExpr("*", "unix_date(date(datetime)) AS day"),
            [series, "day"],
        )
        .filter(f"datetime > {window_start} AND datetime <= closes")
    )
    summaries = aggregate(
        window_readings.withColumn("is_rainy", rain_flag("precipitation_mm")),
        [series, "closes"],
        "count(*) AS hours_found",
        "count_if(is_rainy) AS rainy_hours",
        "min(datetime) AS first_hour",
        "max(datetime) AS last_hour",
        "min(temperature_2m) AS min_temp",
        "max(temperature_2m) AS max_temp",
        "sum(precipitation_mm) AS total_precipitation_mm",
    )
    return (
        windowed.join(summaries, [series, "closes"], "left")
        .fillna(0, ["hours_found", "rainy_hours"])
        .drop("closes")
    )
