"""Explicit schemas for all landed, staged and stored tables. Schema inference is never used."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
# All timestamps are local wall-clock times without a time zone.
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Station IDs look numeric but must be strings: 1990.10 and 1990.1 are different stations.
TRIP_SCHEMA = build_schema(
    ride_id=STRING,
    rideable_type=STRING,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    start_station_id=STRING,
    end_station_id=STRING,
    member_casual=STRING,
)
DELIVERED_TRIP_SCHEMA = build_schema(TRIP_SCHEMA, source_month=STRING)

STATION_SCHEMA = build_schema(short_name=STRING, name=STRING, lat=DOUBLE, lon=DOUBLE)

# Units, in order: degrees Celsius, degrees Celsius, mm, km/h, cm, m.
WEATHER_MEASURES = (
    "temperature_2m",
    "apparent_temp",
    "precipitation_mm",
    "windspeed",
    "snowfall",
    "snow_depth",
)
WEATHER_READING_SCHEMA = build_schema(
    datetime=TIMESTAMP_NTZ,
    location=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    **dict.fromkeys(WEATHER_MEASURES, DOUBLE),
)
WEATHER_SCHEMA = build_schema(
    WEATHER_READING_SCHEMA,
    is_rainy=BOOLEAN,
    precip_last_3h=DOUBLE,
    mins_since_rain=DOUBLE,
)

HOLIDAY_RULE_SCHEMA = build_schema(
    holiday_name=STRING,
    calendar=STRING,
    month_of_year=INT,
    day_of_month=INT,
    iso_weekday=INT,
)
HOLIDAY_SCHEMA = build_schema(date=DATE, name=STRING, year=LONG, holiday_type=STRING)

FEATURE_SCHEMA = build_schema(
    ride_id=STRING,
    log_duration=DOUBLE,
    rideable_type=STRING,
    is_member=BOOLEAN,
    is_ebike=BOOLEAN,
    started_at=TIMESTAMP_NTZ,
    hour=LONG,
    is_weekend=BOOLEAN,
    is_rush_hour=BOOLEAN,
    month=LONG,
    is_holiday=BOOLEAN,
    origin_h3_r9=STRING,
    origin_h3_r8=STRING,
    origin_h3_r7=STRING,
    dest_h3_r9=STRING,
    dest_h3_r8=STRING,
    dest_h3_r7=STRING,
    od_pair_r9=STRING,
    od_pair_r8=STRING,
    od_encoded=DOUBLE,
    euclidean_dist_m=DOUBLE,
    manhattan_dist_m=DOUBLE,
    dist_ratio=DOUBLE,
    actual_temp=DOUBLE,
    apparent_temp=DOUBLE,
    precipitation_mm=DOUBLE,
    is_raining=BOOLEAN,
    windspeed=DOUBLE,
    snowfall=DOUBLE,
    snow_depth=DOUBLE,
    precip_last_3h=DOUBLE,
    mins_since_rain=DOUBLE,
)

REQUEST_SCHEMA = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    start_station=STRING,
    end_station=STRING,
    selected_time=TIMESTAMP_NTZ,
    is_ebike=BOOLEAN,
    is_member=BOOLEAN,
    forecast_id=LONG,
)
POINT_REQUEST_SCHEMA = build_schema(
    request_id=LONG,
    **dict.fromkeys(("start_lat", "start_lon", "end_lat", "end_lon"), DOUBLE),
    selected_time=TIMESTAMP_NTZ,
    is_ebike=BOOLEAN,
    is_member=BOOLEAN,
    forecast_id=LONG,
)
RESPONSE_SCHEMA = build_schema(
    request_id=LONG,
    predicted_minutes=DOUBLE,
    distance_km=DOUBLE,
    actual_temp=DOUBLE,
    precipitation_mm=DOUBLE,
    windspeed=DOUBLE,
    snowfall=DOUBLE,
)

# The duration model's label, prediction column and 19 input features.
LABEL_COLUMN = "log_duration"
PREDICTION_COLUMN = "predicted_log_duration"
CATEGORICAL_FEATURES = ("origin_h3_r8", "dest_h3_r8")
WEATHER_FEATURES = (
    "actual_temp",
    "precipitation_mm",
    "windspeed",
    "snowfall",
    "snow_depth",
    "precip_last_3h",
    "mins_since_rain",
)
MODEL_FEATURES = (
    "is_member",
    "is_ebike",
    "hour",
    "month",
    "is_weekend",
    "is_rush_hour",
    "is_holiday",
    *CATEGORICAL_FEATURES,
    "od_encoded",
    "euclidean_dist_m",
    "dist_ratio",
    *WEATHER_FEATURES,
)


@dataclass(frozen=True)
class TableSpec:
    """Schema and physical layout of a stored table.

    Only the columns in ``optional`` are nullable. The table is partitioned by the month of
    ``partition_time`` and sorted by ``cluster_by`` within each file. ``key`` is the merge key.
    """

    name: str
    schema: StructType
    made_by: str
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    partition_time: str | None = None
    cluster_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class StagingSpec:
    """Schema and layout of a staged CSV dataset, partitioned by ``split_by``.

    With ``by_delivery``, each delivery's files are stored separately so they can be overwritten independently.
    With ``compress_by``, files are gzipped and sorted by those columns so that similar rows compress together.
    """

    name: str
    schema: StructType
    made_by: str
    split_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    by_delivery: bool = False
    compress_by: tuple[str, ...] = ()


# Rides loaded from an archive record their source, so that an older archive never overwrites a newer one.
TRIP_TABLE = TableSpec(
    "trips",
    build_schema(DELIVERED_TRIP_SCHEMA, landed_at=TIMESTAMP_NTZ, archive_id=LONG),
    made_by="ingest-trips",
    key=("ride_id",),
    optional=("landed_at", "archive_id"),
    partition_time="started_at",
    cluster_by=("rideable_type", "member_casual"),
)
STATION_DELIVERY_SCHEMA = build_schema(delivered_at=TIMESTAMP_NTZ, delivery_id=LONG)
STATION_TABLE = TableSpec(
    "stations",
    build_schema(STATION_SCHEMA, STATION_DELIVERY_SCHEMA),
    made_by="refresh-stations",
    key=("short_name",),
    optional=("name", *STATION_DELIVERY_SCHEMA.names),
)
WEATHER_TABLE = TableSpec(
    "weather",
    WEATHER_SCHEMA,
    made_by="refresh-weather",
    key=("location", "datetime"),
    partition_time="datetime",
    cluster_by=("location", "datetime"),
)
# Tracks the source document of each location's time series, so that an older document never overwrites it.
WEATHER_SOURCE_TABLE = TableSpec(
    "weather_sources",
    build_schema(location=STRING, fetched_at=TIMESTAMP_NTZ, fetch_id=LONG),
    made_by="refresh-weather",
    key=("location",),
)
HOLIDAY_TABLE = TableSpec(
    "holidays", HOLIDAY_SCHEMA, made_by="refresh-holidays", key=("date", "name")
)
# The merge key is not unique: a ride delivered twice has two rows, and a merge replaces both.
FEATURE_TABLE = TableSpec(
    "features",
    FEATURE_SCHEMA,
    made_by="backfill-features",
    key=("ride_id",),
    partition_time="started_at",
    cluster_by=("rideable_type", "is_member", "is_ebike"),
)

LIVE_FEATURE_TABLE = replace(
    FEATURE_TABLE, name="live_features", made_by="stream features"
)
STATION_HOUR_SCHEMA = build_schema(start_station_id=STRING, hour_start=TIMESTAMP_NTZ)
DEPARTURE_COUNT_TABLE = TableSpec(
    "departure_counts",
    build_schema(STATION_HOUR_SCHEMA, departures=LONG, ebike_departures=LONG),
    made_by="stream departures",
    key=tuple(STATION_HOUR_SCHEMA.names),
    partition_time="hour_start",
)
# Spark cannot prune Parquet row groups on TIMESTAMP_NTZ, so tables used for streaming lookbacks add an integer hour_no.
DEPARTURE_LOG_TABLE = TableSpec(
    "departure_log",
    build_schema(STATION_HOUR_SCHEMA, ride_id=STRING, is_ebike=BOOLEAN, hour_no=LONG),
    made_by="stream departures",
    partition_time="hour_start",
    cluster_by=("hour_start", "start_station_id"),
)
RAIN_READING_SCHEMA = build_schema(
    location=STRING, datetime=TIMESTAMP_NTZ, precipitation_mm=DOUBLE
)
RAIN_HISTORY_TABLE = TableSpec(
    "rain_history",
    build_schema(
        RAIN_READING_SCHEMA,
        is_rainy=BOOLEAN,
        precip_last_3h=DOUBLE,
        mins_since_rain=DOUBLE,
        hour_no=LONG,
    ),
    made_by="stream weather",
    key=("location", "datetime", "hour_no"),
    optional=("precipitation_mm",),
    partition_time="datetime",
    cluster_by=("datetime", "location"),
)
RESPONSE_TABLE = TableSpec(
    "answers",
    RESPONSE_SCHEMA,
    made_by="stream requests",
    key=("request_id",),
    optional=(
        "predicted_minutes",
        "actual_temp",
        "precipitation_mm",
        "windspeed",
        "snowfall",
    ),
)

TABLES = (
    TRIP_TABLE,
    STATION_TABLE,
    WEATHER_TABLE,
    WEATHER_SOURCE_TABLE,
    HOLIDAY_TABLE,
    FEATURE_TABLE,
    LIVE_FEATURE_TABLE,
    DEPARTURE_COUNT_TABLE,
    DEPARTURE_LOG_TABLE,
    RAIN_HISTORY_TABLE,
    RESPONSE_TABLE,
)

STAGED_TRIPS = StagingSpec(
    "trips",
    TRIP_SCHEMA,
    made_by="ingest-trips",
    split_by=("source_month",),
    by_delivery=True,
)
STAGED_STATIONS = StagingSpec(
    "stations", STATION_SCHEMA, made_by="refresh-stations", order_by=("short_name",)
)
STAGED_WEATHER = StagingSpec(
    "weather",
    WEATHER_SCHEMA,
    made_by="refresh-weather",
    split_by=("site", "month_label"),
    order_by=("datetime",),
)
STAGED_HOLIDAYS = StagingSpec(
    "holidays", HOLIDAY_SCHEMA, made_by="refresh-holidays", order_by=("date", "name")
)
STAGED_FEATURES = StagingSpec(
    "features",
    FEATURE_SCHEMA,
    made_by="backfill-features",
    split_by=("month_label",),
    compress_by=("started_at",),
)
