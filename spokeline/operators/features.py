"""Build the per-trip feature table with one scan of the trips, four lookup joins and a projection.

Zones are computed per station and weather per hour before the joins, so trips are never shuffled as long as
the lookup tables are small enough to broadcast.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from spokeline.execution import materialize, run_concurrently
from spokeline.functions.clock import (
    calendar_features,
    to_epoch_hour,
    truncate_to_hour,
    log_duration,
)
from spokeline.functions.geo import (
    dist_ratio,
    haversine_m,
    manhattan_m,
    od_encoded,
    od_pair,
)
from spokeline.functions.labels import rider_flags
from spokeline.operators.deliveries import union_batches
from spokeline.operators.grouping import aggregate
from spokeline.operators.holidays import flag_holidays
from spokeline.operators.stations import attach_stations
from spokeline.operators.trips import STATION_ID_COLUMNS
from spokeline.operators.validation import all_not_null, with_failure_reason
from spokeline.operators.weather import CITY_MEASURES
from spokeline.operators.zones import CELL_EDGES_M, Grid, with_city_cells
from spokeline.schemas import DELIVERED_TRIP_SCHEMA, FEATURE_SCHEMA

CELL_COLUMNS = tuple(f"cell_r{resolution}" for resolution in CELL_EDGES_M)
# The minimum avoids small files; above the maximum, sorting a task's features takes over 450 MB.
MIN_TRIPS_PER_TASK = 50_000
MAX_TRIPS_PER_TASK = 1_000_000


def locate_stations(
    stations: DataFrame, grid: Grid = with_city_cells, key: str = "short_name"
) -> DataFrame:
    """Return the key, coordinates and H3 cells of each station with coordinates, reusing existing cell columns."""
    located_df = stations.filter(all_not_null(["lat", "lon"]))
    with_cells_df = (
        located_df if set(CELL_COLUMNS) <= set(located_df.columns) else grid(located_df)
    )
    return with_cells_df.selectExpr(key, "lat", "lon", *CELL_COLUMNS)


def rebalance_scan(trips: DataFrame) -> DataFrame:
    """Split a scan of stored trips, without a shuffle, into tasks small enough to sort their features in memory.

    Features are three times the size of trips, so several tasks read each split and each keeps one hash bucket of hours.
    """
    trip_count = trips.count()
    parallelism = trips.sparkSession.sparkContext.defaultParallelism
    trips_per_task = min(
        max(trip_count / parallelism, MIN_TRIPS_PER_TASK), MAX_TRIPS_PER_TASK
    )
    num_buckets = (
        math.ceil(trip_count / trips_per_task / trips.rdd.getNumPartitions())
        if trip_count
        else 1
    )
    bucket = pmod(xxhash64(to_epoch_hour("started_at")), lit(num_buckets))
    return union_batches(
        trips.filter(bucket == bucket_id) for bucket_id in range(num_buckets)
    )


def with_time_features(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the duration label, the rider flags and the calendar features of the start time."""
    return flag_holidays(trips, holidays, "started_at").withColumns(
        {
            "log_duration": log_duration("started_at", "ended_at"),
            **rider_flags(),
            **calendar_features("started_at"),
        }
    )


def with_distances(routes: DataFrame) -> DataFrame:
    """Add the haversine and Manhattan distances between the start and end coordinates, and their ratio."""
    coord_cols = ("start_lat", "start_lon", "end_lat", "end_lon")
    distances_df = routes.withColumns(
        {
            "euclidean_dist_m": haversine_m(*coord_cols),
            "manhattan_dist_m": manhattan_m(*coord_cols),
        }
    )
    return distances_df.withColumn(
        "dist_ratio", dist_ratio("euclidean_dist_m", "manhattan_dist_m")
    )


def with_zone_pairs(routes: DataFrame) -> DataFrame:
    """Rename the start and end cells to origin and destination, and add the directed OD pairs and encoded pair."""
    rename_map = {
        f"{side}_cell_r{resolution}": f"{role}_h3_r{resolution}"
        for side, role in (("start", "origin"), ("end", "dest"))
        for resolution in CELL_EDGES_M
    }
    pair_cols = {
        f"od_pair_r{resolution}": od_pair(
            f"origin_h3_r{resolution}", f"dest_h3_r{resolution}"
        )
        for resolution in (9, 8)
    }
    return (
        routes.withColumnsRenamed(rename_map)
        .withColumns(pair_cols)
        .withColumn("od_encoded", od_encoded("od_pair_r9"))
    )


def attach_weather(trips: DataFrame, city_weather: DataFrame) -> DataFrame:
    """Left join the city weather recorded at the top of each trip's start hour; unmatched trips get nulls."""
    on_the_hour_df = city_weather.filter(
        truncate_to_hour("datetime") == col("datetime")
    )
    hourly_weather_df = on_the_hour_df.withColumn(
        "start_hour", to_epoch_hour("datetime")
    ).drop("datetime")
    return trips.join(
        hourly_weather_df, to_epoch_hour("started_at") == col("start_hour"), "left"
    ).drop("start_hour")


def _build_feature_checks(trips: DataFrame) -> dict[str, str]:
    """Return the ordered checks that a joined trip must pass to enter the feature table, as SQL conditions."""
    required_cols = [
        name
        for name in ("ride_id", "rideable_type", "ended_at")
        if name in trips.columns
    ]
    # A month's file yields only that month's features, so each month can be rebuilt independently.
    in_source_month = (
        "trunc(date(started_at), 'month') = try_cast(source_month AS date)"
    )
    return {
        "no_station": all_not_null(STATION_ID_COLUMNS),
        "unknown_station": all_not_null(["start_lat", "end_lat"]),
        "no_weather_in_source_month": f"({in_source_month} AND temperature_2m IS NOT NULL)",
        "missing_value": all_not_null([*required_cols, *CITY_MEASURES]),
    }


def _join_stations_and_weather(
    trips: DataFrame, stations: DataFrame, city_weather: DataFrame
) -> DataFrame:
    return attach_weather(attach_stations(trips, stations, "left"), city_weather)


def with_rejection_reasons(
    trips: DataFrame, stations: DataFrame, city_weather: DataFrame
) -> DataFrame:
    """Join stations and weather to every trip and add a rejection ``reason``, which is null for valid trips."""
    return with_failure_reason(
        _join_stations_and_weather(trips, stations, city_weather),
        _build_feature_checks(trips),
    )


def get_rejected_trips(classified_df: DataFrame) -> DataFrame:
    """Return the rejected trips with their source columns and ``reason``."""
    source_cols = (
        name for name in DELIVERED_TRIP_SCHEMA.names if name in classified_df.columns
    )
    return classified_df.filter("reason IS NOT NULL").selectExpr(*source_cols, "reason")


def select_valid_features(
    classified_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Select the valid feature rows from the output of :meth:`FeatureBuilder.classified`."""
    return classified_df.filter("reason IS NULL").selectExpr(
        *FEATURE_SCHEMA.names, *passthrough_cols
    )


def compute_row_funnel(classified_df: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Count the trips remaining after each check, per source month. Each row counts as ``weight_expr`` trips."""
    rejected_counts = (
        f"sum(if(reason = '{reason}', {weight_expr}, 0)) AS {reason}"
        for reason in _build_feature_checks(classified_df)
    )
    return aggregate(
        classified_df,
        ["source_month"],
        f"sum({weight_expr}) AS loaded",
        *rejected_counts,
    ).selectExpr(
        "source_month",
        "loaded",
        "loaded - no_station AS with_station_ids",
        "with_station_ids - unknown_station AS with_stations",
        "with_stations - no_weather_in_source_month AS with_weather",
        "no_weather_in_source_month AS dropped_for_weather",
        "with_weather - missing_value AS kept",
    )


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds trip features from lookup tables. An instance can be reused across batches of trips."""

    stations: DataFrame
    """The output of :func:`locate_stations`."""
    city_weather: DataFrame
    holidays: DataFrame

    def materialized(self) -> "FeatureBuilder":
        """Materialize the lookup tables for reuse across multiple passes or streaming batches."""
        lookups = (self.stations, self.city_weather, self.holidays)
        actions = (lambda lookup=lookup: materialize(lookup) for lookup in lookups)
        return FeatureBuilder(*run_concurrently(self.stations.sparkSession, *actions))

    def features(self, trips: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one complete feature row per trip with known stations and weather. ``ride_id`` is optional.

        Duplicates, round trips, negative durations and outliers are retained. Any ``passthrough_cols`` are
        appended after the feature columns.
        """
        valid_df = _join_stations_and_weather(
            trips, self.stations, self.city_weather
        ).filter(" AND ".join(_build_feature_checks(trips).values()))
        feature_cols = [
            name
            for name in FEATURE_SCHEMA.names
            if name != "ride_id" or name in trips.columns
        ]
        return self._derive(valid_df).selectExpr(*feature_cols, *passthrough_cols)

    def checked(self, trips: DataFrame) -> DataFrame:
        """Return every trip with its input columns and a rejection ``reason``, which is null for valid trips."""
        return self.classified(trips).select(*trips.columns, "reason")

    def classified(self, trips: DataFrame) -> DataFrame:
        """Return every trip with its available features and a rejection ``reason``, which is null for valid trips."""
        features_df = self._derive(
            with_rejection_reasons(trips, self.stations, self.city_weather)
        )
        return features_df.selectExpr(
            *dict.fromkeys([*trips.columns, *FEATURE_SCHEMA.names]), "reason"
        )

    def rejected(self, trips: DataFrame) -> DataFrame:
        """Return the trips that :meth:`features` filters out, with the rejection ``reason``."""
        return get_rejected_trips(
            with_rejection_reasons(trips, self.stations, self.city_weather)
        )

    def _derive(self, joined_df: DataFrame) -> DataFrame:
        features_df = with_zone_pairs(
            with_distances(with_time_features(joined_df, self.holidays))
        )
        return features_df.withColumnRenamed("temperature_2m", "actual_temp")
