"""Tests for report edge cases and error bounds that the reference SQL statements do not cover."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from spokeline.analytics import feature_quality, fleet, routes
from spokeline.learning.demand_forecast import forecast_departures
from spokeline.learning.station_clusters import cluster_stations
from spokeline.plans import reports
from spokeline.schemas import DELIVERED_TRIP_SCHEMA
from tests.event_log import recording
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    data_dir,
    expected_rows,
    make_dataframe,
    run_sql,
    trip,
    values,
)

SORTED_DURATIONS_SQL = """
    SELECT start_station_id, list_sort(list(seconds))
    FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds FROM trips)
    WHERE start_station_id IS NOT NULL AND seconds IS NOT NULL
    GROUP BY ALL"""
DEPARTURES_BY_SLOT_SQL = """
    SELECT short_name, 4 * (isodow(started_at) // 6) + least(greatest(hour(started_at) - 1, 0) // 5, 3) AS slot,
           count(*)
    FROM trips JOIN stations ON short_name = start_station_id
    WHERE started_at IS NOT NULL
    GROUP BY ALL"""
EXACT_ROUTE_COUNTS_SQL = """
    WITH rides AS (
        SELECT strftime(started_at, '%Y-%m') AS month, start_station_id || '>' || end_station_id AS route
        FROM trips
        WHERE month IS NOT NULL AND route IS NOT NULL)
    SELECT month, count(*), count(DISTINCT route), (SELECT count(DISTINCT route) FROM rides WHERE month <= these.month)
    FROM rides AS these
    GROUP BY month
    ORDER BY month"""


def test_peak_concurrency_counts_multi_day_rides_but_not_back_to_back_rides(spark):
    rides = [
        trip("for days", "2025-01-01 10:00", "2025-01-04 09:00"),
        trip("until midnight", "2025-01-01 23:00", "2025-01-02 00:00"),
        trip("from midnight", "2025-01-02 00:00", "2025-01-02 01:00"),
        trip("touches", "2025-01-02 01:00", "2025-01-02 02:00"),
        trip("takes over", "2025-01-04 09:00", "2025-01-04 10:00"),
        trip("negative", "2025-01-05 09:00", "2025-01-05 08:00"),
    ]
    assert sorted(
        fleet.compute_peak_concurrent_rides(
            make_dataframe(spark, rides, DELIVERED_TRIP_SCHEMA)
        ).collect()
    ) == [
        (date(2025, 1, 1), 2, 0, 2, parse_timestamp("2025-01-01 23:00")),
        (date(2025, 1, 2), 2, 1, 2, parse_timestamp("2025-01-02 00:00")),
        (date(2025, 1, 4), 1, 1, 1, parse_timestamp("2025-01-04 00:00")),
    ]


def test_duration_exactly_at_threshold_is_not_an_outlier(spark):
    start = parse_timestamp("2025-01-10 08:00")
    durations_ms = {
        "fast": 99,
        "a third": 100,
        "usual": 300,
        "three times": 900,
        "slow": 901,
    }
    rides = [
        trip(ride_id, ended_at=start + timedelta(milliseconds=ms))
        for ride_id, ms in durations_ms.items()
    ]
    outliers = routes.find_duration_outliers(
        make_dataframe(spark, rides, DELIVERED_TRIP_SCHEMA)
    )
    assert values(outliers, "ride_id", "kind") == [("fast", "fast"), ("slow", "slow")]


def test_hot_route_does_not_cause_task_skew(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rides = spark.range(60_000).selectExpr(
        "string(id) AS ride_id",
        "if(id % 3 = 0, 'hub', string(id % 2000)) AS start_station_id",
        "'end' AS end_station_id",
        "timestamp_ntz '2025-01-01' AS started_at",
        "started_at + if(id < 100, 9000, 600 + id % 499) * INTERVAL 1 SECOND AS ended_at",
    )
    with recording(spark) as metrics:
        assert values(routes.find_duration_outliers(rides), "int(ride_id)") == list(
            range(100)
        )
    large_stages = [
        task_rows for task_rows in metrics.rows_received() if sum(task_rows) > 10_000
    ]
    assert large_stages and all(
        max(task_rows) < 2 * sum(task_rows) / 8 for task_rows in large_stages
    )


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(0, 999, numPartitions=7).selectExpr(
        "double(id) AS x", "-2D * id AS y", "0.1D AS constant"
    )
    pairs = {"opposite": ("x", "y"), "undefined": ("x", "constant")}
    assert feature_quality.compute_correlations(df, pairs).first() == (
        pytest.approx(-1),
        None,
    )
    assert feature_quality.compute_correlations(df.limit(1), pairs).first() == (
        None,
        None,
    )


def test_drift_is_null_when_a_split_is_empty(spark):
    drift = feature_quality.compute_drift(
        make_dataframe(
            spark, [("train", 1.0), ("train", 3.0)], "split string, x double"
        ),
        ["x"],
    )
    assert drift.collect() == [("x", 2, None, 1, None, None)]


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, dirty_dir):
    durations = dict(
        zip(*run_sql(SORTED_DURATIONS_SQL, dirty_dir).to_pydict().values())
    )
    rows = reports.approx_duration_quantiles(spark, dirty_dir).collect()
    assert {row.start_station_id: row.trips for row in rows} == {
        station: len(seconds) for station, seconds in durations.items()
    }
    for station, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.005) * count)
            high = math.ceil((quantile + 0.005) * count + 1)
            assert (
                durations[station][max(low, 1) - 1]
                <= estimate
                <= durations[station][min(high, count) - 1]
            )


def test_approx_distinct_routes_are_within_five_percent(spark):
    exact = zip(
        *run_sql(EXACT_ROUTE_COUNTS_SQL, data_dir("sf0.1")).to_pydict().values()
    )
    expected = [
        (*row[:2], *(pytest.approx(count, rel=0.05, abs=2) for count in row[2:]))
        for row in exact
    ]
    assert (
        sorted(reports.approx_distinct_routes(spark, data_dir("sf0.1")).collect())
        == expected
    )


def test_every_station_is_assigned_to_nearest_centroid(spark, dirty_dir):
    rows = reports.station_usage_clusters(spark, dirty_dir).collect()
    profiles = np.array([row.profile for row in rows])
    cluster_ids = np.array([row.cluster_id for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    counts = (
        run_sql(DEPARTURES_BY_SLOT_SQL, dirty_dir)
        .to_pandas()
        .pivot(index="short_name", columns="slot")
        .fillna(0)
    )
    assert {row.short_name: row.departures for row in rows} == dict(counts.sum(axis=1))
    np.testing.assert_allclose(
        profiles, [counts.loc[row.short_name] / row.departures for row in rows]
    )
    centroids = [
        profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)
    ]
    distances = np.array(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[cluster_ids, np.arange(len(rows))]
    np.testing.assert_allclose(
        [row.centre_distance for row in rows], assigned_distances
    )
    assert (assigned_distances - distances.min(axis=0)).max() <= 0.01


@pytest.mark.parametrize("distinct", [1, 3])
def test_cluster_count_is_limited_by_distinct_profiles(spark, distinct):
    clustered = cluster_stations(
        make_dataframe(
            spark,
            [(np.eye(8)[n % distinct],) for n in range(9)],
            "profile array<double>",
        )
    )
    assert set(values(clustered, "cluster_id", "centre_distance")) == {
        (n, 0) for n in range(distinct)
    }


@pytest.mark.parametrize("scale, share", [("sf0.01", 1), ("sf0.1", 0.7)])
def test_demand_forecast_beats_zone_mean_baseline(spark, scale, share):
    forecast = (
        reports.zone_demand_forecast(spark, data_dir(scale)).toArrow().to_pandas()
    )
    predicted = forecast.predicted_departures
    actual = forecast.departures
    demand = expected_rows("zone_hourly_demand", data_dir(scale)).to_pandas()
    zone_means = (
        demand[demand.datetime.dt.year == 2025].groupby("zone").departures.mean()
    )
    np.testing.assert_allclose(forecast.baseline_departures, zone_means[forecast.zone])
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert ((predicted - actual) ** 2).mean() < share * (
        (forecast.baseline_departures - actual) ** 2
    ).mean()


def test_demand_forecast_does_not_leak_test_year_labels(spark):
    demand = reports.zone_hourly_demand(spark, data_dir("sf0.001")).where(
        "zone IN ('7:0:0', '7:1:0')"
    )
    altered = demand.selectExpr(
        "* EXCEPT (departures)",
        "if(year(datetime) = 2026, 99, departures) AS departures",
    )
    assert_same_rows(
        *(forecast_departures(df).drop("departures") for df in (demand, altered))
    )
