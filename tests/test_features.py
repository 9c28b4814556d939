import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from spokeline.jobs.features import (
    quarantine_and_count_trips,
    builder_from_landed,
    build_landed_features,
)
from spokeline.operators.datasets import split_by_year
from spokeline.operators.features import select_valid_features, compute_row_funnel
from spokeline.operators.trips import clean_trips
from spokeline.schemas import DELIVERED_TRIP_SCHEMA, FEATURE_SCHEMA
from spokeline.sources.landed import Landed
from tests.support import (
    assert_same_rows,
    data_dir,
    make_dataframe,
    make_feature_builder,
    trip,
    values,
)


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_every_trip_is_either_valid_or_rejected_with_reason(spark, store):
    trips = make_dataframe(
        spark,
        [
            trip("kept"),
            trip("kept"),
            trip(
                "round trip",
                end="2025-01-10 07:00",
                end_station_id="1.10",
                member_casual=None,
            ),
            trip("no station", end_station_id=None),
            trip("lost a zero", start_station_id="1.1"),
            trip("other month", source_month="2025-02"),
            trip("no weather", "2025-01-10 09:00"),
            trip("no bike", rideable_type=None),
        ],
        DELIVERED_TRIP_SCHEMA,
    )
    builder = make_feature_builder(spark)
    assert values(
        builder.features(trips),
        "ride_id",
        "log_duration",
        "is_member",
        "is_holiday",
        "dist_ratio = 1",
    ) == [
        ("kept", pytest.approx(math.log(59 * 60)), True, True, False),
        ("kept", pytest.approx(math.log(59 * 60)), True, True, False),
        ("round trip", 0, False, True, True),
    ]
    assert values(builder.rejected(trips), "ride_id", "reason") == [
        ("lost a zero", "unknown_station"),
        ("no bike", "missing_value"),
        ("no station", "no_station"),
        ("no weather", "no_weather_in_source_month"),
        ("other month", "no_weather_in_source_month"),
    ]
    funnel = compute_row_funnel(builder.classified(trips))
    assert sorted(funnel.collect()) == [
        ("2025-01", 7, 6, 5, 4, 1, 3),
        ("2025-02", 1, 1, 1, 0, 1, 0),
    ]
    assert_same_rows(
        select_valid_features(builder.classified(trips)), builder.features(trips)
    )

    duplicated = trips.union(trips)
    quarantine_and_count_trips(store, builder, duplicated, load="twice")
    assert_same_rows(
        store.rejected("features").drop("load"), builder.rejected(duplicated)
    )
    assert_same_rows(
        store.report("feature_funnel", "backfill-features"),
        compute_row_funnel(builder.classified(duplicated)),
    )


def test_sub_hourly_weather_reading_does_not_duplicate_trips(spark):
    builder = make_feature_builder(spark)
    half_hour_weather = builder.city_weather.withColumn(
        "datetime", expr("datetime + INTERVAL 30 MINUTES")
    )
    builder = replace(
        builder, city_weather=builder.city_weather.union(half_hour_weather)
    )
    assert (
        builder.features(
            make_dataframe(spark, [trip("A")], DELIVERED_TRIP_SCHEMA)
        ).count()
        == 1
    )


def test_ride_id_is_optional(spark):
    trips = clean_trips(
        make_dataframe(
            spark, [trip("A"), trip("B", end_station_id="")], DELIVERED_TRIP_SCHEMA
        ).drop("ride_id")
    )
    features = make_feature_builder(spark).features(trips)
    assert (features.columns, features.count()) == (FEATURE_SCHEMA.names[1:], 1)


def test_feature_plan_has_no_trip_shuffle_or_python_udfs(spark, capsys):
    landing_zone = Landed(spark, data_dir("sf0.1"))
    plan = get_physical_plan(
        builder_from_landed(landing_zone)
        .materialized()
        .features(landing_zone["trips"]),
        capsys,
    )
    plan_tree = plan.split("\n\n")[0]
    assert plan_tree.count("BroadcastHashJoin") == 4
    assert "Exchange" not in plan_tree[: plan_tree.index("Scan parquet")]
    assert not any(
        operator in plan_tree
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_year_filter_is_pushed_down_and_columns_are_pruned(spark, capsys):
    train, _ = split_by_year(build_landed_features(Landed(spark, data_dir("sf0.1"))))
    plan = get_physical_plan(train.select("log_duration"), capsys)
    assert "GreaterThanOrEqual(started_at,2025-01-01" in plan
    assert "member_casual" not in plan and "md5" not in plan
