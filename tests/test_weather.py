import random
from datetime import timedelta

import pytest

from spokeline.operators.weather import (
    attach_weather_as_of,
    attach_weather_window,
    city_weather,
    with_rain_history,
)
from spokeline.schemas import WEATHER_READING_SCHEMA
from tests.support import parse_timestamp, make_dataframe, values

START_TIME = parse_timestamp("2025-01-31 20:00")


def make_weather_reading(
    location: str, offset_hours: float, rain_mm: float | None, **measures: float
) -> dict:
    return {
        "location": location,
        "datetime": START_TIME + timedelta(hours=offset_hours),
        "precipitation_mm": rain_mm,
        **measures,
    }


def test_rain_history_spans_month_boundaries_and_uses_row_based_windows(spark):
    series = [
        make_weather_reading("a", *pair)
        for pair in zip([0, 1, 2, 3, 4, 9, 10], [0, 0.1, 0.5, 0, None, 0, 0.2])
    ]
    history_df = with_rain_history(
        make_dataframe(
            spark, [*series, make_weather_reading("b", 0, 9.0)], WEATHER_READING_SCHEMA
        )
    ).filter("location = 'a'")
    _, is_rainy, precip_last_3h, mins_since_rain = zip(
        *values(history_df, "datetime", "is_rainy", "precip_last_3h", "mins_since_rain")
    )
    assert is_rainy == (False, False, True, False, False, False, True)
    assert precip_last_3h == (0, 0, 0.1, 0.6, 0.6, 0.5, 0)
    assert mins_since_rain == (0, 0, 0, 60, 120, 180, 0)


def test_city_rain_flag_uses_unrounded_mean(spark):
    hourly_rain = [
        (0.2, 0, 0),
        (0.3, 0, 0),
        (0.1, 0.1, 0.1),
        (0.2, 0.1, 0),
        (0.2, None, None),
        (None, None, None),
    ]
    rows = [
        make_weather_reading(site, hour, rain)
        for hour, site_rain in enumerate(hourly_rain)
        for site, rain in zip("abc", site_rain)
    ]
    city_rows = values(
        city_weather(make_dataframe(spark, rows, WEATHER_READING_SCHEMA)),
        "datetime",
        "is_raining",
    )
    assert [is_raining for _, is_raining in city_rows] == [
        False,
        False,
        True,
        True,
        True,
        False,
    ]


def test_readings_that_cancel_out_average_to_exactly_zero(spark):
    rows = [
        make_weather_reading(site, 0, 0, temperature_2m=degrees)
        for site, degrees in zip("abc", (0.1, 0.2, -0.3))
    ]
    assert values(
        city_weather(make_dataframe(spark, rows, WEATHER_READING_SCHEMA)),
        "temperature_2m",
    ) == [0]


def test_as_of_join_ignores_rain_outside_lookback_window(spark):
    readings_df = make_dataframe(
        spark,
        [
            make_weather_reading("a", hour, 1.0 if hour == 0 else 0)
            for hour in range(30)
        ],
        WEATHER_READING_SCHEMA,
    )
    times = [
        START_TIME + timedelta(hours=hours) for hours in (-1, 23, 23.99, 24, 52.99, 53)
    ]
    events_df = make_dataframe(
        spark, [("a", time) for time in times], "location string, time timestamp_ntz"
    )
    result = values(
        attach_weather_as_of(events_df, readings_df, "location", "time"),
        "time",
        "mins_since_rain",
    )
    assert [minutes for _, minutes in result] == [None, 1380, 1380, 0, 0, None]


def test_as_of_and_window_joins_match_brute_force_on_irregular_readings(spark):
    rng = random.Random(3)
    readings_by_location = {
        location: [
            make_weather_reading(
                location,
                quarter_hour / 4,
                rng.choice([0, 0, 0.1, 0.7, None]),
                temperature_2m=float(quarter_hour),
            )
            for quarter_hour in sorted(rng.sample(range(800), count))
        ]
        for location, count in (("sparse", 12), ("dense", 400))
    }
    times = [
        START_TIME
        + timedelta(minutes=15 * rng.randrange(-9, 950), microseconds=n % 3 - 1)
        for n in range(400)
    ]
    event_rows = [
        (n, rng.choice(["sparse", "dense", "unknown", None]), time)
        for n, time in enumerate([*times, None])
    ]
    readings_df = make_dataframe(
        spark,
        readings_by_location["sparse"] + readings_by_location["dense"],
        WEATHER_READING_SCHEMA,
    )
    events_df = make_dataframe(
        spark, event_rows, "id long, location string, time timestamp_ntz"
    )
    join_results = (
        join_fn(events_df, readings_df, "location", "time").orderBy("id").collect()
        for join_fn in (attach_weather_as_of, attach_weather_window)
    )

    for (_, location, time), as_of_row, window_row in zip(
        event_rows, *join_results, strict=True
    ):
        lookback_rows = [
            row
            for row in readings_by_location.get(location, [])
            if time and time - timedelta(hours=24) < row["datetime"] <= time
        ]
        rain_mm = [row["precipitation_mm"] or 0 for row in reversed(lookback_rows)]
        mins_since_rain = next(
            (60 * lag for lag, mm in enumerate(rain_mm) if mm > 0.1), 0
        )
        expected = (
            (
                lookback_rows[-1]["temperature_2m"],
                pytest.approx(sum(rain_mm[1:4])),
                mins_since_rain,
            )
            if lookback_rows
            else (None,) * 3
        )
        assert (
            as_of_row.actual_temp,
            as_of_row.precip_last_3h,
            as_of_row.mins_since_rain,
        ) == expected
        assert (window_row.hours_found, window_row.rainy_hours) == (
            len(lookback_rows),
            sum(mm > 0.1 for mm in rain_mm),
        )
