import hashlib
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column

from spokeline.functions import clock, geo, labels, parsing
from tests.support import parse_timestamp, make_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression over the given rows, preserving their order."""

    def evaluate_expression(expression: Column, schema: str, rows: list) -> list:
        df = make_dataframe(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_log_duration_clips_at_one_second_and_preserves_null(evaluate):
    start = parse_timestamp("2025-01-01 10:00")
    ends = [
        parse_timestamp("2025-01-01 09:59:30"),
        parse_timestamp("2025-01-01 10:00:00.5"),
        parse_timestamp("2025-01-01 10:01:00.25"),
        None,
    ]
    result = evaluate(
        clock.log_duration("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        [(start, end) for end in ends],
    )
    assert result == [0, 0, pytest.approx(math.log(60.25)), None]


def test_durations_use_wall_clock_time_across_dst_transition(evaluate):
    rows = [
        (parse_timestamp("2025-03-09 01:50"), parse_timestamp("2025-03-09 03:10:00.5")),
        (parse_timestamp("2025-03-09 02:30"), parse_timestamp("2025-03-09 03:10")),
    ]
    assert evaluate(
        clock.elapsed_seconds("a", "b"), "a timestamp_ntz, b timestamp_ntz", rows
    ) == [4800.5, 2400]


def test_time_keys_are_unaffected_by_session_time_zone_dst_gap(evaluate):
    times = [
        parse_timestamp("2025-03-09 02:30"),
        parse_timestamp("2025-12-31 23:59:59.999999"),
        None,
    ]
    hours = [
        parse_timestamp("2025-03-09 02:00"),
        parse_timestamp("2025-12-31 23:00"),
        None,
    ]
    assert evaluate(clock.truncate_to_hour("t"), "t timestamp_ntz", times) == hours
    assert evaluate(clock.month_label("t"), "t timestamp_ntz", times) == [
        "2025-03",
        "2025-12",
        None,
    ]


def test_calendar_features(spark):
    df = make_dataframe(
        spark,
        [
            (parse_timestamp("2025-01-04 09:59"),),
            (parse_timestamp("2025-02-03 10:00"),),
            (None,),
        ],
        "t timestamp_ntz",
    )
    rows = df.withColumns(clock.calendar_features("t")).drop("t").collect()
    assert rows == [
        (9, 1, True, True),
        (10, 2, False, False),
        (None, None, False, False),
    ]


def test_hour_buckets(evaluate):
    result = evaluate(clock.hour_bucket("h"), "h int", [0, 5, 6, 10, 11, 15, 16, 23])
    assert result == [
        "night",
        "night",
        "morning",
        "morning",
        "midday",
        "midday",
        "evening",
        "evening",
    ]


@given(st.integers(1990, 2050), st.integers(1, 12), st.integers(0, 5))
def test_month_range_is_sorted_unique_and_inclusive(year, month, years):
    months = clock.month_range(f"{year}-{month:02d}", f"{year + years}-{month:02d}")
    assert months == sorted(set(months))
    assert len(months) == 12 * years + 1


@pytest.mark.parametrize(
    "first, last", [("2025-13", None), ("2025-1", None), ("2025-03", "2025-02")]
)
def test_month_range_rejects_invalid_bounds(first, last):
    with pytest.raises(ValueError):
        clock.month_range(first, last)


def test_parse_local_time(evaluate):
    valid = ["2025-01-31 23:59:59.123", "2025-01-31T23:59:59", "2025-03-09T02:30"]
    invalid = [
        "2025-02-30 10:00",
        "2025-01-31",
        "2025-01-31 10:00Z",
        " 2025-01-31 10:00",
        "2025-01-31 24:00",
        None,
    ]
    result = evaluate(parsing.parse_local_time("t"), "t string", valid + invalid)
    assert result == [parse_timestamp(text) for text in valid] + [None] * len(invalid)


def test_parse_boolean(evaluate):
    texts = [" TRUE ", "False", "yes", "1", None]
    assert evaluate(parsing.parse_boolean("t"), "t string", texts) == [
        True,
        False,
        None,
        None,
        None,
    ]


def test_parse_number(evaluate):
    texts = ["40.75", " -74 ", "1e2", "NaN", "inf", "1e999", "12d", "north", None]
    assert (
        evaluate(parsing.parse_number("t"), "t string", texts)
        == [40.75, -74, 100] + [None] * 6
    )


def test_distances(evaluate):
    schema = "a double, b double, c double, d double"
    meters_per_degree = 111_194.93
    rows = [(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 1.0, 1.0), (40.7, -74.0, 40.7, -74.0)]
    assert evaluate(geo.haversine_m(*"abcd"), schema, rows) == pytest.approx(
        [meters_per_degree, 157_249.38, 0], abs=0.01
    )
    assert evaluate(geo.manhattan_m(*"abcd"), schema, rows) == pytest.approx(
        [meters_per_degree, 2 * meters_per_degree, 0], abs=0.01
    )
    assert evaluate(
        geo.dist_ratio("a", "b"), "a double, b double", [(3.0, 4.0), (0.0, 0.0)]
    ) == [0.75, 1]


def test_od_encoded_uses_full_md5_digest(evaluate):
    pairs = ["a_b", "é_ü", *(f"9:{n}:0_9:0:{-n}" for n in range(300))]
    expected = [
        int(hashlib.md5(pair.encode()).hexdigest(), 16) % 1_000_000 for pair in pairs
    ]
    assert expected[0] == 924_687
    assert evaluate(geo.od_encoded("pair"), "pair string", pairs) == expected


def test_rain_flag_threshold_is_exclusive(evaluate):
    assert evaluate(labels.rain_flag("mm"), "mm double", [0.0, 0.1, 0.11, None]) == [
        False,
        False,
        True,
        False,
    ]


def test_trip_length_buckets(evaluate):
    log_durations = [math.log(seconds) for seconds in (1, 300, 301, 601, 1201, 2401)]
    result = evaluate(labels.trip_length_bucket("y"), "y double", log_durations)
    assert result == [
        "under 5 min",
        "under 5 min",
        "5–10 min",
        "10–20 min",
        "20–40 min",
        "over 40 min",
    ]
