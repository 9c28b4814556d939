from spokeline.operators.holidays import (
    flag_holidays,
    build_holiday_calendar,
    get_new_york_rules,
)
from spokeline.schemas import HOLIDAY_RULE_SCHEMA
from tests.support import parse_timestamp, make_dataframe, values


def test_new_york_calendar(spark):
    calendar = values(
        build_holiday_calendar(get_new_york_rules(spark)),
        "string(date)",
        "holiday_type",
    )

    def format_dates(year: str, target_type: str) -> str:
        return " ".join(
            date[5:]
            for date, holiday_type in calendar
            if date.startswith(year) and holiday_type == target_type
        )

    assert (
        format_dates("2025", "federal")
        == "01-01 01-20 02-17 05-26 06-19 07-04 09-01 10-13 11-11 11-27 12-25"
    )
    assert (
        format_dates("2026", "federal")
        == "01-01 01-19 02-16 05-25 06-19 07-03 07-04 09-07 10-12 11-11 11-26 12-25"
    )
    assert format_dates("2025", "state") == "02-12 02-15 11-04"
    assert format_dates("2026", "state") == "02-12 02-15 11-03"


def test_calendar_handles_observed_days_shared_dates_and_leap_days(spark):
    rules = [
        ("Sunday", "federal", 3, 15, None),
        ("Sunday", "federal", 3, 15, None),
        ("Shares the observed day", "state", 3, 16, None),
        ("Saturday", "state", 3, 14, None),
        ("Leap", "state", 2, 29, None),
        ("Next year", "state", 12, 31, 1),
    ]
    calendar_df = build_holiday_calendar(
        make_dataframe(spark, rules, HOLIDAY_RULE_SCHEMA), [2026]
    )
    assert values(calendar_df, "string(date)", "name", "year", "holiday_type") == [
        ("2026-03-14", "Saturday", 2026, "state"),
        ("2026-03-15", "Sunday", 2026, "federal"),
        ("2026-03-16", "Shares the observed day", 2026, "federal"),
        ("2026-03-16", "Sunday (observed)", 2026, "federal"),
        ("2027-01-04", "Next year", 2027, "state"),
    ]
    expected_flags = [
        (None, False),
        (parse_timestamp("2026-03-16 23:59"), True),
        (parse_timestamp("2026-03-17"), False),
    ]
    timestamps_df = make_dataframe(
        spark, [(time,) for time, _ in expected_flags], "time timestamp_ntz"
    )
    assert (
        values(flag_holidays(timestamps_df, calendar_df, "time"), "time", "is_holiday")
        == expected_flags
    )
