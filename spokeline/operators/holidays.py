"""Build holiday calendars from yearly recurrence rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spokeline.schemas import HOLIDAY_RULE_SCHEMA

DEFAULT_YEARS = (2025, 2026)

_MONDAY, _TUESDAY, _THURSDAY = 1, 2, 4
# Public holidays of the United States and of New York State: name, calendar, month, day, and the
# ISO weekday to roll forward to, if any.
NEW_YORK_RULES = (
    ("New Year's Day", "federal", 1, 1, None),
    ("Martin Luther King Jr. Day", "federal", 1, 15, _MONDAY),
    ("Lincoln's Birthday", "state", 2, 12, None),
    ("Susan B. Anthony Day", "state", 2, 15, None),
    ("Washington's Birthday", "federal", 2, 15, _MONDAY),
    ("Memorial Day", "federal", 5, 25, _MONDAY),
    ("Juneteenth National Independence Day", "federal", 6, 19, None),
    ("Independence Day", "federal", 7, 4, None),
    ("Labor Day", "federal", 9, 1, _MONDAY),
    ("Columbus Day", "federal", 10, 8, _MONDAY),
    ("Election Day", "state", 11, 2, _TUESDAY),
    ("Veterans Day", "federal", 11, 11, None),
    ("Thanksgiving Day", "federal", 11, 22, _THURSDAY),
    ("Christmas Day", "federal", 12, 25, None),
)


def get_new_york_rules(spark: SparkSession) -> DataFrame:
    """Return the built-in rules, for deployments without their own rule table."""
    return spark.createDataFrame(list(NEW_YORK_RULES), HOLIDAY_RULE_SCHEMA)


def build_holiday_calendar(
    rules: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return one row per distinct date and holiday name in ``years``.

    A fixed-date federal holiday on a Saturday is also observed on the Friday before, and one on a Sunday
    on the Monday after. ``holiday_type`` is set per date: it is ``federal`` if any federal rule produces
    that date. Invalid dates, such as 29 February in a non-leap year, are skipped.
    """
    rule_dates_df = (
        rules.selectExpr(
            "*",
            f"explode(array({', '.join(str(int(year)) for year in years)})) AS rule_year",
        )
        .selectExpr(
            "*",
            "date(try_make_timestamp_ntz(rule_year, month_of_year, day_of_month, 0, 0, 0)) AS earliest",
        )
        .selectExpr(
            "*",
            "date_add(earliest, coalesce(pmod(iso_weekday - 1 - weekday(earliest), 7), 0)) AS date",
        )
    )
    nearest_weekday = "CASE weekday(date) WHEN 5 THEN date - 1 WHEN 6 THEN date + 1 END"
    observed_date = (
        f"if(calendar = 'federal' AND iso_weekday IS NULL, {nearest_weekday}, NULL)"
    )
    holidays_df = rule_dates_df.selectExpr(
        "calendar",
        f"stack(2, date, holiday_name, {observed_date}, concat(holiday_name, ' (observed)')) AS (date, name)",
    ).filter("date IS NOT NULL")
    holiday_type = "if(bool_or(calendar = 'federal') OVER (PARTITION BY date), 'federal', 'state') AS holiday_type"
    return holidays_df.selectExpr(
        "date", "name", "bigint(year(date)) AS year", holiday_type
    ).distinct()


def build_covering_calendar(
    rules: DataFrame, df: DataFrame, time_col: str
) -> DataFrame:
    """Build a calendar for the years in ``time_col`` and adjacent years, as observed dates can cross a year boundary."""
    years = [
        year
        for (year,) in df.selectExpr(f"year(date({time_col}))")
        .dropna()
        .distinct()
        .collect()
    ]
    return build_holiday_calendar(
        rules,
        sorted(
            {year + offset for year in years or DEFAULT_YEARS for offset in (-1, 0, 1)}
        ),
    )


def get_calendar_years(holidays: DataFrame) -> list[int]:
    """Return the years a calendar was built for, ignoring observed dates because they can fall in another year."""
    actual_dates_df = holidays.filter("NOT endswith(name, ' (observed)')")
    return sorted(
        year for (year,) in actual_dates_df.select("year").distinct().collect()
    )


def filter_federal_holidays(holidays: DataFrame) -> DataFrame:
    """Return the calendar without state-only holiday dates."""
    return holidays.filter("holiday_type = 'federal'")


def flag_holidays(df: DataFrame, holidays: DataFrame, time_col: str) -> DataFrame:
    """Add ``is_holiday`` for the date of ``time_col``. Multiple holidays on one date do not duplicate rows."""
    holiday_dates_df = holidays.selectExpr("date AS holiday_date").distinct()
    joined_df = df.join(
        holiday_dates_df, expr(f"date({time_col}) = holiday_date"), "left"
    )
    return joined_df.selectExpr(
        "* EXCEPT (holiday_date)", "holiday_date IS NOT NULL AS is_holiday"
    )
