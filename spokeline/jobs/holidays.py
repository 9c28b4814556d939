"""Rebuild the holiday calendar."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spokeline.functions.clock import month_label
from spokeline.operators.holidays import (
    DEFAULT_YEARS,
    get_calendar_years,
    build_holiday_calendar,
)
from spokeline.schemas import HOLIDAY_TABLE, STAGED_HOLIDAYS
from spokeline.storage.store import Store

log = logging.getLogger(__name__)


def refresh_holidays(
    store: Store, rules: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> None:
    """Stage the calendar for ``years`` as CSV in date order, and overwrite the holiday table from that file."""
    staged = store.staged(STAGED_HOLIDAYS)
    staged.write(build_holiday_calendar(rules, years))
    store.table(HOLIDAY_TABLE).overwrite(staged.read())


def report_missing_holidays(
    store: Store, holidays: DataFrame, df: DataFrame, time_col: str
) -> None:
    """Publish the months in ``time_col`` outside the calendar as ``months_without_holidays`` and log a warning."""
    uncovered = df.filter(
        col(time_col).isNotNull()
        & ~expr(f"year(date({time_col}))").isin(get_calendar_years(holidays))
    )
    months = uncovered.select(month_label(time_col).alias("month_label")).distinct()
    if labels := [
        label
        for (label,) in store.publish(
            "months_without_holidays", months, "month_label"
        ).collect()
    ]:
        log.warning(
            "no day of %s counts as a holiday; run refresh-holidays for those years",
            ", ".join(labels),
        )
