"""Intraday fleet metrics: station balances and concurrent rides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokeline.operators.grouping import aggregate, with_prefix_sums
from spokeline.operators.trips import explode_trip_endpoints

_BLOCK_MINUTES = 15


def _compute_daily_net_flow(endpoints: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize the running total of departures minus arrivals for each date, starting from zero.

    Returns the counts, the ``lowest`` and ``highest`` running totals, and when the highest was first reached.
    Events with the same timestamp are applied together. To avoid skew, each day is split into short blocks that
    are processed in parallel and then combined, so no task holds a full day for a busy station or the whole city.
    """
    sum_exprs = [
        f"sum({name}) AS {name}" for name in ("departures", "arrivals", "change")
    ]
    daily_keys = [*keys, "trip_date"]
    event_counts = aggregate(
        endpoints,
        [*keys, "time"],
        "count_if(is_departure) AS departures",
        "count_if(NOT is_departure) AS arrivals",
    ).selectExpr(
        "*",
        "departures - arrivals AS change",
        "date(time) AS trip_date",
        f"(hour(time) * 60 + minute(time)) div {_BLOCK_MINUTES} AS block",
    )
    block_summaries = aggregate(
        with_prefix_sums(event_counts, [*daily_keys, "block"], ["time"], "change"),
        [*daily_keys, "block"],
        *sum_exprs,
        "sum(if(time = cast(trip_date AS timestamp_ntz), arrivals, 0)) AS midnight_arrivals",
        "min(change_before + change) AS lowest",
        "min(struct(-(change_before + change) AS negated, time)) AS peak",
    )
    peak_expr = (
        "min(struct(peak.negated - change_before AS negated, peak.time AS time))"
    )
    return aggregate(
        with_prefix_sums(block_summaries, daily_keys, ["block"], "change"),
        daily_keys,
        *sum_exprs,
        "sum(midnight_arrivals) AS midnight_arrivals",
        "min(change_before + lowest) AS lowest",
        f"-{peak_expr}.negated AS highest",
        f"{peak_expr}.time AS highest_at",
    )


def compute_station_balances(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's daily net, minimum and maximum bike balance, starting from zero at midnight."""
    endpoints = (
        explode_trip_endpoints(trips)
        .filter("time IS NOT NULL")
        .join(stations, "short_name", "left_semi")
    )
    return _compute_daily_net_flow(endpoints, ["short_name"]).selectExpr(
        "short_name",
        "trip_date",
        "departures",
        "arrivals",
        "-change AS net_arrivals",
        "least(-highest, 0) AS lowest_balance",
        "greatest(-lowest, 0) AS highest_balance",
    )


def compute_peak_concurrent_rides(rides: DataFrame) -> DataFrame:
    """Compute peak concurrent rides for each date with at least one departure, including multi-day rides."""
    daily_flow = _compute_daily_net_flow(
        explode_trip_endpoints(rides.filter("ended_at > started_at")), []
    )
    # Only one row per date remains, so the unpartitioned prefix sum is bounded by the number of dates.
    cumulative_flow = with_prefix_sums(daily_flow, [], ["trip_date"], "change").filter(
        "departures > 0"
    )
    concurrency_cols = {
        "carried_over": expr("change_before - midnight_arrivals"),
        "highest": expr("change_before + highest"),
    }
    return cumulative_flow.withColumns(concurrency_cols).selectExpr(
        "trip_date",
        "departures AS rides_started",
        "carried_over",
        "greatest(carried_over, highest) AS peak_rides",
        "if(highest > carried_over, highest_at, cast(trip_date AS timestamp_ntz)) AS peak_at",
    )
