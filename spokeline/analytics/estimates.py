"""Single-pass approximate aggregations using mergeable sketches, which stay small even for large groups."""

from pyspark.sql import DataFrame

from spokeline.functions.clock import elapsed_seconds, month_label
from spokeline.operators.grouping import aggregate
from spokeline.operators.trips import STATION_ID_COLUMNS


def estimate_duration_quantiles(
    trips: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 trip duration in seconds per start station, with rank error at most ``rank_error``."""
    durations = trips.select(
        "start_station_id", elapsed_seconds("started_at", "ended_at").alias("seconds")
    ).dropna()
    station_quantiles = aggregate(
        durations,
        ["start_station_id"],
        "count(*) AS trips",
        f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {round(1 / rank_error)}) AS quantiles",
    )
    quantile_exprs = (
        f"quantiles[{index}] AS p{percentile}_seconds"
        for index, percentile in enumerate((50, 90, 99))
    )
    return station_quantiles.selectExpr("start_station_id", "trips", *quantile_exprs)


def estimate_distinct_routes(trips: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct routes with HyperLogLog. The default standard error is 0.8%.

    The cumulative count merges the monthly sketches, so the window processes only one row per month.
    """
    monthly_sketches = aggregate(
        trips.dropna(subset=["started_at", *STATION_ID_COLUMNS]),
        [month_label("started_at").alias("month_label")],
        "count(*) AS trips",
        f"hll_sketch_agg(xxhash64({', '.join(STATION_ID_COLUMNS)}), {precision_bits}) AS sketch",
    )
    return monthly_sketches.selectExpr(
        "month_label",
        "trips",
        "hll_sketch_estimate(sketch) AS routes",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY month_label)) AS routes_to_date",
    )
