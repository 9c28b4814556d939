"""Route-level trip volumes and travel times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import rint

from spokeline.execution import checkpoint, materialize
from spokeline.functions.clock import elapsed_seconds, month_label
from spokeline.functions.labels import rider_flags
from spokeline.operators.grouping import aggregate, exact_median, skew_join
from spokeline.operators.stations import attach_stations, filter_known_station_trips
from spokeline.operators.trips import STATION_ID_COLUMNS

ROUTE_COLUMNS = list(STATION_ID_COLUMNS)
ZONE_PAIR_COLUMNS = ["origin_h3_r8", "dest_h3_r8"]


def compute_zone_flows(features: DataFrame) -> DataFrame:
    """Compute the origin-destination matrix between zones, with reverse flows and median travel times."""
    trips = checkpoint(
        features.selectExpr(
            *ZONE_PAIR_COLUMNS,
            "exp(log_duration) AS seconds",
            "euclidean_dist_m",
            "is_ebike",
        )
    )
    flows = aggregate(
        trips,
        ZONE_PAIR_COLUMNS,
        "count(*) AS trips",
        "avg(euclidean_dist_m) AS mean_dist_m",
        "avg(int(is_ebike)) AS ebike_share",
    )
    zone_cols_sql = ", ".join(ZONE_PAIR_COLUMNS)
    bidirectional_trips_expr = f"sum(trips) OVER (PARTITION BY least({zone_cols_sql}), greatest({zone_cols_sql}))"
    return flows.join(
        exact_median(trips, ZONE_PAIR_COLUMNS, "seconds"), ZONE_PAIR_COLUMNS
    ).selectExpr(
        *ZONE_PAIR_COLUMNS,
        "trips",
        "trips / sum(trips) OVER (PARTITION BY origin_h3_r8) AS share_of_origin",
        f"if(origin_h3_r8 = dest_h3_r8, trips, {bidirectional_trips_expr} - trips) AS reverse_trips",
        "median AS median_seconds",
        "mean_dist_m",
        "ebike_share",
    )


def get_top_routes(trips: DataFrame, stations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` busiest routes for members and for non-members, excluding round trips."""
    known_station_trips = filter_known_station_trips(trips, stations)
    one_way_trips = known_station_trips.filter(
        "started_at IS NOT NULL AND start_station_id != end_station_id"
    )
    route_counts = aggregate(
        one_way_trips.withColumns(
            {"month_label": month_label("started_at"), **rider_flags()}
        ),
        ["month_label", "is_member", *ROUTE_COLUMNS],
        "count(*) AS trips",
    )
    # Spark applies the rank filter in every task before the shuffle, so no task receives a whole month.
    rank_expr = f"row_number() OVER (PARTITION BY month_label, is_member ORDER BY trips DESC, {', '.join(ROUTE_COLUMNS)})"
    top_routes = route_counts.selectExpr("*", f"{rank_expr} AS route_rank").filter(
        f"route_rank <= {top_n}"
    )
    return attach_stations(
        top_routes, stations.select("short_name", "name")
    ).selectExpr(
        "month_label",
        "is_member",
        "bigint(route_rank) AS route_rank",
        *ROUTE_COLUMNS,
        "start_name",
        "end_name",
        "trips",
    )


def find_duration_outliers(
    rides: DataFrame, factor: float = 3, min_rides: int = 5
) -> DataFrame:
    """Return rides over ``factor`` times slower or faster than the route median, given at least ``min_rides`` rides."""
    # Use whole microseconds so floating-point error cannot flag a ride of exactly three times the median.
    duration_micros = rint(elapsed_seconds("started_at", "ended_at") * 1e6)
    durations = checkpoint(
        rides.select("ride_id", *ROUTE_COLUMNS, duration_micros.alias("micros"))
    )
    route_medians = materialize(
        exact_median(durations, ROUTE_COLUMNS, "micros").filter(
            f"size >= {min_rides} AND median > 0"
        )
    )
    rides_with_median = skew_join(durations, route_medians, ROUTE_COLUMNS, "size")
    outliers = rides_with_median.filter(
        f"micros > {factor} * median OR {factor} * micros < median"
    )
    return outliers.selectExpr(
        "ride_id",
        *ROUTE_COLUMNS,
        "micros / 1e6 AS seconds",
        "median / 1e6 AS median_seconds",
        "size AS route_rides",
        "if(micros > median, 'slow', 'fast') AS kind",
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all trips.

    Partial aggregation reduces each task to one count per route, so no sketch is needed and the counts are exact.
    """
    trips_with_route = trips.dropna(subset=ROUTE_COLUMNS)
    route_counts = aggregate(
        trips_with_route, ROUTE_COLUMNS, "count(*) AS estimated_trips"
    )
    counts_with_total = route_counts.withColumn(
        "total_trips", route_counts.select(F.sum("estimated_trips")).scalar()
    )
    return counts_with_total.filter(f"estimated_trips >= {min_share} * total_trips")
