"""Graph analytics on the station network. Trips are reduced to one edge per route before any iterative step."""

from pyspark.sql import DataFrame

from spokeline.execution import materialize
from spokeline.functions.clock import elapsed_seconds
from spokeline.operators.graphs import connected_components, page_rank, shortest_paths
from spokeline.operators.grouping import aggregate, exact_median
from spokeline.operators.stations import filter_known_station_trips

_EDGE_COLUMNS = ["source", "target"]


def _build_graph(trips: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(nodes, edges)``, with one node per station and one edge per trip between known stations."""
    known_station_trips = filter_known_station_trips(trips, stations)
    return (
        stations.selectExpr("short_name AS id"),
        known_station_trips.withColumnsRenamed(
            {"start_station_id": "source", "end_station_id": "target"}
        ),
    )


def compute_pagerank(
    trips: DataFrame, stations: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each station's PageRank, weighting edges by trip count. Scores sum to 1."""
    nodes, edges = _build_graph(trips, stations)
    ranks = page_rank(
        nodes,
        aggregate(edges, _EDGE_COLUMNS, "count(*) AS weight"),
        iterations,
        damping,
    )
    return ranks.selectExpr("id AS short_name", "outflow AS departures", "score")


def find_service_areas(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the connected components of the station graph, each identified by its smallest station ID."""
    components = connected_components(*_build_graph(trips, stations))
    return components.selectExpr(
        "id AS short_name", "component AS area_id", "size AS area_stations"
    )


def compute_shortest_times_from_hub(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute shortest-path times from the busiest station, weighting each observed route by its median duration."""
    nodes, edges = _build_graph(trips, stations)
    valid_edges = edges.filter("source != target AND ended_at > started_at")
    valid_edges = valid_edges.withColumn(
        "seconds", elapsed_seconds("started_at", "ended_at")
    )
    weighted_edges = materialize(
        exact_median(valid_edges, _EDGE_COLUMNS, "seconds").withColumnRenamed(
            "median", "length"
        )
    )

    departure_counts = aggregate(weighted_edges, ["source"], "sum(size) AS rides")
    hub = materialize(
        departure_counts.selectExpr(
            "min(struct(-rides, source)).source AS source"
        ).dropna()
    )
    direct_times = weighted_edges.join(hub, "source").selectExpr(
        "target AS id", "length AS direct_seconds"
    )
    return (
        nodes.join(shortest_paths(hub.toDF("id"), weighted_edges), "id", "left")
        .join(direct_times, "id", "left")
        .selectExpr("id AS short_name", "distance AS best_seconds", "direct_seconds")
    )
