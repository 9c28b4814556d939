import heapq
import random
import statistics
from collections import Counter, defaultdict

import pytest

from spokeline.operators.graphs import connected_components, shortest_paths
from spokeline.plans import reports
from tests.brute_force import read_landed_rows
from tests.support import make_dataframe, values


@pytest.fixture(scope="module")
def stations(dirty_dir):
    return {row["short_name"] for row in read_landed_rows(dirty_dir, "stations")}


@pytest.fixture(scope="module")
def rides(dirty_dir, stations):
    """Return (start station, end station, duration in seconds) for each trip between known stations."""

    def get_duration_seconds(row: dict) -> float:
        return (
            (row["ended_at"] - row["started_at"]).total_seconds()
            if row["started_at"] and row["ended_at"]
            else 0
        )

    trips = [
        (row["start_station_id"], row["end_station_id"], get_duration_seconds(row))
        for row in read_landed_rows(dirty_dir, "trips")
    ]
    return [ride for ride in trips if set(ride[:2]) <= stations]


def test_station_flow_rank_matches_pagerank(spark, dirty_dir, stations, rides):
    departures = Counter(start for start, _, _ in rides)
    assert len(departures) < len(stations)
    scores = dict.fromkeys(stations, 1 / len(stations))
    for _ in range(20):
        contributions = dict.fromkeys(
            stations,
            sum(scores[name] for name in stations - set(departures)) / len(stations),
        )
        for start, end, _ in rides:
            contributions[end] += scores[start] / departures[start]
        scores = {
            name: 0.15 / len(stations) + 0.85 * contributions[name] for name in stations
        }
    expected = [
        (name, departures[name], pytest.approx(scores[name], rel=1e-10))
        for name in sorted(stations)
    ]
    assert sorted(reports.station_flow_rank(spark, dirty_dir).collect()) == expected


def test_service_areas_match_connected_components(spark, dirty_dir, stations, rides):
    components = {name: {name} for name in stations}
    for start, end, _ in rides:
        if components[start] is not components[end]:
            merged = components[start] | components[end]
            components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (name, min(component), len(component)) for name, component in components.items()
    )
    assert sorted(reports.station_service_areas(spark, dirty_dir).collect()) == expected


def test_fastest_times_from_hub_match_dijkstra(spark, dirty_dir, stations, rides):
    durations = defaultdict(lambda: defaultdict(list))
    for start, end, seconds in rides:
        if start != end and seconds > 0:
            durations[start][end].append(seconds)
    hub = min(
        durations, key=lambda name: (-sum(map(len, durations[name].values())), name)
    )
    shortest_times, queue = {}, [(0, hub)]
    while queue:
        seconds, name = heapq.heappop(queue)
        if name not in shortest_times:
            shortest_times[name] = seconds
            for end, times in durations[name].items():
                heapq.heappush(queue, (seconds + statistics.median(times), end))
    direct_times = {
        end: statistics.median(times) for end, times in durations[hub].items()
    }
    expected = [
        (name, pytest.approx(shortest_times.get(name)), direct_times.get(name))
        for name in sorted(stations)
    ]
    assert (
        sorted(reports.fastest_times_from_hub(spark, dirty_dir).collect()) == expected
    )


def test_connected_components_handles_long_chains(spark):
    ids = random.Random(6).sample(range(1000), 81)
    chains = [ids[:60], ids[60:80], ids[80:]]
    edges_df = make_dataframe(
        spark,
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        "source long, target long",
    )
    components_df = connected_components(
        make_dataframe(spark, [(node,) for node in ids], "id long"), edges_df
    )
    expected = sorted(
        (node, min(chain), len(chain)) for chain in chains for node in chain
    )
    assert values(components_df, "id", "component", "size") == expected


def test_shortest_paths_handles_many_hops(spark):
    chain = [(n, n + 1, 1.0) for n in range(17)]
    edges_df = make_dataframe(
        spark,
        [*chain, (0, 17, 17.5), (99, 0, 1.0)],
        "source long, target long, length double",
    )
    assert values(shortest_paths(spark.range(1), edges_df), "id", "distance") == [
        (n, n) for n in range(18)
    ]
