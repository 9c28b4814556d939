import math
import random

import numpy as np
import pytest

from spokeline.functions.geo import EARTH_RADIUS_M, unit_vector
from spokeline.operators.features import locate_stations
from spokeline.operators.nearest import find_nearest_sites
from spokeline.operators.world_zones import with_world_cells
from spokeline.operators.zones import CELL_EDGES_M, CITY_CENTRE, with_city_cells
from tests.support import make_dataframe, values

POINT_SCHEMA = "lat double, lon double"


def test_city_cell_is_hexagon_with_nearest_centre(spark):
    rng = random.Random(4)
    points = [
        (40.75 + rng.uniform(-0.1, 0.1), -73.98 + rng.uniform(-0.1, 0.1))
        for _ in range(500)
    ]
    for row in with_city_cells(
        make_dataframe(spark, [*points, CITY_CENTRE], POINT_SCHEMA)
    ).collect():
        east = (
            EARTH_RADIUS_M
            * math.radians(row.lon + 73.98)
            * math.cos(math.radians(40.75))
        )
        north = EARTH_RADIUS_M * math.radians(row.lat - 40.75)
        for resolution, edge in CELL_EDGES_M.items():
            cell_resolution, q, r = map(int, row[f"cell_r{resolution}"].split(":"))
            distances = {
                (a, b): math.dist(
                    (east, north), (math.sqrt(3) * edge * (a + b / 2), 1.5 * edge * b)
                )
                for a in (q - 1, q, q + 1)
                for b in (r - 1, r, r + 1)
            }
            assert (cell_resolution, min(distances, key=distances.get)) == (
                resolution,
                (q, r),
            )


def test_world_cells_match_known_h3_ids(spark):
    known_cells = [
        (37.3615593, -122.0553238, "85283473fffffff"),
        (37.3615593, -122.0553238, "87283472bffffff"),
        (37.769377, -122.388903, "89283082e73ffff"),
        (40.689167, -74.044444, "8a2a1072b59ffff"),
        (48.8566, 2.3522, "891fb466257ffff"),
        (0.0, 0.0, "8075fffffffffff"),
        (0.0, 0.0, "89754e64993ffff"),
    ]
    for row in with_world_cells(
        make_dataframe(spark, known_cells, f"{POINT_SCHEMA}, id string"),
        [0, 5, 7, 9, 10],
    ).collect():
        assert row[f"cell_r{int(row.id[1], 16)}"] == row.id


def test_world_cells_tile_the_globe_without_gaps(spark):
    num_points = 60_000
    spiral_df = spark.range(num_points).selectExpr(
        f"degrees(asin((2 * id + 1) / {num_points} - 1)) AS lat",
        "id * 137.507764D % 360 - 180 AS lon",
    )
    cells_pdf = (
        with_world_cells(spiral_df, [0, 1, 2])
        .withColumns(unit_vector("lat", "lon"))
        .toArrow()
        .to_pandas()
    )
    for resolution in (0, 1, 2):
        by_cell = cells_pdf.groupby(f"cell_r{resolution}", dropna=False)[
            ["x", "y", "z"]
        ]
        assert by_cell.ngroups == 2 + 120 * 7**resolution
        centroid_distances = np.linalg.norm(
            cells_pdf[["x", "y", "z"]] - by_cell.transform("mean"), axis=1
        )
        assert centroid_distances.max() < 0.3 / math.sqrt(7) ** resolution


@pytest.mark.parametrize("grid", [with_city_cells, with_world_cells])
def test_null_coordinate_yields_null_cell(spark, grid):
    assert values(
        grid(make_dataframe(spark, [(None, -74.0)], POINT_SCHEMA)), "cell_r8"
    ) == [None]


def test_filter_on_world_cell_does_not_duplicate_expression_in_plan(spark, capsys):
    cells_df = with_world_cells(
        spark.range(1).selectExpr("id + 40.689167D AS lat", "id - 74.044444D AS lon")
    )
    filtered_df = cells_df.where("cell_r9 = '892a1072b5bffff'")
    filtered_df.explain()
    assert capsys.readouterr().out.count("array_max") == 1
    assert filtered_df.count() == 1


def test_locate_stations_preserves_existing_cells(spark):
    stations_df = spark.sql(
        "SELECT 'A' short_name, 40.7D lat, -74D lon, 'x' cell_r7, 'y' cell_r8, 'z' cell_r9"
    )
    assert values(locate_stations(stations_df), "cell_r8") == ["y"]


def test_find_nearest_sites_matches_brute_force(spark):
    rng = random.Random(5)

    def make_random_point(point_id: int) -> tuple:
        spread = rng.choice([0.001, 0.1, 3, 45])
        return (
            f"{point_id:03d}",
            40 + rng.uniform(-1, 1) * spread,
            rng.uniform(-4, 4) * spread,
        )

    def haversine_term(a: tuple, b: tuple) -> float:
        lat1, lon1, lat2, lon2 = map(math.radians, (*a[1:], *b[1:]))
        return (
            math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        )

    points, sites = [*map(make_random_point, range(300)), ("far", -89.0, 179.9)], list(
        map(make_random_point, range(60))
    )
    sites += [(f"twin {name}", lat, lon) for name, lat, lon in sites[:20]]
    expected = [
        (point[0], min((haversine_term(point, site), site[0]) for site in sites)[1])
        for point in points
    ]
    points_df = make_dataframe(spark, points, f"id string, {POINT_SCHEMA}")
    sites_df = make_dataframe(spark, sites, f"site string, {POINT_SCHEMA}")
    assert (
        values(find_nearest_sites(points_df, "id", sites_df, "site"), "id", "site")
        == expected
    )
