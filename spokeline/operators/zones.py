"""Hexagonal zones on a planar grid covering a single city."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from spokeline.functions.geo import EARTH_RADIUS_M

# Latitude and longitude of the grid's origin.
CITY_CENTRE = (40.75, -73.98)
# Edge length in metres of a district, a neighbourhood and a pickup zone, by resolution.
CELL_EDGES_M = {7: 1200, 8: 461, 9: 174}

# A transform that adds cell_r7, cell_r8 and cell_r9 to a DataFrame with lat and lon columns.
Grid = Callable[[DataFrame], DataFrame]


def with_city_cells(
    points: DataFrame,
    centre: tuple[float, float] = CITY_CENTRE,
    edges_m: Mapping[int, float] = CELL_EDGES_M,
) -> DataFrame:
    """Add ``cell_r<resolution>``, formatted as ``resolution:q:r``, from each point's ``lat`` and ``lon``.

    Every resolution is computed from the coordinates, because hexagons do not nest exactly.
    """
    lat, lon = centre
    projected = points.selectExpr(
        "*",
        f"{EARTH_RADIUS_M} * radians(lon - {lon}D) * {math.cos(math.radians(lat))}D AS east",
        f"{EARTH_RADIUS_M} * radians(lat - {lat}D) AS north",
    )
    axial_exprs = {
        f"hexagon_{resolution}": (
            f"(sqrt(3) * east - north) / {3 * edge}D",
            f"2 * north / {3 * edge}D",
        )
        for resolution, edge in edges_m.items()
    }
    cell_exprs = (
        f"concat('{res}:', hexagon_{res}.q, ':', hexagon_{res}.r) AS cell_r{res}"
        for res in edges_m
    )
    return with_nearest_hexagons(projected, axial_exprs).selectExpr(
        *points.columns, *cell_exprs
    )


def with_nearest_hexagons(
    df: DataFrame, axial_exprs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """For each named pair of fractional axial coordinates, add the containing hexagon as a struct ``(q, r)``.

    All three cube coordinates are rounded, and the one with the largest error is recomputed from the other two.
    """
    cube_df = df.selectExpr(
        "*",
        *(
            f"named_struct('q', {q}, 'r', {r}, 's', -({q}) - ({r})) AS {name}"
            for name, (q, r) in axial_exprs.items()
        ),
    )

    def cube_round_expr(name: str) -> str:
        q, r, s = (f"floor({name}.{axis} + 0.5D)" for axis in "qrs")
        error_q, error_r, error_s = (
            f"abs({rounded} - {name}.{axis})" for rounded, axis in zip((q, r, s), "qrs")
        )
        return f"""
            CASE WHEN {error_q} >= greatest({error_r}, {error_s}) THEN named_struct('q', -{r} - {s}, 'r', {r})
                 WHEN {error_r} >= {error_s} THEN named_struct('q', {q}, 'r', -{q} - {s})
                 ELSE named_struct('q', {q}, 'r', {r}) END AS {name}"""

    return cube_df.selectExpr(*df.columns, *map(cube_round_expr, axial_exprs))
