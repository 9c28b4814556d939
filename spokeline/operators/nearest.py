"""Exact nearest-neighbour join that uses a spatial grid index to avoid a cross join of points and sites."""

from pyspark.sql import DataFrame

from spokeline.functions.geo import haversine_m, unit_vector
from spokeline.operators.grouping import aggregate

# The index is a hierarchical 3D grid of cubic cells. Level 0 cells span the globe, and each level is four
# times finer than the previous one, down to about 200 metres.
_FINEST_LEVEL = 8
_AXES = ("x", "y", "z")
_GRID_CELL_COLUMNS = ["level", *(f"cube_{axis}" for axis in _AXES)]


def _with_grid_cell(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"floor({axis} * pow(4, level) / 2) AS cube_{axis}" for axis in _AXES)
    )


def _explode_grid_levels(locations: DataFrame) -> DataFrame:
    cartesian_df = locations.withColumns(unit_vector("lat", "lon"))
    return _with_grid_cell(
        cartesian_df.selectExpr("*", f"explode(sequence(0, {_FINEST_LEVEL})) AS level")
    )


def find_nearest_sites(
    points: DataFrame, point_key: str, sites: DataFrame, site_key: str
) -> DataFrame:
    """Return each ``point_key`` with the ``site_key`` of its nearest site, breaking ties by the smallest ``site_key``.

    Each site is indexed under its own grid cell and the 26 adjacent cells. At the finest level where a point
    matches any site, its nearest site is less than four cell edges away, so a search at the next coarser level
    is guaranteed to find it.
    """
    site_index_df = _explode_grid_levels(sites).selectExpr(
        site_key, "lat AS site_lat", "lon AS site_lon", *_GRID_CELL_COLUMNS
    )
    for cell_col in _GRID_CELL_COLUMNS[1:]:
        site_index_df = site_index_df.selectExpr(
            f"* EXCEPT ({cell_col})",
            f"explode(sequence({cell_col} - 1, {cell_col} + 1)) AS {cell_col}",
        )

    matched_levels_df = _explode_grid_levels(
        points.select(point_key, "lat", "lon")
    ).join(site_index_df, _GRID_CELL_COLUMNS, "left_semi")
    search_levels_df = aggregate(
        matched_levels_df,
        [point_key, "lat", "lon", *_AXES],
        "greatest(max(level) - 1, 0) AS level",
    )
    candidates_df = _with_grid_cell(search_levels_df).join(
        site_index_df, _GRID_CELL_COLUMNS
    )
    distances_df = candidates_df.withColumn(
        "distance", haversine_m("lat", "lon", "site_lat", "site_lon")
    )
    return aggregate(
        distances_df,
        [point_key],
        f"min(struct(distance, {site_key})).{site_key} AS {site_key}",
    )
