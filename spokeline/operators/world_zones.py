"""Global H3 cell ids computed with built-in Spark expressions, for joining to external data and other cities.

A point is projected onto the nearest face of an icosahedron and snapped to that face's hexagonal lattice.
Each coarser lattice has one seventh as many cells, so traversing the parents up to the base cell yields one
digit from 0 to 6 per resolution (Sahr, "Central place indexing", Cartographica 2019).
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.functions.geo import unit_vector
from spokeline.operators.icosahedron import (
    BASE_CELL_SPACING,
    DIRECTION_DIGITS,
    ROTATION_60_DEG,
    base_cell_views,
    faces,
)
from spokeline.operators.zones import CELL_EDGES_M, with_nearest_hexagons

# Lattice positions are expressed as q + r * ROTATION_60_DEG. These are a coarser lattice's unit step in the
# coordinates of the next finer one, which is rotated in opposite directions at even and odd resolutions.
_EVEN_STEP, _ODD_STEP = (2, 1), (3, -1)
# Rotating a direction by 60 degrees multiplies its digit by this value, modulo 7.
_ROTATION_MULTIPLIER = 5


def _to_axial(position: complex) -> tuple[float, float]:
    r = position.imag / ROTATION_60_DEG.imag
    return position.real - r / 2, r


def _nearest_face_expr() -> str:
    """Build SQL for the nearest face's number and the point's coordinates along that face's three axes."""

    def project(face_id: int, axes: Sequence[Sequence[float]]) -> str:
        coords = (
            f"{x}D * x + {y}D * y + {z}D * z AS {name}"
            for name, (x, y, z) in zip(("up", "re", "im"), axes)
        )
        return f"struct({', '.join(coords)}, {face_id} AS number)"

    return f"array_max(array({', '.join(project(face_id, face.axes) for face_id, face in enumerate(faces()))}))"


def _lattice_position_exprs(resolution: int) -> tuple[str, str]:
    steps = (
        _ODD_STEP if level % 2 else _EVEN_STEP for level in range(1, resolution + 1)
    )
    scale = math.prod(q + r * ROTATION_60_DEG for q, r in steps) / BASE_CELL_SPACING
    q, r = (
        f"({re}D * face.re + {im}D * face.im) / face.up"
        for re, im in zip(_to_axial(scale), _to_axial(scale * 1j))
    )
    return q, r


def _base_cell_path_expr(resolution: int) -> str:
    """Build SQL for the position of a hexagon's base cell and the ``digits`` of the path down to the hexagon."""

    def parent_expr(a: int, b: int) -> str:
        q = f"bigint(rint(({a + b} * cell.q + {b} * cell.r) / 7))"
        r = f"bigint(rint(({a} * cell.r + {-b} * cell.q) / 7))"
        offset = f"cell.q + {_ROTATION_MULTIPLIER} * cell.r - ({q} + {_ROTATION_MULTIPLIER} * {r}) * {a + _ROTATION_MULTIPLIER * b}"
        digit = f"pmod({DIRECTION_DIGITS[0]} * ({offset}), 7)"
        return (
            f"struct({q} AS q, {r} AS r, array_prepend(cell.digits, {digit}) AS digits)"
        )

    initial = f"struct(hexagon_{resolution}.q, hexagon_{resolution}.r, cast(array() AS array<bigint>) AS digits)"
    step = f"if(level % 2 = 1, {parent_expr(*_ODD_STEP)}, {parent_expr(*_EVEN_STEP)})"
    return f"aggregate(array_remove(sequence({resolution}, 0), 0), {initial}, (cell, level) -> {step})"


def _base_cell_map_expr() -> str:
    """Build a constant SQL map from ``face:q:r`` to its base cell and the digit multiplier for each leading digit."""
    cells = {}
    for base_cell, face, position, rotations in base_cell_views():
        multipliers = {
            digit: _ROTATION_MULTIPLIER**rotation
            for digit, rotation in zip(DIRECTION_DIGITS, rotations)
        }
        q, r = map(round, _to_axial(position))
        cells[f"{face}:{q}:{r}"] = {
            "number": base_cell,
            "multipliers": [multipliers.get(digit, 1) for digit in range(7)],
        }
    return f"from_json('{json.dumps(cells)}', 'map<string, struct<number: bigint, multipliers: array<int>>>')"


def _cell_id_expr(resolution: int) -> str:
    """Build SQL for the 64-bit hexadecimal H3 id: mode 1, resolution, base cell, and 15 digits padded with 7s."""
    base_cell = f"base_{resolution}"
    digits = f"path_{resolution}.digits"
    multiplier = (
        f"{base_cell}.multipliers[int(coalesce(get(array_remove({digits}, 0L), 0), 0))]"
    )
    header = f"{1 << 14 | resolution << 7} + {base_cell}.number"
    unpadded_id = f"aggregate({digits}, {header}, (id, digit) -> id * 8 + digit * {multiplier} % 7)"
    return f"lower(hex(shiftleft({unpadded_id} + 1, {3 * (15 - resolution)}) - 1))"


def with_world_cells(
    points: DataFrame, resolutions: Sequence[int] = tuple(CELL_EDGES_M)
) -> DataFrame:
    """Add ``cell_r<resolution>``, an id such as ``892a1072b5bffff``, from each point's ``lat`` and ``lon``."""
    projected = points.withColumns(unit_vector("lat", "lon")).selectExpr(
        *points.columns, f"{_nearest_face_expr()} AS face"
    )
    snapped = with_nearest_hexagons(
        projected,
        {f"hexagon_{res}": _lattice_position_exprs(res) for res in resolutions},
    )
    keys = {
        res: f"concat(face.number, ':', path_{res}.q, ':', path_{res}.r)"
        for res in resolutions
    }
    paths_df = snapped.selectExpr(
        "*", *(f"{_base_cell_path_expr(res)} AS path_{res}" for res in resolutions)
    )
    base_cells_df = paths_df.selectExpr(
        "*",
        *(f"{_base_cell_map_expr()}[{key}] AS base_{res}" for res, key in keys.items()),
    )
    id_exprs = ", ".join(f"{_cell_id_expr(res)} AS cell_r{res}" for res in resolutions)
    # The generator blocks predicate pushdown on the ids, which would inline every step above into a huge expression.
    return base_cells_df.selectExpr(
        *points.columns, f"inline(array(struct({id_exprs})))"
    )
