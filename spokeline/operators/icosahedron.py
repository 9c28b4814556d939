"""The 20 faces and 122 base cells of the global H3 grid, derived from the orientation of its icosahedron.

Positions on a face are complex numbers in its gnomonic plane. Neighbouring base cells are one unit apart,
and the face's three corners lie at distance 2, the first on the real axis.
"""

import cmath
import functools
import math
from dataclasses import dataclass

import numpy as np

# The published orientation, in radians: latitude and longitude of the centre of the first face, and the
# azimuth from there to its first corner.
FIRST_FACE = (0.803582649718989942, 1.248397419617396099, 5.619958268523939882)
# The distance between neighbouring base cells in the plane tangent to the unit sphere.
BASE_CELL_SPACING = (3 - math.sqrt(5)) / 2

ROTATION_60_DEG = cmath.rect(1, math.pi / 3)
# The H3 index digit of the child cell in each direction from its parent's centre, anticlockwise.
DIRECTION_DIGITS = (4, 6, 2, 3, 1, 5)

_CORNERS = tuple(2 * ROTATION_60_DEG**direction for direction in (0, 2, 4))
# The directions of a pentagon's five sectors, anticlockwise from its home face. Direction 4 is omitted.
_PENTAGON_SECTORS = (3, 5, 0, 1, 2)


@dataclass(frozen=True, eq=False)
class Face:
    """A triangular face of the icosahedron."""

    corners: tuple[str, str, str]
    """Vertex names, anticlockwise."""
    axes: np.ndarray
    """Unit vectors: to the face's centre, then along its real and imaginary axes."""
    own_cells: tuple[complex, ...]
    """Positions of the base cells with this home face, whose directions determine their child digits."""

    def height(self, position: complex) -> float:
        """Return the sine of the latitude of a position."""
        point = (
            np.array(
                [
                    1,
                    position.real * BASE_CELL_SPACING,
                    position.imag * BASE_CELL_SPACING,
                ]
            )
            @ self.axes
        )
        return point[2] / np.linalg.norm(point)

    def corner(self, vertex: str) -> complex:
        """Return the position of one of the face's vertices."""
        return _CORNERS[self.corners.index(vertex)]


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def _orthonormal_basis(normal: np.ndarray, reference: np.ndarray) -> np.ndarray:
    normal = _normalize(normal)
    tangent = _normalize(reference - normal * (normal @ reference))
    return np.array([normal, tangent, np.cross(normal, tangent)])


def _direction_index(offset: complex) -> int:
    return round(cmath.phase(offset) / (math.pi / 3)) % 6


@functools.cache
def faces() -> list[Face]:
    """Return the 20 faces: five around the top vertex, ten around the middle and five around the bottom vertex."""
    lat, lon, azimuth = FIRST_FACE
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    corner_offset = cmath.rect(2 * BASE_CELL_SPACING, -azimuth)
    polar_basis = _orthonormal_basis(
        np.array([1, corner_offset.real, corner_offset.imag])
        @ _orthonormal_basis(centre, np.array([0, 0, 1])),
        centre,
    )

    vertices = {"top": polar_basis[0], "bottom": -polar_basis[0]}
    for i in range(5):
        for ring, height, angle_steps in (
            ("upper", 1, 2 * i - 1),
            ("lower", -1, 2 * i),
        ):
            ring_offset = cmath.rect(2, angle_steps * math.pi / 5)
            vertices[f"{ring}{i}"] = _normalize(
                np.array([height, ring_offset.real, ring_offset.imag]) @ polar_basis
            )

    def build_face(
        corners: tuple[str, str, str], owned_edges: tuple[int, ...], owns_corner: bool
    ) -> Face:
        cells = [
            0j,
            *(ROTATION_60_DEG**direction for direction in (0, 2, 4, *owned_edges)),
        ]
        axes = _orthonormal_basis(
            sum(vertices[name] for name in corners), vertices[corners[0]]
        )
        return Face(
            corners, axes, (*cells, _CORNERS[0]) if owns_corner else tuple(cells)
        )

    return [
        face
        for i, next_i in zip(range(5), (1, 2, 3, 4, 0))
        for face in (
            build_face(
                ("top", f"upper{i}", f"upper{next_i}"), (1, 3), owns_corner=i == 0
            ),
            build_face(
                (f"lower{i}", f"upper{next_i}", f"upper{i}"), (5,), owns_corner=True
            ),
            build_face(
                (f"upper{next_i}", f"lower{i}", f"lower{next_i}"),
                (1,),
                owns_corner=True,
            ),
            build_face(
                ("bottom", f"lower{next_i}", f"lower{i}"),
                (3, 5),
                owns_corner=next_i == 0,
            ),
        )
    ]


def _hexagon_projections(
    home_face: Face, position: complex
) -> list[tuple[Face, complex, list[int]]]:
    """Project a hexagon onto its home face and, by unfolding along the shared edge, onto adjacent faces."""
    projections = []
    for face in faces():
        shared_vertices = [
            vertex for vertex in face.corners if vertex in home_face.corners
        ]
        if len(shared_vertices) >= 2:
            start, end = shared_vertices[:2]
            rotation = (face.corner(end) - face.corner(start)) / (
                home_face.corner(end) - home_face.corner(start)
            )
            unfolded_position = (
                face.corner(start) + (position - home_face.corner(start)) * rotation
            )
            # Cells as far from the centre as the corners never overlap the face.
            if abs(unfolded_position) < 1.9:
                projections.append(
                    (face, unfolded_position, [-_direction_index(rotation) % 6] * 6)
                )
    return projections


def _pentagon_projections(home_face: Face) -> list[tuple[Face, complex, list[int]]]:
    """Project a pentagon onto its five surrounding faces, rotating sectors to skip the missing sixth sector."""
    vertex, face, projections = home_face.corners[0], home_face, []
    for sector in range(5):
        inward_direction = _direction_index(-face.corner(vertex))
        target_sectors = (
            sector + (direction - inward_direction + 3) % 6 - 3
            for direction in range(6)
        )
        rotations = [
            (_PENTAGON_SECTORS[target_sector % 5] - direction) % 6
            for direction, target_sector in enumerate(target_sectors)
        ]
        projections.append((face, face.corner(vertex), rotations))
        edge = {vertex, face.corners[face.corners.index(vertex) - 1]}
        face = next(
            other
            for other in faces()
            if other is not face and edge <= set(other.corners)
        )
    return projections


@functools.cache
def base_cell_views() -> list[tuple[int, int, complex, list[int]]]:
    """Return the projection of each base cell onto each face it overlaps. Cells are numbered from north to south.

    Each tuple holds the cell number, the face index, the cell's position on that face and, for each direction from
    the cell's centre, the number of 60-degree rotations that align a descendant with the cell's home face.
    """
    cells = sorted(
        ((face, position) for face in faces() for position in face.own_cells),
        key=lambda cell: -cell[0].height(cell[1]),
    )
    return [
        (cell_number, faces().index(face), projected_position, rotations)
        for cell_number, (home_face, position) in enumerate(cells)
        for face, projected_position, rotations in (
            _pentagon_projections(home_face)
            if position == _CORNERS[0]
            else _hexagon_projections(home_face, position)
        )
    ]
