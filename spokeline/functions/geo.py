"""Distance calculations for coordinates in degrees, and encodings for origin-destination zone pairs."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
# Number of hash buckets for origin-destination pairs.
OD_HASH_BUCKETS = 1_000_000


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance in metres."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return expr(f"{2 * EARTH_RADIUS_M} * asin(sqrt({haversine}))")


def manhattan_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the Manhattan distance in metres: north-south plus east-west, both measured from the first point."""
    return haversine_m(lat1, lon1, lat2, lon1) + haversine_m(lat1, lon1, lat1, lon2)


def dist_ratio(euclidean_col: str, manhattan_col: str) -> Column:
    """Return the ratio of Euclidean to Manhattan distance, or 1 for a round trip."""
    return expr(f"if({manhattan_col} = 0, 1D, {euclidean_col} / {manhattan_col})")


def od_pair(origin_col: str, destination_col: str) -> Column:
    """Concatenate two zones into a directed origin-destination key."""
    return expr(f"concat({origin_col}, '_', {destination_col})")


def od_encoded(pair_col: str) -> Column:
    """Hash an origin-destination pair to a stable numeric code: its full 128-bit MD5 modulo one million.

    The digest overflows a long, so each half is first reduced to its last six decimal digits.
    """
    high, low = (
        f"bigint(substring(conv(substring(md5({pair_col}), {start}, 16), 16, 10), -6))"
        for start in (1, 17)
    )
    return expr(
        f"double(({high} * {2**64 % OD_HASH_BUCKETS} + {low}) % {OD_HASH_BUCKETS})"
    )


def unit_vector(lat: str, lon: str) -> dict[str, Column]:
    """Return a position's ``x``, ``y`` and ``z`` coordinates on the unit sphere, for ``withColumns``."""
    return {
        "x": expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"sin(radians({lat}))"),
    }
