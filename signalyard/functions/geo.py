"""Geospatial helpers for bounding boxes, distances and map tiles. Coordinates are in degrees."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    least,
    lit,
    lpad,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
MAX_ZOOM = 30


@dataclass(frozen=True)
class Box:
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self):
        if not (self.west <= self.east and self.south <= self.north):
            raise ValueError(f"expected west, south, east, north, got {self}")

    def contains(self, longitude: Column, latitude: Column) -> Column:
        return longitude.between(self.west, self.east) & latitude.between(
            self.south, self.north
        )


WORLD_BOUNDS = Box(-180.0, -90.0, 180.0, 90.0)


def to_cartesian(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian columns ``x``, ``y`` and ``z``, in metres.

    A grid on these coordinates has no discontinuity at the antimeridian and no polar distortion.
    """
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    axis_distance_m = cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": axis_distance_m * cos(lon_rad),
        "y": axis_distance_m * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_M,
    }


def haversine_distance_m(
    point_a: tuple[Column, Column], point_b: tuple[Column, Column]
) -> Column:
    """Return the haversine distance in metres between two ``(longitude, latitude)`` pairs."""
    lon_term, lat_term = (
        sin(radians(a - b) / 2) ** 2 for a, b in zip(point_a, point_b, strict=True)
    )
    haversine = (
        lat_term + cos(radians(point_a[1])) * cos(radians(point_b[1])) * lon_term
    )
    return asin(least(sqrt(haversine), lit(1.0))) * (2 * EARTH_RADIUS_M)


def chord_length_m(great_circle_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(great_circle_m / (2 * EARTH_RADIUS_M))


def tile_x(longitude: Column, zoom: int) -> Column:
    """Return the tile column, counted from the west, in an equirectangular ``2**zoom`` grid."""
    return _tile_index((longitude + 180) / 360, zoom)


def tile_y(latitude: Column, zoom: int) -> Column:
    """Return the tile row, counted from the north, in an equirectangular ``2**zoom`` grid."""
    return _tile_index((90 - latitude) / 180, zoom)


def _tile_index(fraction: Column, zoom: int) -> Column:
    if not 1 <= zoom <= MAX_ZOOM:
        raise ValueError(f"zoom must be between 1 and {MAX_ZOOM}")
    return least(floor(fraction * 2**zoom), lit(2**zoom - 1))


def tile_id(longitude: Column, latitude: Column, zoom: int) -> Column:
    """Return the quadkey of a valid position, with one digit ``xbit + 2 * ybit`` per zoom level."""

    def spread_bits(index: Column) -> Column:
        return conv(F.bin(index), 4, 10).cast("bigint")

    morton_code = spread_bits(tile_x(longitude, zoom)) + 2 * spread_bits(
        tile_y(latitude, zoom)
    )
    return lpad(conv(morton_code.cast("string"), 10, 4), zoom, "0")
