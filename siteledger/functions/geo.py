"""Bounding boxes and great-circle distances for coordinates in degrees."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from siteledger.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


class Bounds(NamedTuple):
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    @property
    def longest_parallel(self) -> float:
        """Maximum length of one degree of longitude within the box, in degrees of latitude."""
        min_abs_latitude = (
            0.0
            if self.south < 0 < self.north
            else min(abs(self.south), abs(self.north))
        )
        return math.cos(math.radians(min_abs_latitude))

    @property
    def shortest_parallel(self) -> float:
        """Minimum length of one degree of longitude within the box, in degrees of latitude."""
        return math.cos(math.radians(max(abs(self.south), abs(self.north))))

    def contains(
        self, latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
    ) -> Column:
        """Check whether the point is inside the box. Return null if the result depends on a null coordinate."""
        in_latitude_range = as_column(latitude).between(self.south, self.north)
        return in_latitude_range & as_column(longitude).between(self.west, self.east)

    def degrees_covering(self, metres: float) -> tuple[float, float]:
        """Return upper bounds on the latitude and longitude deltas between points at most `metres` apart."""
        half_chord = min(
            1.0, math.sin(metres / EARTH_RADIUS_M / 2) / self.shortest_parallel
        )
        rounding_margin = 1 + 1e-6
        return (
            metres / METRES_PER_DEGREE * rounding_margin,
            math.degrees(2 * math.asin(half_chord)) * rounding_margin,
        )

    def degrees_within(self, metres: float) -> tuple[float, float]:
        """Return the height and width, in degrees, of a cell in which any two points are at most `metres` apart."""
        cell_height = 0.7 * metres / METRES_PER_DEGREE
        return cell_height, cell_height / self.longest_parallel


WORLD = Bounds(-90.0, 90.0, -180.0, 180.0)
COUNTRY_BOUNDS = Bounds(50.7, 53.6, 3.3, 7.3)


def distance_m(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Compute the haversine distance in metres. Identical points give exactly 0."""
    lat_term = sin(radians(as_column(latitude_b) - as_column(latitude_a)) / 2)
    lon_term = sin(radians(as_column(longitude_b) - as_column(longitude_a)) / 2)
    half_chord = sqrt(
        lat_term**2 + cos(radians(latitude_a)) * cos(radians(latitude_b)) * lon_term**2
    )
    return asin(when(half_chord > 1, 1.0).otherwise(half_chord)) * (2 * EARTH_RADIUS_M)
