"""Vectorized spherical geometry for spatial searches within a single grid cell.

The searches compare chord lengths (straight-line distances through the earth). Chords sort in the same order as
great-circle distances, and the full pairwise matrix takes a single matrix multiplication.
"""

import math

import numpy as np
import pyarrow as pa

from siteledger.functions.geo import EARTH_RADIUS_M

# Larger than the floating-point error of a chord length, so borderline candidates are never pruned.
TOLERANCE_M = 1e-6


def to_cartesian(points: pa.Table) -> np.ndarray:
    """Convert points to a (3, n) array of earth-centred x, y and z coordinates in metres."""
    lat, lon = np.radians(_lat_lon_array(points))
    return EARTH_RADIUS_M * np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def chord_length(metres: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)


def haversine_distances(a: pa.Table, b: pa.Table) -> np.ndarray:
    """Compute the row-wise haversine distances between the points in `a` and `b`."""
    start, end = _lat_lon_array(a), _lat_lon_array(b)
    lat_term, lon_term = np.sin(np.radians(end - start) / 2) ** 2
    half_chord = np.sqrt(
        lat_term + np.cos(np.radians(start[0])) * np.cos(np.radians(end[0])) * lon_term
    )
    return np.arcsin(np.minimum(half_chord, 1.0)) * (2 * EARTH_RADIUS_M)


def squared_chords(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared chord lengths, with one row per point in `a` and one column per point in `b`."""
    a, b = a - a[:, :1], b - a[:, :1]
    augmented_a = np.vstack([a, _squared_norms(a), np.ones_like(a[0])])
    return augmented_a.T @ np.vstack([-2 * b, np.ones_like(b[0]), _squared_norms(b)])


def radius_and_site_distances(
    points: np.ndarray, sites: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the radius of a bounding sphere around `points` and each site's distance from its centre."""
    centre = (points.min(axis=1) + points.max(axis=1))[:, None] / 2
    return math.sqrt(_squared_norms(points - centre).max()), np.sqrt(
        _squared_norms(sites - centre)
    )


def widest_axis_values(points: np.ndarray) -> np.ndarray:
    """Return the points' coordinates along the axis with the largest range."""
    return points[np.ptp(points, axis=1).argmax()]


def split_at_median(members: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Split `members` into lower and upper halves at the median of `values`."""
    median_index = len(members) // 2
    return np.split(members[np.argpartition(values, median_index)], [median_index])


def _lat_lon_array(points: pa.Table) -> np.ndarray:
    return np.array([points["latitude"].to_numpy(), points["longitude"].to_numpy()])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", vectors, vectors)
