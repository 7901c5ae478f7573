"""Great-circle distances and Gaussian kernels as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth's radius used by the forecasting jobs, in km (not the usual 6371).
EARTH_RADIUS_KM = 6367.0

# exp(-x) is exactly 0.0 in double precision once x exceeds this value, so a
# Gaussian kernel vanishes for gaps beyond bandwidth * sqrt(2 * this).
EXP_UNDERFLOW = 745.2


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine great-circle distance in km between two points given in degrees.

    The ``asin`` argument is clamped at 1 with ``when`` so rounding cannot give
    NaN, while a null coordinate still gives a null distance.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(h)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_km) * F.asin(clamped)


def haversine_km_py(lat1: float, lon1: float, lat2: float, lon2: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """The same distance for plain Python numbers (used for parameters and tests)."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dlat, dlon = p2 - p1, math.radians(lon2) - math.radians(lon1)
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlon / 2) ** 2
    return 2 * radius_km * math.asin(min(1.0, math.sqrt(h)))


def gaussian_kernel(gap, bandwidth: float) -> Column:
    """Unnormalised Gaussian weight exp(-gap^2 / (2 h^2)); the constant is folded."""
    g = _col(gap)
    return F.exp(g * g * F.lit(-1.0 / (2.0 * bandwidth * bandwidth)))


def kernel_cutoff(bandwidth: float) -> float:
    """Gap beyond which :func:`gaussian_kernel` is exactly 0.0 in doubles."""
    return bandwidth * math.sqrt(2.0 * EXP_UNDERFLOW)


def unit_sphere_xyz(lat, lon) -> list[Column]:
    """Cartesian coordinates on the unit sphere, for grid bucketing of places."""
    p, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return [F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)]


def chord_for_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance on the unit sphere matching a great-circle distance."""
    return 2.0 * math.sin(min(math.pi, km / radius_km) / 2.0)
