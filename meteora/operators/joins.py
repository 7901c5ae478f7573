"""Joins with dimension tables; Spark broadcasts the sides whose size is below its own limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_coordinates(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` of the reading's station; unknown stations keep null coordinates.

    Station ids are unique in the station table, so no reading is duplicated.
    """
    coords = stations.select("station", "lat", "lon")
    return readings.join(coords, "station", "left")


def known_stations(readings: DataFrame, stations: DataFrame, extra: tuple[str, ...] = ("lat", "lon")) -> DataFrame:
    """Inner lookup of station attributes; readings of unknown stations drop out."""
    dim = stations.select("station", *extra)
    return readings.join(dim, "station", "inner")


def region_members(region_stations: DataFrame, region: str) -> DataFrame:
    """Distinct station ids listed for one region (exact text match on the name)."""
    return region_stations.where(F.col("region") == F.lit(region)).select("station").distinct()


def in_region(readings: DataFrame, members: DataFrame) -> DataFrame:
    """Membership test as a semi join: a station listed twice never duplicates a reading."""
    return readings.join(members, "station", "left_semi")
