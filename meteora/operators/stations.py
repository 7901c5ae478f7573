"""Great-circle geometry over the station table.

Pair searches bucket stations by their position on the unit sphere, so they
are equi-joins on grid cells rather than comparisons of every station with
every other one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteora.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, unit_sphere_xyz
from meteora.operators.spatial import k_nearest, pairs_within

XYZ = ["x", "y", "z"]


def with_xyz(stations: DataFrame, prefix: str = "") -> DataFrame:
    xyz = unit_sphere_xyz("lat", "lon")
    return stations.select("*", *[c.alias(f"{prefix}{n}") for c, n in zip(xyz, XYZ)])


def distances_to(stations: DataFrame, lat: float, lon: float, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Haversine km from a target place to every station: station, distance_km."""
    return stations.select("station", haversine_km("lat", "lon", F.lit(lat), F.lit(lon), radius_km).alias("distance_km"))


def pairs_within_km(stations: DataFrame, km: float, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Unordered pairs of different stations at most ``km`` apart: station_a < station_b, distance_km.

    Candidates come from a grid join on unit-sphere coordinates with a slightly
    widened chord; the haversine test then decides.
    """
    base = stations.select("station", "lat", "lon")
    left = with_xyz(base.select(F.col("station").alias("station_a"), "lat", "lon"), "a_").select(
        "station_a", F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), *[f"a_{n}" for n in XYZ]
    )
    right = with_xyz(base.select(F.col("station").alias("station_b"), "lat", "lon"), "b_").select(
        "station_b", F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), *[f"b_{n}" for n in XYZ]
    )
    chord = chord_for_km(km, radius_km) * (1 + 1e-9) + 1e-12
    cand = pairs_within(left, right, [f"a_{n}" for n in XYZ], [f"b_{n}" for n in XYZ], chord, distance_col="_chord")
    cand = cand.where(F.col("station_a") < F.col("station_b"))
    d = haversine_km("lat_a", "lon_a", "lat_b", "lon_b", radius_km)
    return cand.select("station_a", "station_b", d.alias("distance_km")).where(F.col("distance_km") <= F.lit(float(km)))


def nearest_other(stations: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """For every station, the nearest other station by haversine km, ties to the smaller id.

    Straight-line distance on the unit sphere orders places as great-circle
    distance does, up to rounding.  The level-wise grid search returns the nearest
    station with all that tie with it within rounding; the haversine distance
    then picks among them.
    """
    pts = with_xyz(stations.select(F.col("station").alias("id"), "lat", "lon"))
    qs = with_xyz(stations.select(F.col("station").alias("query_id"), "lat", "lon"), "q_").select(
        "query_id", F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"), *[f"q_{n}" for n in XYZ]
    )
    near = k_nearest(
        pts, qs, 1, XYZ, [f"q_{n}" for n in XYZ], "id", "query_id", exclude=F.col("id") == F.col("query_id"), tolerance=1e-9
    )
    d = haversine_km("q_lat", "q_lon", "lat", "lon", radius_km)
    best = near.select("query_id", "id", d.alias("km")).groupBy("query_id").agg(
        F.min(F.struct(F.col("km"), F.col("id"))).alias("b")
    )
    out = best.select(F.col("query_id").alias("station"), F.col("b.id").alias("nearest_station"), F.col("b.km").alias("distance_km"))
    return stations.select("station").join(out, "station", "left")


def register_audit(stations: DataFrame, regions: DataFrame, temps: DataFrame, precip: DataFrame, notes: DataFrame) -> DataFrame:
    """One row for each station id in any of the tables, with its counts in all of them.

    Columns: station, registered, n_regions, n_temperature, n_precipitation, n_notes,
    first_date and last_date of its readings, and n_outside: readings outside the
    operating period, null for a station that is not registered.  Each table is
    reduced to a row for each station (and day) before anything is joined.
    """
    days = None
    for column, table in (("n_temperature", temps), ("n_precipitation", precip)):
        counts = [(F.count(F.lit(1)) if column == c else F.lit(0).cast("bigint")).alias(c) for c in ("n_temperature", "n_precipitation")]
        found = table.groupBy("station", "obs_date").agg(*counts)
        days = found if days is None else days.unionByName(found)
    periods = stations.select("station", F.to_date("active_from").alias("_from"), F.to_date("active_to").alias("_to"))
    outside = (F.col("obs_date") < F.col("_from")) | (F.col("obs_date") > F.col("_to"))
    n = F.col("n_temperature") + F.col("n_precipitation")
    readings = days.join(periods, "station", "left").groupBy("station").agg(
        F.sum("n_temperature").alias("n_temperature"), F.sum("n_precipitation").alias("n_precipitation"),
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
        F.sum(F.when(outside, n).otherwise(0)).alias("_outside"),
    )
    listed = regions.select("station", "region").distinct().groupBy("station").agg(F.count(F.lit(1)).alias("n_regions"))
    written = notes.groupBy("station").agg(F.count(F.lit(1)).alias("n_notes"))
    every = stations.select("station", F.lit(True).alias("registered"))
    for table in (listed, readings, written):
        every = every.join(table, "station", "full")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return every.select(
        "station", F.coalesce("registered", F.lit(False)).alias("registered"), count("n_regions"),
        count("n_temperature"), count("n_precipitation"), count("n_notes"), "first_date", "last_date",
        F.when(F.col("registered"), F.coalesce("_outside", F.lit(0))).cast("bigint").alias("n_outside"),
    )
