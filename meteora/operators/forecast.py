"""Kernel forecasts of temperature at a place, date and time of day.

A forecast is a Nadaraya-Watson mean of earlier readings: every history
reading is weighted by Gaussian kernels of its distance (km), its day gap and
its hour gap to the target, combined by sum or by product.

The distance kernel depends only on the station, the day kernel only on the
reading's date and the hour kernel only on its time of day.  So each job is
one scan of the readings: the station kernel is computed on the small station
table, the readings are reduced to per-time-of-day sums, and the target times
are applied to those few sums:

* product: sum_t k_t * S(k_s k_d y)  /  sum_t k_t * S(k_s k_d)
* sum:     sum_t [S((k_s + k_d) y) + k_t S(y)]  /  sum_t [S(k_s + k_d) + k_t n]

where S is a sum over the readings at one time of day.  These equal the
row-by-row formulas exactly in real arithmetic.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteora.functions.calendar import is_time_of_day, parse_time_text, time_of_day_seconds
from meteora.functions.geo import (
    EARTH_RADIUS_KM,
    chord_for_km,
    gaussian_kernel,
    haversine_km,
    kernel_cutoff,
)
from meteora.operators.spatial import pairs_within
from meteora.operators.stations import XYZ, with_xyz


def forecast_times(first: str = "04:00:00", last: str = "22:00:00", every_hours: int = 2, extra: tuple[str, ...] = ("00:00:00",)) -> list[str]:
    """Target times from ``first`` to ``last`` every few hours, then the extra times."""
    a, b = parse_time_text(first), parse_time_text(last)
    times = [seconds_to_text(s) for s in range(a, b + 1, every_hours * 3600)]
    return times + list(extra)


def seconds_to_text(s: int) -> str:
    return f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}"


def timed(temps: DataFrame) -> DataFrame:
    """Readings with a value and a well-formed time, as station, obs_date, obs_second and temperature.

    Takes tables with ``obs_time`` as text as well as what the text readers return,
    which holds ``obs_second``.
    """
    known = temps.where(F.col("temperature").isNotNull())
    if "obs_second" not in temps.columns:
        known = known.where(is_time_of_day("obs_time")).withColumn("obs_second", time_of_day_seconds("obs_time"))
    return known.select("station", "obs_date", "obs_second", "temperature")


def history(temps: DataFrame, date: dt.date, h_days: float | None = None) -> DataFrame:
    """Readings strictly before the target date with a value and a well-formed time.

    ``h_days`` leaves out days so long before the date that a day kernel of this
    bandwidth is exactly zero.  Use it where the kernels are multiplied.
    """
    wanted = F.col("obs_date") < F.lit(date)
    if h_days is not None and (days := math.ceil(kernel_cutoff(h_days))) < date.toordinal():
        wanted &= F.col("obs_date") >= F.lit(date - dt.timedelta(days=days))
    return timed(temps.where(wanted))


def station_kernel(stations: DataFrame, lat: float, lon: float, h_km: float, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Distance (km) and distance kernel of every station to the target place."""
    d = haversine_km("lat", "lon", F.lit(lat), F.lit(lon), radius_km)
    return stations.select("station", d.alias("distance_km")).withColumn("k_distance", gaussian_kernel("distance_km", h_km))


def _day_gap(date: dt.date) -> Column:
    return F.abs(F.datediff(F.lit(date), F.col("obs_date")))


def kernel_weights(
    temps: DataFrame,
    stations: DataFrame,
    lat: float,
    lon: float,
    date: dt.date,
    time_text: str,
    h_km: float = 100.0,
    h_days: float = 30.0,
    h_hours: float = 3.0,
) -> DataFrame:
    """Every history reading with its distance, gaps and the three kernel weights."""
    target = parse_time_text(time_text)
    ks = station_kernel(stations, lat, lon, h_km)
    hist = history(temps, date).join(ks, "station", "inner")
    hour_gap = F.abs(F.col("obs_second") - F.lit(target)) / F.lit(3600.0)
    return hist.select(
        "station",
        "obs_date",
        "obs_second",
        "temperature",
        "distance_km",
        _day_gap(date).cast("int").alias("day_gap"),
        hour_gap.alias("hour_gap"),
        "k_distance",
    ).select(
        "*",
        gaussian_kernel("day_gap", h_days).alias("k_date"),
        gaussian_kernel("hour_gap", h_hours).alias("k_time"),
    ).select(
        "station", "obs_date", "obs_second", "temperature", "distance_km", "day_gap", "hour_gap",
        "k_distance", "k_date", "k_time",
    )


def _targets(times: list[str]) -> Column:
    return F.array(*[F.struct(F.lit(t).alias("target_time"), F.lit(parse_time_text(t)).alias("target_second")) for t in times])


def kernel_forecast(
    temps: DataFrame,
    stations: DataFrame,
    lat: float,
    lon: float,
    date: dt.date,
    times: list[str],
    combine: str = "sum",
    h_km: float = 100.0,
    h_days: float = 30.0,
    h_hours: float = 3.0,
) -> DataFrame:
    """One forecast per target time: target_time, forecast (null without history or weight)."""
    if combine not in ("sum", "product"):
        raise ValueError("combine must be 'sum' or 'product'")
    ks = station_kernel(stations, lat, lon, h_km).select("station", "k_distance")
    hist = history(temps, date, h_days if combine == "product" else None).join(ks, "station", "inner")
    kd = gaussian_kernel(_day_gap(date), h_days)
    y = F.col("temperature")
    if combine == "product":
        w = F.col("k_distance") * kd
        per_second = hist.groupBy("obs_second").agg(F.sum(w * y).alias("a"), F.sum(w).alias("b"))
    else:
        w = F.col("k_distance") + kd
        per_second = hist.groupBy("obs_second").agg(
            F.sum(w * y).alias("a"), F.sum(w).alias("b"), F.sum(y).alias("sy"), F.count(F.lit(1)).alias("n")
        )
    # At most one row per second of the day; each gets the eleven targets.
    spread = per_second.select("*", F.explode(_targets(times)).alias("t"))
    kt = gaussian_kernel(F.abs(F.col("obs_second") - F.col("t.target_second")) / F.lit(3600.0), h_hours)
    if combine == "product":
        num, den = kt * F.col("a"), kt * F.col("b")
    else:
        num, den = F.col("a") + kt * F.col("sy"), F.col("b") + kt * F.col("n")
    totals = spread.groupBy(F.col("t.target_time").alias("target_time")).agg(F.sum(num).alias("num"), F.sum(den).alias("den"))
    every = per_target_frame(temps.sparkSession, times)
    out = every.join(totals, "target_time", "left")
    return out.select("target_time", F.try_divide(F.col("num"), F.col("den")).alias("forecast"))


def per_target_frame(spark, times: list[str]) -> DataFrame:
    return spark.createDataFrame([(t,) for t in times], "target_time STRING")


def _station_pairs_within_kernel(stations: DataFrame, h_km: float, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """(target station, source station, k_distance) for pairs whose kernel is not exactly 0.

    Beyond the cutoff the Gaussian is exactly 0.0 in doubles, so dropping those
    pairs changes no sum; the grid join finds the rest without pairing every
    station with every other one.
    """
    cutoff = kernel_cutoff(h_km)
    chord = chord_for_km(cutoff, radius_km) * (1 + 1e-9) + 1e-12
    base = stations.select("station", "lat", "lon")
    tgt = with_xyz(base, "t_").select(
        F.col("station").alias("target"), F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), *[f"t_{n}" for n in XYZ]
    )
    src = with_xyz(base, "s_").select(
        F.col("station").alias("source"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), *[f"s_{n}" for n in XYZ]
    )
    cand = pairs_within(tgt, src, [f"t_{n}" for n in XYZ], [f"s_{n}" for n in XYZ], chord, distance_col="_chord")
    d = haversine_km("t_lat", "t_lon", "s_lat", "s_lon", radius_km)
    return cand.select("target", "source", gaussian_kernel(d, h_km).alias("k_distance"))


def station_grid_forecast(
    temps: DataFrame,
    stations: DataFrame,
    date: dt.date,
    time_text: str = "12:00:00",
    h_km: float = 100.0,
    h_days: float = 30.0,
    h_hours: float = 3.0,
) -> DataFrame:
    """Product-kernel forecast at every station's own place for one date and time.

    History is reduced to one weighted sum per source station in a single
    scan; the station-to-station kernel then combines those sums per target.
    """
    target = parse_time_text(time_text)
    known = stations.select("station")
    hist = history(temps, date, h_days).join(known, "station", "left_semi")
    kd = gaussian_kernel(_day_gap(date), h_days)
    kt = gaussian_kernel(F.abs(F.col("obs_second") - F.lit(target)) / F.lit(3600.0), h_hours)
    w = kd * kt
    per_source = hist.groupBy(F.col("station").alias("source")).agg(
        F.sum(w * F.col("temperature")).alias("a"), F.sum(w).alias("b")
    )
    pairs = _station_pairs_within_kernel(stations, h_km)
    combined = pairs.join(per_source, "source", "inner").groupBy("target").agg(
        F.sum(F.col("k_distance") * F.col("a")).alias("num"), F.sum(F.col("k_distance") * F.col("b")).alias("den")
    )
    out = known.join(combined.withColumnRenamed("target", "station"), "station", "left")
    return out.select("station", F.try_divide(F.col("num"), F.col("den")).alias("forecast"))


def station_forecasts(
    temps: DataFrame,
    stations: DataFrame,
    date: dt.date,
    times: list[str],
    combine: str = "product",
    h_km: float = 100.0,
    h_days: float = 30.0,
    h_hours: float = 3.0,
) -> DataFrame:
    """Forecasts at every station's own place for all times: station, target_time, forecast (null without weight).

    One scan reduces the history to a few sums for each source station.  Where the
    kernels are added, those of date and time are the same for all places, so only
    the distance part is summed by pairs of stations.
    """
    if combine not in ("sum", "product"):
        raise ValueError("combine must be 'sum' or 'product'")
    known = stations.select("station")
    hist = history(temps, date, h_days if combine == "product" else None).join(known, "station", "left_semi")
    y, kd = F.col("temperature"), gaussian_kernel(_day_gap(date), h_days)
    kt = [gaussian_kernel(F.abs(F.col("obs_second") - F.lit(parse_time_text(t))) / F.lit(3600.0), h_hours) for t in times]
    weights = [kd * k for k in kt] if combine == "product" else [F.lit(1.0)]
    sums = [F.sum(w * v).alias(f"{c}{i}") for i, w in enumerate(weights) for c, v in (("a", y), ("b", F.lit(1.0)))]
    per_source = hist.groupBy(F.col("station").alias("source")).agg(*sums)
    names = per_source.columns[1:]
    near = _station_pairs_within_kernel(stations, h_km).join(per_source, "source").groupBy(F.col("target").alias("station"))
    near = known.join(near.agg(*[F.sum(F.col("k_distance") * F.col(c)).alias(c) for c in names]), "station", "left")
    if combine == "product":
        shares = [F.try_divide(F.col(f"a{i}"), F.col(f"b{i}")) for i in range(len(times))]
    else:
        everywhere = hist.agg(*[F.sum((kd + k) * v) for k in kt for v in (y, F.lit(1.0))]).first()
        part = lambda c, more: F.coalesce(c, F.lit(0.0)) + F.lit(more or 0.0)
        shares = [F.try_divide(part("a0", everywhere[2 * i]), part("b0", everywhere[2 * i + 1])) for i in range(len(times))]
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("target_time"), f.alias("forecast")) for t, f in zip(times, shares)]))
    return near.select("station", each.alias("f")).select("station", "f.*")


def forecast_backtest(
    temps: DataFrame,
    stations: DataFrame,
    date: dt.date,
    h_km: float = 100.0,
    h_days: float = 30.0,
    h_hours: float = 3.0,
) -> DataFrame:
    """Product-kernel forecasts for every observed reading of one day, against the observation.

    Targets are the well-formed readings of ``date`` at known stations; each is
    forecast from the readings before ``date`` at the station's place and the
    reading's time of day.  History is reduced to sums per (source station,
    time of day) in one scan.  Result per target reading: station, obs_second,
    observed, forecast, error (forecast - observed).
    """
    known = stations.select("station")
    hist = history(temps, date, h_days).join(known, "station", "left_semi")
    kd = gaussian_kernel(_day_gap(date), h_days)
    per_source = hist.groupBy(F.col("station").alias("source"), F.col("obs_second").alias("src_second")).agg(
        F.sum(kd * F.col("temperature")).alias("a"), F.sum(kd).alias("b")
    )
    day = timed(temps.where(F.col("obs_date") == F.lit(date))).join(known, "station", "left_semi")
    targets = day.select("station", "obs_second", F.col("temperature").alias("observed"))
    # Target times of day are bounded by the 86,400 seconds of a day (24 for hourly
    # readings), so they travel as literals and each per-source sum gets every one.
    seconds = sorted(r[0] for r in targets.select("obs_second").distinct().collect())
    if not seconds:
        seconds = [0]
    by_time = per_source.select("*", F.explode(F.array(*[F.lit(int(s)) for s in seconds])).alias("tgt_second"))
    kt = gaussian_kernel(F.abs(F.col("src_second") - F.col("tgt_second")) / F.lit(3600.0), h_hours)
    per_source_time = by_time.groupBy("source", "tgt_second").agg(F.sum(kt * F.col("a")).alias("a"), F.sum(kt * F.col("b")).alias("b"))
    pairs = _station_pairs_within_kernel(stations, h_km)
    combined = (
        pairs.join(per_source_time, "source", "inner")
        .groupBy(F.col("target").alias("station"), F.col("tgt_second").alias("obs_second"))
        .agg(F.sum(F.col("k_distance") * F.col("a")).alias("num"), F.sum(F.col("k_distance") * F.col("b")).alias("den"))
    )
    out = targets.join(combined, ["station", "obs_second"], "left")
    fc = F.try_divide(F.col("num"), F.col("den"))
    return out.select("station", "obs_second", "observed", fc.alias("forecast")).withColumn(
        "error", F.col("forecast") - F.col("observed")
    )
