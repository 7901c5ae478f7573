"""Choosing the bandwidths of kernel forecasts by forecasting readings that are known.

The readings are read once for all candidates.  The day kernels depend on the date and the
hour kernels on the time of day, so the history shrinks to a few sums for each source
station, target day and time of day.  One task for each target day then applies the hour
and distance kernels of all candidates to these sums as matrix products.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteora.functions.geo import EARTH_RADIUS_KM, gaussian_kernel, kernel_cutoff
from meteora.operators.forecast import timed

#: A target counts only if its weights add up to more than this under every candidate.
LEAST_WEIGHT = 1e-100
#: Targets whose distances to all stations are worked out together.
TARGETS_AT_ONCE = 500


def great_circle_km(lat: np.ndarray, lon: np.ndarray, other_lat: np.ndarray, other_lon: np.ndarray) -> np.ndarray:
    """Haversine distance of each place to each other place."""
    a, b = np.radians(lat)[:, None], np.radians(other_lat)[None, :]
    half = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(other_lon[None, :] - lon[:, None]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(half)))


def _kernel(distance: np.ndarray, bandwidth: float) -> np.ndarray:
    return np.exp(-(distance**2) / (2 * bandwidth**2))


def bandwidth_errors(
    temps: DataFrame, stations: DataFrame, first: dt.date, last: dt.date, km: list[float], days: list[float], hours: list[float]
) -> DataFrame:
    """Error of product-kernel forecasts of all readings from ``first`` to ``last``, for each combination of bandwidths.

    Each reading is forecast at its station from all readings of earlier dates.  Returns
    h_km, h_days, h_hours, n_scored, rmse and chosen, which marks the smallest error
    (ties: the smallest bandwidths in this order).  Station ids must be unique; readings
    of other stations take no part.
    """
    places = stations.select("station", "lat", "lon")
    cutoff = dt.timedelta(days=math.ceil(kernel_cutoff(max(days))))
    readings = timed(temps.where(F.col("obs_date").between(F.lit(first - cutoff), F.lit(last)))).join(places, "station")
    targets = readings.where(F.col("obs_date") >= F.lit(first))
    # Repeated readings and those at the same time count by their number.
    past = readings.groupBy("station", "lat", "lon", "obs_date", "obs_second").agg(F.sum("temperature").alias("y"), F.count(F.lit(1)).alias("n"))
    following = F.sequence(F.greatest(F.date_add("obs_date", 1), F.lit(first)), F.lit(last))
    past = past.where(F.col("obs_date") < F.lit(last)).withColumn("target_date", F.explode(following))
    gap = F.datediff("target_date", "obs_date")
    sums = [F.sum(gaussian_kernel(gap, h) * F.col(c)).alias(f"{c}{i}") for i, h in enumerate(days) for c in ("y", "n")]
    past = past.groupBy("target_date", "station", "lat", "lon", "obs_second").agg(*sums)
    known = [f"{c}{i}" for i in range(len(days)) for c in ("y", "n")]

    def score(asked: pa.Table, sources: pa.Table) -> pa.Table:
        total, scored = np.zeros((len(km), len(hours), len(days))), 0
        if len(asked) and len(sources):
            column = lambda t, c: t.column(c).to_numpy()
            _, first_row, station = np.unique(column(sources, "station").astype(str), return_index=True, return_inverse=True)
            lat, lon = (column(sources, c)[first_row] for c in ("lat", "lon"))
            weights = np.column_stack([column(sources, c) for c in known])
            for second in np.unique(column(asked, "obs_second")):
                near = np.abs(column(sources, "obs_second") - second) / 3600
                merged = np.zeros((len(hours), len(first_row), len(known)))
                for i, h in enumerate(hours):
                    np.add.at(merged[i], station, _kernel(near, h)[:, None] * weights)
                rows = np.flatnonzero(column(asked, "obs_second") == second)
                for part in np.array_split(rows, -(-len(rows) // TARGETS_AT_ONCE)):
                    apart = great_circle_km(column(asked, "lat")[part], column(asked, "lon")[part], lat, lon)
                    found = np.stack([np.einsum("ts,hsk->thk", _kernel(apart, h), merged) for h in km], axis=1)
                    value, weight = found[..., 0::2], found[..., 1::2]
                    fit = (weight > LEAST_WEIGHT).all(axis=(1, 2, 3))
                    error = value[fit] / weight[fit] - column(asked, "temperature")[part][fit][:, None, None, None]
                    total += (error**2).sum(axis=0)
                    scored += int(fit.sum())
        rows = [(a, b, c, scored, total[i, k, j]) for (i, a), (j, b), (k, c) in itertools.product(*map(enumerate, (km, days, hours)))]
        return pa.Table.from_arrays([pa.array(c) for c in zip(*rows)], ["h_km", "h_days", "h_hours", "n", "squares"])

    km, days, hours = ([float(h) for h in values] for values in (km, days, hours))
    # New names' ids keep the columns of both sides apart, which come from the same readings.
    asked = {"obs_date": "target_date"} | {c: c for c in ("lat", "lon", "obs_second", "temperature")}
    by_day = targets.select(*(F.col(c).alias(name) for c, name in asked.items())).groupBy("target_date")
    parts = by_day.cogroup(past.groupBy("target_date")).applyInArrow(score, "h_km double, h_days double, h_hours double, n bigint, squares double")
    found = parts.groupBy("h_km", "h_days", "h_hours").agg(F.sum("n").alias("n_scored"), F.sum("squares").alias("squares")).collect()
    scores = {(r.h_km, r.h_days, r.h_hours): (r.n_scored, math.sqrt(r.squares / r.n_scored) if r.n_scored else None) for r in found}
    every = {h: scores.get(h, (0, None)) for h in itertools.product(km, days, hours)}
    best = min((h for h, (_, rmse) in every.items() if rmse is not None), key=lambda h: (every[h][1], h), default=None)
    return temps.sparkSession.createDataFrame(
        [(*h, n, rmse, h == best) for h, (n, rmse) in every.items()],
        "h_km double, h_days double, h_hours double, n_scored bigint, rmse double, chosen boolean",
    )
