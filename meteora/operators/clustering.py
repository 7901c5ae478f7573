"""Centroids, nearest-centre assignment and Lloyd's k-means.

The point table is persisted once; every round is one aggregation over it with
the current centres as literals, and only the k centres reach the driver.
Each round is rebuilt from the persisted points, so the plan does not grow
with the number of rounds.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteora.functions.vectors import squared_distance

Centres = list[list[float]]


def nearest_centre(coords: list[Column], centres: Centres) -> tuple[Column, Column]:
    """Index of the nearest centre (ties to the lowest index) and the squared distance to it."""
    best_i: Column = F.lit(0)
    best_d: Column = squared_distance(coords, [F.lit(float(v)) for v in centres[0]])
    for j, c in enumerate(centres[1:], start=1):
        d = squared_distance(coords, [F.lit(float(v)) for v in c])
        closer = d < best_d
        best_i = F.when(closer, F.lit(j)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return best_i.cast("int"), best_d


def assign_clusters(points: DataFrame, coords: list[str], centres: Centres) -> DataFrame:
    """Add ``cluster`` and ``distance`` (Euclidean) to the nearest centre."""
    idx, d2 = nearest_centre([F.col(c) for c in coords], centres)
    return points.withColumn("cluster", idx).withColumn("distance", F.sqrt(d2))


def group_means(points: DataFrame, by: str, coords: list[str]) -> DataFrame:
    """Element-wise mean vector and size per group, one row per group."""
    return points.groupBy(by).agg(*[F.avg(c).alias(c) for c in coords], F.count(F.lit(1)).alias("n_points"))


def long_centres(means: DataFrame, by: str, coords: list[str], value: str = "value") -> DataFrame:
    """One row per group and dimension: ``by``, ``dim``, ``value`` (plus other columns kept)."""
    others = [c for c in means.columns if c not in coords and c != by]
    stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("dim"), F.col(c).alias(value)) for i, c in enumerate(coords)]))
    return means.select(by, *others, stacked.alias("_s")).select(by, "_s.dim", f"_s.{value}", *others)


def _round_sums(points: DataFrame, coords: list[str], centres: Centres) -> dict[int, tuple[list[float], int]]:
    idx, _ = nearest_centre([F.col(c) for c in coords], centres)
    rows = (
        points.select(idx.alias("cluster"), *coords)
        .groupBy("cluster")
        .agg(*[F.sum(c).alias(c) for c in coords], F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return {r["cluster"]: ([r[c] for c in coords], r["n"]) for r in rows}


def lloyd_round(points: DataFrame, coords: list[str], centres: Centres) -> Centres:
    """Move each centre to the mean of its points; a centre with no points stays put."""
    sums = _round_sums(points, coords, centres)
    out = []
    for j, c in enumerate(centres):
        if j in sums and sums[j][1] > 0:
            total, n = sums[j]
            out.append([t / n for t in total])
        else:
            out.append(list(c))
    return out


def kmeans(
    points: DataFrame, coords: list[str], init: Centres, tol: float = 1.0, max_iter: int = 100
) -> tuple[Centres, int]:
    """Lloyd's algorithm until the summed (unsquared) centre shift is <= tol, or max_iter rounds."""
    cached = points.select(*coords).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = [list(map(float, c)) for c in init]
        rounds = 0
        for rounds in range(1, max_iter + 1):
            moved = lloyd_round(cached, coords, centres)
            shift = sum(math.dist(a, b) for a, b in zip(centres, moved))
            centres = moved
            if shift <= tol:
                break
        return centres, rounds
    finally:
        cached.unpersist()


def kmeans_fixed_rounds(points: DataFrame, coords: list[str], init: Centres, rounds: int) -> Centres:
    """Exactly ``rounds`` Lloyd rounds from the given centres."""
    cached = points.select(*coords).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = [list(map(float, c)) for c in init]
        for _ in range(rounds):
            centres = lloyd_round(cached, coords, centres)
        return centres
    finally:
        cached.unpersist()


def clustering_cost(points: DataFrame, coords: list[str], centres: Centres) -> DataFrame:
    """Number of points and the sum of squared distances to the nearest centre."""
    _, d2 = nearest_centre([F.col(c) for c in coords], centres)
    return points.agg(F.count(F.lit(1)).alias("n_points"), F.coalesce(F.sum(d2), F.lit(0.0)).alias("cost"))


def centres_frame(spark, centres: Centres) -> DataFrame:
    """The model as a table: cluster, dim, value."""
    rows = [(j, i, float(v)) for j, c in enumerate(centres) for i, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster INT, dim INT, value DOUBLE")


def first_points(points: DataFrame, coords: list[str], k: int, order_col: str = "id") -> Centres:
    """Coordinates of the k points with the smallest ``order_col`` (a per-partition top-k)."""
    rows = points.orderBy(order_col).limit(k).select(*coords).collect()
    return [[float(r[c]) for c in coords] for r in rows]
