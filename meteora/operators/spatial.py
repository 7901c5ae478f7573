"""Exact neighbour searches as grid equi-joins instead of cross joins.

Points are bucketed into cubic grid cells.  A query probes only the cells
that can hold a point close enough, so candidate pairs come from an ordinary
hash join on the cell key and the distance test runs on those candidates only.

* :func:`pairs_within` finds every pair within a radius in one join.
* :func:`k_nearest` finds the exact k nearest points level by level, from fine
  cells to coarse ones.  A query is settled at the first level where it has k
  candidates and its k-th distance is below the cell size by more than any
  rounding: every point outside the probed cells is then strictly farther.  Only unsettled queries
  move on, and the coarsest level covers all points, so every query is settled.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteora.functions.vectors import euclidean
from meteora.session import ensure_checkpoint_dir


def neighbour_offsets(dims: int, reach: int, cell: float, radius: float) -> list[tuple[int, ...]]:
    """Cell offsets within ``reach`` whose nearest corner is within ``radius``."""
    out = []
    for off in itertools.product(range(-reach, reach + 1), repeat=dims):
        gap2 = sum((max(0, abs(o) - 1) * cell) ** 2 for o in off)
        if gap2 <= radius * radius * (1 + 1e-6):
            out.append(off)
    return out


def _cell_cols(coords: list[Column], origin: list[float], cell: float, prefix: str = "_g") -> list[Column]:
    return [F.floor((c - F.lit(o)) / F.lit(cell)).cast("long").alias(f"{prefix}{i}") for i, (c, o) in enumerate(zip(coords, origin))]


def _probe(df: DataFrame, coords: list[str], origin: list[float], cell: float, offsets: list[tuple[int, ...]]) -> DataFrame:
    """One row per (row, probed cell) with the probed cell's key in ``_g0.._gN``."""
    dims = len(coords)
    # One expression text is much quicker to build than a literal for every number.
    offs = F.expr("array(" + ", ".join(f"struct({', '.join(f'{v} AS o{i}' for i, v in enumerate(o))})" for o in offsets) + ")")
    base = df.select("*", *_cell_cols([F.col(c) for c in coords], origin, cell, "_b"), F.explode(offs).alias("_o"))
    keys = [(F.col(f"_b{i}") + F.col(f"_o.o{i}")).alias(f"_g{i}") for i in range(dims)]
    return base.select(*[c for c in df.columns], *keys)


def _keyed(df: DataFrame, coords: list[str], origin: list[float], cell: float) -> DataFrame:
    return df.select("*", *_cell_cols([F.col(c) for c in coords], origin, cell, "_g"))


def rounding(origin: list[float], span: float) -> float:
    """More than the error of a coordinate's distance from the origin."""
    return 1e-14 * (max(abs(o) for o in origin) + span)


def extent(frames: list[tuple[DataFrame, list[str]]]) -> tuple[list[float], float] | None:
    """Per-dimension minimum over all frames and the largest per-dimension span."""
    lows, highs = None, None
    for df, coords in frames:
        row = df.agg(*[F.min(c) for c in coords], *[F.max(c) for c in coords]).collect()[0]
        d = len(coords)
        lo, hi = list(row[:d]), list(row[d:])
        if any(v is None for v in lo):
            continue
        lows = lo if lows is None else [min(a, b) for a, b in zip(lows, lo)]
        highs = hi if highs is None else [max(a, b) for a, b in zip(highs, hi)]
    if lows is None:
        return None
    span = max(h - l for h, l in zip(highs, lows))
    return [float(v) for v in lows], float(span) if span > 0 else 1.0


def pairs_within(
    queries: DataFrame,
    points: DataFrame,
    query_coords: list[str],
    point_coords: list[str],
    radius: float,
    cells_per_radius: int = 2,
    distance_col: str = "distance",
) -> DataFrame:
    """Every (query, point) pair at Euclidean distance <= radius, with the distance.

    Cells are ``radius / cells_per_radius`` wide; a query probes the cells
    whose nearest corner is within the radius.  Column names of the two sides
    must not clash apart from none at all.
    """
    ext = extent([(queries, query_coords), (points, point_coords)])
    if ext is None:
        return _empty_pairs(queries, points, distance_col)
    origin, span = ext
    # Slightly wider cells: a point at exactly the radius stays within reach however its cell is rounded.
    cell = radius / cells_per_radius * (1 + 1e-9) + 4 * rounding(origin, span)
    offsets = neighbour_offsets(len(query_coords), cells_per_radius, cell, radius)
    probe = _probe(queries, query_coords, origin, cell, offsets)
    keyed = _keyed(points, point_coords, origin, cell)
    keys = [f"_g{i}" for i in range(len(query_coords))]
    joined = probe.join(keyed, keys, "inner").drop(*keys)
    dist = euclidean([F.col(c) for c in query_coords], [F.col(c) for c in point_coords])
    return joined.withColumn(distance_col, dist).where(F.col(distance_col) <= F.lit(float(radius)))


def _empty_with(spark, frames: list[DataFrame], extra: list[T.StructField]) -> DataFrame:
    fields = [f for df in frames for f in df.schema.fields] + extra
    return spark.createDataFrame([], T.StructType(fields))


def _empty_pairs(queries: DataFrame, points: DataFrame, distance_col: str) -> DataFrame:
    return _empty_with(queries.sparkSession, [queries, points], [T.StructField(distance_col, T.DoubleType())])


def k_nearest(
    points: DataFrame,
    queries: DataFrame,
    k: int,
    point_coords: list[str],
    query_coords: list[str],
    point_id: str = "id",
    query_id: str = "query_id",
    exclude: Column | None = None,
    refine: int = 3,
    tolerance: float = 0.0,
) -> DataFrame:
    """The exact k nearest points of every query: query columns, point columns, ``distance``, ``rank``.

    With a ``tolerance``, all points that are farther than the k-th one by no
    more than this share and amount come, too, so that a finer measure can
    choose among them.

    Ranks order by distance, then by the point id.  ``exclude`` is a condition
    over the joined columns naming candidates a query must not use (for example
    points of the same fold).  A query with fewer than k usable points gets all
    of them.
    """
    ensure_checkpoint_dir(points.sparkSession)
    dims = len(point_coords)
    ext = extent([(points, point_coords), (queries, query_coords)])
    if ext is None:
        return _ranked_empty(points, queries)
    origin, span = ext
    n = max(points.count(), 1)
    finest = span * (k / n) ** (1.0 / dims) / (2**refine)
    levels = max(1, min(24, math.ceil(math.log2(span / finest)) + 1)) if finest > 0 else 1
    offsets = neighbour_offsets(dims, 1, 1.0, float("inf"))
    keys = [f"_g{i}" for i in range(dims)]
    dist = euclidean([F.col(c) for c in query_coords], [F.col(c) for c in point_coords])
    order = Window.partitionBy(query_id).orderBy(F.col("distance").asc(), F.col(point_id).asc())

    cells = [span / (2 ** (levels - 1 - level)) for level in range(levels)]
    pending = _with_start_level(points, queries, k, point_coords, query_coords, query_id, origin, cells)
    pending = pending.checkpoint(eager=True)
    first = pending.agg(F.min("_start")).collect()[0][0]
    level = levels - 1 if first is None else int(first)
    settled: list[DataFrame] = []
    while True:
        cell = cells[level]
        safe = cell * (1 - 1e-9) - 4 * rounding(origin, span)
        last = level == levels - 1
        active = pending.where(F.col("_start") <= level).drop("_start")
        probe = _probe(active, query_coords, origin, cell, offsets)
        keyed = _keyed(points, point_coords, origin, cell)
        cand = probe.join(keyed, keys, "inner").drop(*keys)
        if exclude is not None:
            cand = cand.where(~exclude)
        ranked = cand.withColumn("distance", dist).withColumn("rank", F.row_number().over(order).cast("int"))
        kept = F.col("rank") <= k
        if tolerance:
            kth = F.max(F.when(kept, F.col("distance"))).over(Window.partitionBy(query_id))
            ranked = ranked.withColumn("_kth", kth)
            kept = F.col("distance") <= F.col("_kth") * (1 + tolerance) + tolerance
        top = ranked.where(kept).drop("_kth").checkpoint(eager=True)
        if last:
            settled.append(top)
            break
        done = (
            top.groupBy(query_id)
            .agg(F.count(F.lit(1)).alias("_n"), F.max(F.when(F.col("rank") <= k, F.col("distance"))).alias("_dk"))
            .where((F.col("_n") >= k) & (F.col("_dk") * (1 + tolerance) + tolerance < F.lit(safe)))
            .select(query_id)
        )
        settled.append(top.join(done, query_id, "left_semi"))
        pending = pending.join(done, query_id, "left_anti").checkpoint(eager=True)
        left, nxt = pending.agg(F.count(F.lit(1)), F.min("_start")).collect()[0]
        if left == 0:
            break
        level = max(level + 1, int(nxt))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def _with_start_level(
    points: DataFrame,
    queries: DataFrame,
    k: int,
    point_coords: list[str],
    query_coords: list[str],
    query_id: str,
    origin: list[float],
    cells: list[float],
) -> DataFrame:
    """Queries with ``_start``: the finest level whose cell around the query holds at least k points.

    A query cannot settle at a level where its whole neighbourhood holds fewer
    than k points, and once its own cell holds k points its k-th distance is at
    most the cell diagonal, so (in up to four dimensions) it settles at that
    level or the next one.  The
    counts come from one aggregation of (level, cell) keys with partial
    aggregation, so a crowded cell costs one row per task.  Queries whose cell
    is never that full start at the coarsest level.  The start level only
    decides where the search begins; every level checks exactly.
    """
    dims = len(point_coords)

    def level_cells(cols: list[str]) -> Column:
        return F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(level).alias("_lvl"),
                        *_cell_cols([F.col(c) for c in cols], origin, cell, "_g"),
                    )
                    for level, cell in enumerate(cells)
                ]
            )
        )

    keys = ["_lvl", *[f"_g{i}" for i in range(dims)]]
    full = (
        points.select(level_cells(point_coords).alias("_c"))
        .select("_c.*")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .where(F.col("_cnt") >= k)
        .select(*keys)
    )
    qcells = queries.select(query_id, level_cells(query_coords).alias("_c")).select(query_id, "_c.*")
    start = qcells.join(full, keys, "left_semi").groupBy(query_id).agg(F.min("_lvl").alias("_start"))
    return queries.join(start, query_id, "left").withColumn(
        "_start", F.coalesce(F.col("_start"), F.lit(len(cells) - 1))
    )


def _ranked_empty(points: DataFrame, queries: DataFrame) -> DataFrame:
    extra = [T.StructField("distance", T.DoubleType()), T.StructField("rank", T.IntegerType())]
    return _empty_with(points.sparkSession, [queries, points], extra)
