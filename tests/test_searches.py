"""Exactness of the grid searches where points lie on cell edges or tie, and repeatable samples."""

from __future__ import annotations

import math
import os
import random

from meteora.operators.sampling import sample_rows
from meteora.operators.spatial import k_nearest, pairs_within
from meteora.operators.stations import nearest_other


def frames(spark, points, queries):
    dims = len(points[0][1])
    columns = lambda name, prefix: f"{name} int, " + ", ".join(f"{prefix}{i} double" for i in range(dims))
    p = spark.createDataFrame([(i, *x) for i, x in points], columns("id", "p"))
    q = spark.createDataFrame([(i, *x) for i, x in queries], columns("query_id", "q"))
    return p, q, [f"p{i}" for i in range(dims)], [f"q{i}" for i in range(dims)]


def nearest(spark, points, queries, k):
    p, q, pc, qc = frames(spark, points, queries)
    return {(r["query_id"], r["rank"], r["id"]) for r in k_nearest(p, q, k, pc, qc).collect()}


def within(spark, points, queries, radius):
    p, q, pc, qc = frames(spark, points, queries)
    return {(r["query_id"], r["id"]) for r in pairs_within(q, p, qc, pc, radius).collect()}


def test_a_point_at_exactly_the_radius_is_within(spark):
    assert within(spark, [(1, (-7.6,)), (2, (-1.6,))], [(0, (-3.6,))], 2.0) == {(0, 2)}


def test_a_nearer_point_across_a_cell_edge_is_found(spark):
    points = [(22, (-0.5,)), (38, (0.3,)), (27, (-0.4,)), (12, (-0.1,))]
    assert nearest(spark, points, [(0, (0.1,))], 1) == {(0, 1, 38)}


def test_searches_equal_brute_force_on_one_decimal_points(spark):
    draw = random.Random(11)
    place = lambda: tuple(round(draw.uniform(-3, 3), 1) for _ in range(2))
    points, queries = [(i, place()) for i in range(400)], [(i, place()) for i in range(40)]
    ranked, near = set(), set()
    for q, y in queries:
        gaps = sorted((math.sqrt(sum((b - a) * (b - a) for a, b in zip(x, y))), i) for i, x in points)
        ranked |= {(q, rank, i) for rank, (_, i) in enumerate(gaps[:5], 1)}
        near |= {(q, i) for gap, i in gaps if gap <= 0.5}
    assert nearest(spark, points, queries, 5) == ranked
    assert within(spark, points, queries, 0.5) == near


def test_nearest_station_with_many_ties(spark):
    rows = [("5", 56.0, 14.8), ("1", 56.0, 15.3), ("2", 56.0, 14.3), ("3", 56.0, 14.3), ("4", 56.0, 14.3)]
    stations = spark.createDataFrame(rows, "station string, lat double, lon double")
    found = {r["station"]: r["nearest_station"] for r in nearest_other(stations).collect()}
    assert found == {"1": "5", "2": "3", "3": "2", "4": "2", "5": "1"}


def test_a_sample_does_not_depend_on_how_files_are_split(spark, sf01):
    path = os.path.join(sf01, "temperature_readings.parquet")
    key = "spark.sql.files.maxPartitionBytes"
    before, found = spark.conf.get(key), []
    try:
        for size in ("64k", "128m"):
            spark.conf.set(key, size)
            found.append(sorted(map(str, sample_rows(spark.read.parquet(path), 0.01, seed=1).collect())))
    finally:
        spark.conf.set(key, before)
    assert found[0] == found[1] and 1000 < len(found[0]) < 1900
