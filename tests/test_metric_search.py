"""Labels from nearest neighbours of any length, and classifiers compared on folds, against plain computations."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meteora.operators import neighbors
from meteora.plans import learning
from tests.conftest import assert_same_rows, duck_rows, spark_rows


def plain(rows, k=3):
    good = [r for r in rows if r[2] and all(v is not None and math.isfinite(v) for v in r[2])]
    found = []
    for i, label, x in rows:
        near = sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(x, y))), j, other) for j, other, y in good
                      if other is not None and len(y) == len(x)) if (i, label, x) in good else []
        if label is not None or not near:
            found.append((i, label, "none" if label is None else "given", None))
        else:
            votes = Counter(other for _, _, other in near[:k])
            best = min(votes, key=lambda v: (-votes[v], v))
            found.append((i, best, "predicted", votes[best]))
    return sorted(found)


def made_up_points(seed=1):
    draw = random.Random(seed)
    rows = []
    for length, n in ((1, 60), (4, 300), (30, 120), (2, 3)):
        for _ in range(n):
            spot = draw.choice([0.0, 5.0, 40.0])
            x = [round(draw.gauss(spot, 1), 1) for _ in range(length)]
            rows.append((len(rows), draw.choice([None, 0, 1, 2]), x))
    rows += [(len(rows) + i, i % 3 or None, [1.0, 1.0, 1.0, 1.0]) for i in range(200)]  # copies of one spot
    odd = [None, [], [1.0, None], [float("nan")], [float("inf"), 0.0], [7.0] * 9]
    return rows + [(2000 + 2 * i + j, label, x) for i, x in enumerate(odd) for j, label in enumerate((None, 1))][:-1]


def test_points_without_any_label_and_no_points(spark):
    schema = "id bigint, label int, features array<double>"
    assert spark_rows(neighbors.complete_labels(spark.createDataFrame([(1, None, [1.0])], schema))) == [(1, None, "none", None)]
    assert spark_rows(neighbors.complete_labels(spark.createDataFrame([], schema))) == []


def test_completed_labels_match_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(spark_rows(learning.complete_point_labels(spark, folder)), duck_rows(learning.COMPLETE_POINT_LABELS_SQL, folder))


def test_compared_classifiers(spark, sf001):
    found = {r["classifier"]: r for r in learning.compare_classifiers(spark, sf001).collect()}
    assert sorted(r["rank"] for r in found.values()) == [1, 2, 3, 4]
    assert [n for n, _ in sorted(found.items(), key=lambda r: (round(r[1]["mean_error"], 9), r[0]))] == sorted(found, key=lambda n: found[n]["rank"])
    for name, table in (("knn", learning.cross_validate_knn), ("radius", learning.cross_validate_radius)):
        assert found[name]["mean_error"] == pytest.approx(table(spark, sf001).first()["mean_error"])
    points = [(r.fold, r.label, [r.f0, r.f1, r.f2, r.f3]) for r in learning._folded(spark, sf001).collect()]
    dot = lambda w, x: sum(a * b for a, b in zip(w, x))
    errors = {"logistic": [], "perceptron": []}
    for fold in range(2):
        known = [(2 * y - 1, x) for f, y, x in points if f != fold]
        w, v = [0.0] * 4, [0.0] * 4
        for _ in range(20):
            slopes = [(1 / (1 + math.exp(-y * dot(w, x))) - 1) * y for y, x in known]
            w = [wi - sum(g * x[i] for g, (_, x) in zip(slopes, known)) / len(known) for i, wi in enumerate(w)]
        for _ in range(10):
            missed = [(y, x) for y, x in known if y * dot(v, x) <= 0]
            v = [vi + 0.1 * sum(y * x[i] for y, x in missed) for i, vi in enumerate(v)]
        test = [(y, x) for f, y, x in points if f == fold]
        for name, u in (("logistic", w), ("perceptron", v)):
            errors[name].append(sum((dot(u, x) > 0) != y for y, x in test) / len(test))
    for name, shares in errors.items():
        assert found[name]["mean_error"] == pytest.approx(sum(shares) / 2)


def test_points_and_queries_of_other_lengths_take_no_part(spark, tmp_path):
    rows = [(i, i % 2, [float(i)] * length) for i, length in enumerate([4, 3, 4, 5, 4, 0, 4])] + [(7, 1, None)]
    spark.createDataFrame(rows, "id bigint, label int, features array<double>").write.parquet(str(tmp_path / "points"))
    points = spark.read.parquet(str(tmp_path / "points"))
    queries = neighbors.query_table(points.withColumnRenamed("id", "query_id"))
    found = neighbors.nearest_neighbors(neighbors.candidate_points(points), queries, 2).select("query_id", "rank", "id")
    assert sorted(spark_rows(found)) == [(0, 1, 0), (0, 2, 2), (2, 1, 2), (2, 2, 0), (4, 1, 4), (4, 2, 2), (6, 1, 6), (6, 2, 4)]


def test_compared_classifiers_cut_the_folds_once(spark):
    cut = spark.sparkContext.accumulator(0)

    def fold(i):
        cut.add(1)
        return i % 2

    draw = random.Random(7)
    rows = [(i, draw.randint(0, 1), *(draw.gauss(0, 3) for _ in range(4))) for i in range(200)]
    points = spark.createDataFrame(rows, "id bigint, label int, f0 double, f1 double, f2 double, f3 double")
    folded = points.withColumn("fold", F.udf(fold, "int")("id"))
    assert neighbors.compare_classifiers(folded).count() == 4
    assert cut.value == len(rows)
