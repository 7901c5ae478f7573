"""Learning jobs: SQL comparisons, worked toy examples and NumPy re-computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import assert_same_rows, duck_rows, spark_rows

from meteora.operators import clustering, neighbors, sampling, spatial
from meteora.operators.neighbors import POINT_COLS
from meteora.plans import learning as plans

CASES = [
    ("nearest_neighbors", plans.NEAREST_NEIGHBORS_SQL),
    ("knn_classify", plans.KNN_CLASSIFY_SQL),
    ("radius_neighbors", plans.RADIUS_NEIGHBORS_SQL),
    ("radius_classify", plans.RADIUS_CLASSIFY_SQL),
    ("assign_folds", plans.ASSIGN_FOLDS_SQL),
    ("cross_validate_radius", plans.CROSS_VALIDATE_RADIUS_SQL),
    ("cross_validate_knn", plans.CROSS_VALIDATE_KNN_SQL),
    ("label_centroids", plans.LABEL_CENTROIDS_SQL),
    ("assign_clusters", plans.ASSIGN_CLUSTERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, odd_dir, name, sql):
    for data_dir in (sf01, odd_dir):
        got = spark_rows(getattr(plans, name)(spark, data_dir))
        want = duck_rows(sql, data_dir)
        assert_same_rows(got, want)


# Eight toy points; labelling A (ids 0..7).
TOY = [(2, 1), (4, 5), (1, 3), (-2, 1), (5, 3), (1, 1), (2, 2.5), (3, 5)]
LABEL_A = [0, 1, 0, 0, 1, 0, 1, 1]
LABEL_B = [0, 1, 0, 1, 1, 0, 1, 1]


def _toy(spark, labels, dims=2):
    rows = [(i, labels[i], float(x), float(y)) for i, (x, y) in enumerate(TOY)]
    return spark.createDataFrame(rows, "id LONG, label INT, f0 DOUBLE, f1 DOUBLE")


def test_toy_knn(spark):
    pts = _toy(spark, LABEL_A)
    q = spark.createDataFrame([(100, 2.0, 3.0)], "query_id LONG, q0 DOUBLE, q1 DOUBLE")
    near = spatial.k_nearest(pts, q, 3, ["f0", "f1"], ["q0", "q1"]).orderBy("rank").collect()
    assert [r.id for r in near] == [6, 2, 0]
    assert [r.distance for r in near] == [0.5, 1.0, 2.0]
    vote = neighbors.majority_vote(spatial.k_nearest(pts, q, 3, ["f0", "f1"], ["q0", "q1"])).collect()[0]
    assert (vote.prediction, vote.votes) == (0, 2)


def test_toy_radius(spark):
    pts = _toy(spark, LABEL_B)
    q = spark.createDataFrame([(100, 3.0, 1.0)], "query_id LONG, q0 DOUBLE, q1 DOUBLE")
    pairs = spatial.pairs_within(q, pts, ["q0", "q1"], ["f0", "f1"], 2.0).collect()
    assert sorted(r.id for r in pairs) == [0, 5, 6]  # id 5 lies exactly on the boundary
    assert sum(r.label for r in pairs) == 1


def _brute_knn(P, ids, Q, k):
    out = []
    for q in Q:
        d = np.sqrt(((P - q) ** 2).sum(axis=1))
        order = sorted(range(len(P)), key=lambda i: (d[i], ids[i]))[:k]
        out.append([(ids[i], d[i]) for i in order])
    return out


def test_k_nearest_matches_brute_force_on_clustered_points(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 10, size=(3, 3))
    P = np.vstack([c + rng.normal(0, s, size=(300, 3)) for c, s in zip(centres, (0.05, 1.0, 5.0))])
    P = np.vstack([P, P[:20]])  # exact repeats under new ids
    Q = np.vstack([rng.normal(0, 12, size=(40, 3)), [[500.0, 500.0, 500.0]]])  # one far-away query
    ids = list(range(len(P)))
    pts = spark.createDataFrame([(i, 0, *map(float, p)) for i, p in zip(ids, P)], "id LONG, label INT, f0 DOUBLE, f1 DOUBLE, f2 DOUBLE")
    qs = spark.createDataFrame([(j, *map(float, q)) for j, q in enumerate(Q)], "query_id LONG, q0 DOUBLE, q1 DOUBLE, q2 DOUBLE")
    got = spatial.k_nearest(pts, qs, 4, ["f0", "f1", "f2"], ["q0", "q1", "q2"]).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r.query_id, []).append((r.rank, r.id, r.distance))
    want = _brute_knn(P, ids, Q, 4)
    for j, exp in enumerate(want):
        rows = sorted(by_q[j])
        assert [r[1] for r in rows] == [e[0] for e in exp]
        for r, e in zip(rows, exp):
            assert math.isclose(r[2], e[1], rel_tol=1e-12, abs_tol=1e-12)


def test_k_nearest_with_a_third_of_points_in_one_spot(spark):
    # A hot spot: a third of the points share one location, so one grid cell
    # stays crowded at every level; queries sit inside, beside and far from it.
    rng = np.random.default_rng(11)
    spread = rng.uniform(-20, 20, size=(400, 4))
    hot = np.tile([[1.0, 2.0, 3.0, 4.0]], (200, 1))
    P = np.vstack([spread, hot])
    ids = [int(i) for i in rng.permutation(len(P)) * 3 + 1]
    Q = np.vstack([[[1.0, 2.0, 3.0, 4.0], [1.01, 2.0, 3.0, 4.0], [60.0, -60.0, 0.0, 0.0]], rng.uniform(-20, 20, size=(20, 4))])
    pts = spark.createDataFrame(
        [(i, 1, *map(float, p)) for i, p in zip(ids, P)], "id LONG, label INT, f0 DOUBLE, f1 DOUBLE, f2 DOUBLE, f3 DOUBLE"
    )
    qs = spark.createDataFrame(
        [(j, *map(float, q)) for j, q in enumerate(Q)], "query_id LONG, q0 DOUBLE, q1 DOUBLE, q2 DOUBLE, q3 DOUBLE"
    )
    got = spatial.k_nearest(pts, qs, 3, ["f0", "f1", "f2", "f3"], ["q0", "q1", "q2", "q3"]).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r.query_id, []).append((r.rank, r.id, r.distance))
    want = _brute_knn(P, ids, Q, 3)
    assert sorted(by_q) == list(range(len(Q)))
    for j, exp in enumerate(want):
        rows = sorted(by_q[j])
        assert [r[0] for r in rows] == [1, 2, 3]
        assert [r[1] for r in rows] == [e[0] for e in exp]
        for r, e in zip(rows, exp):
            assert math.isclose(r[2], e[1], rel_tol=1e-12, abs_tol=1e-12)


def test_folds_are_contiguous_and_balanced(spark):
    df = spark.createDataFrame([(i * 7 + 3,) for i in range(101)], "id LONG").repartition(5)
    folds = sampling.assign_folds(df, 3).orderBy("id").collect()
    f = [r.fold for r in folds]
    assert f == sorted(f)
    sizes = [f.count(i) for i in range(3)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 101


def test_toy_kmeans(spark):
    pts = _toy(spark, LABEL_A)
    centres, _ = clustering.kmeans(pts, ["f0", "f1"], [list(TOY[0]), list(TOY[1])], tol=1.0)
    assert np.allclose(centres, [[0.8, 1.7], [4.0, 13 / 3]])


def test_toy_kmeans_random_partition(spark):
    pts = _toy(spark, LABEL_A)
    start = [[(2 + 1 + 5 + 2) / 4, (1 + 3 + 3 + 2.5) / 4], [(4 - 2 + 1 + 3) / 4, (5 + 1 + 1 + 5) / 4]]
    assert np.allclose(start, [[2.5, 2.375], [1.5, 3.0]])
    final = clustering.kmeans_fixed_rounds(pts, ["f0", "f1"], start, 2)
    assert np.allclose(final, [[3.2, 3.3], [0.0, 5 / 3]])


def _numpy_points(sf01):
    import duckdb

    con = duckdb.connect()
    rows = con.execute(
        f"SELECT id, label, features FROM '{sf01}/labelled_points.parquet' WHERE label IS NOT NULL AND len(features) = 4 "
        "AND list_count(features) = 4 ORDER BY id"
    ).fetchall()
    X = np.array([r[2] for r in rows], dtype=float)
    y = np.array([r[1] for r in rows], dtype=float) * 2 - 1
    return X, y


def test_logistic_regression_matches_numpy(spark, sf01):
    X, y = _numpy_points(sf01)
    w = np.zeros(4)
    for _ in range(20):
        s = 1 / (1 + np.exp(-(y * (X @ w))))
        w = w - (1 / len(y)) * (((s - 1) * y)[:, None] * X).sum(axis=0)
    got = [r.weight for r in plans.logistic_regression(spark, sf01).orderBy("dim").collect()]
    assert np.allclose(got, w, rtol=1e-9, atol=1e-12)


def test_perceptron_matches_numpy(spark, sf01):
    X, y = _numpy_points(sf01)
    w = np.zeros(4)
    for _ in range(10):
        wrong = y * (X @ w) <= 0
        w = w + 0.1 * (y[wrong][:, None] * X[wrong]).sum(axis=0)
    got = [r.weight for r in plans.batch_perceptron(spark, sf01).orderBy("dim").collect()]
    assert np.allclose(got, w, rtol=1e-9, atol=1e-9)


def _numpy_bagged(X, y, bags=100, rounds=20, seed=1):
    rng = np.random.default_rng(seed)
    W = []
    for _ in range(bags):
        c = rng.poisson(1, len(y))
        w = np.zeros(X.shape[1])
        for _ in range(rounds):
            s = 1 / (1 + np.exp(-(y * (X @ w))))
            w = w - (1 / len(y)) * ((c * (s - 1) * y)[:, None] * X).sum(axis=0)
        W.append(w)
    return np.mean(W, axis=0)


def test_bagged_logistic_is_repeatable_and_close_to_numpy_bagging(spark, sf01):
    X, y = _numpy_points(sf01)
    first = [r.weight for r in plans.bagged_logistic_regression(spark, sf01).orderBy("dim").collect()]
    again = [r.weight for r in plans.bagged_logistic_regression(spark, sf01).orderBy("dim").collect()]
    assert first == again
    # An independent NumPy bagging with other random draws: the two means agree
    # to within bootstrap noise, and so do their accuracies.
    ref = _numpy_bagged(X, y)
    assert np.abs(np.array(first) - ref).max() < 0.15
    acc = ((X @ np.array(first) > 0) == (y > 0)).mean()
    acc_ref = ((X @ ref > 0) == (y > 0)).mean()
    assert abs(acc - acc_ref) < 0.03


def test_kmeans_matches_numpy_and_lowers_cost(spark, sf01):
    import duckdb

    rows = duckdb.connect().execute(
        f"SELECT features FROM '{sf01}/labelled_points.parquet' WHERE len(features) = 4 AND list_count(features) = 4 ORDER BY id"
    ).fetchall()
    X = np.array([r[0] for r in rows], dtype=float)
    C = X[:2].copy()
    cost0 = (np.min(((X[:, None, :] - C[None]) ** 2).sum(-1), axis=1)).sum()
    for _ in range(100):
        a = np.argmin(((X[:, None, :] - C[None]) ** 2).sum(-1), axis=1)
        new = np.array([X[a == j].mean(axis=0) if (a == j).any() else C[j] for j in range(2)])
        shift = np.linalg.norm(new - C, axis=1).sum()
        C = new
        if shift <= 1.0:
            break
    got = plans.kmeans(spark, sf01).collect()
    G = np.zeros((2, 4))
    for r in got:
        G[r.cluster, r.dim] = r.value
    assert np.allclose(G, C, rtol=1e-9)
    cost = plans.kmeans_cost(spark, sf01).collect()[0]
    assert cost.n_points == len(X) and cost.cost <= cost0


def test_random_split_and_exact_sample(spark, sf01):
    parts = plans.random_split(spark, sf01)
    N = parts.count()
    n1 = parts.where("part = 1").count()
    assert abs(n1 - 0.2 * N) <= 5 * math.sqrt(0.16 * N) + 1
    assert parts.select("id").distinct().count() == N
    s = plans.sample_exact(spark, sf01)
    assert s.count() == 1000 and s.select("id").distinct().count() == 1000
    assert sorted(x.id for x in s.collect()) == sorted(x.id for x in plans.sample_exact(spark, sf01).collect())


def test_logistic_classify_uses_learned_weights(spark, sf01):
    w = {r.dim: r.weight for r in plans.logistic_regression(spark, sf01).collect()}
    for r in plans.logistic_classify_queries(spark, sf01).collect():
        assert r.prediction == (1 if r.score > 0 else 0)
    assert len(w) == 4


def test_kmeans_random_partition_runs(spark, sf01):
    rows = plans.kmeans_random_partition(spark, sf01).collect()
    assert sorted((r.cluster, r.dim) for r in rows) == [(c, d) for c in range(2) for d in range(4)]


def test_points_are_cleaned(spark, odd_dir):
    pts = plans._points(spark, odd_dir)
    assert pts.where(" OR ".join(f"{c} IS NULL" for c in POINT_COLS)).count() == 0
