"""Named learning jobs over the labelled-point and query-point tables.

Points are the rows of ``labelled_points`` with exactly four non-null
features; classification jobs also need a non-null label.  Parameters are the
ones the jobs are defined with (k = 3 neighbours, radius 2, two folds, and so
on).  ``*_SQL`` constants state deterministic results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteora.functions.hashing import keyed_uniform
from meteora.operators import clustering, neighbors, sampling, training
from meteora.operators.neighbors import POINT_COLS, QUERY_COLS
from meteora.sources.sinks import as_text_file
from meteora.sources.tables import read_table

K_NEIGHBOURS = 3
RADIUS = 2.0
FOLDS = 2
SEED = 1


def _points(spark: SparkSession, data_dir: str, require_label: bool = True) -> DataFrame:
    return neighbors.candidate_points(read_table(spark, data_dir, "labelled_points"), require_label)


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.query_table(read_table(spark, data_dir, "query_points"))


# Points and queries as SQL views; DuckDB lists are 1-based.
_POINTS_SQL = """
SELECT id, label, features[1] AS f0, features[2] AS f1, features[3] AS f2, features[4] AS f3
FROM labelled_points
WHERE features IS NOT NULL AND len(features) = 4
  AND features[1] IS NOT NULL AND features[2] IS NOT NULL AND features[3] IS NOT NULL AND features[4] IS NOT NULL
"""
_LABELLED_SQL = f"SELECT * FROM ({_POINTS_SQL}) WHERE label IS NOT NULL"
_QUERIES_SQL = """
SELECT query_id, features[1] AS q0, features[2] AS q1, features[3] AS q2, features[4] AS q3
FROM query_points
WHERE features IS NOT NULL AND len(features) = 4
  AND features[1] IS NOT NULL AND features[2] IS NOT NULL AND features[3] IS NOT NULL AND features[4] IS NOT NULL
"""
_DIST_SQL = "sqrt((q.q0 - p.f0) * (q.q0 - p.f0) + (q.q1 - p.f1) * (q.q1 - p.f1) + (q.q2 - p.f2) * (q.q2 - p.f2) + (q.q3 - p.f3) * (q.q3 - p.f3))"


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 nearest labelled points of every query point."""
    out = neighbors.nearest_neighbors(_points(spark, data_dir), _queries(spark, data_dir), K_NEIGHBOURS)
    return out.select("query_id", "id", "label", "distance", "rank")


NEAREST_NEIGHBORS_SQL = f"""
WITH pairs AS (
  SELECT q.query_id, p.id, p.label, {_DIST_SQL} AS distance
  FROM ({_QUERIES_SQL}) q, ({_LABELLED_SQL}) p),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank FROM pairs)
SELECT query_id, id, label, distance, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3
"""


def knn_classify(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Majority label of the 3 nearest labelled points of every query point, as written to a text file in ``out``."""
    found = neighbors.knn_classify(_points(spark, data_dir), _queries(spark, data_dir), K_NEIGHBOURS)
    return as_text_file(found.orderBy("query_id"), out)


KNN_CLASSIFY_SQL = f"""
WITH nn AS ({NEAREST_NEIGHBORS_SQL}),
votes AS (SELECT query_id, label, count(*) AS votes FROM nn GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, label) AS r FROM votes)
SELECT query_id, CAST(label AS INTEGER) AS prediction, votes FROM best WHERE r = 1
"""


def radius_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points within distance 2 of every query point."""
    return neighbors.radius_neighbors(_points(spark, data_dir), _queries(spark, data_dir), RADIUS)


RADIUS_NEIGHBORS_SQL = f"""
SELECT q.query_id, p.id, p.label, {_DIST_SQL} AS distance
FROM ({_QUERIES_SQL}) q, ({_LABELLED_SQL}) p
WHERE {_DIST_SQL} <= 2
"""


def radius_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving-window classification of every query point with radius 2."""
    return neighbors.radius_classify(_points(spark, data_dir), _queries(spark, data_dir), RADIUS)


RADIUS_CLASSIFY_SQL = f"""
WITH w AS ({RADIUS_NEIGHBORS_SQL}),
c AS (SELECT q.query_id, count(w.id) AS n_total, CAST(coalesce(sum(CASE WHEN w.label = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_positive
      FROM ({_QUERIES_SQL}) q LEFT JOIN w ON q.query_id = w.query_id GROUP BY q.query_id)
SELECT query_id, n_positive, n_total, CASE WHEN n_positive > n_total - n_positive THEN 1 ELSE 0 END AS prediction FROM c
"""


def _folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.assign_folds(_points(spark, data_dir), FOLDS).drop("position")


_FOLDED_SQL = f"""
SELECT *, CAST(((row_number() OVER (ORDER BY id) - 1) * 2) // (count(*) OVER ()) AS INTEGER) AS fold
FROM ({_LABELLED_SQL})
"""


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two contiguous folds of the labelled points in id order."""
    return _folded(spark, data_dir).select("id", "fold")


ASSIGN_FOLDS_SQL = f"SELECT id, fold FROM ({_FOLDED_SQL})"


def cross_validate_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold cross-validation of the radius-2 moving-window classifier."""
    return neighbors.cross_validate_radius(_folded(spark, data_dir), RADIUS, FOLDS)


CROSS_VALIDATE_RADIUS_SQL = f"""
WITH pts AS ({_FOLDED_SQL}),
c AS (
  SELECT a.id, a.fold, a.label,
         count(b.id) AS n_total, coalesce(sum(CASE WHEN b.label = 1 THEN 1 ELSE 0 END), 0) AS n_pos
  FROM pts a LEFT JOIN pts b ON a.fold <> b.fold
    AND sqrt((a.f0 - b.f0) * (a.f0 - b.f0) + (a.f1 - b.f1) * (a.f1 - b.f1) + (a.f2 - b.f2) * (a.f2 - b.f2) + (a.f3 - b.f3) * (a.f3 - b.f3)) <= 2
  GROUP BY a.id, a.fold, a.label),
e AS (SELECT fold, CAST((CASE WHEN n_pos > n_total - n_pos THEN 1 ELSE 0 END) - label AS DOUBLE) AS d FROM c),
f AS (SELECT fold, count(*) AS n_test, avg(d * d) AS error FROM e GROUP BY fold)
SELECT fold, n_test, error, avg(error) OVER () AS mean_error FROM f
"""


def cross_validate_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold cross-validation of the 3-nearest-neighbour classifier."""
    return neighbors.cross_validate_knn(_folded(spark, data_dir), K_NEIGHBOURS, FOLDS)


CROSS_VALIDATE_KNN_SQL = f"""
WITH pts AS ({_FOLDED_SQL}),
pairs AS (
  SELECT a.id AS qid, a.fold, a.label AS truth, b.id, b.label,
         row_number() OVER (PARTITION BY a.id ORDER BY
           sqrt((a.f0 - b.f0) * (a.f0 - b.f0) + (a.f1 - b.f1) * (a.f1 - b.f1) + (a.f2 - b.f2) * (a.f2 - b.f2) + (a.f3 - b.f3) * (a.f3 - b.f3)), b.id) AS r
  FROM pts a JOIN pts b ON a.fold <> b.fold),
votes AS (SELECT qid, fold, truth, label, count(*) AS v FROM pairs WHERE r <= 3 GROUP BY 1, 2, 3, 4),
best AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY v DESC, label) AS r FROM votes),
f AS (SELECT fold, count(*) AS n_test, avg(CAST((label - truth) * (label - truth) AS DOUBLE)) AS error
      FROM best WHERE r = 1 GROUP BY fold)
SELECT fold, n_test, error, avg(error) OVER () AS mean_error FROM f
"""


def knn_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of 3-NN on a repeatable random fifth of the labelled points."""
    pts = _points(spark, data_dir).withColumn("is_test", keyed_uniform(SEED, "id") < F.lit(0.2))
    return neighbors.holdout_accuracy(pts, "is_test", K_NEIGHBOURS)


def label_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feature vector of each label's points, one row per label and dimension."""
    means = clustering.group_means(_points(spark, data_dir), "label", POINT_COLS)
    return clustering.long_centres(means, "label", POINT_COLS).select("label", "dim", "value", "n_points")


LABEL_CENTROIDS_SQL = f"""
WITH m AS (SELECT label, avg(f0) a0, avg(f1) a1, avg(f2) a2, avg(f3) a3, count(*) AS n_points FROM ({_LABELLED_SQL}) GROUP BY label)
SELECT label, 0 AS dim, a0 AS value, n_points FROM m UNION ALL
SELECT label, 1, a1, n_points FROM m UNION ALL
SELECT label, 2, a2, n_points FROM m UNION ALL
SELECT label, 3, a3, n_points FROM m
"""


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of four centres (the four smallest-id points) for every point."""
    pts = _points(spark, data_dir, require_label=False)
    centres = clustering.first_points(pts, POINT_COLS, 4)
    return clustering.assign_clusters(pts, POINT_COLS, centres).select("id", "cluster", "distance")


ASSIGN_CLUSTERS_SQL = f"""
WITH pts AS ({_POINTS_SQL}),
c AS (SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS cluster, f0 AS c0, f1 AS c1, f2 AS c2, f3 AS c3
      FROM pts ORDER BY id LIMIT 4),
d AS (SELECT p.id, c.cluster,
             (p.f0 - c.c0) * (p.f0 - c.c0) + (p.f1 - c.c1) * (p.f1 - c.c1) + (p.f2 - c.c2) * (p.f2 - c.c2) + (p.f3 - c.c3) * (p.f3 - c.c3) AS d2
      FROM pts p, c),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d2, cluster) AS rn FROM d)
SELECT id, cluster, sqrt(d2) AS distance FROM r WHERE rn = 1
"""


def _kmeans_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir, require_label=False)


def _kmeans_centres(spark: SparkSession, data_dir: str) -> list[list[float]]:
    pts = _kmeans_points(spark, data_dir)
    init = clustering.first_points(pts, POINT_COLS, 2)
    centres, _ = clustering.kmeans(pts, POINT_COLS, init, tol=1.0, max_iter=100)
    return centres


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd's k-means with k = 2 from the two smallest-id points, until the shift is <= 1."""
    return clustering.centres_frame(spark, _kmeans_centres(spark, data_dir))


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and within-cluster sum of squares for the final k-means centres."""
    centres = _kmeans_centres(spark, data_dir)
    return clustering.clustering_cost(_kmeans_points(spark, data_dir), POINT_COLS, centres)


def kmeans_random_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 2, 10 rounds) from the centroids of the partition by position mod 2."""
    pts = _kmeans_points(spark, data_dir)
    positioned = sampling.with_positions(pts, "id").withColumn("start", (F.col("position") % 2).cast("int"))
    means = clustering.group_means(positioned, "start", POINT_COLS).orderBy("start").collect()
    init = [[float(r[c]) for c in POINT_COLS] for r in means]
    centres = clustering.kmeans_fixed_rounds(pts, POINT_COLS, init, 10)
    return clustering.centres_frame(spark, centres)


def _logistic_weights(spark: SparkSession, data_dir: str) -> list[float]:
    return training.logistic_regression(_points(spark, data_dir), POINT_COLS, rounds=20)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch logistic regression: 20 rounds from zero, step 1/n, no intercept."""
    return training.weights_frame(spark, _logistic_weights(spark, data_dir))


def logistic_classify_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and class of every query point under the logistic-regression weights."""
    w = _logistic_weights(spark, data_dir)
    return training.linear_scores(_queries(spark, data_dir), QUERY_COLS, w).select("query_id", "score", "prediction")


def bagged_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weights of logistic regressions on 100 bootstrap resamples (seed 1)."""
    w = training.bagged_logistic_regression(_points(spark, data_dir), POINT_COLS, rounds=20, bags=100, seed=SEED)
    return training.weights_frame(spark, w)


def batch_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch perceptron: 10 rounds from zero with alpha 0.1."""
    w = training.batch_perceptron(_points(spark, data_dir), POINT_COLS, rounds=10, alpha=0.1)
    return training.weights_frame(spark, w)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 1000 labelled points drawn uniformly without replacement (seed 1)."""
    return sampling.sample_exact(read_table(spark, data_dir, "labelled_points"), 1000, SEED, "id")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled point in part 0 (weight 0.8) or part 1 (weight 0.2), seed 1."""
    pts = read_table(spark, data_dir, "labelled_points")
    return sampling.random_split(pts, (0.8, 0.2), SEED, "id").select("id", "part")


def complete_point_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with its label, or with that of most of its 3 nearest labelled points."""
    return neighbors.complete_labels(read_table(spark, data_dir, "labelled_points"), K_NEIGHBOURS)


COMPLETE_POINT_LABELS_SQL = """
WITH usable AS (
  SELECT * FROM labelled_points
  WHERE len(features) > 0 AND list_count(features) = len(features) AND len(list_filter(features, lambda x: NOT isfinite(x))) = 0),
pairs AS (
  SELECT q.id, p.label, row_number() OVER (PARTITION BY q.id ORDER BY
           sqrt(list_sum(list_transform(range(1, len(q.features) + 1), lambda i: (q.features[i] - p.features[i]) ** 2))), p.id) AS r
  FROM usable q JOIN usable p ON len(q.features) = len(p.features) AND q.label IS NULL AND p.label IS NOT NULL),
votes AS (SELECT id, label, count(*) AS votes FROM pairs WHERE r <= 3 GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY votes DESC, label) AS r FROM votes)
SELECT p.id, coalesce(p.label, b.label) AS label,
       CASE WHEN p.label IS NOT NULL THEN 'given' WHEN b.label IS NOT NULL THEN 'predicted' ELSE 'none' END AS source, b.votes
FROM labelled_points p LEFT JOIN best b ON b.id = p.id AND b.r = 1
"""


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours, radius, logistic regression and perceptron, ranked by their error on two folds."""
    return neighbors.compare_classifiers(_folded(spark, data_dir), K_NEIGHBOURS, RADIUS, FOLDS)
