"""Nearest-neighbour and moving-window classifiers, and their cross-validation.

Points carry ``id``, ``label`` and feature columns ``f0..f3``; queries carry
``query_id`` and ``q0..q3``.  Searches go through the cells of
:mod:`meteora.operators.metric_search` or the grid joins of
:mod:`meteora.operators.spatial`, so no job compares every query with every
point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteora.functions.vectors import DIMS, feature_names, unroll
from meteora.operators.metric_search import nearest_of_any_length, usable
from meteora.operators.spatial import pairs_within
from meteora.operators.training import linear_fold_errors, train_folds
from meteora.operators.windows import count_within
from meteora.session import store

POINT_COLS = feature_names(DIMS, "f")
QUERY_COLS = feature_names(DIMS, "q")


def candidate_points(points: DataFrame, require_label: bool = True) -> DataFrame:
    """Labelled points with exactly four non-null features, unrolled into ``f0..f3``."""
    df = points.where(F.col("label").isNotNull()) if require_label else points
    return unroll(df, "features", DIMS, "f").select("id", "label", *POINT_COLS)


def query_table(queries: DataFrame) -> DataFrame:
    """Query points with exactly four non-null features, unrolled into ``q0..q3``."""
    return unroll(queries, "features", DIMS, "q").select("query_id", *QUERY_COLS)


def as_queries(points: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Points seen as queries (``query_id``, ``q0..q3`` and renamed extra columns)."""
    extra = [F.col(c).alias(f"q_{c}") for c in keep]
    return points.select(
        F.col("id").alias("query_id"), *[F.col(p).alias(q) for p, q in zip(POINT_COLS, QUERY_COLS)], *extra
    )


def nearest_neighbors(points: DataFrame, queries: DataFrame, k: int = 3) -> DataFrame:
    """Exact k nearest points per query: query_id, id, label, distance, rank (ties by smaller id)."""
    points = points.select("id", F.col("label").cast("int").alias("label"), F.array(*POINT_COLS).alias("features"))
    return nearest_of_any_length(points, queries.select("query_id", F.array(*QUERY_COLS).alias("features")), k)


def majority_vote(neighbours: DataFrame, by: str = "query_id") -> DataFrame:
    """Most frequent label per group; vote ties go to the smaller label."""
    votes = neighbours.groupBy(by, "label").agg(F.count(F.lit(1)).alias("votes"))
    best = votes.groupBy(by).agg(F.max(F.struct(F.col("votes"), (-F.col("label")).alias("neg"))).alias("b"))
    return best.select(by, (-F.col("b.neg")).cast("int").alias("prediction"), F.col("b.votes").cast("long").alias("votes"))


def knn_classify(points: DataFrame, queries: DataFrame, k: int = 3) -> DataFrame:
    """Unweighted majority of the k nearest points: query_id, prediction, votes."""
    return majority_vote(nearest_neighbors(points, queries, k))


def complete_labels(points: DataFrame, k: int = 3) -> DataFrame:
    """Label unlabelled points by the k nearest labelled ones of the same length: id, label, source, votes.

    ``source`` is ``given``, ``predicted``, or ``none`` where the features are no usable
    vector or no labelled one has their length.  Predicted labels never count as
    neighbours.  Ids must be unique.
    """
    known = points.filter(F.col("label").isNotNull())
    asked = points.filter(F.col("label").isNull() & usable()).select(F.col("id").alias("query_id"), "features")
    votes = majority_vote(nearest_of_any_length(known, asked, k)).withColumnRenamed("query_id", "id")
    source = F.when(F.col("label").isNotNull(), "given").when(F.col("prediction").isNotNull(), "predicted").otherwise("none")
    joined = points.select("id", "label").join(votes, "id", "left")
    return joined.select("id", F.coalesce("label", "prediction").alias("label"), source.alias("source"), "votes")


def radius_neighbors(points: DataFrame, queries: DataFrame, radius: float = 2.0) -> DataFrame:
    """Every point within the radius (inclusive) of every query: query_id, id, label, distance."""
    pairs = pairs_within(queries, points, QUERY_COLS, POINT_COLS, radius)
    return pairs.select("query_id", "id", "label", "distance")


def with_window_prediction(counts: DataFrame) -> DataFrame:
    """Prediction 1 only when positives strictly outnumber negatives; empty windows give 0."""
    pos = F.coalesce(F.col("n_positive"), F.lit(0)).cast("long")
    tot = F.coalesce(F.col("n_total"), F.lit(0)).cast("long")
    return counts.withColumn("n_positive", pos).withColumn("n_total", tot).withColumn(
        "prediction", F.when(pos > tot - pos, 1).otherwise(0).cast("int")
    )


def radius_classify(points: DataFrame, queries: DataFrame, radius: float = 2.0) -> DataFrame:
    """Moving-window classifier for 0/1 labels: query_id, n_positive, n_total, prediction."""
    counts = count_within(points, queries, POINT_COLS, QUERY_COLS, radius)
    every = queries.select("query_id").join(counts, "query_id", "left")
    return with_window_prediction(every).select("query_id", "n_positive", "n_total", "prediction")


def fold_errors(predicted: DataFrame, k: int) -> DataFrame:
    """Per-fold mean squared error and the unweighted mean over folds."""
    err = (F.col("prediction") - F.col("label")).cast("double")
    per_fold = predicted.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(err * err).alias("error")
    )
    # One row per fold, so the unpartitioned window holds k rows.
    mean = F.avg("error").over(Window.partitionBy())
    return per_fold.select(F.col("fold").cast("int"), "n_test", "error", mean.alias("mean_error"))


def cross_validate_radius(folded: DataFrame, radius: float = 2.0, k: int = 2) -> DataFrame:
    """Each point classified by the radius rule from the points of the other folds."""
    folded, _ = store(folded.select("id", "label", "fold", *POINT_COLS), "folds")
    queries = as_queries(folded, keep=("fold", "label")).withColumnsRenamed({"q_fold": "fold", "q_label": "label"})
    counts = count_within(folded, queries, POINT_COLS, QUERY_COLS, radius, "fold")
    every = queries.select("query_id", "fold", "label").join(counts, "query_id", "left")
    return fold_errors(with_window_prediction(every), k)


def cross_validate_knn(folded: DataFrame, neighbours: int = 3, k: int = 2) -> DataFrame:
    """Each point classified by its nearest points in the other folds."""
    folded, _ = store(folded.select("id", "label", "fold", *POINT_COLS), "folds")
    own = [F.col("fold") == fold for fold in range(k)]
    votes = [majority_vote(nearest_neighbors(folded.where(~f), as_queries(folded.where(f)), neighbours)) for f in own]
    truth = folded.select(F.col("id").alias("query_id"), "fold", "label")
    return fold_errors(truth.join(reduce(DataFrame.unionByName, votes), "query_id", "inner"), k)


def holdout_accuracy(points: DataFrame, test_flag: str = "is_test", neighbours: int = 3) -> DataFrame:
    """Accuracy of k-NN on the flagged test points, trained on the rest: n_train, n_test, accuracy."""
    train = points.where(~F.col(test_flag))
    test = points.where(F.col(test_flag))
    queries = as_queries(test, keep=("label",))
    votes = majority_vote(nearest_neighbors(train, queries, neighbours)).withColumnRenamed("query_id", "id")
    scored = points.select("id", "label", test_flag).join(votes, "id", "left")
    is_test = F.col(test_flag)
    correct = F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)
    return scored.agg(
        F.sum(F.when(~is_test, 1).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(is_test, 1).otherwise(0)).cast("long").alias("n_test"),
        F.avg(F.when(is_test, correct)).alias("accuracy"),
    )


def compare_classifiers(folded: DataFrame, neighbours: int = 3, radius: float = 2.0, k: int = 2) -> DataFrame:
    """Cross-validate four classifiers on the same folds: classifier, mean_error, rank (1 is best).

    Points carry ``fold`` and a label of 0 or 1.  Errors are compared after rounding to
    nine decimals; ties go by name.
    """
    folded, _ = store(folded.select("id", "label", "fold", *POINT_COLS), "folds")
    linear = {name: linear_fold_errors(folded, POINT_COLS, weights) for name, weights in train_folds(folded, POINT_COLS, k).items()}
    means = [(name, sum(errors) / len(errors)) for name, errors in linear.items() if errors]
    for name, table in (("knn", cross_validate_knn(folded, neighbours, k)), ("radius", cross_validate_radius(folded, radius, k))):
        means += [(name, row["mean_error"]) for row in table.select("mean_error").limit(1).collect()]
    means.sort(key=lambda m: (round(m[1], 9), m[0]))
    rows = [(name, error, rank) for rank, (name, error) in enumerate(means, 1)]
    return folded.sparkSession.createDataFrame(rows, "classifier string, mean_error double, rank int")
