"""Suggestions and influence in the network of likes.

A few users can draw a third of all likes.  Sums over the people who like somebody are
partly added up before the shuffle, and joins on a liked user are spread by :func:`spread`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteora.operators.profiles import likes_edges
from meteora.session import drop_scratch, store

#: A user with more than one in so many likes is frequent, so there are at most as many frequent users.
FREQUENT = 1000
#: Parts that the likes of a frequent user are dealt to.
PARTS = 64


def likes_among(profiles: DataFrame) -> DataFrame:
    """Different pairs user_id, liked_id where the liked one has a profile and is somebody else."""
    pairs = likes_edges(profiles).select("user_id", "liked_id").where(F.col("user_id") != F.col("liked_id"))
    return pairs.join(profiles.select(F.col("user_id").alias("liked_id")), "liked_id", "left_semi")


def spread(many: DataFrame, few: DataFrame, key: str, by: str) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``key`` with a column ``_part`` to join on as well.

    Where a key has more than one in a thousand rows of ``many``, these go to ``PARTS``
    parts by ``by``, and each row of ``few`` is repeated for all of them.
    """
    least = many.count() / FREQUENT
    frequent = many.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > least).select(key, F.lit(True).alias("_often"))
    frequent = F.broadcast(frequent)  # below FREQUENT rows
    dealt = F.when(F.col("_often"), F.pmod(F.xxhash64(by), F.lit(PARTS))).otherwise(F.lit(0)).cast("int")
    parts = F.explode(F.when(F.col("_often"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0))))
    return (
        many.join(frequent, key, "left").withColumn("_part", dealt).drop("_often"),
        few.join(frequent, key, "left").withColumn("_part", parts).drop("_often"),
    )


def suggested_likes(profiles: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` new people for every user: user_id, rank, suggested_id, n_common.

    Suggested are those whom most of the people that the user likes like, too; ties go by
    id.  Nobody is suggested to themselves or to a user who likes them already.
    """
    likes, _ = store(likes_among(profiles), "likes")
    theirs = likes.select(F.col("user_id").alias("liked_id"), F.col("liked_id").alias("suggested_id"))
    mine, theirs = spread(likes, theirs, "liked_id", "user_id")
    common = mine.join(theirs, ["liked_id", "_part"]).where(F.col("suggested_id") != F.col("user_id"))
    common = common.groupBy("user_id", "suggested_id").agg(F.count(F.lit(1)).alias("n_common"))
    new = common.join(likes.withColumnRenamed("liked_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("n_common"), "suggested_id")
    ranked = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("user_id", "rank", "suggested_id", "n_common")


def influence(profiles: DataFrame, damping: float = 0.85, error: float = 4e-7, steps: int = 12, most_cycles: int = 20) -> DataFrame:
    """Every user's share of influence, where a like from an influential user counts for more: user_id, score.

    A user passes ``damping`` of the own score on to the liked people in equal parts, or to
    everybody when liking nobody; the rest is given to all alike.  So scores are in
    proportion to the solution of x = 1 + A x, where A passes scores on to liked people.
    A cycle applies A ``steps`` times to what is left of the equation and adds the best
    combination of the results to x.  Once no user's equation is off by more than ``error``,
    no x is off by more than that share of it.  Raises ``ArithmeticError`` if that isn't
    reached.
    """
    spark = profiles.sparkSession
    people = profiles.select("user_id").distinct()
    likes = likes_among(profiles).groupBy("user_id").agg(F.collect_list("liked_id").alias("_liked"))
    likes, likes_path = store(likes, "liked-people")
    passed_on = F.col("value") * damping / F.size("_liked")

    def passed(values: DataFrame) -> DataFrame:
        parts = likes.join(values, "user_id").select(F.explode("_liked").alias("user_id"), passed_on.alias("value"))
        return parts.groupBy("user_id").agg(F.sum("value").alias("value"))

    def summed(parts: list[DataFrame]) -> DataFrame:
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in whole.columns[1:]])

    scores, path = store(people.withColumn("value", F.lit(1.0)), "scores")
    for _ in range(most_cycles):
        one = people.withColumn("value", F.lit(1.0))
        left = summed([one, passed(scores), scores.withColumn("value", -F.col("value"))])
        vectors = [store(left, "scores")]
        if vectors[0][0].agg(F.max(F.abs("value"))).first()[0] in (None, 0.0):
            drop_scratch(spark, vectors[0][1])
            break
        for _ in range(steps):
            vectors.append(store(passed(vectors[-1][0]), "scores"))
        names = [f"v{i}" for i in range(steps + 1)]
        wide = summed([
            v.select("user_id", *[(F.col("value") if j == i else F.lit(0.0)).alias(n) for j, n in enumerate(names)])
            for i, (v, _) in enumerate(vectors)
        ])
        wide, wide_path = store(wide, "scores")
        # What remains after adding weight w_i of v_i is v_0 - sum of w_i (v_i - v_(i+1)); its square sum is made smallest.
        changes = [F.col(a) - F.col(b) for a, b in zip(names, names[1:])]
        pairs = [(i, j) for i in range(steps) for j in range(i, steps)]
        sums = wide.agg(*[F.sum(changes[i] * changes[j]) for i, j in pairs], *[F.sum(c * F.col("v0")) for c in changes]).first()
        products = np.zeros((steps, steps))
        for (i, j), value in zip(pairs, sums):
            products[i, j] = products[j, i] = value
        scale = 1 / np.sqrt(np.maximum(np.diag(products), 1e-300))
        weights = scale * np.linalg.lstsq(products * np.outer(scale, scale), scale * np.array(sums[len(pairs):]), rcond=1e-13)[0]
        added = sum((F.col(n) * F.lit(float(w)) for n, w in zip(names, weights)), F.lit(0.0))
        rest = F.col("v0") - sum((c * F.lit(float(w)) for c, w in zip(changes, weights)), F.lit(0.0))
        off = wide.agg(F.max(F.abs(rest))).first()[0]
        better, better_path = store(summed([scores, wide.select("user_id", added.alias("value"))]), "scores")
        drop_scratch(spark, path, wide_path, *[p for _, p in vectors])
        scores, path = better, better_path
        if off <= error:
            break
    else:
        raise ArithmeticError(f"influence is still off by {off} after {most_cycles} cycles")
    drop_scratch(spark, likes_path)
    total = scores.agg(F.sum("value")).first()[0]
    return scores.select("user_id", (F.col("value") / F.lit(total)).alias("score"))
