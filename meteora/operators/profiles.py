"""Profile lookups and the who-likes-whom graph.

Popular users attract a large share of all likes, so every job first reduces
the edges to distinct (liker, liked) pairs, which shuffles on both columns and
carries no hot key, and aggregates per liked user before any join with the
profile table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def name_key(c: str | Column = "name") -> Column:
    """A first name with surrounding spaces removed, lower-cased (Unicode)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.btrim(c, F.lit(" ")))


def likes_edges(profiles: DataFrame) -> DataFrame:
    """One row per distinct (user_id, liked_id) with the liker's name; null entries dropped."""
    edges = profiles.select("user_id", "name", F.explode("likes").alias("liked_id"))
    return edges.where(F.col("liked_id").isNotNull()).dropDuplicates(["user_id", "liked_id"])


#: Parts in which the ids of one key are collected before the parts are joined.
PARTS = 32


def _ids_of(pairs: DataFrame, key: str) -> DataFrame:
    """``key`` and the sorted different ``user_id`` values that it has, as ``ids``.

    Repeats go first, then parts of a key are collected apart, so no task gets all rows
    of a frequent key; only its finished parts meet.
    """
    part = F.pmod(F.xxhash64("user_id"), F.lit(PARTS))
    parts = pairs.groupBy(key, part.alias("_part")).agg(F.collect_set("user_id").alias("_ids"))
    return parts.groupBy(key).agg(F.sort_array(F.flatten(F.collect_list("_ids"))).alias("ids"))


def liked_by(profiles: DataFrame) -> DataFrame:
    """Per existing profile that someone likes: the sorted distinct likers and their number."""
    pairs = likes_edges(profiles).select("user_id", "liked_id")
    grouped = _ids_of(pairs, "liked_id").select("liked_id", F.col("ids").alias("liked_by"), F.size("ids").cast("long").alias("n_likers"))
    existing = profiles.select(F.col("user_id").alias("liked_id"))
    return grouped.join(existing, "liked_id", "left_semi").select(
        F.col("liked_id").alias("user_id"), "liked_by", "n_likers"
    )


def like_counts(profiles: DataFrame) -> DataFrame:
    """Distinct likers per existing profile: user_id, n_likers (partial aggregation, no lists)."""
    pairs = likes_edges(profiles).select("user_id", "liked_id")
    counts = pairs.groupBy("liked_id").agg(F.count(F.lit(1)).alias("n_likers"))
    existing = profiles.select(F.col("user_id").alias("liked_id"))
    return counts.join(existing, "liked_id", "left_semi").withColumnRenamed("liked_id", "user_id")


def most_liked(profiles: DataFrame, n: int = 10) -> DataFrame:
    """The n profiles with the most distinct likers, ties by user_id: rank, user_id, name, n_likers."""
    top = like_counts(profiles).orderBy(F.col("n_likers").desc(), F.col("user_id").asc()).limit(n)
    # ``top`` holds at most n rows, so broadcasting it is bounded by the parameter.
    named = profiles.select("user_id", "name").join(F.broadcast(top), "user_id")
    w = Window.orderBy(F.col("n_likers").desc(), F.col("user_id").asc())
    return named.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "name", "n_likers")


def name_index(profiles: DataFrame) -> DataFrame:
    """Per normalised first name: the sorted user ids that carry it and their number."""
    pairs = profiles.select(name_key("name").alias("name_key"), "user_id")
    grouped = _ids_of(pairs, "name_key").withColumnRenamed("ids", "user_ids")
    return grouped.withColumn("n_users", F.size("user_ids").cast("long"))


def lookup_by_ids(profiles: DataFrame, wanted: DataFrame, column: str = "user_id") -> DataFrame:
    """Profiles whose user_id equals one of the wanted ids exactly (a semi join; each profile once)."""
    return profiles.join(wanted.select(F.col(column).alias("user_id")).distinct(), "user_id", "left_semi")


def liked_ids(profiles: DataFrame) -> DataFrame:
    """Every distinct non-null id found in any likes list."""
    return profiles.select(F.explode("likes").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def lookup_by_names(profiles: DataFrame, names: list[str]) -> DataFrame:
    """Profiles whose trimmed name equals a wanted name ignoring case."""
    keys = sorted({n.strip(" ").lower() for n in names})
    return profiles.where(name_key("name").isin(keys))
