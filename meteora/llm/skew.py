"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent when it holds more than one row in this many.  At most
#: this many keys can be frequent, which bounds what is broadcast.
FREQUENT_SHARE = 500


def lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` with ``table``, which has one row for each ``key``.

    Rows of frequent keys meet a broadcast of at most ``FREQUENT_SHARE`` table
    rows where they are; the others are shuffled.  A row whose key is null or
    not in the table gets nulls.  Both inputs are read more than once, so pass
    stored tables.  Column names other than ``key`` must differ.
    """
    values = [c for c in table.columns if c != key]
    total = rows.count()
    frequent = rows.groupBy(key).count().filter(F.col("count") * FREQUENT_SHARE > total).select(key)
    hot = table.join(F.broadcast(frequent), key).select(
        F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot")
    )
    settled = F.col("_hot_key").isNotNull() | F.col(key).isNull()
    spread = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left").withColumn(
        "_apart", F.when(settled, 1 + F.pmod(F.xxhash64(*rows.columns), F.lit(9973)).cast("int")).otherwise(0)
    )
    cold = table.select(F.col(key).alias("_cold_key"), F.lit(0).alias("_zero"), F.struct(*values).alias("_cold"))
    joined = spread.join(cold, (F.col(key) == F.col("_cold_key")) & (F.col("_apart") == F.col("_zero")), "left")
    found = F.coalesce("_hot", "_cold")
    return joined.select(*rows.columns, *(found[v].alias(v) for v in values))
