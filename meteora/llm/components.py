"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteora.session import drop_scratch, store


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``) to the smallest node it can reach.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) rewire
    links towards smaller nodes until each component is a star around its
    smallest node, in a number of rounds that grows with the logarithm of the
    component size.  Links stay one row each, so no component is gathered in
    one task.  Returns ``node``, ``component`` for all nodes but the smallest
    of each component; links with a null end or two equal ends are ignored.
    """
    stars, path = store(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(),
        "links",
    )
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.union(stars.select("to", "node"))
        lowest, lowest_path = store(
            both.groupBy(F.col("node").alias("hub")).agg(F.min("to").alias("lowest")).filter("lowest < hub"), "lowest"
        )
        up = stars.join(lowest, F.col("to") == F.col("hub"), "left")
        large, large_path = store(up.select("node", F.coalesce("lowest", "to").alias("to")).distinct(), "large")
        roots = large.groupBy(F.col("node").alias("hub")).agg(F.min("to").alias("lowest"))
        passed = large.join(roots, F.col("node") == F.col("hub")).filter("to > lowest").select("to", "lowest")
        old = path
        stars, path = store(roots.union(passed).toDF("node", "to").distinct(), "stars")
        drop_scratch(links.sparkSession, old, lowest_path, large_path)
    return stars.withColumnRenamed("to", "component")


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return tuple(row)
