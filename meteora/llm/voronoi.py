"""Exact search for the highest inner products, as a join of Voronoi cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteora.session import drop_scratch, store

#: Pivots, each the centre of a cell.
PIVOTS = 16
#: Vectors and queries that meet in one group at most, about.
DATA_BLOCK = 4096
QUERY_BLOCK = 1024


def integer_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with every component x as floor(``scale`` * x), x as double.

    Vectors that are null, empty or hold null or non-finite components are left
    out, and so are those whose length isn't the most frequent one.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("vector"),
    )
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (common["n"] if common else 0))


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunk.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def _in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest pivot, its distance to it and its length."""
    centres = pivots.astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), pivots.shape[1]).astype(np.float64)
            norms = (x * x).sum(axis=1)
            away = norms[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1)
            cell = away.argmin(axis=1)
            gap = np.sqrt(((x - centres[cell]) ** 2).sum(axis=1))
            columns = [*batch.columns, pa.array(cell, pa.int64()), pa.array(gap), pa.array(np.sqrt(norms))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "cell", "gap", "norm"])

    return rows.mapInArrow(run, T.StructType([*rows.schema, *_fields("cell bigint, gap double, norm double")]))


def _fields(ddl: str) -> list[T.StructField]:
    return list(T.StructType.fromDDL(ddl))


def _summaries(rows: DataFrame, cells: int) -> np.ndarray:
    """Count, radius and longest vector of every cell."""
    out = np.zeros((cells, 3))
    for cell, *summary in rows.groupBy("cell").agg(F.count("*"), F.max("gap"), F.max("norm")).collect():
        out[cell] = summary
    return out


def needed_cells(pivots: np.ndarray, data: np.ndarray, queries: np.ndarray, k: int, most: int = 1) -> list[tuple[int, int]]:
    """Pairs of query group and data cell that may hold one of the ``k`` best of some query.

    For a query q of group g and a vector x of cell c, q.x lies within
    r_g |p_c| + |q| r_c of the pivots' product.  The cells with the best lower
    bounds that hold k + 1 ids (a query doesn't meet itself) give a score that
    all queries of the group reach; cells whose upper bound is below it are not needed.
    An id has at most ``most`` vectors, so more than k * ``most`` vectors hold k + 1 ids.
    """
    p = pivots.astype(np.float64)
    middle = p @ p.T
    slack = queries[:, 1:2] * np.linalg.norm(p, axis=1)[None, :] + queries[:, 2:3] * data[None, :, 1]
    pairs = []
    full = np.flatnonzero(data[:, 0])
    for group in np.flatnonzero(queries[:, 0]):
        low, high = middle[group] - slack[group], middle[group] + slack[group]
        order = full[np.argsort(-low[full])]
        enough = np.flatnonzero(np.cumsum(data[order, 0]) > k * most)
        reached = low[order[enough[0]]] if len(enough) else -np.inf
        pairs += [(int(group), int(cell)) for cell in full if high[cell] >= reached - 1]  # 1: for rounding
    return pairs


def _best(left: pa.Table, right: pa.Table, k: int, names: list[str], schema: pa.Schema) -> pa.Table:
    """The ``k`` best ids of a block for each query of another, each with its best vector, ties to the smaller id."""
    if not len(left) or not len(right):
        return schema.empty_table()
    left = left.sort_by("id")
    dims = len(left["vector"][0])
    x, q = _matrix(left["vector"], dims), _matrix(right["vector"], dims)
    exact = float(np.abs(x).max()) * float(np.abs(q).max()) * dims < 2**53
    scores = (q.astype(np.float64) @ x.T.astype(np.float64)).astype(np.int64) if exact else q @ x.T
    ids, own = left["id"].to_numpy(), right["id"].to_numpy()
    order = np.argsort(-scores, axis=1, kind="stable")
    rows, columns = [], []
    for i, best in enumerate(order):
        first: dict = {}
        for j in best:
            if ids[j] != own[i] and first.setdefault(ids[j], j) == j and len(first) == k:
                break
        kept = list(first.values())
        rows += [i] * len(kept)
        columns += kept
    rows, columns = np.array(rows, dtype=np.int64), np.array(columns, dtype=np.int64)
    return pa.Table.from_arrays([pa.array(own[rows]), pa.array(ids[columns]), pa.array(scores[rows, columns])], names).cast(schema)


def top_inner_products(
    table: DataFrame, is_query: str, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every row where ``is_query`` holds.

    ``is_query`` is an SQL condition on ``id``.  Returns ``query_id``, ``rank``
    (from 1), ``id_col`` and ``score``; ties go to the smaller id and a query never
    finds its own id.  Repeated rows count once, and an id with several vectors has
    the highest of their scores.  Queries and vectors are grouped by their nearest pivot.
    Bounds from the groups' summaries tell which cells each query group must
    meet, and only to those are vectors copied.  Large cells and query groups are
    dealt out in blocks, so no group of rows grows with the table.
    """
    spark = table.sparkSession
    rows = integer_vectors(table, id_col, vector_col, scale)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    names = ["query_id", id_col, "score"]
    id_type = rows.schema["id"].dataType
    result = T.StructType([T.StructField("query_id", id_type), T.StructField(id_col, id_type), T.StructField("score", T.LongType())])
    if not sample:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), id_col, "score")
    pivots = np.unique(np.array([r["vector"] for r in sample], dtype=np.int64), axis=0)
    data, data_path = store(_in_cells(rows.distinct(), pivots), "cells")
    queries = data.filter(is_query)
    sizes, asked = _summaries(data, len(pivots)), _summaries(queries, len(pivots))
    most = data.filter("id is not null").groupBy("id").count().agg(F.max("count")).first()[0] or 1
    blocks = lambda n, size: int(-(-n // size))
    needs = spark.createDataFrame(
        [(g, c, blocks(asked[g, 0], QUERY_BLOCK), blocks(sizes[c, 0], DATA_BLOCK)) for g, c in needed_cells(pivots, sizes, asked, k, most)],
        "query_group bigint, data_cell bigint, query_blocks int, data_blocks int",
    )
    key = ["query_group", "query_block", "data_cell", "data_block"]

    def dealt(rows: DataFrame, cell: str, own: str, other: str) -> DataFrame:
        """Each row once for every block on the other side that its cell must meet."""
        met = rows.join(F.broadcast(needs), F.col("cell") == F.col(cell))
        own_block = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
        other_block = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
        out = met.select("id", "vector", "query_group", "data_cell", own_block, other_block)
        return out.select(*(F.col(c).alias(c) for c in ["id", "vector", *key]))  # columns of its own on either side

    arrow = pa.schema([("query_id", pa.int64()), (id_col, pa.int64()), ("score", pa.int64())])
    found = (
        dealt(data, "data_cell", "data", "query").groupBy(*key)
        .cogroup(dealt(queries, "query_group", "query", "data").groupBy(*key))
        .applyInArrow(lambda left, right: _best(left, right, k, names, arrow), result)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    ranked, _ = store(
        found.groupBy("query_id", id_col).agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k), "best"
    )
    drop_scratch(spark, data_path)
    return ranked.select("query_id", "rank", id_col, "score")
