"""Fixed-dimension feature vectors as plain columns.

Feature arrays are unrolled into one double column per dimension, so distances
and dot products are ordinary arithmetic inside whole-stage code generation
rather than interpreted higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMS = 4


def feature_names(dims: int = DIMS, prefix: str = "f") -> list[str]:
    return [f"{prefix}{i}" for i in range(dims)]


def has_exact_dims(array_col: str | Column, dims: int = DIMS) -> Column:
    """True when the array is non-null, has exactly ``dims`` elements and none is null."""
    a = F.col(array_col) if isinstance(array_col, str) else array_col
    cond = a.isNotNull() & (F.size(a) == dims)
    for i in range(dims):
        cond = cond & F.get(a, F.lit(i)).isNotNull()
    return F.coalesce(cond, F.lit(False))


def unroll(df: DataFrame, array_col: str = "features", dims: int = DIMS, prefix: str = "f") -> DataFrame:
    """Keep rows with a complete ``dims``-vector and add one column per element.

    Spark may compute the elements before it drops short vectors, so a missing one is null and no error.
    """
    a = F.col(array_col)
    return df.where(has_exact_dims(array_col, dims)).select(
        "*", *[F.get(a, F.lit(i)).cast("double").alias(n) for i, n in enumerate(feature_names(dims, prefix))]
    )


def squared_distance(a: list[Column], b: list[Column]) -> Column:
    total = None
    for x, y in zip(a, b, strict=True):
        d = x - y
        total = d * d if total is None else total + d * d
    return total


def euclidean(a: list[Column], b: list[Column]) -> Column:
    return F.sqrt(squared_distance(a, b))


def dot(a: list[Column], w: list[float] | list[Column]) -> Column:
    total = None
    for x, y in zip(a, w, strict=True):
        term = x * (y if isinstance(y, Column) else F.lit(float(y)))
        total = term if total is None else total + term
    return total


def cols(names: list[str], alias: str | None = None) -> list[Column]:
    return [F.col(f"{alias}.{n}" if alias else n) for n in names]
