"""Sampling, random splits and contiguous folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteora.functions.calendar import in_years, month_start, year_month_text
from meteora.functions.hashing import keyed_uniform
from meteora.session import ensure_checkpoint_dir


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 1) -> DataFrame:
    """Bernoulli sample without replacement; every row, repeats included, is drawn independently.

    ``df`` must come straight from Parquet files.  A row's draw depends on the
    seed, its file and its place in it, so the same files give the same sample
    on any number of cores and with any split size.
    """
    return df.where(keyed_uniform(seed, "_metadata.file_name", "_metadata.row_index") < F.lit(fraction))


def scaled_sample_counts(
    temps: DataFrame, threshold: float, first_year: int, last_year: int, fraction: float = 0.01, seed: int = 1
) -> DataFrame:
    """Monthly counts of readings above ``threshold`` estimated from a Bernoulli sample.

    Spark puts both filters into the scan, so the sample costs no extra pass.
    """
    wanted = in_years("obs_date", first_year, last_year) & (F.col("temperature") > F.lit(float(threshold)))
    kept = sample_rows(temps, fraction, seed).where(wanted)
    agg = kept.groupBy(month_start("obs_date").alias("m")).agg(F.count(F.lit(1)).alias("k"))
    scale = round(1.0 / fraction)
    return agg.select(
        year_month_text("m").alias("year_month"), (F.col("k") * F.lit(scale)).cast("long").alias("n_readings")
    )


def sample_exact(df: DataFrame, n: int, seed: int = 1, key: str = "id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly, repeatable for a seed.

    Rows are ranked by a hash of the seed and their unique key and the first
    ``n`` kept; the plan is a per-partition top-n, so no task holds more than
    ``n`` rows.
    """
    u = keyed_uniform(seed, key)
    return df.withColumn("_u", u).orderBy("_u", key).limit(n).drop("_u")


def random_split(df: DataFrame, weights: tuple[float, ...] = (0.8, 0.2), seed: int = 1, key: str = "id") -> DataFrame:
    """Add ``part``: each row independently in part i with probability weights[i] / sum(weights)."""
    total = float(sum(weights))
    u = keyed_uniform(seed, key)
    part, acc = None, 0.0
    for i, w in enumerate(weights[:-1]):
        acc += w / total
        cond = u < F.lit(acc)
        part = F.when(cond, F.lit(i)) if part is None else part.when(cond, F.lit(i))
    last = F.lit(len(weights) - 1)
    return df.withColumn("part", (part.otherwise(last) if part is not None else last).cast("int"))


def with_positions(df: DataFrame, order_col: str = "id", position_col: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ``order_col`` order (unique keys).

    A global sort range-partitions the rows; each row's position is the number
    of rows in earlier partitions plus its index within its own partition.  The
    sorted rows are checkpointed to the shared folder first, so the count of
    each partition and the positions come from the same files, and no step puts
    all rows in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(order_col)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = {}, 0
    for pid, n in counts:
        offsets[pid] = acc
        acc += n
    spark = df.sparkSession
    offs = spark.createDataFrame([(int(p), int(o)) for p, o in offsets.items()], "_pid INT, _offset LONG")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offs), "_pid")
        .withColumn(position_col, F.col("_offset") + within)
        .drop("_pid", "_mid", "_offset")
    )


def assign_folds(df: DataFrame, k: int = 2, order_col: str = "id") -> DataFrame:
    """Add ``fold``: the row at position p of n gets floor(p * k / n), so k contiguous folds."""
    positioned = with_positions(df, order_col)
    n = positioned.count()
    fold = F.expr(f"CAST((position * {int(k)}) div {max(int(n), 1)} AS INT)")
    return positioned.withColumn("fold", fold)
