"""Validation, quarantine and de-duplication of reading deliveries.

Readings arrive as deliveries that may repeat rows exactly or re-deliver a
reading later with a corrected value.  Curation keeps one row per reading key
(station, obs_date, time of day): the latest delivery wins, and equal delivery
times are resolved by the larger value, then quality 'G' before 'Y'.  The
rule is a maximum over a struct, so it is associative and commutative: the
result does not depend on row order, on how the input is split into
deliveries, or on loading a delivery twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteora.functions.calendar import is_time_of_day, time_of_day_seconds, year_of
from meteora.session import drop_scratch, store
from meteora.sources.sinks import finish_publishing, overwrite_partitions, publish_partitions, table_exists

CURATED_KEY = ["station", "obs_date", "obs_second"]


def rejection_reason(measure: str) -> F.Column:
    """The first failed check of a reading row, or null when the row is well-formed."""
    q = F.col("quality")
    return (
        F.when(~is_time_of_day("obs_time"), F.lit("bad_time"))
        .when(F.col(measure).isNull(), F.lit(f"null_{measure}"))
        .when(q.isNull() | ~q.isin("G", "Y"), F.lit("bad_quality"))
    )


def quarantine(readings: DataFrame, measure: str = "temperature") -> DataFrame:
    """Rows that fail validation, all columns unchanged, plus ``reason``."""
    return readings.withColumn("reason", rejection_reason(measure)).where(F.col("reason").isNotNull())


def accepted(readings: DataFrame, measure: str = "temperature") -> DataFrame:
    """Rows that pass validation, with ``obs_second`` in place of ``obs_time``."""
    ok = readings.where(rejection_reason(measure).isNull())
    return ok.select(
        "station",
        "obs_date",
        time_of_day_seconds("obs_time").alias("obs_second"),
        measure,
        "quality",
        "received_at",
    )


def latest_per_key(rows: DataFrame, measure: str) -> DataFrame:
    """One row per reading key: newest ``received_at``, then larger value, then 'G'.

    A max over a struct is a plain aggregate, so exact repeats are collapsed by
    the partial aggregation before the shuffle.
    """
    winner = F.max(
        F.struct(
            F.col("received_at").alias("received_at"),
            F.col(measure).alias("value"),
            F.when(F.col("quality") == "G", 1).otherwise(0).alias("q_rank"),
            F.col("quality").alias("quality"),
        )
    ).alias("w")
    return rows.groupBy(*CURATED_KEY).agg(winner).select(
        *CURATED_KEY,
        F.col("w.value").alias(measure),
        F.col("w.quality").alias("quality"),
        F.col("w.received_at").alias("received_at"),
    )


def curate(readings: DataFrame, measure: str = "temperature") -> DataFrame:
    """The curated table of a full set of deliveries."""
    return latest_per_key(accepted(readings, measure), measure)


def upsert_curated(
    spark: SparkSession,
    table_dir: str,
    delivery: DataFrame,
    measure: str = "temperature",
    quarantine_dir: str | None = None,
    batch_id: int | None = None,
) -> None:
    """Merge one delivery of raw readings into a curated table partitioned by year.

    Only the years the delivery touches are read back, merged and rewritten.
    Re-running the same delivery leaves the table unchanged.  If a run stops
    while it replaces years, the next one restores them first, so no rows are
    lost.  The table must have one writer at a time.
    """
    finish_publishing(spark, table_dir, ["year"])
    if quarantine_dir is not None:
        bad = quarantine(delivery, measure)
        if batch_id is None:
            if table_exists(spark, quarantine_dir):  # rows of a delivery that was loaded before stay as they are
                bad = bad.exceptAll(spark.read.schema(bad.schema).parquet(quarantine_dir))
            bad.write.mode("append").parquet(quarantine_dir)
        else:
            # One folder per micro-batch: a replayed batch overwrites its own rows.
            bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={int(batch_id)}")
    fresh = latest_per_key(accepted(delivery, measure), measure).withColumn("year", year_of("obs_date"))
    if not table_exists(spark, table_dir):
        overwrite_partitions(fresh, table_dir, ["year"])  # nothing to merge with, and no rows to lose
        return
    fresh, fresh_path = store(fresh, "delivery")
    years = [r["year"] for r in fresh.select("year").distinct().collect()]
    if years:
        old = spark.read.schema(fresh.schema).parquet(table_dir).where(F.col("year").isin(years))
        merged = latest_per_key(fresh.unionByName(old), measure)
        publish_partitions(merged.withColumn("year", year_of("obs_date")), table_dir, ["year"])
    drop_scratch(spark, fresh_path)


def read_curated(spark: SparkSession, table_dir: str, measure: str = "temperature") -> DataFrame:
    """The rows of a curated table."""
    columns = f"station string, obs_date date, obs_second int, {measure} double, quality string, received_at timestamp_ntz, year int"
    return spark.read.schema(columns).parquet(table_dir).drop("year")
