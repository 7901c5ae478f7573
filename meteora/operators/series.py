"""Daily and monthly climate series from raw deliveries.

Every job here first keeps the latest delivery of each reading, then reduces readings
to days before it joins or orders anything, so later steps see one row for each
station and day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteora.functions.calendar import month_start, year_month_text, year_of
from meteora.operators.climate import daily_extremes, daily_precipitation
from meteora.operators.curation import CURATED_KEY, accepted, curate

#: Euler's constant, to the digits that the return levels are defined with.
EULER = 0.5772156649


def daily_midranges(temps: DataFrame) -> DataFrame:
    """Half of minimum plus maximum for every station and day of raw readings: station, obs_date, value."""
    midrange = (F.col("min_temperature") + F.col("max_temperature")) / 2
    return daily_extremes(curate(temps)).select("station", "obs_date", midrange.alias("value"))


def warm_spells(temps: DataFrame, region_stations: DataFrame, threshold: float = 10.0, least_days: int = 5) -> DataFrame:
    """Unbroken runs of warm days in each region: region, first_date, last_date, n_days, mean_temperature.

    A region's day is the mean over its stations; it is warm above the threshold.  A day
    without readings ends a run.
    """
    members = region_stations.select("region", "station").distinct()
    days = daily_midranges(temps).join(members, "station").groupBy("region", "obs_date").agg(F.avg("value").alias("mean"))
    warm = days.where(F.round("mean", 6) > threshold)
    # Dates and their ranks grow together within a run, so their difference names it.
    place = F.row_number().over(Window.partitionBy("region").orderBy("obs_date"))
    runs = warm.withColumn("_run", F.date_sub("obs_date", place)).groupBy("region", "_run")
    spells = runs.agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"), F.avg("mean").alias("mean_temperature"),
    )
    return spells.where(F.col("n_days") >= least_days).drop("_run")


def monthly_mean_revisions(temps: DataFrame, months_to_publication: int = 1) -> DataFrame:
    """Each station's monthly means as first published and as known now, and their difference.

    A month is published ``months_to_publication`` months after its end, from the rows that
    have arrived by then.  Both versions come from the same aggregations, so the readings
    are shuffled once.  Without usable rows at publication the published mean is null.
    """
    published = F.add_months(month_start("obs_date"), 1 + months_to_publication).cast("timestamp_ntz")
    in_time = F.col("received_at") < published
    row = F.struct("received_at", "temperature")
    readings = accepted(temps).groupBy(*CURATED_KEY).agg(
        F.max(row)["temperature"].alias("final"), F.max(F.when(in_time, row))["temperature"].alias("published")
    )
    versions = ("published", "final")
    days = readings.groupBy("station", "obs_date").agg(*[((F.min(v) + F.max(v)) / 2).alias(v) for v in versions])
    months = days.groupBy("station", month_start("obs_date").alias("m")).agg(
        *[F.avg(v).alias(v) for v in versions], *[F.count(v).alias(f"{v}_days") for v in versions]
    )
    return months.select(
        "station", year_month_text("m").alias("year_month"), *[F.round(v, 9).alias(f"{v}_mean") for v in versions],
        "published_days", "final_days", F.round(F.col("final") - F.col("published"), 9).alias("revision"),
    )


def gumbel_level(mean: Column, deviation: Column, years: Column) -> Column:
    """The value that a yearly maximum exceeds once in ``years`` years, for a Gumbel distribution fitted by moments."""
    scale = deviation * F.lit(math.sqrt(6) / math.pi)
    return mean - F.lit(EULER) * scale - scale * F.log(-F.log(1 - 1 / years))


def rain_return_levels(precip: DataFrame, return_years: tuple[int, ...] = (10, 50, 100), least_years: int = 10) -> DataFrame:
    """Daily rain that each station must expect once in so many years: station, return_years, n_years, level (mm).

    Levels follow from the largest daily total of each year; stations with fewer than
    ``least_years`` such years are left out.
    """
    days = daily_precipitation(curate(precip, "precipitation"))
    maxima = days.groupBy("station", year_of("obs_date").alias("year")).agg(F.max("daily_precipitation").alias("largest"))
    fits = maxima.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("largest").alias("_mean"), F.stddev_samp("largest").alias("_deviation")
    )
    periods = F.explode(F.array(*[F.lit(y) for y in return_years])).alias("return_years")
    asked = fits.where(F.col("n_years") >= least_years).select("*", periods)
    level = gumbel_level(F.col("_mean"), F.col("_deviation"), F.col("return_years"))
    return asked.select("station", "return_years", "n_years", level.alias("level"))
