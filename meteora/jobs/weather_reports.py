"""Compute the six weather reports from text files and write each one as an ordered text file.

    spark-submit meteora/jobs/weather_reports.py TEMPERATURES PRECIPITATION REGION OUTPUT

The first three are files or folders of ``;``-separated lines without a header:
readings as station, date, time, value, quality; and the region's stations.
OUTPUT gets a folder for each report with a single file.  Its lines hold the period
(year, month or day), the station, and one or two values; fields that a report
doesn't have are empty.
"""

from __future__ import annotations

import argparse
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteora.operators import climate
from meteora.operators.sampling import with_positions
from meteora.session import drop_scratch, store
from meteora.sources import text
from meteora.sources.sinks import write_ordered_file

LINE = "period string, station string, value double, second_value double"


def weather_reports(
    temps: DataFrame, precip: DataFrame, members: DataFrame, first_year: int, last_year: int, warm: float
) -> dict[str, DataFrame]:
    """The reports by name, each with the columns of ``LINE`` and in order."""
    none, month = F.lit(None), F.format_string("%04d-%02d", "year", "month")
    extremes = climate.yearly_extremes(temps, first_year, last_year)
    warm_counts = climate.monthly_warm_readings(temps, warm, first_year, last_year)
    active = climate.monthly_active_stations(temps)
    means = climate.monthly_mean_temperature(temps, 1960, last_year)
    wet = climate.warm_station_wet_days(temps, precip)
    region = climate.regional_mean_reading(precip, members.distinct(), 1993, 2016)
    found = {
        "yearly_temperature_extremes": (extremes, F.col("year"), none, "max_temperature", "min_temperature"),
        "monthly_warm_reading_counts": (warm_counts, F.col("year_month"), none, "n_readings", None),
        "monthly_active_stations": (active, F.col("year_month"), none, "n_stations", None),
        "monthly_station_mean_temperature": (means, month, F.col("station"), "mean_temperature", None),
        "warm_station_wet_days": (wet, F.col("obs_date"), F.col("station"), "max_temperature", "daily_precipitation"),
        "regional_monthly_mean_reading": (region, F.col("year_month"), none, "mean_precipitation", None),
    }
    orders = {"warm_station_wet_days": ["station", "period"], "regional_monthly_mean_reading": ["period"]}
    highest_first = [F.round("value", 6).desc(), "period", "station"]
    reports = {}
    for name, (report, period, station, value, second) in found.items():
        rows = report.select(
            period.cast("string").alias("period"),
            station.cast("string").alias("station"),
            F.col(value).cast("double").alias("value"),
            (F.col(second) if second else none).cast("double").alias("second_value"),
        )
        reports[name] = rows.orderBy(*orders.get(name, highest_first))
    return reports


def run(
    spark: SparkSession,
    temperatures: str,
    precipitation: str,
    region: str,
    output: str,
    first_year: int = 1950,
    last_year: int = 2014,
    warm: float = 10.0,
    on_bad: str = "skip",
) -> list[str]:
    """Read the text files, write all reports below ``output`` and return their names.

    One file for each report is what readers of these reports expect.  The text is
    parsed once, into scratch tables that all reports read.
    """
    temps, temps_path = store(text.read_temperatures(spark, temperatures, on_bad), "temperatures")
    precip, precip_path = store(text.read_precipitation(spark, precipitation, on_bad), "precipitation")
    reports = weather_reports(temps, precip, text.read_region_stations(spark, region), first_year, last_year, warm)
    for name, report in reports.items():
        write_ordered_file(report, f"{output}/{name}")
    drop_scratch(spark, temps_path, precip_path)
    return list(reports)


def written_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The lines of an ordered file in order, with ``line_no`` from 1."""
    lines = spark.read.csv(path, sep=";", schema=schema)
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    numbered = with_positions(lines.select("*", place.alias("place")), "place", "line")
    return numbered.select((F.col("line") + 1).alias("line_no"), *lines.columns)


def read_reports(spark: SparkSession, output: str, names: list[str]) -> DataFrame:
    """The lines of written reports: ``report``, ``line_no`` from 1, and the fields of ``LINE``."""
    parts = [written_lines(spark, f"{output}/{name}", LINE).select(F.lit(name).alias("report"), "*") for name in names]
    return functools.reduce(DataFrame.union, parts)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    for name in ("temperatures", "precipitation", "region", "output"):
        parser.add_argument(name)
    parser.add_argument("--first-year", type=int, default=1950)
    parser.add_argument("--last-year", type=int, default=2014)
    parser.add_argument("--warm", type=float, default=10.0, help="degrees above which a reading counts as warm")
    parser.add_argument("--on-bad", choices=("skip", "fail"), default="skip", help="what to do with malformed lines")
    spark = SparkSession.builder.appName("weather reports").getOrCreate()
    run(spark, **vars(parser.parse_args()))


if __name__ == "__main__":
    main()
