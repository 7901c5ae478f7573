"""Forecast a day's temperatures at every station from text files, and write one ordered text file for each kernel.

    spark-submit meteora/jobs/forecast_reports.py TEMPERATURES STATIONS OUTPUT --date 2013-07-04

TEMPERATURES and STATIONS are files or folders of ``;``-separated lines without a
header: readings as station, date, time, value, quality; stations with their id,
latitude and longitude in fields 1, 4 and 5.  OUTPUT gets the folders ``sum`` and
``product`` with a single file each.  Its lines hold station, time and forecast, which
is empty where no earlier reading has any weight.
"""

from __future__ import annotations

import argparse
import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteora.jobs.weather_reports import written_lines
from meteora.operators.forecast import forecast_times, station_forecasts
from meteora.session import drop_scratch, store
from meteora.sources import text
from meteora.sources.sinks import write_ordered_file

KERNELS = ("product", "sum")
LINE = "station string, target_time string, forecast double"


def run(
    spark: SparkSession, temperatures: str, stations: str, output: str, date: dt.date, times: list[str] | None = None, on_bad: str = "skip"
) -> None:
    """Read the text files once and write both forecasts below ``output``, by station and then by the order of ``times``."""
    times = times or forecast_times()
    temps, path = store(text.read_temperatures(spark, temperatures, on_bad), "temperatures")
    places = text.read_stations(spark, stations)
    place_in_day = F.array_position(F.array(*map(F.lit, times)), F.col("target_time"))
    for kernel in KERNELS:
        found = station_forecasts(temps, places, date, times, kernel)
        write_ordered_file(found.orderBy("station", place_in_day), f"{output}/{kernel}")
    drop_scratch(spark, path)


def read_forecasts(spark: SparkSession, output: str) -> DataFrame:
    """The lines of both files: ``kernel``, ``line_no`` from 1, station, target_time and forecast."""
    parts = [written_lines(spark, f"{output}/{kernel}", LINE).select(F.lit(kernel).alias("kernel"), "*") for kernel in KERNELS]
    return functools.reduce(DataFrame.union, parts)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    for name in ("temperatures", "stations", "output"):
        parser.add_argument(name)
    parser.add_argument("--date", type=dt.date.fromisoformat, required=True)
    parser.add_argument("--on-bad", choices=("skip", "fail"), default="skip", help="what to do with malformed lines")
    run(SparkSession.builder.appName("forecast reports").getOrCreate(), **vars(parser.parse_args()))


if __name__ == "__main__":
    main()
