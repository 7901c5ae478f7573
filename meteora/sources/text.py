"""Readers for headerless ';'-separated text files.

Files are read as lines with a declared one-column schema and split with
column expressions, so every field of every line is checked, including fields
a later query never uses (a CSV reader would skip checking pruned columns).
``on_bad="skip"`` drops bad lines; ``on_bad="fail"`` stops the job at the
first bad line through a filter that raises, which the optimiser cannot prune.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteora.functions.calendar import is_time_of_day, time_of_day_seconds
from meteora.functions.numbers import DECIMAL_PATTERN

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SEP = ";"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text lines of one or more files or folders, as ``value``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(LINE_SCHEMA).text(paths)


def _fields(line: str = "value") -> Column:
    return F.split(F.col(line), SEP, -1)


def _field(i: int) -> Column:
    """Field ``i`` (0-based) of the split line, null when the line is shorter."""
    return F.try_element_at(F.col("f"), F.lit(i + 1))


def _is_decimal(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def _parse_date(c: Column) -> Column:
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def _apply_mode(df: DataFrame, good: Column, on_bad: str, what: str) -> DataFrame:
    if on_bad == "skip":
        return df.where(good)
    if on_bad == "fail":
        return df.where(F.when(good, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit(f"bad {what} line: "), F.col("value")))))
    raise ValueError("on_bad must be 'skip' or 'fail'")


def parse_readings(lines: DataFrame, measure: str, on_bad: str = "skip") -> DataFrame:
    """Lines ``station;yyyy-MM-dd;HH:mm:ss;value;quality`` as typed readings.

    A line is good when it has exactly five fields, a valid date, a well-formed
    time of day and a decimal measure.  Result: station, obs_date, obs_second,
    the measure, quality (null when empty).
    """
    f = lines.select("value", _fields().alias("f"))
    n = F.size("f")
    date = _parse_date(_field(1))
    good = (n == 5) & date.isNotNull() & is_time_of_day(_field(2)) & _is_decimal(_field(3))
    checked = _apply_mode(f, F.coalesce(good, F.lit(False)), on_bad, "reading")
    return checked.select(
        _field(0).alias("station"),
        date.alias("obs_date"),
        time_of_day_seconds(_field(2)).alias("obs_second"),
        _field(3).cast("double").alias(measure),
        F.when(_field(4) != "", _field(4)).alias("quality"),
    )


def read_temperatures(spark: SparkSession, path: str | list[str], on_bad: str = "fail") -> DataFrame:
    """Temperature readings from delimited text."""
    return parse_readings(read_lines(spark, path), "temperature", on_bad)


def read_precipitation(spark: SparkSession, path: str | list[str], on_bad: str = "fail") -> DataFrame:
    """Precipitation readings from delimited text."""
    return parse_readings(read_lines(spark, path), "precipitation", on_bad)


def parse_stations(lines: DataFrame) -> DataFrame:
    """Station lines: field 0 as station, fields 3 and 4 as latitude and longitude.

    The other fields are not interpreted; a line whose latitude or longitude is
    not a number is dropped.
    """
    f = lines.select(_fields().alias("f"))
    lat, lon = _field(3), _field(4)
    good = (F.size("f") >= 5) & _is_decimal(lat) & _is_decimal(lon)
    return f.where(F.coalesce(good, F.lit(False))).select(
        _field(0).alias("station"), lat.cast("double").alias("lat"), lon.cast("double").alias("lon")
    )


def read_stations(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return parse_stations(read_lines(spark, path))


def parse_region_stations(lines: DataFrame) -> DataFrame:
    """Keep the text before the first ';' of every line as ``station``; repeated lines are kept."""
    return lines.select(F.substring_index(F.col("value"), SEP, 1).alias("station"))


def read_region_stations(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return parse_region_stations(read_lines(spark, path))


def parse_points(lines: DataFrame, on_bad: str = "skip") -> DataFrame:
    """Lines ``id;label;f1;...;fm`` as id, label (null when empty) and a feature array.

    A line is bad when it has no feature field or any feature field is empty
    or not a decimal number, or when its id or label is no integer that fits the column.
    """
    f = lines.select("value", _fields().alias("f"))
    feats = F.slice(F.col("f"), 3, F.greatest(F.size("f") - 2, F.lit(0)))
    all_numbers = F.forall(feats, lambda x: F.coalesce(x.rlike(DECIMAL_PATTERN), F.lit(False)))
    whole = lambda field, kind: field.rlike(r"^[+-]?[0-9]+$") & field.try_cast(kind).isNotNull()
    good = (F.size("f") >= 3) & all_numbers & whole(_field(0), "long") & ((_field(1) == "") | whole(_field(1), "int"))
    checked = _apply_mode(f, F.coalesce(good, F.lit(False)), on_bad, "point")
    return checked.select(
        _field(0).try_cast("long").alias("id"),
        F.when(_field(1) != "", _field(1).try_cast("int")).alias("label"),
        F.transform(feats, lambda x: x.cast("double")).alias("features"),
    )


def read_points(spark: SparkSession, path: str | list[str], on_bad: str = "skip") -> DataFrame:
    return parse_points(read_lines(spark, path), on_bad)
