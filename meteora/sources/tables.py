"""Explicit schemas of the Parquet tables and a reader that applies them.

Reading with a declared schema means no footer inference across thousands of
files and a job that fails early when a table's layout drifts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEATHER_STATIONS = _schema(
    ("station", S), ("station_name", S), ("height", D), ("lat", D), ("lon", D),
    ("active_from", TS), ("active_to", TS), ("elevation", D),
)
REGION_STATIONS = _schema(("region", S), ("station", S))
TEMPERATURE_READINGS = _schema(
    ("station", S), ("obs_date", DATE), ("obs_time", S), ("temperature", D), ("quality", S), ("received_at", TS)
)
PRECIPITATION_READINGS = _schema(
    ("station", S), ("obs_date", DATE), ("obs_time", S), ("precipitation", D), ("quality", S), ("received_at", TS)
)
STATION_NOTES = _schema(("note_id", L), ("station", S), ("written_at", TS), ("text", S))
LABELLED_POINTS = _schema(("id", L), ("label", I), ("features", T.ArrayType(D)))
QUERY_POINTS = _schema(("query_id", L), ("features", T.ArrayType(D)))
PROFILES = _schema(("user_id", S), ("name", S), ("birth_year", I), ("likes", T.ArrayType(S)))
NUMBER_LINES = _schema(("line_id", L), ("value", S))

SCHEMAS: dict[str, T.StructType] = {
    "weather_stations": WEATHER_STATIONS,
    "region_stations": REGION_STATIONS,
    "temperature_readings": TEMPERATURE_READINGS,
    "precipitation_readings": PRECIPITATION_READINGS,
    "station_notes": STATION_NOTES,
    "labelled_points": LABELLED_POINTS,
    "query_points": QUERY_POINTS,
    "profiles": PROFILES,
    "number_lines": NUMBER_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
