"""Named forecasting and station-geometry jobs.

The forecast target is latitude 58.4274, longitude 14.826 on 2013-07-04 at
eleven times of day (04:00 to 22:00 every two hours, then midnight), with
bandwidths of 100 km, 30 days and 3 hours and an earth radius of 6367 km.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteora.operators import bandwidths, forecast, stations
from meteora.sources.sinks import as_text_file
from meteora.sources.tables import read_table

TARGET_LAT, TARGET_LON = 58.4274, 14.826
TARGET_DATE = dt.date(2013, 7, 4)
H_KM, H_DAYS, H_HOURS = 100.0, 30.0, 3.0
TIMES = forecast.forecast_times()
PAIR_RADIUS_KM = 50.0


#: Candidate bandwidths, and the month whose readings they have to forecast.
H_KM_TRIED, H_DAYS_TRIED, H_HOURS_TRIED = [100.0, 200.0, 400.0, 800.0], [7.0, 15.0, 30.0], [1.0, 2.0, 3.0]
TRIED_FROM, TRIED_TO = dt.date(2013, 7, 1), dt.date(2013, 7, 31)


def _temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "temperature_readings")


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_stations")


def kernel_forecast_sum(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Forecast at eleven times as a weighted mean with the three kernels added, as written to a text file in ``out``."""
    found = forecast.kernel_forecast(
        _temps(spark, data_dir), _stations(spark, data_dir), TARGET_LAT, TARGET_LON, TARGET_DATE, TIMES, "sum", H_KM, H_DAYS, H_HOURS
    )
    return as_text_file(found.orderBy(F.array_position(F.array(*map(F.lit, TIMES)), F.col("target_time"))), out)


def kernel_forecast_product(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Forecast at eleven times as a weighted mean with the three kernels multiplied, as written to a text file in ``out``."""
    found = forecast.kernel_forecast(
        _temps(spark, data_dir), _stations(spark, data_dir), TARGET_LAT, TARGET_LON, TARGET_DATE, TIMES, "product", H_KM, H_DAYS, H_HOURS
    )
    return as_text_file(found.orderBy(F.array_position(F.array(*map(F.lit, TIMES)), F.col("target_time"))), out)


def forecast_kernel_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances, gaps and kernels of every history reading for the noon target."""
    return forecast.kernel_weights(
        _temps(spark, data_dir), _stations(spark, data_dir), TARGET_LAT, TARGET_LON, TARGET_DATE, "12:00:00", H_KM, H_DAYS, H_HOURS
    )


def station_grid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-kernel noon forecast at every station's place on the target date."""
    return forecast.station_grid_forecast(_temps(spark, data_dir), _stations(spark, data_dir), TARGET_DATE, "12:00:00", H_KM, H_DAYS, H_HOURS)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for every reading of the target date, with the observed value and the error."""
    return forecast.forecast_backtest(_temps(spark, data_dir), _stations(spark, data_dir), TARGET_DATE, H_KM, H_DAYS, H_HOURS)


def choose_forecast_bandwidths(readings: DataFrame, known_stations: DataFrame) -> DataFrame:
    """Error of each of 36 combinations of bandwidths over July 2013; takes what the text readers return."""
    return bandwidths.bandwidth_errors(readings, known_stations, TRIED_FROM, TRIED_TO, H_KM_TRIED, H_DAYS_TRIED, H_HOURS_TRIED)


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km from the forecast target to every station."""
    return stations.distances_to(_stations(spark, data_dir), TARGET_LAT, TARGET_LON)


def station_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of different stations within 50 km."""
    return stations.pairs_within_km(_stations(spark, data_dir), PAIR_RADIUS_KM)


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other station of every station."""
    return stations.nearest_other(_stations(spark, data_dir))


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6367 * asin(least(1, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


_TIME_OK = "coalesce(regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"
_SECONDS = (
    "(CAST(substr(obs_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(obs_time, 4, 2) AS INTEGER) * 60 "
    "+ CAST(substr(obs_time, 7, 2) AS INTEGER))"
)
_HISTORY_SQL = f"""
SELECT t.station, t.obs_date, {_SECONDS} AS obs_second, t.temperature,
       {_hav('s.lat', 's.lon', '58.4274', '14.826')} AS distance_km,
       abs(datediff('day', t.obs_date, DATE '2013-07-04')) AS day_gap
FROM temperature_readings t JOIN weather_stations s ON t.station = s.station
WHERE t.obs_date < DATE '2013-07-04' AND t.temperature IS NOT NULL AND {_TIME_OK.replace('obs_time', 't.obs_time')}
"""
_TIMES_SQL = "(VALUES " + ", ".join(f"('{t}', {int(t[:2]) * 3600})" for t in TIMES) + ") AS tt(target_time, target_second)"


def _forecast_sql(weight: str) -> str:
    return f"""
WITH h AS ({_HISTORY_SQL}),
k AS (SELECT tt.target_time, h.temperature AS y,
             exp(-(h.distance_km * h.distance_km) / (2 * 100.0 * 100.0)) AS ks,
             exp(-(h.day_gap * h.day_gap) / (2 * 30.0 * 30.0)) AS kd,
             exp(-((abs(h.obs_second - tt.target_second) / 3600.0) * (abs(h.obs_second - tt.target_second) / 3600.0)) / (2 * 3.0 * 3.0)) AS kt
      FROM {_TIMES_SQL} LEFT JOIN h ON true)
SELECT target_time, CASE WHEN sum({weight}) = 0 THEN NULL ELSE sum(({weight}) * y) / sum({weight}) END AS forecast
FROM k GROUP BY target_time
"""


KERNEL_FORECAST_SUM_SQL = _forecast_sql("ks + kd + kt")
KERNEL_FORECAST_PRODUCT_SQL = _forecast_sql("ks * kd * kt")

FORECAST_KERNEL_WEIGHTS_SQL = f"""
WITH h AS ({_HISTORY_SQL})
SELECT station, obs_date, CAST(obs_second AS INTEGER) AS obs_second, temperature, distance_km, CAST(day_gap AS INTEGER) AS day_gap,
       abs(obs_second - 43200) / 3600.0 AS hour_gap,
       exp(-(distance_km * distance_km) / 20000.0) AS k_distance,
       exp(-(day_gap * day_gap) / 1800.0) AS k_date,
       exp(-((abs(obs_second - 43200) / 3600.0) * (abs(obs_second - 43200) / 3600.0)) / 18.0) AS k_time
FROM h
"""

STATION_DISTANCES_SQL = f"""
SELECT station, {_hav('lat', 'lon', '58.4274', '14.826')} AS distance_km FROM weather_stations
"""

STATION_PAIR_DISTANCES_SQL = f"""
SELECT * FROM (
  SELECT a.station AS station_a, b.station AS station_b, {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km
  FROM weather_stations a JOIN weather_stations b ON a.station < b.station)
WHERE distance_km <= 50
"""

NEAREST_STATION_SQL = f"""
WITH d AS (
  SELECT a.station, b.station AS other, {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km
  FROM weather_stations a JOIN weather_stations b ON a.station <> b.station),
r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance_km, other) AS rn FROM d)
SELECT station, other AS nearest_station, distance_km FROM r WHERE rn = 1
"""

STATION_GRID_FORECAST_SQL = f"""
WITH h AS (
  SELECT t.station, t.temperature AS y, {_SECONDS.replace('obs_time', 't.obs_time')} AS obs_second,
         abs(datediff('day', t.obs_date, DATE '2013-07-04')) AS day_gap
  FROM temperature_readings t
  WHERE t.obs_date < DATE '2013-07-04' AND t.temperature IS NOT NULL AND {_TIME_OK.replace('obs_time', 't.obs_time')}
    AND t.station IN (SELECT station FROM weather_stations)),
src AS (
  SELECT station, sum(exp(-(day_gap * day_gap) / 1800.0) * exp(-((abs(obs_second - 43200) / 3600.0) * (abs(obs_second - 43200) / 3600.0)) / 18.0) * y) AS a,
         sum(exp(-(day_gap * day_gap) / 1800.0) * exp(-((abs(obs_second - 43200) / 3600.0) * (abs(obs_second - 43200) / 3600.0)) / 18.0)) AS b
  FROM h GROUP BY station),
k AS (
  SELECT t.station, exp(-({_hav('t.lat', 't.lon', 's.lat', 's.lon')} * {_hav('t.lat', 't.lon', 's.lat', 's.lon')}) / 20000.0) AS ks, src.a, src.b
  FROM weather_stations t JOIN weather_stations s ON true JOIN src ON src.station = s.station)
SELECT w.station, CASE WHEN sum(k.ks * k.b) = 0 THEN NULL ELSE sum(k.ks * k.a) / sum(k.ks * k.b) END AS forecast
FROM weather_stations w LEFT JOIN k ON k.station = w.station GROUP BY w.station
"""
