"""Named station analytics over a folder of reading tables.

Each function takes a session and the folder holding the tables and returns
the job's result DataFrame with its parameters fixed.  The ``*_SQL`` constants
state the same results in plain SQL over tables registered under their names;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteora.operators import climate, curation, stations
from meteora.operators.joins import attach_coordinates, region_members
from meteora.session import scratch_path
from meteora.sources.sinks import as_table
from meteora.sources.tables import read_table

FIRST_YEAR, LAST_YEAR = 1950, 2014
MEAN_FIRST_YEAR = 1960
REGION_FIRST_YEAR, REGION_LAST_YEAR = 1993, 2016
WARM_THRESHOLD = 10.0
REGION = "Norrkust"


def _temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "temperature_readings")


def _precip(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "precipitation_readings")


def yearly_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest temperature of each year 1950-2014, hottest year first."""
    return climate.yearly_extremes(_temps(spark, data_dir), FIRST_YEAR, LAST_YEAR)


YEARLY_TEMPERATURE_EXTREMES_SQL = """
SELECT CAST(year(obs_date) AS INTEGER) AS year,
       max(temperature) AS max_temperature,
       min(temperature) AS min_temperature
FROM temperature_readings
WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temperature IS NOT NULL
GROUP BY 1
ORDER BY max_temperature DESC, year
"""


def monthly_warm_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings above 10 degrees per month of 1950-2014, largest count first."""
    return climate.monthly_warm_readings(_temps(spark, data_dir), WARM_THRESHOLD, FIRST_YEAR, LAST_YEAR)


MONTHLY_WARM_READING_COUNTS_SQL = """
SELECT strftime(obs_date, '%Y-%m') AS year_month, count(*) AS n_readings
FROM temperature_readings
WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temperature > 10
GROUP BY 1
ORDER BY n_readings DESC, year_month
"""


def monthly_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations with any reading per month, all years, largest first."""
    return climate.monthly_active_stations(_temps(spark, data_dir))


MONTHLY_ACTIVE_STATIONS_SQL = """
SELECT strftime(obs_date, '%Y-%m') AS year_month, count(DISTINCT station) AS n_stations
FROM temperature_readings
GROUP BY 1
ORDER BY n_stations DESC, year_month
"""


def monthly_warm_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations with a reading above 10 degrees per month of 1950-2014."""
    return climate.monthly_warm_stations(_temps(spark, data_dir), WARM_THRESHOLD, FIRST_YEAR, LAST_YEAR)


MONTHLY_WARM_STATIONS_SQL = """
SELECT strftime(obs_date, '%Y-%m') AS year_month, count(DISTINCT station) AS n_stations
FROM temperature_readings
WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND temperature > 10
GROUP BY 1
ORDER BY n_stations DESC, year_month
"""


def approx_monthly_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stations per month (HyperLogLog), for monitoring at scale."""
    return climate.approx_monthly_active_stations(_temps(spark, data_dir))


def daily_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest temperature of every station-day."""
    return climate.daily_extremes(_temps(spark, data_dir))


DAILY_TEMPERATURE_EXTREMES_SQL = """
SELECT station, obs_date, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM temperature_readings WHERE temperature IS NOT NULL
GROUP BY station, obs_date
"""


def monthly_station_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station-month of 1960-2014, the mean of daily midranges, warmest first."""
    return climate.monthly_mean_temperature(_temps(spark, data_dir), MEAN_FIRST_YEAR, LAST_YEAR)


MONTHLY_STATION_MEAN_TEMPERATURE_SQL = """
WITH days AS (
  SELECT station, obs_date, (min(temperature) + max(temperature)) / 2 AS midrange
  FROM temperature_readings
  WHERE obs_date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31' AND temperature IS NOT NULL
  GROUP BY station, obs_date)
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, station,
       avg(midrange) AS mean_temperature
FROM days GROUP BY 1, 2, 3
ORDER BY mean_temperature DESC, year, month, station
"""


def top_warmest_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten warmest station-months by mean daily midrange, ranked."""
    means = climate.monthly_mean_temperature(_temps(spark, data_dir), MEAN_FIRST_YEAR, LAST_YEAR)
    top = climate.top_n(means, "mean_temperature", ["year", "month", "station"], 10)
    return top.select("rank", "year", "month", "station", "mean_temperature")


TOP_WARMEST_STATION_MONTHS_SQL = f"""
WITH m AS ({MONTHLY_STATION_MEAN_TEMPERATURE_SQL.replace("ORDER BY mean_temperature DESC, year, month, station", "")})
SELECT CAST(row_number() OVER (ORDER BY mean_temperature DESC, year, month, station) AS INTEGER) AS rank,
       year, month, station, mean_temperature
FROM m ORDER BY rank LIMIT 10
"""


def station_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time highest temperature of every station."""
    return climate.station_max_temperature(_temps(spark, data_dir))


STATION_MAX_TEMPERATURE_SQL = """
SELECT station, max(temperature) AS max_temperature
FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY station
"""


def daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation of every station-day."""
    return climate.daily_precipitation(_precip(spark, data_dir))


DAILY_PRECIPITATION_SQL = """
SELECT station, obs_date, sum(precipitation) AS daily_precipitation
FROM precipitation_readings WHERE precipitation IS NOT NULL
GROUP BY station, obs_date
"""


def station_monthly_precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total precipitation per station and month."""
    return climate.station_monthly_precipitation(_precip(spark, data_dir))


STATION_MONTHLY_PRECIPITATION_TOTALS_SQL = """
SELECT station, strftime(obs_date, '%Y-%m') AS year_month, count(*) AS n_readings,
       sum(precipitation) AS total_precipitation
FROM precipitation_readings WHERE precipitation IS NOT NULL
GROUP BY 1, 2
"""


def station_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature extremes and daily precipitation for station-days in both tables."""
    return climate.station_day_weather(_temps(spark, data_dir), _precip(spark, data_dir))


STATION_DAY_WEATHER_SQL = f"""
SELECT t.station, t.obs_date, t.min_temperature, t.max_temperature, p.daily_precipitation
FROM ({DAILY_TEMPERATURE_EXTREMES_SQL}) t
JOIN ({DAILY_PRECIPITATION_SQL}) p ON t.station = p.station AND t.obs_date = p.obs_date
"""


def warm_station_wet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 100-200 mm at stations whose all-time maximum is 25-30 degrees."""
    return climate.warm_station_wet_days(_temps(spark, data_dir), _precip(spark, data_dir))


WARM_STATION_WET_DAYS_SQL = f"""
SELECT p.station, p.obs_date, t.max_temperature, p.daily_precipitation
FROM ({DAILY_PRECIPITATION_SQL}) p
JOIN ({STATION_MAX_TEMPERATURE_SQL}) t ON p.station = t.station
WHERE t.max_temperature BETWEEN 25 AND 30 AND round(p.daily_precipitation, 6) BETWEEN 100 AND 200
"""


def warm_wet_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose maximum temperature (25-30) and largest daily total (100-200 mm) are in band."""
    return climate.warm_wet_stations(_temps(spark, data_dir), _precip(spark, data_dir))


WARM_WET_STATIONS_SQL = f"""
WITH wet AS (SELECT station, round(max(daily_precipitation), 6) AS max_daily_precipitation
             FROM ({DAILY_PRECIPITATION_SQL}) d GROUP BY station)
SELECT t.station, t.max_temperature, w.max_daily_precipitation
FROM ({STATION_MAX_TEMPERATURE_SQL}) t JOIN wet w ON t.station = w.station
WHERE t.max_temperature BETWEEN 25 AND 30 AND w.max_daily_precipitation BETWEEN 100 AND 200
"""


def regional_monthly_mean_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of 1993-2016, the mean of the individual readings of one region's stations."""
    members = region_members(read_table(spark, data_dir, "region_stations"), REGION)
    return climate.regional_mean_reading(_precip(spark, data_dir), members, REGION_FIRST_YEAR, REGION_LAST_YEAR)


REGIONAL_MONTHLY_MEAN_READING_SQL = """
SELECT strftime(obs_date, '%Y-%m') AS year_month, avg(precipitation) AS mean_precipitation
FROM precipitation_readings
WHERE station IN (SELECT station FROM region_stations WHERE region = 'Norrkust')
  AND obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31' AND precipitation IS NOT NULL
GROUP BY 1
"""


def regional_monthly_mean_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of 1993-2016, the mean over one region's stations of their monthly totals."""
    members = region_members(read_table(spark, data_dir, "region_stations"), REGION)
    return climate.regional_mean_monthly_total(
        _precip(spark, data_dir), members, REGION_FIRST_YEAR, REGION_LAST_YEAR
    )


REGIONAL_MONTHLY_MEAN_TOTAL_SQL = """
WITH totals AS (
  SELECT station, strftime(obs_date, '%Y-%m') AS year_month, sum(precipitation) AS total
  FROM precipitation_readings
  WHERE station IN (SELECT station FROM region_stations WHERE region = 'Norrkust')
    AND obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31' AND precipitation IS NOT NULL
  GROUP BY 1, 2)
SELECT year_month, avg(total) AS mean_total FROM totals GROUP BY year_month
"""


def regional_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest temperature per region and year of 1950-2014."""
    return climate.regional_yearly_extremes(
        _temps(spark, data_dir), read_table(spark, data_dir, "region_stations"), FIRST_YEAR, LAST_YEAR
    )


REGIONAL_YEARLY_EXTREMES_SQL = """
SELECT m.region, CAST(year(t.obs_date) AS INTEGER) AS year,
       max(t.temperature) AS max_temperature, min(t.temperature) AS min_temperature
FROM temperature_readings t
JOIN (SELECT DISTINCT region, station FROM region_stations) m ON t.station = m.station
WHERE t.obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND t.temperature IS NOT NULL
GROUP BY 1, 2
"""


def readings_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every temperature reading with its station's coordinates (null when unknown)."""
    temps = _temps(spark, data_dir)
    out = attach_coordinates(temps, read_table(spark, data_dir, "weather_stations"))
    return out.select(*temps.columns, "lat", "lon")


READINGS_WITH_COORDINATES_SQL = """
SELECT t.station, t.obs_date, t.obs_time, t.temperature, t.quality, t.received_at, s.lat, s.lon
FROM temperature_readings t LEFT JOIN weather_stations s ON t.station = s.station
"""


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten temperature readings."""
    return climate.preview(_temps(spark, data_dir), 10)


def station_yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days and rows per station and year."""
    return climate.station_yearly_coverage(_temps(spark, data_dir))


STATION_YEARLY_COVERAGE_SQL = """
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(DISTINCT obs_date) AS n_days, count(*) AS n_readings
FROM temperature_readings GROUP BY 1, 2
"""


def reading_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from observation to delivery per station and year."""
    return climate.arrival_delays(_temps(spark, data_dir))


READING_ARRIVAL_DELAYS_SQL = """
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n_readings,
       CAST(max(datediff('day', obs_date, CAST(received_at AS DATE))) AS INTEGER) AS max_delay_days,
       avg(datediff('day', obs_date, CAST(received_at AS DATE))) AS mean_delay_days
FROM temperature_readings GROUP BY 1, 2
"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli sample of one percent of the temperature readings (seed 1)."""
    from meteora.operators import sampling

    return sampling.sample_rows(_temps(spark, data_dir), 0.01, seed=1)


def sampled_monthly_warm_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of readings above 10 degrees, estimated from a one-percent sample."""
    from meteora.operators.sampling import scaled_sample_counts

    return scaled_sample_counts(_temps(spark, data_dir), WARM_THRESHOLD, FIRST_YEAR, LAST_YEAR, 0.01, 1)


_BAD_TIME = "NOT coalesce(regexp_full_match(obs_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"


def quarantine_bad_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Temperature readings that fail validation, with the first failed check as reason, as written to the table ``out``."""
    return as_table(curation.quarantine(_temps(spark, data_dir), "temperature"), out)


QUARANTINE_BAD_READINGS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN {_BAD_TIME} THEN 'bad_time'
                 WHEN temperature IS NULL THEN 'null_temperature'
                 WHEN quality IS NULL OR quality NOT IN ('G', 'Y') THEN 'bad_quality' END AS reason
  FROM temperature_readings) WHERE reason IS NOT NULL
"""


def _curated_sql(table: str, measure: str) -> str:
    return f"""
WITH ok AS (
  SELECT station, obs_date,
         CAST(substr(obs_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(obs_time, 4, 2) AS INTEGER) * 60
           + CAST(substr(obs_time, 7, 2) AS INTEGER) AS obs_second,
         {measure}, quality, received_at
  FROM {table}
  WHERE NOT ({_BAD_TIME}) AND {measure} IS NOT NULL AND quality IN ('G', 'Y')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_second
                               ORDER BY received_at DESC, {measure} DESC, quality) AS rn
  FROM ok)
SELECT station, obs_date, CAST(obs_second AS INTEGER) AS obs_second, {measure}, quality, received_at
FROM ranked WHERE rn = 1
"""


def _upserted(readings: DataFrame, measure: str, out: str | None) -> DataFrame:
    """The curated table after merging the readings; rejected rows go to a table beside it."""
    spark = readings.sparkSession
    out = out or scratch_path(spark, "curated")
    curation.upsert_curated(spark, out, readings, measure, f"{out}-quarantine")
    return curation.read_curated(spark, out, measure)


def curate_temperature_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge all deliveries into the table ``out``: one clean row per station, date and time; the latest delivery wins."""
    return _upserted(_temps(spark, data_dir), "temperature", out)


CURATE_TEMPERATURE_READINGS_SQL = _curated_sql("temperature_readings", "temperature")


def curate_precipitation_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge all deliveries into the table ``out``: one clean precipitation row per station, date and time."""
    return _upserted(_precip(spark, data_dir), "precipitation", out)


CURATE_PRECIPITATION_READINGS_SQL = _curated_sql("precipitation_readings", "precipitation")


#: Years whose mean is the normal that months are compared with.
REFERENCE_YEARS = (1961, 1990)


def regional_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's months against the normal of 1961 to 1990, from raw deliveries."""
    curated = curation.curate(_temps(spark, data_dir), "temperature")
    return climate.regional_anomalies(curated, read_table(spark, data_dir, "region_stations"), *REFERENCE_YEARS)


REGIONAL_TEMPERATURE_ANOMALIES_SQL = f"""
WITH d AS (SELECT station, obs_date, (min(temperature) + max(temperature)) / 2 AS mid FROM ({CURATE_TEMPERATURE_READINGS_SQL}) GROUP BY ALL),
m AS (SELECT station, year(obs_date) AS y, month(obs_date) AS mo, avg(mid) AS mean FROM d GROUP BY ALL),
n AS (SELECT station, mo, avg(mean) AS normal FROM m WHERE y BETWEEN 1961 AND 1990 GROUP BY ALL)
SELECT r.region, printf('%04d-%02d', m.y, m.mo) AS year_month, count(*) AS n_stations, round(avg(m.mean - n.normal), 9) AS anomaly
FROM m JOIN n USING (station, mo) JOIN (SELECT DISTINCT region, station FROM region_stations) r USING (station) GROUP BY ALL
"""


def station_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station id in any table, with what the register and the data say about it."""
    names = ("weather_stations", "region_stations", "temperature_readings", "precipitation_readings", "station_notes")
    return stations.register_audit(*(read_table(spark, data_dir, name) for name in names))


STATION_REGISTER_AUDIT_SQL = """
WITH t AS (SELECT station, count(*) AS n FROM temperature_readings GROUP BY 1),
p AS (SELECT station, count(*) AS n FROM precipitation_readings GROUP BY 1),
o AS (SELECT station, count(*) AS n FROM station_notes GROUP BY 1),
g AS (SELECT station, count(DISTINCT region) AS n FROM region_stations GROUP BY 1),
b AS (SELECT station, obs_date FROM temperature_readings UNION ALL SELECT station, obs_date FROM precipitation_readings),
r AS (SELECT b.station, min(obs_date) AS lo, max(obs_date) AS hi,
             count(*) FILTER (WHERE obs_date < active_from::DATE OR obs_date > active_to::DATE) AS n
      FROM b LEFT JOIN weather_stations w ON b.station = w.station GROUP BY 1),
s AS (SELECT station FROM weather_stations UNION SELECT station FROM region_stations UNION SELECT station FROM b
      UNION SELECT station FROM station_notes)
SELECT s.station, w.station IS NOT NULL AS registered, coalesce(g.n, 0) AS n_regions, coalesce(t.n, 0) AS n_temperature,
       coalesce(p.n, 0) AS n_precipitation, coalesce(o.n, 0) AS n_notes, r.lo AS first_date, r.hi AS last_date,
       CASE WHEN w.station IS NOT NULL THEN coalesce(r.n, 0) END AS n_outside
FROM s LEFT JOIN weather_stations w USING (station) LEFT JOIN g USING (station) LEFT JOIN t USING (station)
LEFT JOIN p USING (station) LEFT JOIN o USING (station) LEFT JOIN r USING (station)
"""
