"""Named jobs on climate series: spells, revisions, return levels and doubtful readings.

The ``*_SQL`` constants state the same results in plain SQL; the tests compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteora.functions.geo import EARTH_RADIUS_KM
from meteora.operators import plausibility, series
from meteora.plans.climate import CURATE_PRECIPITATION_READINGS_SQL, CURATE_TEMPERATURE_READINGS_SQL
from meteora.sources.tables import read_table

_DAYS_SQL = f"""SELECT station, obs_date, (min(temperature) + max(temperature)) / 2 AS value
FROM ({CURATE_TEMPERATURE_READINGS_SQL}) GROUP BY ALL"""

_KM_SQL = f"""2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least five days above 10 degrees in each region."""
    return series.warm_spells(read_table(spark, data_dir, "temperature_readings"), read_table(spark, data_dir, "region_stations"))


WARM_SPELLS_SQL = f"""
WITH r AS (SELECT region, obs_date, avg(value) AS mean FROM ({_DAYS_SQL})
           JOIN (SELECT DISTINCT region, station FROM region_stations) USING (station) GROUP BY ALL HAVING round(avg(value), 6) > 10),
s AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY region ORDER BY obs_date) AS INTEGER) AS run FROM r)
SELECT region, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS n_days, avg(mean) AS mean_temperature
FROM s GROUP BY region, run HAVING count(*) >= 5
"""


def monthly_mean_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's monthly means one month after the month's end, and as known now."""
    return series.monthly_mean_revisions(read_table(spark, data_dir, "temperature_readings"))


_IN_TIME_SQL = CURATE_TEMPERATURE_READINGS_SQL.replace(
    "FROM temperature_readings", "FROM (SELECT * FROM temperature_readings WHERE received_at < date_trunc('month', obs_date) + INTERVAL 2 MONTH)"
)

MONTHLY_MEAN_REVISIONS_SQL = f"""
WITH f AS (SELECT station, strftime(obs_date, '%Y-%m') AS year_month, avg(value) AS mean, count(*) AS n FROM ({_DAYS_SQL}) GROUP BY ALL),
p AS (SELECT station, strftime(obs_date, '%Y-%m') AS year_month, avg(value) AS mean, count(*) AS n
      FROM ({_DAYS_SQL.replace(CURATE_TEMPERATURE_READINGS_SQL, _IN_TIME_SQL)}) GROUP BY ALL)
SELECT station, year_month, round(p.mean, 9) AS published_mean, round(f.mean, 9) AS final_mean,
       coalesce(p.n, 0) AS published_days, f.n AS final_days, round(f.mean - p.mean, 9) AS revision
FROM f LEFT JOIN p USING (station, year_month)
"""


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain in one day that each station must expect once in 10, 50 and 100 years."""
    return series.rain_return_levels(read_table(spark, data_dir, "precipitation_readings"))


RAIN_RETURN_LEVELS_SQL = f"""
WITH d AS (SELECT station, obs_date, sum(precipitation) AS total FROM ({CURATE_PRECIPITATION_READINGS_SQL}) GROUP BY ALL),
y AS (SELECT station, year(obs_date) AS year, max(total) AS largest FROM d GROUP BY ALL),
s AS (SELECT station, count(*) AS n, avg(largest) AS m, stddev_samp(largest) * sqrt(6) / pi() AS b FROM y GROUP BY 1 HAVING count(*) >= 10)
SELECT station, years AS return_years, n AS n_years, m - {series.EULER} * b - b * ln(-ln(1 - 1 / years)) AS level
FROM s, (VALUES (10), (50), (100)) t(years)
"""


def temperature_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a sudden jump, or far from those of stations nearby."""
    return plausibility.implausible_readings(read_table(spark, data_dir, "temperature_readings"), read_table(spark, data_dir, "weather_stations"))


TEMPERATURE_QUALITY_CHECKS_SQL = f"""
WITH c AS (SELECT *, obs_date + to_seconds(obs_second) AS moment FROM ({CURATE_TEMPERATURE_READINGS_SQL})),
j AS (SELECT *, lag(temperature) OVER w AS expected, lag(moment) OVER w AS earlier FROM c WINDOW w AS (PARTITION BY station ORDER BY moment)),
p AS (SELECT a.station, b.station AS other FROM weather_stations a, weather_stations b WHERE a.station <> b.station AND {_KM_SQL} <= 100),
n AS (SELECT c.station, c.obs_date, c.obs_second, c.temperature, avg(o.temperature) AS expected
      FROM c JOIN p USING (station) JOIN c o ON o.station = p.other AND o.moment = c.moment GROUP BY ALL)
SELECT station, obs_date, obs_second, temperature, 'jump' AS test, round(expected, 9) AS expected
FROM j WHERE moment - earlier <= INTERVAL 3 HOUR AND round(abs(temperature - expected), 6) > 10
UNION ALL
SELECT station, obs_date, obs_second, temperature, 'neighbours', round(expected, 9) FROM n WHERE round(abs(temperature - expected), 6) > 10
"""


def sensor_replacement_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each sensor replacement in the observers' notes moved the station's temperatures."""
    return plausibility.sensor_shifts(*(read_table(spark, data_dir, t) for t in ("station_notes", "temperature_readings", "weather_stations")))


SENSOR_REPLACEMENT_SHIFTS_SQL = f"""
WITH e AS (SELECT note_id, station, CAST(written_at AS DATE) AS replaced_on FROM station_notes
           WHERE list_has_any(regexp_split_to_array(lower(replace(text, ',', '')), '[ \\t\\n\\r\\f\\v]+'), ['replaced', 'ersatt'])),
v AS (SELECT d.*, lat, lon FROM ({_DAYS_SQL}) d JOIN weather_stations USING (station)),
g AS (SELECT DISTINCT v.* FROM v JOIN e ON v.station = e.station AND abs(v.obs_date - e.replaced_on) BETWEEN 1 AND 30),
k AS (SELECT a.station, a.obs_date, a.value, b.value AS other, exp(-pow({_KM_SQL}, 2) / 20000) AS w
      FROM g a JOIN v b ON a.obs_date = b.obs_date AND a.station <> b.station),
d AS (SELECT station, obs_date, value - sum(w * other) / sum(w) AS difference FROM k GROUP BY station, obs_date, value HAVING sum(w) > 0)
SELECT note_id, e.station, replaced_on, count(difference) FILTER (WHERE obs_date < replaced_on) AS n_before,
       count(difference) FILTER (WHERE obs_date > replaced_on) AS n_after,
       round(avg(difference) FILTER (WHERE obs_date > replaced_on) - avg(difference) FILTER (WHERE obs_date < replaced_on), 9) AS shift
FROM e LEFT JOIN d ON d.station = e.station AND abs(d.obs_date - e.replaced_on) BETWEEN 1 AND 30 GROUP BY ALL
"""
