"""Station, month and year summaries of temperature and precipitation readings.

Every job here is one declarative plan: filters are written on raw columns so
they reach the Parquet scan, aggregations are partial before the shuffle (so a
station holding a large share of the rows is collapsed map-side), and joins
with dimension tables happen after the readings have been aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteora.functions.calendar import in_years, month_start, year_month_text, year_of
from meteora.operators.joins import in_region


def with_calendar_keys(readings: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day`` and ``year_month`` ('yyyy-MM') of ``obs_date``."""
    return readings.select(
        "*",
        year_of("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        F.dayofmonth("obs_date").alias("day"),
        year_month_text("obs_date").alias("year_month"),
    )


def filter_years(readings: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Keep readings whose calendar year of ``obs_date`` is in the inclusive range."""
    return readings.where(in_years("obs_date", first_year, last_year))


def filter_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep rows whose value is strictly above the threshold (null never qualifies)."""
    return df.where(F.col(column) > F.lit(float(threshold)))


def filter_band(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Inclusive band on a column, typically an aggregate (SQL ``HAVING``)."""
    return df.where(F.col(column).between(float(low), float(high)))


def order_report(df: DataFrame, measure: str, keys: list[str], descending: bool = True) -> DataFrame:
    """Total order by a measure with the keys as ascending tie-breakers."""
    m = F.col(measure).desc() if descending else F.col(measure).asc()
    return df.orderBy(m, *[F.col(k).asc() for k in keys])


def top_n(df: DataFrame, measure: str, keys: list[str], n: int = 10, rank_col: str | None = "rank") -> DataFrame:
    """First ``n`` rows of :func:`order_report`, planned as a per-partition top-n."""
    head = order_report(df, measure, keys).limit(n)
    if rank_col is None:
        return head
    w = Window.orderBy(F.col(measure).desc(), *[F.col(k).asc() for k in keys])
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


# --- temperature ------------------------------------------------------------------


def yearly_extremes(temps: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Highest and lowest reading of each year in the range, hottest year first."""
    r = filter_years(temps, first_year, last_year).where(F.col("temperature").isNotNull())
    agg = r.groupBy(year_of("obs_date").alias("year")).agg(
        F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature")
    )
    return order_report(agg, "max_temperature", ["year"])


def monthly_warm_readings(temps: DataFrame, threshold: float, first_year: int, last_year: int) -> DataFrame:
    """Readings above the threshold per month, largest count first; empty months are absent."""
    r = filter_above(filter_years(temps, first_year, last_year), "temperature", threshold)
    agg = r.groupBy(month_start("obs_date").alias("m")).agg(F.count(F.lit(1)).alias("n_readings"))
    out = agg.select(year_month_text("m").alias("year_month"), "n_readings")
    return order_report(out, "n_readings", ["year_month"])


def _distinct_stations_per_month(r: DataFrame) -> DataFrame:
    # Distinct (month, station) pairs first: partial aggregation removes repeats
    # map-side, so a hot station costs one row per month per task.
    pairs = r.select(month_start("obs_date").alias("m"), "station").distinct()
    agg = pairs.groupBy("m").agg(F.count(F.lit(1)).alias("n_stations"))
    out = agg.select(year_month_text("m").alias("year_month"), "n_stations")
    return order_report(out, "n_stations", ["year_month"])


def monthly_active_stations(temps: DataFrame) -> DataFrame:
    """Distinct reporting stations per month over all rows and years, largest first."""
    return _distinct_stations_per_month(temps)


def monthly_warm_stations(temps: DataFrame, threshold: float, first_year: int, last_year: int) -> DataFrame:
    """Distinct stations with a reading above the threshold per month of the range."""
    r = filter_above(filter_years(temps, first_year, last_year), "temperature", threshold)
    return _distinct_stations_per_month(r)


def approx_monthly_active_stations(temps: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct stations per month, one pass and fixed-size state."""
    agg = temps.groupBy(month_start("obs_date").alias("m")).agg(
        F.approx_count_distinct("station", relative_sd).cast("long").alias("n_stations")
    )
    out = agg.select(year_month_text("m").alias("year_month"), "n_stations")
    return order_report(out, "n_stations", ["year_month"])


def daily_extremes(temps: DataFrame) -> DataFrame:
    """Lowest and highest non-null temperature per station-day."""
    return (
        temps.where(F.col("temperature").isNotNull())
        .groupBy("station", "obs_date")
        .agg(F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
    )


def monthly_mean_temperature(temps: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per station-month, the mean of daily midranges (min + max) / 2, warmest first."""
    days = daily_extremes(filter_years(temps, first_year, last_year))
    monthly = days.groupBy(
        year_of("obs_date").alias("year"), F.month("obs_date").alias("month"), "station"
    ).agg(F.avg((F.col("min_temperature") + F.col("max_temperature")) / 2).alias("mean_temperature"))
    return order_report(monthly, "mean_temperature", ["year", "month", "station"])


def station_max_temperature(temps: DataFrame) -> DataFrame:
    """All-time highest non-null temperature per station."""
    return (
        temps.where(F.col("temperature").isNotNull())
        .groupBy("station")
        .agg(F.max("temperature").alias("max_temperature"))
    )


def station_yearly_coverage(temps: DataFrame) -> DataFrame:
    """Distinct observation days and rows per station and year; every row counts."""
    return temps.groupBy("station", year_of("obs_date").alias("year")).agg(
        F.count_distinct("obs_date").alias("n_days"), F.count(F.lit(1)).alias("n_readings")
    )


def arrival_delays(readings: DataFrame) -> DataFrame:
    """Calendar days from observation to delivery, per station and observation year."""
    delay = F.datediff(F.to_date("received_at"), F.col("obs_date"))
    return (
        readings.select("station", year_of("obs_date").alias("year"), delay.alias("delay"))
        .groupBy("station", "year")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.max("delay").cast("int").alias("max_delay_days"),
            F.avg("delay").alias("mean_delay_days"),
        )
    )


def regional_yearly_extremes(temps: DataFrame, region_stations: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Extremes per region and year over the readings of each region's listed stations.

    Readings are reduced to station-years before the join, so the join input is
    tiny whatever the number of readings or the share of one hot station.
    """
    per_station = (
        filter_years(temps, first_year, last_year)
        .where(F.col("temperature").isNotNull())
        .groupBy("station", year_of("obs_date").alias("year"))
        .agg(F.max("temperature").alias("hi"), F.min("temperature").alias("lo"))
    )
    members = region_stations.select("region", "station").distinct()
    joined = per_station.join(members, "station", "inner")
    return joined.groupBy("region", "year").agg(
        F.max("hi").alias("max_temperature"), F.min("lo").alias("min_temperature")
    )


# --- precipitation ----------------------------------------------------------------


def daily_precipitation(precip: DataFrame) -> DataFrame:
    """Total of the non-null amounts per station-day; repeats add again."""
    return (
        precip.where(F.col("precipitation").isNotNull())
        .groupBy("station", "obs_date")
        .agg(F.sum("precipitation").alias("daily_precipitation"))
    )


def station_monthly_precipitation(precip: DataFrame) -> DataFrame:
    """Rows and total amount per station and calendar month."""
    agg = (
        precip.where(F.col("precipitation").isNotNull())
        .groupBy("station", month_start("obs_date").alias("m"))
        .agg(F.count(F.lit(1)).alias("n_readings"), F.sum("precipitation").alias("total_precipitation"))
    )
    return agg.select("station", year_month_text("m").alias("year_month"), "n_readings", "total_precipitation")


def regional_mean_reading(precip: DataFrame, members: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per month, the mean of the individual readings of the region's stations."""
    r = in_region(filter_years(precip, first_year, last_year), members).where(
        F.col("precipitation").isNotNull()
    )
    agg = r.groupBy(month_start("obs_date").alias("m")).agg(F.avg("precipitation").alias("mean_precipitation"))
    return agg.select(year_month_text("m").alias("year_month"), "mean_precipitation")


def regional_mean_monthly_total(precip: DataFrame, members: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per month, the mean over the region's reporting stations of each one's monthly total."""
    r = in_region(filter_years(precip, first_year, last_year), members).where(
        F.col("precipitation").isNotNull()
    )
    totals = r.groupBy("station", month_start("obs_date").alias("m")).agg(F.sum("precipitation").alias("total"))
    agg = totals.groupBy("m").agg(F.avg("total").alias("mean_total"))
    return agg.select(year_month_text("m").alias("year_month"), "mean_total")


# --- both tables ------------------------------------------------------------------


def station_day_weather(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Daily extremes and daily totals side by side for station-days in both tables.

    Both sides are aggregated on (station, obs_date) first; the join then reuses
    that hash partitioning, and the composite key carries no skew.
    """
    return daily_extremes(temps).join(daily_precipitation(precip), ["station", "obs_date"], "inner")


def warm_station_wet_days(
    temps: DataFrame,
    precip: DataFrame,
    temp_band: tuple[float, float] = (25.0, 30.0),
    rain_band: tuple[float, float] = (100.0, 200.0),
) -> DataFrame:
    """Days whose total is in the rain band, at stations whose all-time maximum is in the temperature band."""
    warm = filter_band(station_max_temperature(temps), "max_temperature", *temp_band)
    daily = daily_precipitation(precip)
    wet = daily.where(F.round("daily_precipitation", 6).between(float(rain_band[0]), float(rain_band[1])))
    return wet.join(warm, "station", "inner").select(
        "station", "obs_date", "max_temperature", "daily_precipitation"
    )


def warm_wet_stations(
    temps: DataFrame,
    precip: DataFrame,
    temp_band: tuple[float, float] = (25.0, 30.0),
    rain_band: tuple[float, float] = (100.0, 200.0),
) -> DataFrame:
    """Stations whose maximum temperature and largest daily total both lie in their bands."""
    warm = filter_band(station_max_temperature(temps), "max_temperature", *temp_band)
    wettest = (
        daily_precipitation(precip)
        .groupBy("station")
        .agg(F.round(F.max("daily_precipitation"), 6).alias("max_daily_precipitation"))
    )
    wet = filter_band(wettest, "max_daily_precipitation", *rain_band)
    return wet.join(warm, "station", "inner").select("station", "max_temperature", "max_daily_precipitation")


def regional_anomalies(temps: DataFrame, region_stations: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """How far each region's months were from normal: region, year_month, n_stations, anomaly.

    ``temps`` are curated readings.  A station's month is the mean of its daily
    midranges, its normal the mean of that calendar month over the reference years.
    A region's anomaly is the mean over its stations that have one.
    """
    midrange = (F.col("min_temperature") + F.col("max_temperature")) / 2
    months = daily_extremes(temps).groupBy("station", month_start("obs_date").alias("m")).agg(F.avg(midrange).alias("mean"))
    reference = F.when(year_of("m").between(first_year, last_year), F.col("mean"))
    # A station has at most one row a month, so its whole calendar month fits one window.
    normal = F.avg(reference).over(Window.partitionBy("station", F.month("m")))
    anomalies = months.withColumn("anomaly", F.col("mean") - normal).where(F.col("anomaly").isNotNull())
    members = region_stations.select("region", "station").distinct()
    by_region = anomalies.join(members, "station").groupBy("region", "m")
    found = by_region.agg(F.count(F.lit(1)).alias("n_stations"), F.round(F.avg("anomaly"), 9).alias("anomaly"))
    return found.select("region", year_month_text("m").alias("year_month"), "n_stations", "anomaly")
