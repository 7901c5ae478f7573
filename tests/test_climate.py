"""Station analytics compared with their SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck_rows, spark_rows

from meteora.operators import climate
from meteora.plans import climate as plans

CASES = [
    ("yearly_temperature_extremes", plans.YEARLY_TEMPERATURE_EXTREMES_SQL),
    ("monthly_warm_reading_counts", plans.MONTHLY_WARM_READING_COUNTS_SQL),
    ("monthly_active_stations", plans.MONTHLY_ACTIVE_STATIONS_SQL),
    ("monthly_warm_stations", plans.MONTHLY_WARM_STATIONS_SQL),
    ("daily_temperature_extremes", plans.DAILY_TEMPERATURE_EXTREMES_SQL),
    ("monthly_station_mean_temperature", plans.MONTHLY_STATION_MEAN_TEMPERATURE_SQL),
    ("top_warmest_station_months", plans.TOP_WARMEST_STATION_MONTHS_SQL),
    ("station_max_temperature", plans.STATION_MAX_TEMPERATURE_SQL),
    ("daily_precipitation", plans.DAILY_PRECIPITATION_SQL),
    ("station_monthly_precipitation_totals", plans.STATION_MONTHLY_PRECIPITATION_TOTALS_SQL),
    ("station_day_weather", plans.STATION_DAY_WEATHER_SQL),
    ("warm_station_wet_days", plans.WARM_STATION_WET_DAYS_SQL),
    ("warm_wet_stations", plans.WARM_WET_STATIONS_SQL),
    ("regional_monthly_mean_reading", plans.REGIONAL_MONTHLY_MEAN_READING_SQL),
    ("regional_monthly_mean_total", plans.REGIONAL_MONTHLY_MEAN_TOTAL_SQL),
    ("regional_yearly_extremes", plans.REGIONAL_YEARLY_EXTREMES_SQL),
    ("readings_with_coordinates", plans.READINGS_WITH_COORDINATES_SQL),
    ("station_yearly_coverage", plans.STATION_YEARLY_COVERAGE_SQL),
    ("reading_arrival_delays", plans.READING_ARRIVAL_DELAYS_SQL),
    ("quarantine_bad_readings", plans.QUARANTINE_BAD_READINGS_SQL),
    ("curate_temperature_readings", plans.CURATE_TEMPERATURE_READINGS_SQL),
    ("curate_precipitation_readings", plans.CURATE_PRECIPITATION_READINGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, odd_dir, name, sql):
    for data_dir in (sf01, odd_dir):
        got = spark_rows(getattr(plans, name)(spark, data_dir))
        want = duck_rows(sql, data_dir)
        assert_same_rows(got, want)


def test_ordered_reports_are_sorted(spark, sf01):
    rows = plans.yearly_temperature_extremes(spark, sf01).collect()
    keys = [(-r.max_temperature, r.year) for r in rows]
    assert keys == sorted(keys)
    rows = plans.monthly_active_stations(spark, sf01).collect()
    keys = [(-r.n_stations, r.year_month) for r in rows]
    assert keys == sorted(keys)


def test_approx_active_stations_within_error(spark, sf01):
    exact = {r.year_month: r.n_stations for r in plans.monthly_active_stations(spark, sf01).collect()}
    approx = {r.year_month: r.n_stations for r in plans.approx_monthly_active_stations(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n + 1


def test_warm_stations_never_exceed_active(spark, sf01):
    active = {r.year_month: r.n_stations for r in plans.monthly_active_stations(spark, sf01).collect()}
    for r in plans.monthly_warm_stations(spark, sf01).collect():
        assert r.n_stations <= active[r.year_month]


def test_small_edge_cases(spark):
    rows = [
        ("1", dt.date(1960, 1, 1), "00:00:00", 0.0, "G"),
        ("1", dt.date(1960, 1, 1), "01:00:00", 1.0, "G"),
        ("1", dt.date(1960, 1, 1), "02:00:00", 8.0, "G"),
        ("1", dt.date(1960, 1, 2), "02:00:00", 10.0, "G"),  # exactly 10 is not warm
        ("2", dt.date(1960, 1, 2), "02:00:00", None, "G"),
    ]
    df = spark.createDataFrame(rows, "station string, obs_date date, obs_time string, temperature double, quality string")
    means = climate.monthly_mean_temperature(df.where("obs_date = '1960-01-01'"), 1960, 2014).collect()
    assert means[0].mean_temperature == 4.0  # midrange of 0..8, not the mean 3
    warm = climate.monthly_warm_readings(df, 10, 1950, 2014).collect()
    assert warm == []
    assert climate.monthly_active_stations(df).collect()[0].n_stations == 2


def test_sampled_counts_within_error(spark, sf01):
    exact = {r.year_month: r.n_readings for r in plans.monthly_warm_reading_counts(spark, sf01).collect()}
    for r in plans.sampled_monthly_warm_reading_counts(spark, sf01).collect():
        e = exact[r.year_month]
        assert abs(r.n_readings - e) <= 100 * (5 * (0.0099 * e) ** 0.5 + 1)


def test_sample_rows_size(spark, sf01):
    n = plans._temps(spark, sf01).count()
    m = plans.sample_rows(spark, sf01).count()
    assert abs(m - 0.01 * n) <= 5 * (0.0099 * n) ** 0.5 + 1
    assert m == plans.sample_rows(spark, sf01).count()
