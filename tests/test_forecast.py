"""Forecasts and station geometry compared with direct SQL formulas and worked examples."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from conftest import assert_same_rows, duck_rows, spark_rows

from meteora.operators import forecast
from meteora.plans import forecast as plans

CASES = [
    ("kernel_forecast_sum", plans.KERNEL_FORECAST_SUM_SQL),
    ("kernel_forecast_product", plans.KERNEL_FORECAST_PRODUCT_SQL),
    ("forecast_kernel_weights", plans.FORECAST_KERNEL_WEIGHTS_SQL),
    ("station_distances", plans.STATION_DISTANCES_SQL),
    ("station_pair_distances", plans.STATION_PAIR_DISTANCES_SQL),
    ("nearest_station", plans.NEAREST_STATION_SQL),
    ("station_grid_forecast", plans.STATION_GRID_FORECAST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, odd_dir, name, sql):
    for data_dir in (sf01, odd_dir):
        got = spark_rows(getattr(plans, name)(spark, data_dir))
        want = duck_rows(sql, data_dir)
        assert_same_rows(got, want, rel=1e-7)


def _two_readings(spark, extra=()):
    rows = [
        ("A", dt.date(2013, 7, 3), "12:00:00", 20.0, "G"),
        ("B", dt.date(2013, 6, 4), "09:00:00", 10.0, "G"),
        *extra,
    ]
    temps = spark.createDataFrame(rows, "station string, obs_date date, obs_time string, temperature double, quality string")
    stations = spark.createDataFrame([("A", 58.0, 15.0), ("B", 59.0, 15.0)], "station string, lat double, lon double")
    return temps, stations


def _noon(spark, temps, stations, combine):
    out = forecast.kernel_forecast(temps, stations, 58.0, 15.0, dt.date(2013, 7, 4), ["12:00:00"], combine)
    return out.collect()[0].forecast


def test_two_reading_worked_example(spark):
    temps, stations = _two_readings(spark)
    assert math.isclose(_noon(spark, temps, stations, "sum"), 16.312189, abs_tol=1e-6)
    assert math.isclose(_noon(spark, temps, stations, "product"), 18.343649, abs_tol=1e-6)
    # Readings on the target day or from unknown stations change nothing.
    extra = [("A", dt.date(2013, 7, 4), "12:00:00", -40.0, "G"), ("Z", dt.date(2013, 7, 1), "12:00:00", 99.0, "G")]
    temps2, _ = _two_readings(spark, extra)
    assert math.isclose(_noon(spark, temps2, stations, "sum"), 16.312189, abs_tol=1e-6)
    assert math.isclose(_noon(spark, temps2, stations, "product"), 18.343649, abs_tol=1e-6)


def test_empty_and_underflowing_history_gives_null(spark):
    temps, stations = _two_readings(spark)
    empty = temps.where("false")
    out = forecast.kernel_forecast(empty, stations, 58.0, 15.0, dt.date(2013, 7, 4), ["12:00:00", "00:00:00"], "sum").collect()
    assert sorted(r.target_time for r in out) == ["00:00:00", "12:00:00"]
    assert all(r.forecast is None for r in out)
    old = spark.createDataFrame([("A", dt.date(1950, 1, 1), "12:00:00", 5.0, "G")], temps.schema)
    prod = forecast.kernel_forecast(old, stations, 58.0, 15.0, dt.date(2013, 7, 4), ["12:00:00"], "product").collect()
    assert prod[0].forecast is None  # the day kernel is exactly 0
    summ = forecast.kernel_forecast(old, stations, 58.0, 15.0, dt.date(2013, 7, 4), ["12:00:00"], "sum").collect()
    assert summ[0].forecast == 5.0  # old rows still count when kernels are added


def test_forecasts_lie_within_history_range(spark, sf01):
    lo, hi = (
        plans._temps(spark, sf01)
        .where("obs_date < '2013-07-04' AND temperature IS NOT NULL")
        .selectExpr("min(temperature)", "max(temperature)")
        .collect()[0]
    )
    for name in ("kernel_forecast_sum", "kernel_forecast_product"):
        rows = getattr(plans, name)(spark, sf01).collect()
        assert len(rows) == 11
        for r in rows:
            assert r.forecast is None or lo - 1e-9 <= r.forecast <= hi + 1e-9


def test_grid_forecast_at_target_equals_product_forecast(spark, sf01):
    temps = plans._temps(spark, sf01)
    stations = plans._stations(spark, sf01)
    target = spark.createDataFrame([("__target__", plans.TARGET_LAT, plans.TARGET_LON)], "station string, lat double, lon double")
    with_target = stations.select("station", "lat", "lon").unionByName(target)
    grid = forecast.station_grid_forecast(temps, with_target, plans.TARGET_DATE).where("station = '__target__'").collect()[0]
    noon = [r for r in plans.kernel_forecast_product(spark, sf01).collect() if r.target_time == "12:00:00"][0]
    assert math.isclose(grid.forecast, noon.forecast, rel_tol=1e-9)


def test_backtest_rows(spark, sf01):
    rows = plans.forecast_backtest(spark, sf01).collect()
    day = (
        plans._temps(spark, sf01)
        .where("obs_date = '2013-07-04' AND temperature IS NOT NULL")
        .where("obs_time rlike '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'")
        .join(plans._stations(spark, sf01).select("station"), "station", "left_semi")
        .count()
    )
    assert len(rows) == day
    for r in rows:
        if r.forecast is not None:
            assert math.isclose(r.error, r.forecast - r.observed)
