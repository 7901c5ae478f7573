"""Streams over made-up deliveries that stop and go on."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

import pytest

from meteora.sources.tables import PRECIPITATION_READINGS, TEMPERATURE_READINGS
from meteora.streaming import readings
from meteora.streaming.readings import heavy_rain_alerts_stream, on_time_daily_precipitation_stream, read_daily_totals


def test_each_finished_day_is_written_once(spark, tmp_path):
    source, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    start, expected = date(2010, 1, 1), {}

    def deliver(number: int, days: range) -> None:
        rows = []
        for day in days:
            # A reading on the day, its repeat in the next delivery's time, and one too late to count.
            for age, amount in ((0, 1.0), (3, 0.5), (9, 100.0)):
                observed = start + timedelta(days=day - age)
                rows.append({"station": "s", "obs_date": observed, "precipitation": amount, "received_at": datetime.combine(start + timedelta(days=day), time(12))})
                if age < 8:
                    n, total = expected.get(observed, (0, 0.0))
                    expected[observed] = (n + 1, total + amount)
        full = [tuple(row.get(name) for name in PRECIPITATION_READINGS.fieldNames()) for row in rows]
        spark.createDataFrame(full, PRECIPITATION_READINGS).coalesce(1).write.parquet(f"{source}/delivery={number}")

    for number, days in enumerate((range(0, 30), range(30, 60))):
        deliver(number, days)
        on_time_daily_precipitation_stream(spark, f"{source}/delivery=*", out, state)
        found = [(r["obs_date"], (r["n_readings"], r["daily_precipitation"])) for r in read_daily_totals(spark, out, state).collect()]
        assert sorted(found) == sorted(expected.items())
        finished = [r["obs_date"] for r in spark.read.parquet(out).collect()]
        assert len(finished) == len(set(finished)) > 10 + 25 * number


def test_large_state_is_kept_on_disk_and_the_session_keeps_its_settings(spark, tmp_path):
    source, provider = str(tmp_path / "in"), "spark.sql.streaming.stateStore.providerClass"
    spark.createDataFrame([], PRECIPITATION_READINGS).coalesce(1).write.parquet(f"{source}/delivery=0")
    before = spark.conf.get(provider)
    for stream in (heavy_rain_alerts_stream, on_time_daily_precipitation_stream):
        state = tmp_path / stream.__name__
        stream(spark, f"{source}/delivery=*", str(tmp_path / f"out-{stream.__name__}"), str(state))
        assert "RocksDBStateStoreProvider" in (state / "offsets" / "0").read_text()
    assert spark.conf.get(provider) == before


@pytest.mark.parametrize("stream,parts", [("yearly_extremes_stream", 4), ("monthly_warm_counts_stream", 4), ("monthly_active_stations_stream", 16)])
def test_state_is_cut_by_what_it_holds_and_not_by_the_session(spark, tmp_path, stream, parts):
    source, state = str(tmp_path / "in"), tmp_path / "state"
    row = ("s", date(2010, 1, 1), "12:00:00", 20.5, "G", datetime(2010, 1, 2))  # made up for the test
    spark.createDataFrame([row], TEMPERATURE_READINGS).coalesce(1).write.parquet(f"{source}/delivery=0")
    getattr(readings, stream)(spark, f"{source}/delivery=*", str(tmp_path / "out"), str(state))
    assert len([p for p in (state / "state" / "0").iterdir() if p.name.isdigit()]) == parts
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
