"""The reporting jobs from text files to text files, on made-up readings."""

from __future__ import annotations

import datetime as dt

import pytest

from meteora.jobs import forecast_reports, weather_reports
from meteora.operators.forecast import kernel_forecast, station_grid_forecast
from meteora.sources import text


def test_weather_reports_from_text_to_text(spark, tmp_path):
    temps = ["1;1990-06-01;06:00:00;12.5;G", "1;1990-06-01;18:00:00;27.0;Y", "2;1990-06-01;06:00:00;9.0;G",
             "2;1991-01-05;06:00:00;-30.0;G", "bad line", "2;1991-01-05;6:00;40.0;G"]
    rain = ["1;1993-07-01;06:00:00;120.0;G", "2;1993-07-01;06:00:00;150.0;G", "1;1993-07-02;06:00:00;0.0;G"]
    for name, lines in (("temps", temps), ("rain", rain), ("region", ["1;x", "1;x"])):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    output = str(tmp_path / "out")
    names = weather_reports.run(spark, *(str(tmp_path / n) for n in ("temps", "rain", "region")), output)
    assert all(len(list((tmp_path / "out" / n).glob("part-*"))) == 1 for n in names)
    found = {n: [] for n in names}
    for row in weather_reports.read_reports(spark, output, names).orderBy("report", "line_no").collect():
        found[row["report"]].append(tuple(row)[1:])
    assert found == {
        "yearly_temperature_extremes": [(1, "1990", None, 27.0, 9.0), (2, "1991", None, -30.0, -30.0)],
        "monthly_warm_reading_counts": [(1, "1990-06", None, 2.0, None)],
        "monthly_active_stations": [(1, "1990-06", None, 2.0, None), (2, "1991-01", None, 1.0, None)],
        "monthly_station_mean_temperature": [
            (1, "1990-06", "1", 19.75, None), (2, "1990-06", "2", 9.0, None), (3, "1991-01", "2", -30.0, None),
        ],
        "warm_station_wet_days": [(1, "1993-07-01", "1", 27.0, 120.0)],
        "regional_monthly_mean_reading": [(1, "1993-07", None, 60.0, None)],
    }


def test_forecasts_from_text_to_text(spark, tmp_path):
    places = {"10": (58.0, 15.0), "9": (58.5, 15.5), "far": (20.0, 100.0)}
    readings = [f"{s};2013-0{m}-0{d};{h:02d}:00:00;{10 + d + h / 10 + len(s)};G" for s in ("10", "9", "other") for m in (6, 7) for d in range(1, 7) for h in (6, 14)]
    (tmp_path / "temps").write_text("\n".join([*readings, "bad line"]))
    (tmp_path / "stations").write_text("\n".join(f"{s};Name;;{a};{b};;;" for s, (a, b) in places.items()))
    date, times, output = dt.date(2013, 7, 4), ["12:00:00", "18:00:00", "00:00:00"], str(tmp_path / "out")
    forecast_reports.run(spark, str(tmp_path / "temps"), str(tmp_path / "stations"), output, date, times)
    found = {}
    for row in forecast_reports.read_forecasts(spark, output).orderBy("kernel", "line_no").collect():
        found.setdefault(row["kernel"], []).append((row["line_no"], row["station"], row["target_time"], row["forecast"]))
    temps, stations = text.read_temperatures(spark, str(tmp_path / "temps"), "skip"), text.read_stations(spark, str(tmp_path / "stations"))
    for kernel, lines in found.items():
        assert [r[:3] for r in lines] == [(i, s, t) for i, (s, t) in enumerate(((s, t) for s in sorted(places) for t in times), 1)]
        for station, place in places.items():
            expected = dict(kernel_forecast(temps, stations, *place, date, times, kernel).collect())
            assert {t: f for _, s, t, f in lines if s == station} == pytest.approx(expected)
    noon = dict(station_grid_forecast(temps, stations, date).collect())
    assert {s: f for _, s, t, f in found["product"] if t == "12:00:00"} == pytest.approx(noon) and noon["far"] is None
