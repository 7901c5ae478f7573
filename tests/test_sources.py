"""Text readers and report writers: round trips, bad lines and file order."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from meteora.sources import text


def _write(tmp_path, name, lines):
    path = os.path.join(tmp_path, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_readings_skip_and_fail(spark, tmp_path):
    # Made-up readings, three of them deliberately malformed.
    lines = [
        "102190;2013-07-03;12:00:00;20.5;G",
        "102190;2013-07-03;13:00:00;-1.5;",
        "102190;2013-02-30;12:00:00;1.0;G",  # no such date
        "102190;2013-07-03;24:00:00;1.0;G",  # hour 24
        "102190;2013-07-03;12:00:00;abc;G",  # measure is not a number
    ]
    path = _write(tmp_path, "r.csv", lines)
    got = text.read_temperatures(spark, path, on_bad="skip").orderBy("obs_second").collect()
    assert [(r.station, r.obs_date, r.obs_second, r.temperature, r.quality) for r in got] == [
        ("102190", dt.date(2013, 7, 3), 43200, 20.5, "G"),
        ("102190", dt.date(2013, 7, 3), 46800, -1.5, None),
    ]
    with pytest.raises(Exception):
        # The bad measure is never used here, but fail mode still stops the job.
        text.read_temperatures(spark, path, on_bad="fail").select("station").count()


def test_field_count_is_checked(spark, tmp_path):
    path = _write(tmp_path, "r.csv", ["1;2013-07-03;12:00:00;1.0", "1;2013-07-03;12:00:00;1.0;G;extra", "1;2013-07-03;12:00:00;1.0;Y"])
    got = text.read_precipitation(spark, path, on_bad="skip").collect()
    assert len(got) == 1 and got[0].quality == "Y"


def test_stations_keep_fields_0_3_4(spark, tmp_path):
    path = _write(tmp_path, "s.csv", ["1;Name;;58.1;15.2;1950-01-01;;", "2;N;2.0;x;15.0;;;", "3;Å;;59;16"])
    got = sorted((r.station, r.lat, r.lon) for r in text.read_stations(spark, path).collect())
    assert got == [("1", 58.1, 15.2), ("3", 59.0, 16.0)]


def test_region_file_keeps_repeats(spark, tmp_path):
    path = _write(tmp_path, "g.csv", ["1;Östra dalen", "1;Östra dalen", "22;Östra dalen"])
    assert sorted(r.station for r in text.read_region_stations(spark, path).collect()) == ["1", "1", "22"]


def test_points_round_trip_and_bad_lines(spark, tmp_path):
    path = _write(tmp_path, "p.csv", ["1;0;1.5;-2.0;3e1", "2;;0.5", "3;1", "4;1;1.0;;2.0", "5;1;1,5", "99999999999999999999;1;2.0", "6;3000000000;2.0"])
    got = {r.id: (r.label, list(r.features)) for r in text.read_points(spark, path).collect()}
    assert got == {1: (0, [1.5, -2.0, 30.0]), 2: (None, [0.5])}
