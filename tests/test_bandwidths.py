"""Bandwidths chosen from text files, against a direct forecast of every reading."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from meteora.functions.geo import EARTH_RADIUS_KM
from meteora.operators.bandwidths import bandwidth_errors
from meteora.sources.text import read_stations, read_temperatures

KM, DAYS, HOURS = [100.0, 800.0], [7.0, 30.0], [1.0, 3.0]
FIRST, LAST = dt.date(2013, 7, 1), dt.date(2013, 7, 5)


def km(a, b):
    (p, l), (q, m) = ([math.radians(v) for v in place] for place in (a, b))
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(half))


def plain(readings, places):
    readings = [r for r in readings if r[0] in places]
    sums = {h: [] for h in itertools.product(KM, DAYS, HOURS)}
    for station, date, second, value in readings:
        if FIRST <= date <= LAST:
            past = [(km(places[s], places[station]), (date - d).days, (t - second) / 3600, y) for s, d, t, y in readings if d < date]
            found = {}
            for a, b, c in sums:
                weights = [math.exp(-(x * x) / (2 * a * a) - g * g / (2 * b * b) - t * t / (2 * c * c)) for x, g, t, _ in past]
                if sum(weights) > 1e-100:
                    found[a, b, c] = sum(w * y for w, (*_, y) in zip(weights, past)) / sum(weights) - value
            if len(found) == len(sums):
                for h, error in found.items():
                    sums[h].append(error**2)
    return {h: (len(e), math.sqrt(sum(e) / len(e)) if e else None) for h, e in sums.items()}


def test_equals_a_direct_forecast(spark, tmp_path):
    draw = random.Random(2)
    places = {str(i): (56 + 2 * i, 12.0 + i) for i in range(5)}
    readings = []
    for _ in range(400):
        day = FIRST + dt.timedelta(days=draw.randrange(-40, 5))
        readings.append((str(draw.randrange(6)), day, 3600 * draw.randrange(0, 24, 3), round(draw.gauss(15, 5), 1)))
    readings += readings[:40] + [("1", dt.date(2001, 1, 1), 0, 99.0), ("1", LAST + dt.timedelta(days=1), 0, 99.0)]
    lines = [f"{s};{d};{t // 3600:02d}:00:00;{y};G" for s, d, t, y in readings] + ["1;2013-07-02;25:00:00;3.0;G", "broken"]
    (tmp_path / "readings.csv").write_text("\n".join(lines))
    (tmp_path / "stations.csv").write_text("\n".join(f"{s};Name;1.0;{a};{b}" for s, (a, b) in places.items()))
    temps = read_temperatures(spark, str(tmp_path / "readings.csv"), on_bad="skip")
    stations = read_stations(spark, str(tmp_path / "stations.csv"))
    found = {(r.h_km, r.h_days, r.h_hours): r for r in bandwidth_errors(temps, stations, FIRST, LAST, KM, DAYS, HOURS).collect()}
    expected = plain(readings, places)
    assert {h: r.n_scored for h, r in found.items()} == {h: n for h, (n, _) in expected.items()} and found[100.0, 7.0, 1.0].n_scored > 30
    for h, (_, rmse) in expected.items():
        assert found[h].rmse == pytest.approx(rmse)
    assert [h for h, r in found.items() if r.chosen] == [min(expected, key=lambda h: (expected[h][1], h))]
    nothing = bandwidth_errors(temps.limit(0), stations, FIRST, LAST, KM, DAYS, HOURS).collect()
    assert len(nothing) == 8 and {(r.n_scored, r.rmse, r.chosen) for r in nothing} == {(0, None, False)}
