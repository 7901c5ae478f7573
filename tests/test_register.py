"""Regional anomalies and the register audit against SQL, and the rules that hold for any tables."""

from __future__ import annotations

import datetime as dt

import pytest

from meteora.operators import climate as ops
from meteora.operators import curation
from meteora.plans import climate
from meteora.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("name", ["regional_temperature_anomalies", "station_register_audit"])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    found = spark_rows(getattr(climate, name)(spark, data))
    assert found
    assert_same_rows(found, duck_rows(getattr(climate, f"{name.upper()}_SQL"), data))


def test_audit_counts_add_up_to_the_tables(spark, odd_dir):
    rows = climate.station_register_audit(spark, odd_dir).collect()
    for column, table in (("n_temperature", "temperature_readings"), ("n_precipitation", "precipitation_readings"), ("n_notes", "station_notes")):
        assert sum(r[column] for r in rows) == read_table(spark, odd_dir, table).count()
    assert all((r["n_outside"] or 0) <= r["n_temperature"] + r["n_precipitation"] for r in rows)


def test_repeated_and_superseded_readings_change_no_anomaly(spark):
    def reading(year, value, received=1, station="1"):
        return (station, dt.date(year, 7, 4), "12:00:00", value, "G", dt.datetime(year, 8, received))

    kept = [reading(1970, 10.0, 5), reading(1980, 20.0), reading(2000, 18.0), reading(2000, 9.0, station="2")]
    schema = "station string, obs_date date, obs_time string, temperature double, quality string, received_at timestamp_ntz"
    regions = spark.createDataFrame([("Norr", "1"), ("Norr", "1"), ("Norr", "2")], "region string, station string")
    for more in ([], [reading(1970, 50.0, 2), kept[1], kept[2]]):
        curated = curation.curate(spark.createDataFrame(kept + more, schema))
        found = spark_rows(ops.regional_anomalies(curated, regions, 1961, 1990))
        assert sorted(found) == [("Norr", "1970-07", 1, -5.0), ("Norr", "1980-07", 1, 5.0), ("Norr", "2000-07", 1, 3.0)]
