"""Climate series against SQL, and the rules that hold for any deliveries."""

from __future__ import annotations

import pytest

from meteora.operators import series as ops
from meteora.plans import series
from meteora.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows, spark_rows

NAMES = ["warm_spells", "monthly_mean_revisions", "rain_return_levels", "temperature_quality_checks", "sensor_replacement_shifts"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    found = spark_rows(getattr(series, name)(spark, data))
    assert found or folder == "odd_dir"
    assert_same_rows(found, duck_rows(getattr(series, f"{name.upper()}_SQL"), data))


def test_a_delivery_loaded_twice_changes_no_revision(spark, odd_dir):
    temps = read_table(spark, odd_dir, "temperature_readings")
    once, twice = (spark_rows(ops.monthly_mean_revisions(t)) for t in (temps, temps.unionAll(temps)))
    assert_same_rows(once, twice)
    assert all(published <= final for *_, published, final, _ in once)
