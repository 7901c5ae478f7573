"""The curated table under deliveries that come late, come twice or are cut off."""

import shutil

import pytest
from pyspark.sql import functions as F

from meteora.operators.curation import curate, quarantine, read_curated, upsert_curated

SCHEMA = "station int, obs_date date, obs_time string, {} double, quality string, received_at timestamp"


def deliveries(spark, measure):
    """Two made-up deliveries; the second corrects one reading and adds one to each year."""
    first = [(1, "2001-05-01", "06:00:00", 4.0, "G", "2001-05-02"), (2, "2002-05-01", "06:00:00", 5.0, "Y", "2002-05-02")]
    second = [
        (1, "2001-05-01", "06:00:00", 4.5, "G", "2001-05-03"),
        (3, "2001-07-01", "12:00:00", 9.0, "G", "2001-07-02"),
        (3, "2002-07-01", "12:00:00", 8.0, "G", "2002-07-02"),
    ]
    text = SCHEMA.format(measure).replace(" date", " string").replace("timestamp", "string")
    casts = {"obs_date": "date", "received_at": "timestamp"}
    return [
        rows.withColumns({c: rows[c].cast(t) for c, t in casts.items()})
        for rows in (spark.createDataFrame(r, text) for r in (first, second))
    ]


def test_a_delivery_loaded_twice_is_quarantined_once(spark, tmp_path):
    table, rejected = str(tmp_path / "curated"), str(tmp_path / "rejected")
    good = deliveries(spark, "temperature")[0].withColumn("station", F.col("station").cast("string"))
    # Made-up bad readings: one has a malformed time, and repeats itself.
    bad = good.limit(1).withColumn("obs_time", F.lit("24:00:00"))
    upsert_curated(spark, table, bad, "temperature", rejected)
    assert read_curated(spark, table).count() == 0
    for _ in range(2):
        upsert_curated(spark, table, good.union(bad).union(bad), "temperature", rejected)
    found = spark.read.parquet(rejected)
    assert sorted(map(str, found.collect())) == sorted(map(str, quarantine(good.union(bad).union(bad)).collect()))
    assert sorted(read_curated(spark, table).collect()) == sorted(curate(good).collect())
