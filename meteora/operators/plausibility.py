"""Readings and sensors that disagree with their surroundings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteora.functions.geo import gaussian_kernel, haversine_km
from meteora.operators.curation import CURATED_KEY, accepted, latest_per_key
from meteora.operators.series import daily_midranges
from meteora.operators.stations import pairs_within_km
from meteora.operators.text import ASCII_WHITESPACE

DAY = 86400


def _failed(readings: DataFrame, test: str, most: float) -> DataFrame:
    """The readings that lie more than ``most`` from ``_expected``."""
    far = F.round(F.abs(F.col("temperature") - F.col("_expected")), 6) > most
    return readings.where(far).select(*CURATED_KEY, "temperature", F.lit(test).alias("test"), F.round("_expected", 9).alias("expected"))


def sudden_jumps(temps: DataFrame, most: float = 10.0, hours: int = 3) -> DataFrame:
    """Readings that differ by more than ``most`` degrees from the station's previous one, if that is recent.

    A day's last hours are also compared with the next day's readings.  So each station and
    day is a group of its own, and a station with very many readings is spread over tasks.
    """
    late = F.col("obs_second") >= DAY - hours * 3600
    days = F.when(late, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    seen = accepted(temps).withColumn("_ahead", F.explode(days)).withColumn("_day", F.date_add("obs_date", F.col("_ahead")))
    readings = seen.repartition("station", "_day").groupBy("station", "_day", "obs_date", "obs_second").agg(
        F.max(F.struct("received_at", "temperature"))["temperature"].alias("temperature")
    )
    at = F.unix_date("obs_date").cast("bigint") * DAY + F.col("obs_second")
    before = Window.partitionBy("station", "_day").orderBy("obs_date", "obs_second")
    readings = readings.withColumn("_at", at)
    previous = readings.withColumns({"_expected": F.lag("temperature").over(before), "_since": F.col("_at") - F.lag("_at").over(before)})
    return _failed(previous.where((F.col("_day") == F.col("obs_date")) & (F.col("_since") <= hours * 3600)), "jump", most)


def far_from_neighbours(temps: DataFrame, stations: DataFrame, most: float = 10.0, km: float = 100.0) -> DataFrame:
    """Readings that differ by more than ``most`` degrees from the mean of the stations within ``km`` at the same time.

    Readings are put together by date and time once.  Each then counts for its own station
    and for all neighbours of it within the same task.
    """
    pairs = pairs_within_km(stations, km)
    ways = [pairs.select(F.col(a).alias("station"), F.col(b).alias("_for")) for a, b in (("station_a", "station_b"), ("station_b", "station_a"))]
    heard = ways[0].unionByName(ways[1]).unionByName(stations.select("station", F.col("station").alias("_for")))
    readings = latest_per_key(accepted(temps).repartition("obs_date", "obs_second"), "temperature")
    own = F.col("station") == F.col("_for")
    means = readings.join(heard, "station").groupBy("_for", "obs_date", "obs_second").agg(
        F.max(F.when(own, F.col("temperature"))).alias("temperature"), F.avg(F.when(~own, F.col("temperature"))).alias("_expected")
    )
    return _failed(means.withColumnRenamed("_for", "station"), "neighbours", most)


def implausible_readings(temps: DataFrame, stations: DataFrame, most: float = 10.0, hours: int = 3, km: float = 100.0) -> DataFrame:
    """Well-formed readings that can hardly be right: station, obs_date, obs_second, temperature, test, expected.

    A reading has one row for each test that it fails, ``jump`` or ``neighbours``.  Stations
    that ``stations`` doesn't hold are tested for jumps only.
    """
    return sudden_jumps(temps, most, hours).unionByName(far_from_neighbours(temps, stations, most, km))


def replacement_notes(notes: DataFrame, marks: tuple[str, ...] = ("replaced", "ersatt")) -> DataFrame:
    """Notes with one of the marks as a word, whatever its case and commas: note_id, station, replaced_on."""
    words = F.split(F.lower(F.replace("text", F.lit(","), F.lit(""))), ASCII_WHITESPACE)
    told = notes.where(F.arrays_overlap(words, F.array(*[F.lit(m) for m in marks])))
    return told.select("note_id", "station", F.to_date("written_at").alias("replaced_on"))


def sensor_shifts(notes: DataFrame, temps: DataFrame, stations: DataFrame, days: int = 30, h_km: float = 100.0) -> DataFrame:
    """How a station's temperatures moved against its surroundings when its sensor was replaced.

    Returns note_id, station, replaced_on, n_before, n_after and shift for every note that
    reports a replacement.  The surroundings of a day are the mean of all other stations,
    weighted by a Gaussian kernel of their distance.  Only days near a replacement are read.
    """
    events = replacement_notes(notes)
    gaps = F.explode(F.expr(f"filter(sequence(-{days}, {days}), gap -> gap != 0)")).alias("_gap")
    wanted = events.select("note_id", "station", "replaced_on", gaps).withColumn("obs_date", F.date_add("replaced_on", F.col("_gap")))
    places = stations.select("station", "lat", "lon")
    near = temps.join(wanted.select("obs_date").distinct(), "obs_date", "left_semi")
    values = daily_midranges(near).join(places, "station")
    own = values.join(wanted.select("station", "obs_date").distinct(), ["station", "obs_date"], "left_semi")
    own = own.withColumnsRenamed({"station": "_station", "value": "_own", "lat": "_lat", "lon": "_lon"})
    others = own.join(values, "obs_date").where(F.col("station") != F.col("_station"))
    weight = gaussian_kernel(haversine_km("lat", "lon", "_lat", "_lon"), h_km)
    around = others.withColumn("_weight", weight).groupBy("_station", "obs_date", "_own").agg(
        F.sum("_weight").alias("_weights"), F.sum(F.col("_weight") * F.col("value")).alias("_values")
    )
    differences = around.where(F.col("_weights") > 0).select(
        F.col("_station").alias("station"), "obs_date", (F.col("_own") - F.col("_values") / F.col("_weights")).alias("_difference")
    )
    before, after = (F.when(side, F.col("_difference")) for side in (F.col("_gap") < 0, F.col("_gap") > 0))
    return wanted.join(differences, ["station", "obs_date"], "left").groupBy("note_id", "station", "replaced_on").agg(
        F.count(before).alias("n_before"), F.count(after).alias("n_after"), F.round(F.avg(after) - F.avg(before), 9).alias("shift")
    )
