"""Structured Streaming jobs over folders of reading deliveries.

Each delivery is a set of Parquet files dropped into a source folder (or a
glob of folders).  Jobs read them with the declared table schema, keep their
progress and state in a checkpoint folder, and write through ``foreachBatch``
sinks that are idempotent per micro-batch: a batch replayed after a failure
rewrites exactly what it wrote before.  So a job can be stopped at any point
and restarted from its checkpoint without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteora.functions.calendar import in_years, month_start, year_month_text, year_of
from meteora.operators.curation import accepted, upsert_curated
from meteora.sources.sinks import table_exists
from meteora.sources.tables import PRECIPITATION_READINGS, TEMPERATURE_READINGS

SCHEMAS = {"temperature": TEMPERATURE_READINGS, "precipitation": PRECIPITATION_READINGS}

#: Columns of the table of heavy rain alerts.
ALERTS = "station STRING, obs_date DATE, alerted_at TIMESTAMP_NTZ, batch_id BIGINT"

#: Settings of streams whose state has a row for each month or year.  Every partition of a state costs files in each
#: batch, however few rows it has, and the number of partitions stays as it was when the stream first started.
SMALL_STATE = {"spark.sql.shuffle.partitions": "4"}
#: The same for a state with a row for each month and station.
MONTHLY_STATE = {"spark.sql.shuffle.partitions": "16"}

#: Settings of streams with a large state.  The memory is that of all state in one executor.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}

# Days from 0001-01-01 to 1970-01-01: shifting event times by this puts every
# calendar date at or after the epoch.
EVENT_TIME_SHIFT_DAYS = 719162


def reading_stream(spark: SparkSession, source: str, measure: str = "temperature", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of reading rows from delivery files, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[measure])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _start(spark: SparkSession, writer, checkpoint_dir: str, available_now: bool, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start a stream with ``settings`` of its own.

    A stream takes a copy of the session's settings when it starts; the session gets its own back.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    settings = settings or {}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def curate_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    measure: str = "temperature",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate each micro-batch, quarantine bad rows and upsert the rest into the curated table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_curated(batch.sparkSession, table_dir, batch, measure, quarantine_dir, batch_id)

    stream = reading_stream(spark, source, measure, max_files_per_trigger)
    q = _start(spark, stream.writeStream.foreachBatch(merge), checkpoint_dir, available_now)
    return _finish(q, available_now)


def _overwrite_result(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete output mode: every batch carries the whole (small) result.
        batch.write.mode("overwrite").parquet(out_dir)

    return write


def yearly_extremes_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    first_year: int = 1950, last_year: int = 2014, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Yearly maximum and minimum kept current; late readings are never dropped."""
    s = reading_stream(spark, source, "temperature", max_files_per_trigger)
    agg = (
        s.where(in_years("obs_date", first_year, last_year) & F.col("temperature").isNotNull())
        .groupBy(year_of("obs_date").alias("year"))
        .agg(F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature"))
    )
    q = _start(spark, agg.writeStream.outputMode("complete").foreachBatch(_overwrite_result(out_dir)), checkpoint_dir, available_now, SMALL_STATE)
    return _finish(q, available_now)


def monthly_warm_counts_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    threshold: float = 10.0, first_year: int = 1950, last_year: int = 2014,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Monthly counts of readings above the threshold, every arriving row counted once."""
    s = reading_stream(spark, source, "temperature", max_files_per_trigger)
    agg = (
        s.where(in_years("obs_date", first_year, last_year) & (F.col("temperature") > F.lit(float(threshold))))
        .groupBy(month_start("obs_date").alias("m"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .select(year_month_text("m").alias("year_month"), "n_readings")
    )
    q = _start(spark, agg.writeStream.outputMode("complete").foreachBatch(_overwrite_result(out_dir)), checkpoint_dir, available_now, SMALL_STATE)
    return _finish(q, available_now)


def monthly_active_stations_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Distinct reporting stations per month kept current.

    The state holds one entry per (month, station) seen, which is what an exact
    distinct count needs; a replayed batch adds nothing new to it.
    """
    s = reading_stream(spark, source, "temperature", max_files_per_trigger)
    pairs = s.select(month_start("obs_date").alias("m"), "station").dropDuplicates(["m", "station"])
    agg = pairs.groupBy("m").agg(F.count(F.lit(1)).alias("n_stations")).select(
        year_month_text("m").alias("year_month"), "n_stations"
    )
    q = _start(spark, agg.writeStream.outputMode("complete").foreachBatch(_overwrite_result(out_dir)), checkpoint_dir, available_now, MONTHLY_STATE)
    return _finish(q, available_now)


def on_time_daily_precipitation_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    lateness_days: int = 7, disorder_days: int = 1,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Daily totals counting only rows that arrive within ``lateness_days`` after their day ends.

    A row counts when ``received_at`` is before midnight at the start of
    ``obs_date + lateness_days + 1``; that test depends only on the row.  The
    day's deadline is also the event time of a watermark, so a day's state is
    dropped once deliveries have moved past its deadline (plus an allowance for
    deliveries out of order).  At that moment the finished day is appended to the
    output table, once.  Each micro-batch writes into its own folder, so a batch
    that is repeated after a stop replaces its rows.  :func:`read_daily_totals`
    adds the days that are still open.
    """
    s = reading_stream(spark, source, "precipitation", max_files_per_trigger)
    deadline_day = F.date_add(F.col("obs_date"), lateness_days + 1)
    # A stream's first watermark is the Unix epoch, so event times before 1970
    # would count as late.  The event-time column is the deadline shifted by a
    # constant number of days, which keeps its order and its gaps.
    event_time = F.timestamp_seconds((F.unix_date(deadline_day) + F.lit(EVENT_TIME_SHIFT_DAYS)).cast("long") * 86400)
    counted = (
        s.where(F.col("precipitation").isNotNull())
        .where(F.col("received_at").cast("timestamp") < F.to_timestamp(deadline_day))
        .withColumn("deadline", event_time)
        .withWatermark("deadline", f"{lateness_days + 1 + disorder_days} days")
    )
    agg = counted.groupBy("station", "obs_date", "deadline").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("precipitation").alias("daily_precipitation")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("station", "obs_date", "n_readings", "daily_precipitation")
        out.write.mode("overwrite").parquet(f"{out_dir}/batch_id={int(batch_id)}")

    q = _start(spark, agg.writeStream.outputMode("append").foreachBatch(write), checkpoint_dir, available_now, STATE_ON_DISK)
    return _finish(q, available_now)


def read_daily_totals(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """All days of :func:`on_time_daily_precipitation_stream`: finished ones from its table, open ones from its state.

    Call it while the stream is stopped; a running one may finish a day between the two reads.
    """
    if not table_exists(spark, out_dir):  # no batch has run
        return spark.createDataFrame([], "station STRING, obs_date DATE, n_readings BIGINT, daily_precipitation DOUBLE")
    finished = spark.read.parquet(out_dir).select("station", "obs_date", "n_readings", "daily_precipitation")
    state = spark.read.format("statestore").load(checkpoint_dir)
    count, total = (F.col("value")[field] for field in state.schema["value"].dataType.names)
    return finished.unionAll(state.select("key.station", "key.obs_date", count, total))


def reaches_at(rows: Column, amount: float) -> Column:
    """When the total of a day's ``rows`` reaches ``amount``, or null.

    Rows are structs of received_at, obs_second and amount.  For each time of day only the
    first one received counts, the largest of several received together.
    """
    earlier = lambda row: F.exists(rows, lambda o: (o["obs_second"] == row["obs_second"]) & (
        (o["received_at"] < row["received_at"]) | ((o["received_at"] == row["received_at"]) & (o["amount"] > row["amount"]))
    ))
    counted = F.filter(rows, lambda row: ~earlier(row))
    by_then = lambda row: F.aggregate(
        counted, F.lit(0.0), lambda total, o: total + F.when(o["received_at"] <= row["received_at"], o["amount"]).otherwise(0.0)
    )
    return F.array_min(F.transform(F.filter(counted, lambda row: F.round(by_then(row), 6) >= amount), lambda row: row["received_at"]))


def heavy_rain_alerts_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    amount: float = 100.0, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Write one alert for each station and day whose rain reaches ``amount`` mm: station, obs_date, alerted_at.

    Deliveries must come in the order of ``received_at``; where batches end makes no
    difference.  No row is too late, so the state keeps the different rows of every station
    and day.  A batch writes into its own folder and leaves out what earlier batches wrote,
    so an alert is there once, also if a batch is repeated after a stop.
    """
    rain = accepted(reading_stream(spark, source, "precipitation", max_files_per_trigger), "precipitation")
    row = F.struct("received_at", "obs_second", F.greatest("precipitation", F.lit(0.0)).alias("amount"))
    days = rain.groupBy("station", "obs_date").agg(F.collect_set(row).alias("rows"))
    # Most days have too little rain in all their rows together, which is quickly told.
    wet = days.where(F.aggregate("rows", F.lit(0.0), lambda total, o: total + o["amount"]) >= amount - 1e-3)
    alerts = wet.select("station", "obs_date", reaches_at(F.col("rows"), amount).alias("alerted_at")).where(F.col("alerted_at").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        if table_exists(batch.sparkSession, out_dir):
            written = batch.sparkSession.read.schema(ALERTS).parquet(out_dir).where(F.col("batch_id") < int(batch_id))
            batch = batch.join(written, ["station", "obs_date"], "left_anti")
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={int(batch_id)}")

    q = _start(spark, alerts.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir, available_now, STATE_ON_DISK)
    return _finish(q, available_now)
