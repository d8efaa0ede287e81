"""Running streams: sinks, triggers, checkpoints and the telemetry and sensor jobs.

Every query has its own checkpoint folder, outside its output, under the
shared checkpoint root, so a restarted query resumes where it stopped. Sinks are
exactly-once: the Parquet file sink commits each micro-batch through its log,
and ``foreachBatch`` writers put each batch under a folder named by its batch
id, so a batch replayed after a failure overwrites its own earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cropspark.functions import semistructured as sx
from cropspark.plans.semistructured import number_field_sql
from cropspark.session import work_dir
from cropspark.sources.tables import read_table
from cropspark.streaming import telemetry
from cropspark.streaming.sources import MESSAGE_SCHEMA, SENSOR_SCHEMA, stream_table

OUTPUT_MODES = ("append", "update", "complete")

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
MEMORY_STORE = "HDFSBackedStateStoreProvider"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer: DataStreamWriter, spark: SparkSession, trigger: str | None) -> StreamingQuery:
    """Start a query whose state lies on the executors' disks instead of in their memory.

    Deduplication and stream joins remember every key they have seen, which outgrows
    memory. A store that the session names itself is kept; a restarted query goes on with
    the store it began with.
    """
    if trigger is None or trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    store = spark.conf.get(STATE_STORE)
    if not store.endswith(MEMORY_STORE):
        return writer.start()
    spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, store)


def start_stream(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    path: str | None = None,
    output_mode: str = "append",
    trigger: str | None = "available_now",
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start ``df`` into a sink (parquet, json, csv, console, memory or kafka)."""
    if output_mode not in OUTPUT_MODES:
        raise ValueError(f"unknown output mode {output_mode!r}")
    writer = df.writeStream.format(sink).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if path is not None:
        writer = writer.option("path", path)
    if sink == "csv":
        writer = writer.option("header", "true")
    writer = writer.options(**(options or {}))
    return _start(writer, df.sparkSession, trigger)


def stream_job(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    path: str | None = None,
    output_mode: str = "append",
    trigger: str | None = None,
) -> StreamingQuery:
    """Apply a caller's DataFrame function to a stream and start it."""
    return start_stream(df.transform(transform), sink, checkpoint, path, output_mode, trigger)


def stop_streams(spark: SparkSession) -> int:
    """Stop every active streaming query of the session; returns how many were stopped."""
    active = spark.streams.active
    for q in active:
        q.stop()
    return len(active)


def write_batches(
    df: DataFrame,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    root: str,
    checkpoint: str,
    trigger: str | None = "available_now",
) -> StreamingQuery:
    """Write several derived tables of each micro-batch, idempotently per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, derive in outputs.items():
                derive(batch).write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, df.sparkSession, trigger)


def write_updates(df: DataFrame, path: str, checkpoint: str, trigger: str | None = "available_now") -> StreamingQuery:
    """Add the rows of an aggregate that a batch has changed (update mode); ``read_updates`` gives the latest ones."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, df.sparkSession, trigger)


def read_batches(spark: SparkSession, path: str, schema=None, keep_batch: bool = False) -> DataFrame:
    """Rows written by ``write_batches``; empty (with ``schema``) before any batch."""
    try:
        df = spark.read.parquet(path)
    except Exception as err:  # no batch has been written yet
        if schema is None or ("PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err)):
            raise
        return spark.createDataFrame([], schema)
    return df if keep_batch else df.drop("batch")


def read_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest version of each row written by ``write_updates``."""
    rows = read_batches(spark, path, keep_batch=True)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*[c for c in rows.columns if c != "batch"])


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Publish (key, value) text records to a topic (needs the Kafka connector).

    Append mode publishes each record once. For statistics of time windows that means
    after the watermark has passed the window's end, so the windows need a watermark (see
    ``region_records``). Update mode needs none and publishes a window's record again,
    under the same key, whenever messages change it.
    """
    return start_stream(
        records.select(F.col("key").cast("string"), F.col("value").cast("string")),
        "kafka",
        checkpoint,
        output_mode=output_mode,
        options={"kafka.bootstrap.servers": bootstrap_servers, "topic": topic},
    )


# --- jobs over the exported topic and sensor landings -----------------------

def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(spark, base_dir, "field_messages", MESSAGE_SCHEMA)


def ingest_messages(spark: SparkSession, source: DataFrame, root: str, watermark: str | None = None) -> StreamingQuery:
    """Parse distinct messages into typed rows and a quarantine, resuming from the checkpoint.

    Every message is kept however late its file lands, so the state remembers the key of
    every message. A ``watermark`` on the broker's time bounds the state, at the price of
    dropping messages that come later than that.
    """
    distinct = telemetry.distinct_messages(source, watermark)
    outputs = {
        "rows": lambda b: telemetry.parse_messages(b)[0],
        "quarantine": lambda b: telemetry.parse_messages(b)[1],
    }
    return write_batches(distinct, outputs, root, f"{root}/_checkpoint")


def run_stream_ingest_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "telemetry")
    ingest_messages(spark, messages(spark, base_dir), root).awaitTermination()
    return read_batches(spark, f"{root}/rows")


def run_stream_filter(spark: SparkSession, base_dir: str, threshold: float = 40.0) -> DataFrame:
    root = work_dir(spark, "telemetry_alerts")
    parsed, _ = telemetry.parse_messages(messages(spark, base_dir))
    q = start_stream(telemetry.hot_messages(parsed, threshold), "parquet", f"{root}/_checkpoint", f"{root}/rows")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/rows")


def region_window_stream(spark: SparkSession, base_dir: str, watermark: str | None = None) -> DataFrame:
    parsed, _ = telemetry.parse_messages(telemetry.distinct_messages(messages(spark, base_dir)))
    return telemetry.hourly_region_stats(parsed, watermark)


def run_stream_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly statistics per region; each batch writes only the hours that its messages change."""
    root = work_dir(spark, "telemetry_hourly")
    write_updates(region_window_stream(spark, base_dir), f"{root}/result", f"{root}/_checkpoint").awaitTermination()
    return read_updates(spark, f"{root}/result", ["region_key", "window_start", "window_end"])


def region_records(spark: SparkSession, base_dir: str, lateness: str = "2 days") -> DataFrame:
    """A stream of (key, value) records for ``publish_to_kafka``, one for each region and hour.

    An hour is final, and its record published, once messages ``lateness`` newer than its
    end have arrived. Messages that come later still are not counted.
    """
    return telemetry.as_topic_records(region_window_stream(spark, base_dir, lateness))


def run_stream_kafka_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly region records as (key, value) text, for every hour read so far."""
    return telemetry.as_topic_records(run_stream_window(spark, base_dir))


def run_stream_join(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "telemetry_regions")
    parsed, _ = telemetry.parse_messages(telemetry.distinct_messages(messages(spark, base_dir)))
    enriched = telemetry.enrich_with_region(parsed, read_table(spark, base_dir, "dim_region"))
    start_stream(enriched, "parquet", f"{root}/_checkpoint", f"{root}/rows").awaitTermination()
    return spark.read.parquet(f"{root}/rows")


def run_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller's transformation (parse, then keep hot messages) started with a file sink."""
    root = work_dir(spark, "stream_job")

    def transform(df: DataFrame) -> DataFrame:
        return telemetry.hot_messages(telemetry.parse_messages(df)[0])

    stream_job(messages(spark, base_dir), transform, "parquet", f"{root}/_checkpoint", f"{root}/rows").awaitTermination()
    return spark.read.parquet(f"{root}/rows")


def sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(spark, base_dir, "sensor_data", SENSOR_SCHEMA)


def run_stream_files(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "sensor_landing")
    start_stream(sensors(spark, base_dir), "parquet", f"{root}/_checkpoint", f"{root}/rows").awaitTermination()
    return spark.read.parquet(f"{root}/rows")


def sensor_hourly(readings: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per sensor and one-hour window: readings and mean typed temperature."""
    rows = readings.select(
        "sensor_id", "reading_time", sx.number_at(sx.parse(F.col("readings")), "temperature").alias("temperature")
    )
    if watermark:
        rows = rows.withWatermark("reading_time", watermark)
    return rows.groupBy("sensor_id", F.window("reading_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("temperature_avg")
    ).select(
        "sensor_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "temperature_avg",
    )


def run_stream_sensor_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "sensor_hourly")
    write_updates(sensor_hourly(sensors(spark, base_dir)), f"{root}/result", f"{root}/_checkpoint").awaitTermination()
    return read_updates(spark, f"{root}/result", ["sensor_id", "window_start", "window_end"])


# --- station messages next to sensor readings ----------------------------------

def match_sensors(
    messages: DataFrame, readings: DataFrame, root: str, lateness: str | None = None
) -> StreamingQuery:
    """Join two streams: telemetry messages and the sensor readings of their region, at most an hour apart.

    Both sides are remembered in state on disk, so a pair is found whichever of its rows
    comes first and however late the other one is. ``lateness`` bounds the state: rows that
    come later than that after newer ones may then find no partner.
    """
    parsed, _ = telemetry.parse_messages(telemetry.distinct_messages(messages))
    if lateness:
        parsed, readings = parsed.withWatermark("event_time", lateness), readings.withWatermark("reading_time", lateness)
    return start_stream(telemetry.match_readings(parsed, readings), "parquet", f"{root}/_checkpoint", f"{root}/rows")


def run_stream_match_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station and sensor temperatures of the same region and hour, from both streams."""
    root = work_dir(spark, "matched_sensors")
    match_sensors(messages(spark, base_dir), sensors(spark, base_dir), root).awaitTermination()
    return spark.read.parquet(f"{root}/rows")


# --- the same results as SQL over the exported tables ------------------------

def _message_fields_sql() -> str:
    # Only valid JSON text reaches the extraction functions.
    v = "j"

    def kind(f: str) -> str:
        return f"json_type(json_extract({v}, '$.{f}'))"

    def text(f: str) -> str:
        return f"CASE WHEN {kind(f)} = 'VARCHAR' THEN json_extract_string({v}, '$.{f}') END"

    def integer(f: str) -> str:
        return f"CASE WHEN {kind(f)} IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract({v}, '$.{f}') AS BIGINT) END"

    def number(f: str) -> str:
        return (
            f"CASE WHEN {kind(f)} IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract({v}, '$.{f}') AS DOUBLE) END"
        )

    return f"""
  SELECT topic, "partition", "offset",
         {text('station_id')} AS station_id,
         timezone('UTC', TRY_CAST({text('event_time')} AS TIMESTAMPTZ)) AS event_time,
         {integer('region_key')} AS region_key,
         {integer('crop_key')} AS crop_key,
         {number('temperature')} AS temperature,
         {number('soil_moisture')} AS soil_moisture,
         {number('rainfall_mm')} AS rainfall_mm,
         timezone('UTC', "timestamp") AS broker_time
  FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM {{source}})
  WHERE json_type(j) = 'OBJECT'"""


PARSED_MESSAGES_SQL = _message_fields_sql().format(source="field_messages")
DISTINCT_PARSED_MESSAGES_SQL = _message_fields_sql().format(source="(SELECT DISTINCT * FROM field_messages)")

STREAM_INGEST_MESSAGES_SQL = DISTINCT_PARSED_MESSAGES_SQL

STREAM_FILTER_SQL = f"""
WITH p AS ({PARSED_MESSAGES_SQL})
SELECT "partition", "offset", station_id, event_time, region_key, temperature FROM p WHERE temperature > 40
"""

STREAM_WINDOW_SQL = f"""
WITH p AS ({DISTINCT_PARSED_MESSAGES_SQL})
SELECT region_key, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       CAST(COUNT(station_id) AS BIGINT) AS station_id_count, AVG(temperature) AS temperature_avg,
       SUM(rainfall_mm) AS rainfall_mm_sum
FROM p WHERE event_time IS NOT NULL
GROUP BY region_key, time_bucket(INTERVAL 1 HOUR, event_time)
"""

STREAM_JOIN_SQL = f"""
WITH p AS ({DISTINCT_PARSED_MESSAGES_SQL})
SELECT p."partition", p."offset", p.station_id, p.event_time, p.region_key, r.state_name, r.district,
       p.temperature
FROM p JOIN dim_region r ON p.region_key = r.region_key
"""

STREAM_FILES_SQL = """
SELECT sensor_id, timezone('UTC', reading_time) AS reading_time, readings, metadata, source_file
FROM sensor_data
"""


STREAM_SENSOR_HOURLY_SQL = f"""
WITH r AS (
  SELECT sensor_id, timezone('UTC', reading_time) AS reading_time, {number_field_sql("temperature")}
  FROM sensor_data)
SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, reading_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, reading_time) + INTERVAL 1 HOUR AS window_end,
       CAST(COUNT(*) AS BIGINT) AS readings, AVG(temperature) AS temperature_avg
FROM r GROUP BY sensor_id, time_bucket(INTERVAL 1 HOUR, reading_time)
"""


STREAM_MATCH_SENSORS_SQL = f"""
WITH m AS ({DISTINCT_PARSED_MESSAGES_SQL}),
s AS (
  SELECT sensor_id, timezone('UTC', reading_time) AS reading_time, {number_field_sql("temperature")},
         CASE WHEN json_type(json_extract(j, '$.region_key')) IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(j, '$.region_key') AS BIGINT) END AS region_key
  FROM (SELECT *, CASE WHEN json_valid(metadata) THEN metadata END AS j FROM sensor_data))
SELECT m.topic, m."partition", m."offset", m.station_id, m.event_time, m.region_key, s.sensor_id, s.reading_time,
       m.temperature AS station_temperature, s.temperature AS sensor_temperature,
       m.temperature - s.temperature AS temperature_difference
FROM m JOIN s ON m.region_key = s.region_key
  AND s.reading_time BETWEEN m.event_time - INTERVAL 1 HOUR AND m.event_time + INTERVAL 1 HOUR
"""


# --- gaps between a sensor's readings, found continuously ----------------------

def reading_spans(readings: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """First and last reading of each sensor in every stretch of ``gap_minutes``.

    Two readings in one such stretch are never further apart than a gap may be, so gaps
    lie between stretches and these two times are all that has to be kept.
    """
    times = readings.where(F.col("reading_time").isNotNull()).select("sensor_id", F.unix_micros("reading_time").alias("t"))
    stretch = F.floor(F.col("t") / F.lit(gap_minutes * 60_000_000)).alias("stretch")
    return times.groupBy("sensor_id", stretch).agg(F.min("t").alias("first_us"), F.max("t").alias("last_us"))


def gaps_between_spans(spans: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Gaps longer than ``gap_minutes``, from any number of ``reading_spans`` of the same stretches."""
    merged = spans.groupBy("sensor_id", "stretch").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))
    before = F.lag("last_us").over(Window.partitionBy("sensor_id").orderBy("stretch"))
    gap = F.col("first_us") - F.col("before_us")
    return merged.withColumn("before_us", before).where(gap > gap_minutes * 60_000_000).select(
        "sensor_id",
        F.timestamp_micros("before_us").alias("gap_start"),
        F.timestamp_micros("first_us").alias("gap_end"),
        (gap / F.lit(60_000_000.0)).alias("gap_minutes"),
    )


def record_spans(readings: DataFrame, root: str, gap_minutes: int = 60) -> StreamingQuery:
    """Add the spans of each batch of a stream to ``spans`` under ``root``.

    The stream needs no state: a late reading adds a span to its own stretch, however old.
    """
    return write_batches(readings, {"spans": lambda batch: reading_spans(batch, gap_minutes)}, root, f"{root}/_checkpoint")


def run_stream_sensor_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of more than an hour between a sensor's readings, from readings arriving as a stream."""
    root = work_dir(spark, "sensor_gaps")
    record_spans(sensors(spark, base_dir), root).awaitTermination()
    return gaps_between_spans(read_batches(spark, f"{root}/spans"))
