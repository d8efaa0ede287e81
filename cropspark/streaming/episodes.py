"""Heat episodes per region, found continuously in the telemetry stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cropspark.session import work_dir
from cropspark.streaming import telemetry
from cropspark.streaming.jobs import DISTINCT_PARSED_MESSAGES_SQL, messages, read_batches, write_batches

#: Above this many degrees a message counts as hot; the band Hot begins there.
HOT = 35.0
#: Hot messages of a region at most this far apart belong to one episode.
EPISODE_GAP_HOURS = 24

SPANS = "region_key long, stretch long, station_id string, first_us long, last_us long, messages long, max_temperature double"


def hot_spans(parsed: DataFrame, threshold: float = HOT, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """Hot messages of each station, added up over stretches of ``gap_hours``.

    Two hot messages of a region in one stretch are always in one episode, so these sums are
    all that has to be kept of them.
    """
    hot = parsed.where((F.col("temperature") > threshold) & F.col("region_key").isNotNull() & F.col("event_time").isNotNull())
    hot = hot.withColumn("t", F.unix_micros("event_time"))
    stretch = F.floor(F.col("t") / F.lit(gap_hours * 3_600_000_000)).cast("long").alias("stretch")
    return hot.groupBy("region_key", stretch, "station_id").agg(
        F.min("t").alias("first_us"),
        F.max("t").alias("last_us"),
        F.count("*").alias("messages"),
        F.max("temperature").alias("max_temperature"),
    )


def heat_episodes(spans: DataFrame, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """Episodes from any number of ``hot_spans`` of the same stretches, in any order."""
    stretches = spans.groupBy("region_key", "stretch").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))
    in_order = Window.partitionBy("region_key").orderBy("stretch")
    pause = F.col("first_us") - F.lag("last_us").over(in_order)
    begins = F.when(pause.isNull() | (pause > gap_hours * 3_600_000_000), F.col("first_us"))
    stretches = stretches.withColumn("begins", begins).withColumn("started_us", F.max("begins").over(in_order))
    return (
        spans.join(stretches.select("region_key", "stretch", "started_us"), ["region_key", "stretch"])
        .groupBy("region_key", F.timestamp_micros("started_us").alias("started_at"))
        .agg(
            F.timestamp_micros(F.max("last_us")).alias("ended_at"),
            F.sum("messages").alias("messages"),
            F.count_distinct("station_id").alias("stations"),
            F.max("max_temperature").alias("max_temperature"),
        )
    )


def record_hot_spans(source: DataFrame, root: str, threshold: float = HOT, gap_hours: int = EPISODE_GAP_HOURS) -> StreamingQuery:
    """Add the hot spans of each batch of a message stream to ``spans`` under ``root``.

    Late messages add to their own stretch, so they extend episodes or join two into one.
    """
    outputs = {"spans": lambda batch: hot_spans(telemetry.parse_messages(batch)[0], threshold, gap_hours)}
    return write_batches(telemetry.distinct_messages(source), outputs, root, f"{root}/_checkpoint")


def run_stream_heat_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All heat episodes of the messages read so far."""
    root = work_dir(spark, "heat_episodes")
    record_hot_spans(messages(spark, base_dir), root).awaitTermination()
    return heat_episodes(read_batches(spark, f"{root}/spans", SPANS))


STREAM_HEAT_EPISODES_SQL = f"""
WITH p AS ({DISTINCT_PARSED_MESSAGES_SQL}),
h AS (
  SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER w <= 86400000000 AS goes_on
  FROM p WHERE temperature > 35 AND region_key IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY region_key ORDER BY event_time, topic, "partition", "offset")),
e AS (
  SELECT *, COUNT(*) FILTER (goes_on IS NOT TRUE) OVER (
    PARTITION BY region_key ORDER BY event_time, topic, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS episode
  FROM h)
SELECT region_key, MIN(event_time) AS started_at, MAX(event_time) AS ended_at, COUNT(*) AS messages,
       COUNT(DISTINCT station_id) AS stations, MAX(temperature) AS max_temperature
FROM e GROUP BY region_key, episode
"""
