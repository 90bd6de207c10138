"""Push and poll deliveries of one value, matched as they arrive.

A stream-stream join: both feeds come out of the same landed files, and a pair is added
when its second reading arrives. Readings arrive late by weeks and some carry future times, so by default
no watermark drops anything and the join's state keeps every reading. ``latest`` bounds the state for
feeds whose times can be trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.functions.timeutil import micros
from sensorlake.streaming.rate_limit import file_stream

APART = "5 minutes"


def matched(pushed: DataFrame, polled: DataFrame) -> DataFrame:
    """Pairs of a pushed and a polled reading of one device with the same payload, at most ``APART``.

    ``lag_s`` is how many seconds the poll's time is after the push's. Works on tables and on streams.
    """
    push = pushed.select("device_id", "encoded_data", F.col("reading_id").alias("push_id"), F.col("ts").alias("push_ts"))
    poll = polled.select(F.col("device_id").alias("_device"), F.col("encoded_data").alias("_data"), F.col("reading_id").alias("poll_id"), F.col("ts").alias("poll_ts"))
    near = F.expr(f"poll_ts BETWEEN push_ts - INTERVAL {APART} AND push_ts + INTERVAL {APART}")
    return push.join(poll, (F.col("device_id") == F.col("_device")) & (F.col("encoded_data") == F.col("_data")) & near).select(
        "push_id", "poll_id", "device_id", "encoded_data", "push_ts", "poll_ts",
        ((micros(F.col("poll_ts")) - micros(F.col("push_ts"))) / 1e6).alias("lag_s"))


def start_stream_feed_match(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, latest: str | None = None,
                            processing_time: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Append the pairs among landed readings with a ``feed`` to the table ``out_dir``, each once over restarts.

    With ``latest``, such as ``2 hours``, readings further behind the newest time may be left out.
    """
    def feed(name: str) -> DataFrame:
        rows = file_stream(spark, files_per_batch).schema(schemas.FEED_READINGS).parquet(source_dir).where((F.col("feed") == name) & F.col("ts").isNotNull())
        # Watermarks need a zoned time; sessions run in UTC.
        return rows if latest is None else rows.withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", latest)

    pairs = matched(feed("push"), feed("poll"))
    pairs = pairs.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("push_ts", "poll_ts")})
    writer = pairs.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


FEED_MATCH_SQL = """
SELECT a.reading_id AS push_id, b.reading_id AS poll_id, a.device_id, a.encoded_data, a.ts AS push_ts, b.ts AS poll_ts,
  (epoch_us(b.ts) - epoch_us(a.ts)) / 1e6 AS lag_s
FROM feed_readings a JOIN feed_readings b
  ON a.feed = 'push' AND b.feed = 'poll' AND a.device_id = b.device_id AND a.encoded_data = b.encoded_data
  AND b.ts BETWEEN a.ts - INTERVAL 5 MINUTE AND a.ts + INTERVAL 5 MINUTE
"""
