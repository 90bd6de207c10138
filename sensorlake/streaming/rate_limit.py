"""Per-client, per-minute admission kept across micro-batches.

Each micro-batch is ranked by the batch limiter, after what earlier batches
counted for the same client and minute. Those counters live in one of two folders
beside the stream's output: a batch reads the one that its predecessor wrote and writes
the other, so they survive a restart and a replay reads exactly what its first attempt
read. Counters of minutes that ended long before the newest arrival expire, so what is
stored and read depends on the clients of the last minutes, not on the stream's age.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.timeutil import floor_minute, ts_lit
from sensorlake.operators.ingest import oversize
from sensorlake.plans.params import MAX_BYTES
from sensorlake.sources.storage import exists

COUNTERS = "client_ip string, minute timestamp_ntz, n bigint"
KEPT_MINUTES = 2  # before the minute of the newest arrival


def counted_earlier(messages: DataFrame, batch_id: int, counts_dir: str,
                    max_bytes: int = MAX_BYTES) -> DataFrame:
    """The live counters before this batch; stores those after it for the next one.

    A message that arrives later than its minute's counter is kept starts a new one.
    """
    spark = messages.sparkSession
    before = f"{counts_dir}/{(batch_id - 1) % 2}"
    live = (spark.read.schema(COUNTERS).parquet(before) if batch_id and exists(spark, before)
            else spark.createDataFrame([], COUNTERS))
    counts = (messages.where(~oversize(F.col("content_length"), max_bytes))
              .groupBy("client_ip", floor_minute(F.col("received_at")).alias("minute"))
              .agg(F.count("*").alias("n")))
    arrived = messages.agg(F.max("received_at")).first()[0]
    counted = live.agg(F.max("minute")).first()[0]
    newest = max((t for t in (arrived, counted) if t is not None), default=None)
    after = live.unionByName(counts).groupBy("client_ip", "minute").agg(F.sum("n").alias("n"))
    if newest is not None:
        after = after.where(F.col("minute") >= ts_lit(newest.replace(second=0, microsecond=0) - dt.timedelta(minutes=KEPT_MINUTES)))
    after.write.mode("overwrite").parquet(f"{counts_dir}/{batch_id % 2}")
    return live


def message_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed message files read as a stream under the declared schema."""
    return file_stream(spark, files_per_batch).schema(schemas.MESSAGES).parquet(source_dir)


def file_stream(spark: SparkSession, files_per_batch: int | None):
    """A file stream reader that takes all new files, or ``files_per_batch`` at a time."""
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
