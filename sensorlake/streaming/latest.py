"""Every device's newest reading, kept current as readings stream in.

A streaming aggregation keeps one row per device: the greatest
``(has time, ts, reading_id)`` seen so far, so an older reading that
arrives late never replaces a newer one. State is bounded by the fleet size,
and each micro-batch writes the whole current table (complete mode) as a new
version; readers keep the last one until the next is finished. A reader joins it to the catalog like the batch query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.streaming.rate_limit import file_stream


def newest_state(readings: DataFrame) -> DataFrame:
    """``device_id`` and its newest reading as a struct, as a streaming aggregate."""
    key = F.struct(F.col("ts").isNotNull().alias("has_ts"), F.col("ts"), F.col("reading_id"),
                   F.col("encoded_data"))
    return (readings.where(F.col("device_id").isNotNull())
            .groupBy("device_id").agg(F.max(key).alias("newest")))


def start_stream_latest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    stream = file_stream(spark, files_per_batch).schema(schemas.READINGS).parquet(source_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.select("device_id", "newest.reading_id", "newest.ts", "newest.encoded_data") \
            .write.mode("overwrite").parquet(f"{out_dir}/version={batch_id}")

    return (newest_state(stream).writeStream.outputMode("complete").foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest finished version of the table; one that is being written isn't seen."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(jvm.org.apache.hadoop.fs.Path(root, "version=*/_SUCCESS"))
    newest = max(int(f.getPath().getParent().getName().removeprefix("version=")) for f in found)
    return spark.read.parquet(f"{out_dir}/version={newest}")


def latest_from_snapshot(snapshot: DataFrame, devices: DataFrame, zones: DataFrame) -> DataFrame:
    """The snapshot in the shape of the batch latest-readings query."""
    return (snapshot.join(devices.select("device_id", "zone_id", "code"), "device_id")
            .join(zones.select("zone_id", "zone_code"), "zone_id")
            .select("code", "reading_id", "zone_code", "encoded_data", "ts")
            .orderBy("code"))
