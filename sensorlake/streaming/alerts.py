"""Alarms on unsafe values, raised and cleared as messages arrive.

Each micro-batch goes on from the alarms that its predecessor left open and writes those it
opened, kept open or closed to a folder of its own. A restart therefore finds open alarms again,
and a replay starts from what its first attempt started from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.hexcodec import word
from sensorlake.functions.timeutil import micros
from sensorlake.operators import ingest
from sensorlake.operators.conditions import SAFE_RANGES
from sensorlake.operators.decode import with_layout
from sensorlake.plans.params import MAX_BYTES, RATE_LIMIT
from sensorlake.sources.storage import exists
from sensorlake.sources.tables import read_tables
from sensorlake.streaming.rate_limit import counted_earlier, message_stream
from sensorlake.streaming.sinks import decided_once

ALARMS = ("device_sensor_id bigint, message_id bigint, code string, sensor_type string, opened_at timestamp_ntz, "
          "closed_at timestamp_ntz, readings bigint, lowest double, highest double")
LATE = 3_600_000_000  # microseconds


def judged_values(accepted: DataFrame, devices: DataFrame, device_sensors: DataFrame, sensors: DataFrame,
                  safe: dict[str, tuple[float, float]] = SAFE_RANGES) -> DataFrame:
    """Values of guarded sensor types with ``unsafe``; both ends of a range are safe.

    ``accepted`` has ``message_id, received_at, device_id, ts, encoded_data``. Readings taken more than an hour
    before or after they arrived say nothing about the present and are left out.
    """
    current = accepted.where(F.abs(micros(F.col("ts")) - micros(F.col("received_at"))) <= LATE)
    value = F.try_divide(word(F.col("encoded_data"), F.col("sensor_order")).cast("double"), F.col("divisor"))
    within = F.lit(False)
    for kind, (low, high) in safe.items():
        within |= (F.col("sensor_type") == kind) & F.col("value").between(low, high)
    return (with_layout(current, devices, device_sensors, sensors.where(F.col("sensor_type").isin(*safe)))
            .select("device_sensor_id", "message_id", "received_at", "code", "sensor_type", value.alias("value"))
            .where("value IS NOT NULL").withColumn("unsafe", ~within))


def follow_alarms(values: DataFrame, still_open: DataFrame) -> DataFrame:
    """The alarms after ``values``, in order of arrival: those of ``still_open`` and new ones.

    An alarm belongs with the next safe value of its sensor, which closes it.
    """
    unsafe = F.col("unsafe")
    new = values.select("device_sensor_id", "message_id", "code", "sensor_type", F.col("received_at").alias("at"), "unsafe",
                        F.lit(True).alias("new"), unsafe.cast("bigint").alias("n"),
                        F.when(unsafe, F.col("value")).alias("low"), F.when(unsafe, F.col("value")).alias("high"))
    carried = still_open.select("device_sensor_id", "message_id", "code", "sensor_type", F.col("opened_at").alias("at"),
                                F.lit(True).alias("unsafe"), F.lit(False).alias("new"), F.col("readings").alias("n"),
                                F.col("lowest").alias("low"), F.col("highest").alias("high"))
    before = Window.partitionBy("device_sensor_id").orderBy("new", "at", "message_id").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.min(F.when(unsafe, F.struct("new", "at", "message_id", "code", "sensor_type")))
    return (new.unionByName(carried).withColumn("stretch", F.count_if(~unsafe).over(before))
            .groupBy("device_sensor_id", "stretch")
            .agg(opening.alias("first"), F.min(F.when(~unsafe, F.col("at"))).alias("closed_at"), F.sum("n").alias("readings"),
                 F.min("low").alias("lowest"), F.max("high").alias("highest"))
            .where("first IS NOT NULL")
            .select("device_sensor_id", "first.message_id", "first.code", "first.sensor_type", F.col("first.at").alias("opened_at"),
                    "closed_at", "readings", "lowest", "highest"))


def start_stream_alerts(spark: SparkSession, source_dir: str, catalog_location: str, out_dir: str, checkpoint: str,
                        limit: int = RATE_LIMIT, max_bytes: int = MAX_BYTES, processing_time: str | None = None,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Follow landed messages; :func:`alarms` reads the alarm table in ``out_dir`` at any time."""
    def process(batch: DataFrame, batch_id: int) -> None:
        session, table = batch.sparkSession, f"{out_dir}/alarms"
        allowlist, *catalog = read_tables(session, catalog_location, "allowlist", "devices", "device_sensors", "sensors")
        earlier = counted_earlier(batch, batch_id, f"{out_dir}/rate-counts", max_bytes)
        routed = ingest.route(batch, allowlist, catalog[0], limit, max_bytes, earlier)
        accepted = ingest.accepted_readings(routed).join(batch.select("message_id", "received_at"), "message_id")
        previous = f"{table}/batch_id={batch_id - 1}"
        left = (session.read.schema(ALARMS).parquet(previous).where("closed_at IS NULL") if exists(session, previous)
                else session.createDataFrame([], ALARMS))
        decided_once(follow_alarms(judged_values(accepted, *catalog), left), batch_id, table)

    writer = (message_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alarm once, as the newest batch that had it left it; open ones have no ``closed_at``."""
    rows = spark.read.schema(f"{ALARMS}, batch_id bigint").parquet(f"{out_dir}/alarms")
    columns = [c for c in rows.columns if c != "batch_id"]
    newest = F.max_by(F.struct(*columns), "batch_id").alias("alarm")
    return rows.groupBy("device_sensor_id", "message_id").agg(newest).select("alarm.*")
