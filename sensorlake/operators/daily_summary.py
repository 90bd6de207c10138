"""A lasting summary of every probe's days, kept current without reading old readings again.

Each batch of readings adds one row for each probe and date that it touches: a count, an exact total and
the extremes. Such rows merge in any order, so a day stays complete even after retention has thinned its
readings, and days without new readings are never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.decode import DECODE_LONG_SQL, decode_long

PARTS = "batch string, device_sensor_id bigint, day date, n bigint, total decimal(38,9), lowest double, highest double"
PART_KEY = ["device_sensor_id", "day"]


def summary_parts(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame, sensors: DataFrame, batch: str) -> DataFrame:
    """What one batch of readings adds to the summary; repeated readings each count.

    Readings without a time and unreadable values are left out. Totals are decimals of nine places, so they
    don't depend on the order of the readings.
    """
    values = decode_long(readings.where("ts IS NOT NULL"), devices, device_sensors, sensors).where("value IS NOT NULL")
    return (values.groupBy("device_sensor_id", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(28,9)")).alias("total"),
                 F.min("value").alias("lowest"), F.max("value").alias("highest"))
            .select(F.lit(batch).alias("batch"), "*"))


def daily_summary(parts: DataFrame, new_batches: list[str]) -> DataFrame:
    """``device_sensor_id, day, n, avg_value, lowest, highest, refreshed``; ``refreshed`` marks days that ``new_batches`` added to."""
    return (parts.groupBy(*PART_KEY)
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
                 F.bool_or(F.col("batch").isin(new_batches)).alias("refreshed"))
            .select(*PART_KEY, "n", (F.col("total").cast("double") / F.col("n")).alias("avg_value"), "lowest", "highest", "refreshed"))


DAILY_SUMMARY_SQL = f"""
SELECT device_sensor_id, ts::DATE AS day, count(*) AS n, avg(value) AS avg_value, min(value) AS lowest, max(value) AS highest
FROM ({DECODE_LONG_SQL}) WHERE value IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""
