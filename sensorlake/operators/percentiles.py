"""Percentiles of every probe over any period, from small summaries of single days.

A day's summary of a probe is its number of values and a quantile sketch of them. Sketches merge,
so a period is answered from its days' summaries without going back to the readings.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timeutil import as_timestamp
from sensorlake.operators.decode import decode_long

# Values that a sketch keeps at its base level: up to that many are exact, more have a rank error under 0.5 %.
SKETCH_SIZE = 1024
SUMMARIES = "device_sensor_id bigint, day date, n bigint, sketch binary"


def daily_summaries(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame, sensors: DataFrame) -> DataFrame:
    """``device_sensor_id, day, n, sketch`` of all readable values that have a time; repeated readings each count."""
    values = decode_long(readings.where("ts IS NOT NULL"), devices, device_sensors, sensors).where("value IS NOT NULL")
    return values.groupBy("device_sensor_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def percentiles(summaries: DataFrame, as_of: str | dt.datetime, periods: tuple[int, ...]) -> DataFrame:
    """``device_sensor_id, days, n, p50, p95`` for the last ``days`` whole days before the day of ``as_of``.

    Probes without a value in a period have no row for it. The periods' summaries are merged before the shuffle.
    """
    end = as_timestamp(as_of).date()

    def over(days: int) -> DataFrame:
        inside = summaries.where(F.col("day").between(F.lit(end - dt.timedelta(days=days)), F.lit(end - dt.timedelta(days=1))))
        return inside.groupBy("device_sensor_id").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")).withColumn("days", F.lit(days))

    merged = reduce(DataFrame.unionByName, map(over, periods))
    return merged.select("device_sensor_id", "days", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in (("p50", 0.5), ("p95", 0.95))])
