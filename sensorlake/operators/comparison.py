"""Comparing probes: all values on one time grid, and probes that drift away from their neighbours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timeutil import as_timestamp, floor_hour, micros, ts_lit
from sensorlake.operators.common import partitions_for
from sensorlake.operators.decode import DECODE_LONG_SQL, decode_long, value_of

DAY = dt.timedelta(days=1)
MICROSECOND = dt.timedelta(microseconds=1)
TOGETHER = 250_000  # readings whose values are compared in one task, about


def gridded_readings(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame, sensors: DataFrame,
                     step: dt.timedelta = dt.timedelta(minutes=15), max_gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """``device_sensor_id, grid_ts, code, sensor_type, value, measured`` at every ``step`` counted from midnight.

    A value that stands exactly at a grid time is taken; otherwise the value lies on the straight line
    between its neighbours, if these are at most ``max_gap`` apart. Values at one time count as their mean.
    Unreadable payloads and readings without a time are ignored.

    A probe's history is cut into days. The first values of the next day are copied to each day, as far as
    a gap can reach, so every value sees its successor and no task holds a whole history.
    """
    if DAY % step:
        raise ValueError("step has to divide a day")
    grid, gap, width = step // MICROSECOND, max_gap // MICROSECOND, max(DAY, max_gap) // MICROSECOND
    key = ["device_sensor_id", "code", "sensor_type", "part"]
    part = F.floor(F.col("at") / width)
    values = (decode_long(readings.where("ts IS NOT NULL"), devices, device_sensors, sensors).where("value IS NOT NULL")
              .select("device_sensor_id", "code", "sensor_type", micros(F.col("ts")).alias("at"), "value"))
    placed = values.select("*", F.explode(F.when(F.pmod("at", F.lit(width)) <= gap, F.array(part, part - 1)).otherwise(F.array(part))).alias("part"))
    # One shuffle by part serves both the means and the successors.
    times = placed.repartition("device_sensor_id", "part").groupBy(*key, "at").agg(F.avg("value").alias("value"))
    order = Window.partitionBy("device_sensor_id", "part").orderBy("at")
    pairs = (times.select("*", F.lead("at").over(order).alias("next_at"), F.lead("value").over(order).alias("next_value"))
             .where(F.col("part") == part))
    first = F.col("at") + F.pmod(-F.col("at"), F.lit(grid))
    last = F.when(F.col("next_at") - F.col("at") <= gap, F.col("next_at") - 1).otherwise(F.col("at"))
    points = pairs.select("*", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(grid)))).alias("g"))
    measured = F.col("g") == F.col("at")
    share = (F.col("g") - F.col("at")) / (F.col("next_at") - F.col("at"))
    seconds = (F.col("g") / 1_000_000).cast("decimal(18,6)")
    return points.select(
        "device_sensor_id", (ts_lit("1970-01-01 00:00:00") + F.make_dt_interval(secs=seconds)).alias("grid_ts"), "code", "sensor_type",
        F.when(measured, F.col("value")).otherwise(F.col("value") + (F.col("next_value") - F.col("value")) * share).alias("value"),
        measured.alias("measured"))


def probe_drift(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame, sensors: DataFrame, zones: DataFrame,
                as_of: str | dt.datetime, least_probes: int = 3, least_hours: int = 24) -> DataFrame:
    """``device_sensor_id, code, sensor_type, hours, mean_offset, drift_per_day`` for every comparable probe.

    A probe's offset in an hour is its mean value minus the median of all probes of its type on the same
    plant, in hours with at least ``least_probes`` of them. The drift is the slope of a least-squares line
    through the offsets, in the sensor's unit per day. Probes with offsets in fewer than ``least_hours``
    hours, or in zones without a plant, have no row.

    Readings shrink to one row for each probe and hour before they are compared, hour by hour. They are dealt by
    device and hour before they are decoded, into more parts the more there are, so no task holds a larger share of a larger table.
    """
    past = readings.where(F.col("ts") <= ts_lit(as_of))
    parts = partitions_for(past, TOGETHER)
    dealt = (past.select("device_id", floor_hour(F.col("ts")).alias("hour"), "encoded_data")
             .join(devices.select("device_id", "code"), "device_id").repartition(parts, "code", "hour"))
    hourly = (dealt.join(device_sensors.select("device_sensor_id", "device_id", "sensor_id", "sensor_order"), "device_id")
              .join(sensors.select("sensor_id", "sensor_type", "divisor"), "sensor_id")
              .select("device_sensor_id", "code", "sensor_type", "hour", value_of(F.col("encoded_data")).alias("value")).where("value IS NOT NULL")
              .groupBy("device_sensor_id", "code", "sensor_type", "hour").agg(F.avg("value").alias("value")))
    plants = devices.select("code", "zone_id").join(zones.where("plant_id IS NOT NULL").select("zone_id", "plant_id"), "zone_id").drop("zone_id")
    group = Window.partitionBy("plant_id", "sensor_type", "hour")
    offsets = (hourly.join(plants, "code").repartition(parts, "plant_id", "sensor_type", "hour")
               .select("device_sensor_id", "code", "sensor_type", "hour", F.count("*").over(group).alias("probes"),
                       (F.col("value") - F.median("value").over(group)).alias("offset"))
               .where(F.col("probes") >= least_probes))
    # Days before as_of rather than since 1970 keep the numbers small and the slope exact.
    days = (micros(F.col("hour")) - micros(ts_lit(as_timestamp(as_of)))) / (DAY // MICROSECOND)
    return (offsets.groupBy("device_sensor_id", "code", "sensor_type")
            .agg(F.count("*").alias("hours"), F.avg("offset").alias("mean_offset"), F.regr_slope("offset", days).alias("drift_per_day"))
            .where(F.col("hours") >= least_hours))


GRIDDED_READINGS_SQL = f"""
WITH v AS (
  SELECT device_sensor_id, code, sensor_type, epoch_us(ts) AS us, avg(value) AS value
  FROM ({DECODE_LONG_SQL}) WHERE value IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
p AS (
  SELECT *, lead(us) OVER w AS next_us, lead(value) OVER w AS next_value FROM v
  WINDOW w AS (PARTITION BY device_sensor_id ORDER BY us)),
g AS (
  SELECT *, unnest(range(((us + 899999999) // 900000000) * 900000000,
    CASE WHEN next_us - us <= 3600000000 THEN next_us ELSE us + 1 END, 900000000)) AS g FROM p)
SELECT device_sensor_id, make_timestamp(g) AS grid_ts, code, sensor_type,
  CASE WHEN g = us THEN value ELSE value + (next_value - value) * ((g - us) / (next_us - us)) END AS value, g = us AS measured
FROM g
"""

PROBE_DRIFT_SQL = f"""
WITH h AS (
  SELECT device_sensor_id, code, sensor_type, date_trunc('hour', ts) AS hour, avg(value) AS value
  FROM ({DECODE_LONG_SQL}) WHERE value IS NOT NULL AND ts <= TIMESTAMP '2026-03-01 00:00:00' GROUP BY ALL),
p AS (
  SELECT h.*, z.plant_id FROM h JOIN devices d USING (code) JOIN zones z ON z.zone_id = d.zone_id WHERE z.plant_id IS NOT NULL),
m AS (SELECT plant_id, sensor_type, hour, median(value) AS middle FROM p GROUP BY ALL HAVING count(*) >= 3)
SELECT device_sensor_id, code, sensor_type, count(*) AS hours, avg(value - middle) AS mean_offset,
  regr_slope(value - middle, (epoch(hour) - epoch(TIMESTAMP '2026-03-01 00:00:00')) / 86400.0) AS drift_per_day
FROM p JOIN m USING (plant_id, sensor_type, hour) GROUP BY ALL HAVING count(*) >= 24
"""
