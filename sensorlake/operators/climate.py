"""The climate in the crop house at the time of each crop reading.

An as-of join: both kinds of readings are put in order of time, hour by hour, and the
newest climate reading is carried forward. What an hour starts with comes from a small table of
the newest climate reading of each hour, so no task holds the history of a device or house.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.hexcodec import decode_wide_columns
from sensorlake.functions.timeutil import floor_hour, micros

CROPS = ("CZ", "MZ", "SZ")
AMBIENT = "GZ"
CLIMATE = ["temperature", "humidity", "light"]
HOUSE = "house"


def served_places(devices: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``device_id, code, place`` of ambient devices and of the crop devices that they serve.

    A place is a zone with ambient devices of its own, or the whole house for all other crop
    devices; ambient devices in zones without a plant stand for the house.
    """
    zone = F.concat(F.lit("zone "), F.col("zone_id")).alias("place")
    ambient = devices.where(F.col("code").startswith(AMBIENT))
    shared = ambient.join(zones.where("plant_id IS NULL").select("zone_id"), "zone_id", "left_semi")
    measuring = ambient.select("device_id", "code", zone).unionByName(shared.select("device_id", "code", F.lit(HOUSE).alias("place")))
    own = ambient.select("zone_id", zone).distinct()
    crops = devices.where(F.substring("code", 1, 2).isin(*CROPS)).join(own, "zone_id", "left")
    return measuring, crops.select("device_id", "code", F.coalesce("place", F.lit(HOUSE)).alias("place"))


def ambient_at_reading(readings: DataFrame, devices: DataFrame, zones: DataFrame) -> DataFrame:
    """Every crop reading that has a time, with the newest climate reading at or before it.

    Climate readings that can't be decoded are passed over; ties go to the greater ``reading_id``. However
    old a climate reading is, it counts; ``age_s`` tells its age in seconds.
    """
    measuring, crops = served_places(devices, zones)
    timed = readings.where("ts IS NOT NULL").select("reading_id", "device_id", "ts", "encoded_data")
    decoded = [c for c in decode_wide_columns(F.lit(AMBIENT), F.col("encoded_data"))]
    climate = (timed.join(measuring, "device_id").select("place", "ts", "reading_id", *decoded)
               .where(F.coalesce(*CLIMATE).isNotNull())
               .select("place", "ts", "reading_id", F.lit(None).cast("string").alias("code"), F.struct("ts", "reading_id", *CLIMATE).alias("air")))
    asked = timed.join(crops, "device_id").select("place", "ts", "reading_id", "code")
    events = climate.unionByName(asked, allowMissingColumns=True).withColumn("hour", floor_hour(F.col("ts")))

    hours = Window.partitionBy("place").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("place", "hour").agg(F.max("air").alias("newest"))
               .select("place", "hour", F.last("newest", ignorenulls=True).over(hours).alias("before")))
    # At one time, climate readings come before crop readings.
    so_far = Window.partitionBy("place", "hour").orderBy("ts", F.col("code").isNotNull(), "reading_id").rowsBetween(Window.unboundedPreceding, 0)
    found = (events.withColumn("air", F.last("air", ignorenulls=True).over(so_far)).where("code IS NOT NULL")
             .join(carried, ["place", "hour"]).withColumn("air", F.coalesce("air", "before")))
    return found.select("reading_id", "code", "ts", F.col("air.reading_id").alias("ambient_id"),
                        ((micros(F.col("ts")) - micros(F.col("air.ts"))) / 1e6).alias("age_s"), *[f"air.{c}" for c in CLIMATE])


AMBIENT_AT_READING_SQL = """
WITH word AS (
  SELECT r.reading_id, r.device_id, r.ts, k, substr(r.encoded_data, 4 * k - 3, 4) AS piece
  FROM readings r, range(1, 4) AS t(k) WHERE r.ts IS NOT NULL),
air AS (
  SELECT w.reading_id, w.ts, d.zone_id, d.device_id,
    max(CASE WHEN k = 1 AND regexp_full_match(piece, '[0-9A-Fa-f]{4}') THEN ('0x' || piece)::INTEGER / 10.0 END) AS temperature,
    max(CASE WHEN k = 2 AND regexp_full_match(piece, '[0-9A-Fa-f]{4}') THEN ('0x' || piece)::INTEGER / 10.0 END) AS humidity,
    max(CASE WHEN k = 3 AND regexp_full_match(piece, '[0-9A-Fa-f]{4}') THEN ('0x' || piece)::INTEGER * 1.0 END) AS light
  FROM word w JOIN devices d ON d.device_id = w.device_id AND d.code LIKE 'GZ%' GROUP BY ALL),
placed AS (
  SELECT 'zone ' || zone_id AS place, * FROM air
  UNION ALL
  SELECT 'house', a.* FROM air a WHERE zone_id IN (SELECT zone_id FROM zones WHERE plant_id IS NULL)),
newest AS (
  SELECT place, ts, max(reading_id) AS reading_id FROM placed
  WHERE coalesce(temperature, humidity, light) IS NOT NULL GROUP BY place, ts),
climate AS (SELECT p.* FROM placed p JOIN newest n ON n.place = p.place AND n.reading_id = p.reading_id),
crop AS (
  SELECT r.reading_id, d.code, r.ts, CASE WHEN d.zone_id IN (SELECT zone_id FROM devices WHERE code LIKE 'GZ%')
    THEN 'zone ' || d.zone_id ELSE 'house' END AS place
  FROM readings r JOIN devices d ON d.device_id = r.device_id
  WHERE r.ts IS NOT NULL AND left(d.code, 2) IN ('CZ', 'MZ', 'SZ'))
SELECT c.reading_id, c.code, c.ts, a.reading_id AS ambient_id,
  (epoch_us(c.ts) - epoch_us(a.ts)) / 1e6 AS age_s, a.temperature, a.humidity, a.light
FROM crop c ASOF LEFT JOIN climate a ON c.place = a.place AND c.ts >= a.ts
"""
