"""Push and poll readings side by side: one clean history, and whether polling is still needed.

Payloads compare without regard to the case of letters. Both jobs work through a device's day
or hour at a time and take what came before from a small table with one row for each, so no
task holds the history of a device.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timeutil import floor_hour, minus, ts_lit


def unify_feeds(feed_readings: DataFrame) -> DataFrame:
    """Every measurement once: no push that was delivered again, no poll of an unchanged value.

    A poll is left out if the row before it (by time, pushes first) holds its payload,
    whether or not that row stays. Readings without a time are left out; those without a feed count as polled.
    """
    pushed = F.coalesce(F.col("feed") == "push", F.lit(False))
    rows = feed_readings.where("ts IS NOT NULL").withColumns(
        {"_payload": F.struct(F.lower("encoded_data")), "_polled": ~pushed, "_day": F.to_date("ts")})
    place = ["ts", "_polled", "reading_id"]
    days = (rows.groupBy("device_id", "_day").agg(F.max_by("_payload", F.struct(*place)).alias("_last"))
            .withColumn("_yesterday", F.lag("_last").over(Window.partitionBy("device_id").orderBy("_day"))).drop("_last"))
    day = Window.partitionBy("device_id", "_day")
    same = Window.partitionBy("device_id", "_day", "ts", "_polled", "_payload").orderBy("reading_id")
    marked = (rows.withColumn("_before", F.lag("_payload").over(day.orderBy(*place)))
              .withColumn("_delivery", F.row_number().over(same)))
    known = marked.join(days.withColumnsRenamed({"device_id": "_device", "_day": "_date"}),
                        F.col("device_id").eqNullSafe(F.col("_device")) & (F.col("_day") == F.col("_date")))
    changed = ~F.coalesce("_before", "_yesterday").eqNullSafe(F.col("_payload"))
    return known.where(F.when(F.col("_polled"), changed).otherwise(F.col("_delivery") == 1)).select(*feed_readings.columns)


def polling_cutover(feed_readings: DataFrame, devices: DataFrame, as_of, window: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    """Per device polled in the ``window`` up to ``as_of``: how many polled readings push had not delivered.

    A polled reading is covered if the device's newest push at or before its time holds the same
    payload; of several pushes at that time one is enough. ``ready`` devices need no polling.
    """
    start = ts_lit(minus(as_of, window))
    rows = (feed_readings.where(F.col("ts") <= ts_lit(as_of))
            .select("reading_id", "device_id", "ts", F.lower("encoded_data").alias("payload"), "feed"))
    polled = rows.where((F.col("feed") == "poll") & (F.col("ts") >= start)).drop("feed")
    pushed = rows.where("feed = 'push'").select("device_id", F.col("ts").alias("pushed_at"), "payload")
    # Of older pushes only the newest of each device can cover anything.
    older = pushed.where(F.col("pushed_at") < start)
    newest = older.groupBy("device_id").agg(F.max("pushed_at").alias("pushed_at"))
    pushed = pushed.where(F.col("pushed_at") >= start).unionByName(older.join(newest, ["device_id", "pushed_at"], "left_semi")).distinct()

    events = polled.unionByName(pushed.select("device_id", F.col("pushed_at").alias("ts"), "pushed_at"), allowMissingColumns=True)
    events = events.withColumn("hour", floor_hour(F.col("ts")))
    earlier = Window.partitionBy("device_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (events.groupBy("device_id", "hour").agg(F.max("pushed_at").alias("last"))
             .select("device_id", "hour", F.max("last").over(earlier).alias("before")))
    so_far = F.max("pushed_at").over(Window.partitionBy("device_id", "hour").orderBy("ts"))
    asked = (events.withColumn("pushed_at", so_far).where("reading_id IS NOT NULL").join(hours, ["device_id", "hour"])
             .select("device_id", "payload", F.coalesce("pushed_at", "before").alias("pushed_at")))
    judged = asked.join(pushed.withColumn("covered", F.lit(True)), ["device_id", "pushed_at", "payload"], "left")
    missed = F.count_if(F.col("covered").isNull())
    last = pushed.groupBy("device_id").agg(F.max("pushed_at").alias("last_push"))
    return (judged.groupBy("device_id").agg(F.count("*").alias("polled"), missed.alias("missed"))
            .join(devices.select("device_id", "code"), "device_id").join(last, "device_id", "left")
            .select("device_id", "code", "polled", "missed", "last_push", (F.col("missed") == 0).alias("ready")))


UNIFY_FEEDS_SQL = """
WITH placed AS (
  SELECT *, lower(encoded_data) AS payload, coalesce(feed = 'push', false) AS pushed FROM feed_readings WHERE ts IS NOT NULL),
marked AS (
  SELECT *, lag(payload) OVER (PARTITION BY device_id ORDER BY ts, NOT pushed, reading_id) AS before,
    row_number() OVER (PARTITION BY device_id, ts, payload, pushed ORDER BY reading_id) AS delivery FROM placed)
SELECT reading_id, device_id, ts, encoded_data, feed FROM marked
WHERE CASE WHEN pushed THEN delivery = 1 ELSE before IS DISTINCT FROM payload END
"""

POLLING_CUTOVER_SQL = """
WITH pushed AS (
  SELECT device_id, ts, lower(encoded_data) AS payload FROM feed_readings WHERE feed = 'push' AND ts <= TIMESTAMP '2026-03-01 00:00:00'),
polled AS (
  SELECT reading_id, device_id, ts, lower(encoded_data) AS payload FROM feed_readings
  WHERE feed = 'poll' AND ts BETWEEN TIMESTAMP '2026-02-27 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00'),
newest AS (
  SELECT p.reading_id, p.device_id, p.payload, max(q.ts) AS ts
  FROM polled p LEFT JOIN pushed q ON q.device_id = p.device_id AND q.ts <= p.ts GROUP BY ALL),
judged AS (
  SELECT n.*, EXISTS (SELECT 1 FROM pushed q WHERE q.device_id = n.device_id AND q.ts = n.ts AND q.payload = n.payload) AS covered FROM newest n)
SELECT d.device_id, d.code, count(*) AS polled, count(*) FILTER (WHERE NOT covered) AS missed,
  (SELECT max(ts) FROM pushed q WHERE q.device_id = d.device_id) AS last_push, bool_and(covered) AS ready
FROM judged j JOIN devices d ON d.device_id = j.device_id GROUP BY d.device_id, d.code
"""
