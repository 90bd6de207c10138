"""Silence and faults: devices that stopped reporting, polls that fail, probes that need service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.hexcodec import word
from sensorlake.functions.timeutil import as_timestamp, micros, minus, ts_lit
from sensorlake.operators.common import partitions_for, since
from sensorlake.operators.decode import with_layout
from sensorlake.operators.poll import POLL_KEY, first_usable_attempts

SECOND = 1_000_000
TOGETHER = 200_000  # readings whose values are sorted in one task, about


def device_gaps(readings: DataFrame, devices: DataFrame, as_of, multiple: float = 3) -> DataFrame:
    """Silent intervals longer than ``multiple`` times a device's median interval.

    The time from the last reading to ``as_of`` is judged too, with a null
    ``gap_end``, but has no part in the median. Intervals are taken within each
    device's days, then between the days' ends, so a busy device's history is
    never sorted in one task. Devices with fewer than two distinct times give no rows.
    """
    seen = readings.where(F.col("ts") <= ts_lit(as_of)).select("device_id", "ts", F.to_date("ts").alias("day"))
    within = seen.select("device_id", F.lag("ts").over(Window.partitionBy("device_id", "day").orderBy("ts")).alias("gap_start"),
                         F.col("ts").alias("gap_end"))
    days = seen.groupBy("device_id", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    after = F.lead("first").over(Window.partitionBy("device_id").orderBy("day"))
    between = days.select("device_id", F.col("last").alias("gap_start"), after.alias("gap_end"))
    length = micros(F.coalesce("gap_end", ts_lit(as_of))) - micros(F.col("gap_start"))
    gaps = (within.where("gap_start < gap_end").unionByName(between)
            .withColumn("length", length))
    usual = (gaps.where("gap_end IS NOT NULL").groupBy("device_id", "length").agg(F.count("*").alias("n"))
             .groupBy("device_id").agg(F.percentile("length", 0.5, F.col("n")).alias("usual")))
    return (gaps.join(usual, "device_id").where(F.col("length") > multiple * F.col("usual"))
            .join(devices.select("device_id", "code"), "device_id")
            .select("device_id", "gap_start", "code", "gap_end", (F.col("length") / SECOND).alias("gap_s"),
                    (F.col("usual") / SECOND).alias("usual_s")))


def poll_outages(poll_responses: DataFrame, devices: DataFrame) -> DataFrame:
    """Per application and device, each unbroken stretch of runs that stored nothing.

    A failed run belongs with the next success, whose fetch time is
    ``recovered_at``; runs that didn't poll the device are skipped.
    """
    known = devices.select(F.col("code").alias("device_code"))
    stored = (first_usable_attempts(poll_responses).where(F.col("data").isNotNull()).join(known, "device_code", "left_semi")
              .select(*POLL_KEY, F.col("fetched_at").alias("stored_at")))
    runs = poll_responses.groupBy(*POLL_KEY).agg(F.min("fetched_at").alias("tried_at")).join(stored, POLL_KEY, "left")
    earlier = Window.partitionBy("app_name", "device_code").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    failed = F.col("stored_at").isNull()
    return (runs.withColumn("stretch", F.count("stored_at").over(earlier))
            .groupBy("app_name", "device_code", "stretch")
            .agg(F.min(F.when(failed, F.col("run_id"))).alias("first_run_id"),
                 F.max(F.when(failed, F.col("run_id"))).alias("last_run_id"),
                 F.count_if(failed).alias("failed_runs"), F.min(F.when(failed, F.col("tried_at"))).alias("started_at"),
                 F.max("stored_at").alias("recovered_at"))
            .where("failed_runs > 0").drop("stretch"))


def probe_health(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame, sensors: DataFrame, as_of,
                 lookback: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per installed sensor: unreadable readings, the last good one, longest time on one value.

    Runs of equal values are found within each sensor's days; then each day's
    first and last runs are joined across midnight. Unreadable readings neither
    end nor lengthen a run. Silent devices' sensors have zero readings and null times.
    """
    recent = since(readings, minus(as_of, lookback)).where(F.col("ts") <= ts_lit(as_timestamp(as_of)))
    raw = word(F.col("encoded_data"), F.col("sensor_order"))
    values = (with_layout(recent.select("reading_id", "device_id", "ts", "encoded_data"), devices, device_sensors, sensors)
              .select("device_sensor_id", "reading_id", "ts", raw.alias("raw")))
    counts = values.groupBy("device_sensor_id").agg(
        F.count("*").alias("readings"), F.count_if(F.col("raw").isNull()).alias("bad"),
        F.max(F.when(F.col("raw").isNotNull(), F.col("ts"))).alias("last_good"))

    by_day = Window.partitionBy("device_sensor_id", "day").orderBy("at", "reading_id")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    good = (values.where(F.col("raw").isNotNull())
            .select("device_sensor_id", F.to_date("ts").alias("day"), micros(F.col("ts")).alias("at"), "reading_id", "raw")
            .repartition(partitions_for(recent, TOGETHER), "device_sensor_id", "day"))
    starts = good.withColumn("starts", F.coalesce(F.col("raw") != F.lag("raw").over(by_day), F.lit(False)))
    # A day's first run has number 0 and no start of its own. All is read off the sorted readings, which aren't grouped by run.
    runs = starts.select("device_sensor_id", "day", "at", "raw", F.count_if("starts").over(so_far).alias("run"),
                         F.max(F.when(F.col("starts"), F.col("at"))).over(so_far).alias("since"))
    in_first = F.col("run") == 0
    days = runs.groupBy("device_sensor_id", "day").agg(
        F.max(F.col("at") - F.col("since")).alias("longest"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.max(F.when(in_first, F.col("raw"))).alias("first_raw"), F.max(F.when(in_first, F.col("at"))).alias("first_until"),
        F.max("run").alias("run"), F.max_by("raw", "run").alias("last_raw"), F.max("since").alias("last_since"))
    first_run = F.struct(F.lit(0).cast("bigint").alias("run"), F.col("first_raw").alias("raw"), F.col("first").alias("since"),
                         F.col("first_until").alias("until"))
    last_run = F.struct("run", F.col("last_raw").alias("raw"), F.col("last_since").alias("since"), F.col("last").alias("until"))
    days = days.select("device_sensor_id", "day", F.greatest("longest", F.col("first_until") - F.col("first")).alias("longest"),
                       F.when(F.col("run") > 0, F.array(first_run, last_run)).otherwise(F.array(first_run)).alias("ends"))
    across = Window.partitionBy("device_sensor_id").orderBy("day", "run")
    ends = days.select("device_sensor_id", "day", "longest", F.inline("ends"))
    joins = (F.col("raw") == F.lag("raw").over(across)) & (F.col("day") != F.lag("day").over(across))
    stuck = (ends.withColumn("new", (~F.coalesce(joins, F.lit(False))).cast("int"))
             .withColumn("chain", F.sum("new").over(across))
             .groupBy("device_sensor_id", "chain")
             .agg(F.greatest(F.max("longest"), F.max("until") - F.min("since")).alias("longest"))
             .groupBy("device_sensor_id").agg((F.max("longest") / SECOND).alias("stuck_s")))
    return (device_sensors.select("device_sensor_id", "device_id", "sensor_id", "sensor_order")
            .join(devices.select("device_id", "code"), "device_id").join(sensors.select("sensor_id", "sensor_type"), "sensor_id")
            .join(counts, "device_sensor_id", "left").join(stuck, "device_sensor_id", "left")
            .select("device_sensor_id", "code", "sensor_order", "sensor_type", F.coalesce("readings", F.lit(0)).alias("readings"),
                    F.coalesce("bad", F.lit(0)).alias("bad"), "last_good", "stuck_s"))


def poll_push_overlap(feed_readings: DataFrame, tolerance: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per date, the readings of each feed and those that the other feed has too.

    A match has the same device and payload and a time at most ``tolerance``
    away. Time is cut into slots as long as the tolerance: a match then lies in
    the same slot or a neighbour, of which only each feed's first and last time
    matter. So no pairs are formed, however often a payload repeats. Readings
    without a time or from other feeds are ignored.
    """
    width = tolerance // dt.timedelta(microseconds=1)
    rows = (feed_readings.where("feed IN ('push', 'poll') AND ts IS NOT NULL")
            .select("device_id", "encoded_data", "feed", F.to_date("ts").alias("day"), micros(F.col("ts")).alias("at"))
            .withColumn("slot", F.floor(F.col("at") / width)))
    key = ["device_id", "encoded_data", "feed", "slot"]
    slots = rows.groupBy(*key).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    near = (slots.select("device_id", "encoded_data", F.when(F.col("feed") == "push", "poll").otherwise("push").alias("feed"),
                         "slot", "first", "last", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("step"))
            .groupBy("device_id", "encoded_data", "feed", (F.col("slot") + F.col("step")).alias("slot"))
            .agg(F.max(F.when(F.col("step") == 1, F.col("last"))).alias("before"), F.max(F.col("step") == 0).alias("same"),
                 F.min(F.when(F.col("step") == -1, F.col("first"))).alias("after")))
    matched = F.coalesce(F.col("same"), F.lit(False)) | F.coalesce(F.col("at") - F.col("before") <= width, F.lit(False)) | F.coalesce(
        F.col("after") - F.col("at") <= width, F.lit(False))
    of = {feed: F.col("feed") == feed for feed in ("push", "poll")}
    return (rows.join(near, key, "left").withColumn("matched", matched).groupBy("day")
            .agg(*(F.count_if(own).alias(f"{feed}_readings") for feed, own in of.items()),
                 *(F.count_if(own & F.col("matched")).alias(f"{feed}_matched") for feed, own in of.items())))


DEVICE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT device_id, ts FROM readings WHERE ts <= TIMESTAMP '2026-03-01 00:00:00'),
g AS (SELECT device_id, ts AS gap_start, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS gap_end FROM t),
l AS (SELECT *, epoch_us(coalesce(gap_end, TIMESTAMP '2026-03-01 00:00:00')) - epoch_us(gap_start) AS us FROM g),
u AS (SELECT device_id, quantile_cont(us::DOUBLE, 0.5) AS usual FROM l WHERE gap_end IS NOT NULL GROUP BY device_id)
SELECT device_id, gap_start, code, gap_end, us / 1e6 AS gap_s, usual / 1e6 AS usual_s
FROM l JOIN u USING (device_id) JOIN devices USING (device_id) WHERE us > 3 * usual
"""

PROBE_HEALTH_SQL = """
WITH v AS (
  SELECT ds.device_sensor_id, r.reading_id, r.ts,
    CASE WHEN ds.sensor_order >= 1
          AND regexp_full_match(substr(r.encoded_data, 4 * ds.sensor_order - 3, 4), '[0-9A-Fa-f]{4}')
         THEN upper(substr(r.encoded_data, 4 * ds.sensor_order - 3, 4)) END AS raw
  FROM readings r JOIN device_sensors ds USING (device_id)
  WHERE r.ts BETWEEN TIMESTAMP '2026-02-22 00:00:00' AND TIMESTAMP '2026-03-01 00:00:00'),
c AS (SELECT device_sensor_id, count(*) AS readings, count(*) - count(raw) AS bad,
        max(ts) FILTER (raw IS NOT NULL) AS last_good FROM v GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY device_sensor_id ORDER BY ts, reading_id)
        - row_number() OVER (PARTITION BY device_sensor_id, raw ORDER BY ts, reading_id) AS run
      FROM v WHERE raw IS NOT NULL),
s AS (SELECT device_sensor_id, max(us) / 1e6 AS stuck_s FROM (
        SELECT device_sensor_id, epoch_us(max(ts)) - epoch_us(min(ts)) AS us FROM o
        GROUP BY device_sensor_id, raw, run) GROUP BY ALL)
SELECT device_sensor_id, code, sensor_order, sensor_type, coalesce(readings, 0) AS readings,
  coalesce(bad, 0) AS bad, last_good, stuck_s
FROM device_sensors JOIN devices USING (device_id) JOIN sensors USING (sensor_id)
LEFT JOIN c USING (device_sensor_id) LEFT JOIN s USING (device_sensor_id)
"""

POLL_PUSH_OVERLAP_SQL = """
WITH f AS (SELECT * FROM feed_readings WHERE feed IN ('push', 'poll') AND ts IS NOT NULL),
m AS (SELECT f.*, EXISTS (
        SELECT 1 FROM f o WHERE o.device_id = f.device_id AND o.encoded_data = f.encoded_data AND o.feed <> f.feed
          AND o.ts BETWEEN f.ts - INTERVAL 5 MINUTE AND f.ts + INTERVAL 5 MINUTE) AS matched FROM f)
SELECT ts::DATE AS day, count(*) FILTER (feed = 'push') AS push_readings, count(*) FILTER (feed = 'poll') AS poll_readings,
  count(*) FILTER (feed = 'push' AND matched) AS push_matched, count(*) FILTER (feed = 'poll' AND matched) AS poll_matched
FROM m GROUP BY ALL
"""
