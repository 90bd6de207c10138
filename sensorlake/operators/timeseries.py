"""Read queries over the readings fact table.

Each query reduces the readings first (time filter, per-device top-1 or a
partial aggregate) and joins the small catalog tables afterwards, so the
shuffle carries reduced rows and the joins see few of them. ``as_of`` replaces
the clock: operators never read the current time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.hexcodec import decode_wide_columns, word
from sensorlake.functions.timeutil import floor_hours, minus, ts_lit
from sensorlake.operators.common import devices_with_code, newest_first, readings_of, since, top1
from sensorlake.operators.decode import with_layout

DAY = dt.timedelta(days=1)
HOUR = dt.timedelta(hours=1)


def newest_per_device(readings: DataFrame) -> DataFrame:
    """Each device's newest reading (greatest ts, nulls last, then greatest id)."""
    cols = readings.select("reading_id", "device_id", "ts", "encoded_data")
    return top1(cols.where(F.col("device_id").isNotNull()), newest_first("device_id"))


def latest_readings(readings: DataFrame, devices: DataFrame, zones: DataFrame) -> DataFrame:
    """Newest reading of every device with a known zone; silent devices are absent."""
    newest = newest_per_device(readings)
    return (newest.join(devices.select("device_id", "zone_id", "code"), "device_id")
            .join(zones.select("zone_id", "zone_code"), "zone_id")
            .select("code", "reading_id", "zone_code", "encoded_data", "ts")
            .orderBy("code"))


def latest_decoded(readings: DataFrame, devices: DataFrame, zones: DataFrame) -> DataFrame:
    """Current physical values of every device: its newest reading, decoded."""
    latest = latest_readings(readings, devices, zones)
    return latest.select("code", "zone_code", "reading_id", "ts", "encoded_data",
                         *decode_wide_columns(F.col("code"), F.col("encoded_data"))).orderBy("code")


def current_values(readings: DataFrame, new: DataFrame, devices: DataFrame) -> DataFrame:
    """Every reporting device's newest reading, decoded, and how many readings it has.

    ``new`` holds the readings just stored with their ``feed``; ``pushed`` and
    ``polled`` count them.
    """
    totals = readings.groupBy("device_id").agg(F.count("*").alias("total"))
    added = new.groupBy("device_id").agg(F.count_if(F.col("feed") == "push").alias("pushed"),
                                         F.count_if(F.col("feed") == "poll").alias("polled"))
    return (newest_per_device(readings).join(totals, "device_id").join(added, "device_id", "left")
            .join(devices.select("device_id", "code"), "device_id")
            .select("device_id", "code", F.coalesce("pushed", F.lit(0)).alias("pushed"), F.coalesce("polled", F.lit(0)).alias("polled"),
                    "total", "ts", "encoded_data", *decode_wide_columns(F.col("code"), F.col("encoded_data"))))


def latest_for_device(readings: DataFrame, devices: DataFrame, code: str) -> DataFrame:
    """Newest reading of one device; empty for unknown and silent devices alike."""
    device = devices_with_code(devices, code).select("device_id")
    return (readings_of(readings, devices, code).join(device, "device_id")
            .orderBy(F.col("ts").desc_nulls_last(), F.col("reading_id").desc())
            .limit(1)
            .select("encoded_data", "ts"))


def device_history(readings: DataFrame, devices: DataFrame, as_of, code: str | None = None,
                   lookback: dt.timedelta = DAY) -> DataFrame:
    """Raw readings with ``ts >= as_of - lookback``, newest first."""
    recent = since(readings_of(readings, devices, code), minus(as_of, lookback))
    return (recent.join(devices_with_code(devices, code).select("device_id", "code"), "device_id")
            .select("reading_id", "code", "encoded_data", "ts")
            .orderBy(F.col("ts").desc(), F.col("reading_id").desc()))


def sample_4h(readings: DataFrame, devices: DataFrame, as_of, code: str | None = None,
              lookback: dt.timedelta = DAY, step_hours: int = 4) -> DataFrame:
    """Newest reading per device and ``step_hours`` bucket from midnight of the last day."""
    recent = since(readings_of(readings, devices, code), minus(as_of, lookback)).select(
        "reading_id", "device_id", "ts", "encoded_data")
    bucketed = recent.withColumn("bucket_start", floor_hours(F.col("ts"), step_hours))
    newest = top1(bucketed, newest_first("device_id", "bucket_start"))
    return (newest.join(devices_with_code(devices, code).select("device_id", "code"), "device_id")
            .select("code", "bucket_start", "reading_id", "encoded_data", "ts")
            .orderBy(F.col("ts").desc(), F.col("reading_id").desc()))


def recent_readings(readings: DataFrame, devices: DataFrame, as_of, k: int = 10,
                    lookback: dt.timedelta = HOUR) -> DataFrame:
    """The ``k`` newest readings of known devices in the last hour, fleet-wide."""
    recent = since(readings, minus(as_of, lookback))
    return (recent.join(devices.select("device_id", "code"), "device_id")
            .orderBy(F.col("ts").desc(), F.col("reading_id").desc())
            .limit(k)
            .select("reading_id", "code", "encoded_data", "ts"))


def reading_counts(readings: DataFrame, as_of) -> DataFrame:
    """Total rows and rows in the trailing 5 minutes, hour and day, in one scan."""
    def after(delta):
        return F.count_if(F.col("ts") >= ts_lit(minus(as_of, delta)))
    return readings.agg(F.count(F.lit(1)).alias("total"),
                        after(dt.timedelta(minutes=5)).alias("last_5m"),
                        after(HOUR).alias("last_1h"),
                        after(DAY).alias("last_24h"))


def device_activity(devices: DataFrame, readings: DataFrame, as_of) -> DataFrame:
    """Recent counts and last-seen time for every device, silent ones included.

    Readings are aggregated per device before the join (partial aggregation on
    the map side), so the join sees one row per device.
    """
    per_device = readings.groupBy("device_id").agg(
        F.count_if(F.col("ts") >= ts_lit(minus(as_of, HOUR))).alias("last_1h"),
        F.count_if(F.col("ts") >= ts_lit(minus(as_of, DAY))).alias("last_24h"),
        F.max("ts").alias("latest"))
    return (devices.select("device_id", "code").join(per_device, "device_id", "left")
            .select(F.col("code").alias("device"),
                    F.coalesce("last_1h", F.lit(0)).cast("bigint").alias("last_1h"),
                    F.coalesce("last_24h", F.lit(0)).cast("bigint").alias("last_24h"),
                    "latest")
            .orderBy("device"))


def daily_average_raw(readings: DataFrame, devices: DataFrame, as_of, code: str | None = None,
                      days: int = 7) -> DataFrame:
    """Per device and date: mean of all-digit payloads read as integers, first sample time.

    Only payloads of 1 to 28 ASCII digits are averaged (exactly, as decimals);
    hex payloads such as ``01E2`` would otherwise be read as numbers in
    exponent notation.
    """
    recent = since(readings_of(readings, devices, code), minus(as_of, dt.timedelta(days=days)))
    digits = F.col("encoded_data").rlike(r"\A[0-9]{1,28}\z")
    number = F.when(digits, F.col("encoded_data").cast("decimal(28,0)"))
    per_day = (recent.groupBy("device_id", F.to_date("ts").alias("day"))
               .agg((F.sum(number).cast("double") / F.count(number)).alias("avg_encoded"),
                    F.min("ts").alias("sample_time")))
    return (per_day.join(devices_with_code(devices, code).select("device_id", "code"), "device_id")
            .select("code", "day", "avg_encoded", "sample_time")
            .orderBy(F.col("day").desc(), "code"))


def decoded_history(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame,
                    sensors: DataFrame, as_of,
                    lookback: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Decoded measurements of the trailing window, one row per reading and sensor."""
    recent = since(readings, minus(as_of, lookback)).select(
        "reading_id", "device_id", "ts", "encoded_data")
    value = F.try_divide(word(F.col("encoded_data"), F.col("sensor_order")).cast("double"),
                         F.col("divisor"))
    return (with_layout(recent, devices, device_sensors, sensors)
            .select("reading_id", "device_sensor_id", "code", "ts", "sensor_order",
                    "sensor_type", value.alias("value")))


def daily_average_decoded(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame,
                          sensors: DataFrame, as_of, code: str | None = None,
                          days: int = 7) -> DataFrame:
    """Daily mean of each decoded sensor value per device over the trailing days."""
    history = decoded_history(readings_of(readings, devices, code),
                              devices_with_code(devices, code), device_sensors,
                              sensors, as_of, dt.timedelta(days=days))
    return (history.groupBy("code", F.to_date("ts").alias("day"), "device_sensor_id",
                            "sensor_order", "sensor_type")
            .agg(F.avg("value").alias("avg_value"), F.count("value").alias("n"),
                 F.min("ts").alias("sample_time"))
            .select("code", "day", "device_sensor_id", "sensor_order", "sensor_type",
                    "avg_value", "n", "sample_time")
            .orderBy(F.col("day").desc(), "code", "sensor_order"))



def silent_devices(devices: DataFrame, readings: DataFrame, as_of,
                   window: dt.timedelta = DAY) -> DataFrame:
    """Devices with no reading in the trailing window, with when they were last seen.

    ``last_seen`` is the device's greatest reading time (null when it never
    reported); ``silent_for`` is ``as_of - last_seen``. Ordered by code.
    """
    activity = device_activity(devices, readings, as_of)
    since_window = ts_lit(minus(as_of, window))
    return (activity.where(F.col("latest").isNull() | (F.col("latest") < since_window))
            .select("device", F.col("latest").alias("last_seen"),
                    (ts_lit(as_of) - F.col("latest")).alias("silent_for"))
            .orderBy("device"))


# Oracles over the tables as views, with as_of 2026-03-01 00:00:00.

LATEST_READINGS_SQL = """
SELECT d.code, r.reading_id, z.zone_code, r.encoded_data, r.ts
FROM (SELECT *, row_number() OVER (PARTITION BY device_id
                                   ORDER BY ts DESC NULLS LAST, reading_id DESC) AS rn
      FROM readings) r
JOIN devices d ON d.device_id = r.device_id
JOIN zones z ON z.zone_id = d.zone_id
WHERE r.rn = 1
"""


def _word_sql(k: str) -> str:
    text = f"substr(encoded_data, 4 * ({k}) - 3, 4)"
    return (f"CASE WHEN ({k}) >= 1 AND regexp_full_match({text}, '[0-9A-Fa-f]{{4}}') "
            f"THEN ('0x' || {text})::INTEGER END")


LATEST_DECODED_SQL = f"""
WITH l AS ({LATEST_READINGS_SQL}),
w AS (SELECT *, {_word_sql('1')} AS w1, {_word_sql('2')} AS w2, {_word_sql('3')} AS w3,
             {_word_sql('4')} AS w4 FROM l)
SELECT code, zone_code, reading_id, ts, encoded_data,
  CASE WHEN code LIKE 'CZ%' OR code LIKE 'MZ%' OR code LIKE 'SZ%' THEN w1 / 100.0 END AS ph,
  CASE WHEN code LIKE 'CZ%' THEN w2 / 10.0 END AS moisture,
  CASE WHEN code LIKE 'CZ%' THEN w3 / 100.0
       WHEN code LIKE 'MZ%' OR code LIKE 'SZ%' THEN w2 / 100.0 END AS ec,
  CASE WHEN code LIKE 'CZ%' THEN w4 / 10.0
       WHEN code LIKE 'MZ%' OR code LIKE 'SZ%' THEN w3 / 10.0
       WHEN code LIKE 'GZ%' THEN w1 / 10.0 END AS temperature,
  CASE WHEN code LIKE 'GZ%' THEN w2 / 10.0 END AS humidity,
  CASE WHEN code LIKE 'GZ%' THEN w3 * 1.0 END AS light
FROM w
"""

LATEST_FOR_DEVICE_SQL = """
SELECT r.encoded_data, r.ts FROM readings r JOIN devices d ON d.device_id = r.device_id
WHERE d.code = 'CZ101' ORDER BY r.ts DESC NULLS LAST, r.reading_id DESC LIMIT 1
"""

DEVICE_HISTORY_SQL = """
SELECT r.reading_id, d.code, r.encoded_data, r.ts FROM readings r
JOIN devices d ON d.device_id = r.device_id
WHERE r.ts >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 24 HOUR
"""

SAMPLE_4H_SQL = """
SELECT code, bucket_start, reading_id, encoded_data, ts FROM (
  SELECT d.code, date_trunc('day', r.ts) + INTERVAL 4 HOUR * (hour(r.ts) // 4) AS bucket_start,
         r.reading_id, r.encoded_data, r.ts,
         row_number() OVER (PARTITION BY r.device_id, date_trunc('day', r.ts) + INTERVAL 4 HOUR * (hour(r.ts) // 4)
                            ORDER BY r.ts DESC, r.reading_id DESC) AS rn
  FROM readings r JOIN devices d ON d.device_id = r.device_id
  WHERE r.ts >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 24 HOUR) WHERE rn = 1
"""

RECENT_READINGS_SQL = """
SELECT r.reading_id, d.code, r.encoded_data, r.ts FROM readings r
JOIN devices d ON d.device_id = r.device_id
WHERE r.ts >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 1 HOUR
ORDER BY r.ts DESC, r.reading_id DESC LIMIT 10
"""

READING_COUNTS_SQL = """
SELECT count(*)::BIGINT AS total,
  count_if(ts >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 5 MINUTE)::BIGINT AS last_5m,
  count_if(ts >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 1 HOUR)::BIGINT AS last_1h,
  count_if(ts >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 24 HOUR)::BIGINT AS last_24h
FROM readings
"""

DEVICE_ACTIVITY_SQL = """
SELECT d.code AS device,
  (SELECT count(*) FROM readings r WHERE r.device_id = d.device_id
     AND r.ts >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 1 HOUR)::BIGINT AS last_1h,
  (SELECT count(*) FROM readings r WHERE r.device_id = d.device_id
     AND r.ts >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 24 HOUR)::BIGINT AS last_24h,
  (SELECT max(ts) FROM readings r WHERE r.device_id = d.device_id) AS latest
FROM devices d
"""

DAILY_AVERAGE_RAW_SQL = """
SELECT d.code, r.ts::DATE AS day,
  avg(CASE WHEN regexp_full_match(r.encoded_data, '[0-9]{1,28}')
           THEN r.encoded_data::DECIMAL(38,0) END)::DOUBLE AS avg_encoded,
  min(r.ts) AS sample_time
FROM readings r JOIN devices d ON d.device_id = r.device_id
WHERE r.ts >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 7 DAY
GROUP BY d.code, r.ts::DATE
"""

DECODED_HISTORY_SQL = f"""
SELECT r.reading_id, ds.device_sensor_id, d.code, r.ts, ds.sensor_order, s.sensor_type,
  ({_word_sql('ds.sensor_order')}) / s.divisor AS value
FROM readings r JOIN devices d ON d.device_id = r.device_id
JOIN device_sensors ds ON ds.device_id = d.device_id
JOIN sensors s ON s.sensor_id = ds.sensor_id
WHERE r.ts >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 7 DAY
"""

DAILY_AVERAGE_DECODED_SQL = f"""
SELECT code, ts::DATE AS day, device_sensor_id, sensor_order, sensor_type,
  avg(value) AS avg_value, count(value)::BIGINT AS n, min(ts) AS sample_time
FROM ({DECODED_HISTORY_SQL}) h
GROUP BY code, ts::DATE, device_sensor_id, sensor_order, sensor_type
"""

SILENT_DEVICES_SQL = """
SELECT d.code AS device, max(r.ts) AS last_seen,
       TIMESTAMP '2026-03-01 00:00:00' - max(r.ts) AS silent_for
FROM devices d LEFT JOIN readings r ON r.device_id = d.device_id
GROUP BY d.device_id, d.code
HAVING max(r.ts) IS NULL OR max(r.ts) < TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 24 HOUR
"""
