"""Decoding stored payloads into physical measurements.

Two forms that agree with each other: a wide one that picks the layout from
the device code's prefix, and a long one that follows the catalog's sensor
positions and divisors, so a new device type is catalog data, not code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.hexcodec import decode_wide_columns, word


def decode_wide(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per reading of a known device, one column per physical quantity."""
    joined = readings.join(devices.select("device_id", "code"), "device_id")
    return joined.select("reading_id", "code",
                         *decode_wide_columns(F.col("code"), F.col("encoded_data")))


def with_layout(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame,
                sensors: DataFrame) -> DataFrame:
    """Readings joined to each layout row of their device, with the sensor's
    type, unit and divisor and the device's code.

    The readings are joined to one catalog table at a time, so each join's
    small side is a plain catalog table whose size Spark knows from its files:
    Spark broadcasts it while under the broadcast threshold and shuffles
    otherwise. (Joining the catalog tables first would make Spark estimate
    their join as a product of sizes and broadcast the readings instead.)
    """
    return (readings
            .join(device_sensors.select("device_sensor_id", "device_id", "sensor_id",
                                        "sensor_order"), "device_id")
            .join(sensors.select("sensor_id", "sensor_type", "unit", "divisor"), "sensor_id")
            .join(devices.select("device_id", "code"), "device_id"))


def value_of(payload: Column) -> Column:
    """The value that a layout row (``sensor_order``, ``divisor``) reads from a payload."""
    return F.try_divide(word(payload, F.col("sensor_order")).cast("double"), F.col("divisor"))


def decode_long(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame,
                sensors: DataFrame) -> DataFrame:
    """One row per reading and layout row of its device, with the decoded value."""
    joined = with_layout(readings.select("reading_id", "device_id", "ts", "encoded_data"),
                         devices, device_sensors, sensors)
    raw = word(F.col("encoded_data"), F.col("sensor_order"))
    return (joined.withColumn("raw", raw)
            .select("reading_id", "device_sensor_id", "code", "ts", "sensor_order",
                    "sensor_type", "unit", "raw", "divisor",
                    F.try_divide(F.col("raw").cast("double"), F.col("divisor")).alias("value")))


DECODE_WIDE_SQL = """
WITH w AS (
  SELECT r.reading_id, d.code,
    CASE WHEN regexp_full_match(substr(r.encoded_data, 1, 4), '[0-9A-Fa-f]{4}')
         THEN ('0x' || substr(r.encoded_data, 1, 4))::INTEGER END AS w1,
    CASE WHEN regexp_full_match(substr(r.encoded_data, 5, 4), '[0-9A-Fa-f]{4}')
         THEN ('0x' || substr(r.encoded_data, 5, 4))::INTEGER END AS w2,
    CASE WHEN regexp_full_match(substr(r.encoded_data, 9, 4), '[0-9A-Fa-f]{4}')
         THEN ('0x' || substr(r.encoded_data, 9, 4))::INTEGER END AS w3,
    CASE WHEN regexp_full_match(substr(r.encoded_data, 13, 4), '[0-9A-Fa-f]{4}')
         THEN ('0x' || substr(r.encoded_data, 13, 4))::INTEGER END AS w4
  FROM readings r JOIN devices d ON r.device_id = d.device_id
)
SELECT reading_id, code,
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

DECODE_LONG_SQL = """
SELECT r.reading_id, ds.device_sensor_id, d.code, r.ts, ds.sensor_order, s.sensor_type, s.unit,
  CASE WHEN ds.sensor_order >= 1
        AND regexp_full_match(substr(r.encoded_data, 4 * ds.sensor_order - 3, 4), '[0-9A-Fa-f]{4}')
       THEN ('0x' || substr(r.encoded_data, 4 * ds.sensor_order - 3, 4))::INTEGER END AS raw,
  s.divisor,
  CASE WHEN ds.sensor_order >= 1
        AND regexp_full_match(substr(r.encoded_data, 4 * ds.sensor_order - 3, 4), '[0-9A-Fa-f]{4}')
       THEN ('0x' || substr(r.encoded_data, 4 * ds.sensor_order - 3, 4))::INTEGER / s.divisor END AS value
FROM readings r
JOIN devices d ON r.device_id = d.device_id
JOIN device_sensors ds ON ds.device_id = d.device_id
JOIN sensors s ON s.sensor_id = ds.sensor_id
"""
