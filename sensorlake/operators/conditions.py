"""Growing conditions from decoded readings: what each crop had, and where values left their safe range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.hexcodec import word
from sensorlake.functions.timeutil import floor_hour, floor_week
from sensorlake.operators.decode import with_layout

# Sensor type -> least and greatest safe value.
SAFE_RANGES = {"pH": (5.5, 6.5), "EC": (1.0, 2.5), "Temperature": (18.0, 30.0)}


def measured(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame, sensors: DataFrame) -> DataFrame:
    """``reading_id, device_id, code, ts, sensor_type, value`` of every value with a time."""
    timed = readings.where(F.col("ts").isNotNull()).select("reading_id", "device_id", "ts", "encoded_data")
    value = F.try_divide(word(F.col("encoded_data"), F.col("sensor_order")).cast("double"), F.col("divisor"))
    return (with_layout(timed, devices, device_sensors, sensors)
            .select("reading_id", "device_id", "code", "ts", "sensor_type", value.alias("value"))
            .where(F.col("value").isNotNull()))


def crop_conditions(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame, sensors: DataFrame,
                    zones: DataFrame, plants: DataFrame) -> DataFrame:
    """Mean and extremes of every measured quantity per plant and week (from Monday).

    Values are summed per device and week before zones and plants are joined,
    so those joins and the last shuffle see one row per device, week and type.
    Devices without a known zone and plant are left out.
    """
    weekly = (measured(readings, devices, device_sensors, sensors)
              .groupBy("device_id", floor_week(F.col("ts")).cast("date").alias("week"), "sensor_type")
              .agg(F.count("*").alias("n"), F.sum("value").alias("total"),
                   F.min("value").alias("lowest"), F.max("value").alias("highest")))
    return (weekly.join(devices.select("device_id", "zone_id"), "device_id")
            .join(zones.select("zone_id", "plant_id"), "zone_id")
            .join(plants.select("plant_id", F.col("name").alias("plant_name")), "plant_id")
            .groupBy("plant_id", "week", "sensor_type", "plant_name")
            .agg(F.count("*").alias("devices"), F.sum("n").alias("n"),
                 (F.sum("total") / F.sum("n")).alias("avg_value"),
                 F.min("lowest").alias("lowest"), F.max("highest").alias("highest")))


def decode_alerts(readings: DataFrame, devices: DataFrame, device_sensors: DataFrame, sensors: DataFrame,
                  safe: dict[str, tuple[float, float]] = SAFE_RANGES) -> DataFrame:
    """Per device, hour and sensor type: readings with a value outside its safe range.

    Both ends of a range are safe. ``lowest`` and ``highest`` cover the hour's
    safe values too. A reading counts once for a type, however many sensors of
    that type the device has.
    """
    outside = F.lit(False)
    for kind, (low, high) in safe.items():
        outside |= (F.col("sensor_type") == kind) & ~F.col("value").between(low, high)
    return (measured(readings, devices, device_sensors, sensors.where(F.col("sensor_type").isin(*safe)))
            .groupBy("device_id", floor_hour(F.col("ts")).alias("hour"), "sensor_type", "code")
            .agg(F.countDistinct(F.when(outside, F.col("reading_id"))).alias("alerts"),
                 F.min("value").alias("lowest"), F.max("value").alias("highest"))
            .where("alerts > 0"))


MEASURED_SQL = """
WITH measured AS (
  SELECT * FROM (
    SELECT r.reading_id, r.device_id, d.code, d.zone_id, r.ts, s.sensor_type,
      CASE WHEN ds.sensor_order >= 1
            AND regexp_full_match(substr(r.encoded_data, 4 * ds.sensor_order - 3, 4), '[0-9A-Fa-f]{4}')
           THEN ('0x' || substr(r.encoded_data, 4 * ds.sensor_order - 3, 4))::INTEGER / s.divisor END AS value
    FROM readings r JOIN devices d USING (device_id) JOIN device_sensors ds USING (device_id)
    JOIN sensors s USING (sensor_id))
  WHERE ts IS NOT NULL AND value IS NOT NULL)
"""

CROP_CONDITIONS_SQL = MEASURED_SQL + """
SELECT p.plant_id, date_trunc('week', ts)::DATE AS week, sensor_type, p.name AS plant_name,
  count(DISTINCT device_id) AS devices, count(*) AS n, avg(value) AS avg_value,
  min(value) AS lowest, max(value) AS highest
FROM measured JOIN zones USING (zone_id) JOIN plants p USING (plant_id)
GROUP BY ALL
"""

DECODE_ALERTS_SQL = MEASURED_SQL + """
SELECT device_id, date_trunc('hour', ts) AS hour, sensor_type, code,
  count(DISTINCT reading_id) FILTER (
    sensor_type = 'pH' AND (value < 5.5 OR value > 6.5) OR sensor_type = 'EC' AND (value < 1 OR value > 2.5)
    OR sensor_type = 'Temperature' AND (value < 18 OR value > 30)) AS alerts,
  min(value) AS lowest, max(value) AS highest
FROM measured GROUP BY ALL HAVING alerts > 0
"""
