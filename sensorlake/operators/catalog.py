"""The device catalog: plants, zones, devices, sensors and payload layouts.

Catalog tables grow with the fleet, not with time, so they are the small side
of every join; Spark broadcasts them while their size is under the broadcast
threshold and falls back to shuffled joins beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.common import devices_with_code

# Layout templates: a case-sensitive LIKE pattern on the device code, the
# sensor types in payload order, and optional labels for those positions.
DEFAULT_TEMPLATES = [
    ("CZ%", ["pH", "Soil Moisture", "EC", "Temperature"], None),
    ("MZ%", ["pH", "EC", "Temperature"], None),
    ("SZ%", ["pH", "EC", "Temperature"], None),
    ("GZ%", ["Temperature", "Humidity", "Light"],
     ["Air temperature", "Relative humidity", "Light intensity"]),
]

TEMPLATE_SCHEMA = T.StructType([
    T.StructField("pattern", T.StringType()),
    T.StructField("sensor_types", T.ArrayType(T.StringType())),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("priority", T.IntegerType()),
])

# Layout ids are device_id * LAYOUT_ID_STRIDE + position, unique while a
# template has fewer positions than the stride.
LAYOUT_ID_STRIDE = 1000


def templates_frame(spark: SparkSession, templates=DEFAULT_TEMPLATES) -> DataFrame:
    """Templates as a DataFrame; list order is the matching priority."""
    rows = [(pattern, types, labels, i) for i, (pattern, types, labels) in enumerate(templates)]
    return spark.createDataFrame(rows, TEMPLATE_SCHEMA)


def list_devices(devices: DataFrame, zones: DataFrame, plants: DataFrame) -> DataFrame:
    """Device directory with zone and plant, ordered by code as text."""
    return (devices.join(zones.select("zone_id", "plant_id", "zone_code", "zone_label"), "zone_id")
            .join(plants.select("plant_id", F.col("name").alias("plant_name")), "plant_id", "left")
            .select("device_id", "code", "description", "zone_code", "zone_label", "plant_name")
            .orderBy("code"))


def list_device_sensors(device_sensors: DataFrame, devices: DataFrame, sensors: DataFrame,
                        code: str | None = None) -> DataFrame:
    """A device's sensors in payload order, or every device's."""
    return (device_sensors.join(devices_with_code(devices, code).select("device_id", "code"),
                                "device_id")
            .join(sensors.select("sensor_id", "sensor_type", "unit", "sensor_model"), "sensor_id")
            .select("code", "device_sensor_id", "sensor_label", "sensor_order", "sensor_type",
                    "unit", "sensor_model")
            .orderBy("code", "sensor_order", "device_sensor_id"))


def assign_sensor_layouts(devices: DataFrame, sensors: DataFrame,
                          templates: DataFrame) -> DataFrame:
    """Layout rows for every device whose code matches a template pattern.

    The pattern match is a theta join against the handful of templates, which
    Spark runs as a broadcast nested-loop join. A device matching several
    patterns takes the first template. Each position's sensor is the sensor of
    that type with the smallest id; a type with no sensor gives no row.
    """
    matched = devices.select("device_id", "code").join(
        F.broadcast(templates), F.expr("code LIKE pattern"))
    first = (matched.withColumn("_rank", F.row_number().over(
        Window.partitionBy("device_id").orderBy("priority")))
        .where(F.col("_rank") <= 1).drop("_rank"))
    positions = first.select("device_id", "labels",
                             F.posexplode("sensor_types").alias("_pos", "sensor_type"))
    sensor_of_type = sensors.groupBy("sensor_type").agg(F.min("sensor_id").alias("sensor_id"))
    order = (F.col("_pos") + 1).cast("int")
    label = F.coalesce(F.get(F.col("labels"), F.col("_pos")),
                       F.concat(F.lit("Sensor "), F.col("sensor_id").cast("string")))
    return (positions.join(sensor_of_type, "sensor_type")
            .select((F.col("device_id") * LAYOUT_ID_STRIDE + order).alias("device_sensor_id"),
                    "device_id", "sensor_id", label.alias("sensor_label"),
                    order.alias("sensor_order")))


def plant_zone_counts(plants: DataFrame, zones: DataFrame) -> DataFrame:
    """Zones per plant, zero included, ordered by plant name."""
    counts = zones.where(F.col("plant_id").isNotNull()).groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("zone_count"))
    return (plants.join(counts, "plant_id", "left")
            .select("plant_id", "name", "media_type", "description",
                    F.coalesce("zone_count", F.lit(0)).cast("bigint").alias("zone_count"))
            .orderBy("name", "plant_id"))


def resolve_zone_codes(device_rows: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split load rows ``device_id, code, zone_code, description`` by whether the
    zone code exists: resolved devices rows, and rejected load rows."""
    zone_ids = zones.select("zone_code", "zone_id")
    tagged = device_rows.join(zone_ids, "zone_code", "left")
    resolved = tagged.where(F.col("zone_id").isNotNull()).select(
        "device_id", "zone_id", "code", "description")
    rejected = tagged.where(F.col("zone_id").isNull()).select(
        "device_id", "code", "zone_code", "description")
    return resolved, rejected


LIST_DEVICES_SQL = """
SELECT d.device_id, d.code, d.description, z.zone_code, z.zone_label, p.name AS plant_name
FROM devices d JOIN zones z ON d.zone_id = z.zone_id
LEFT JOIN plants p ON p.plant_id = z.plant_id
"""

LIST_DEVICE_SENSORS_SQL = """
SELECT d.code, ds.device_sensor_id, ds.sensor_label, ds.sensor_order, s.sensor_type, s.unit,
       s.sensor_model
FROM device_sensors ds JOIN devices d ON ds.device_id = d.device_id
JOIN sensors s ON s.sensor_id = ds.sensor_id
"""

PLANT_ZONE_COUNTS_SQL = """
SELECT p.plant_id, p.name, p.media_type, p.description,
       (SELECT count(*) FROM zones z WHERE z.plant_id = p.plant_id)::BIGINT AS zone_count
FROM plants p
"""

ASSIGN_SENSOR_LAYOUTS_SQL = """
WITH t(pattern, prio, pos, sensor_type, label) AS (VALUES
  ('CZ%', 1, 1, 'pH', NULL), ('CZ%', 1, 2, 'Soil Moisture', NULL), ('CZ%', 1, 3, 'EC', NULL),
  ('CZ%', 1, 4, 'Temperature', NULL),
  ('MZ%', 2, 1, 'pH', NULL), ('MZ%', 2, 2, 'EC', NULL), ('MZ%', 2, 3, 'Temperature', NULL),
  ('SZ%', 3, 1, 'pH', NULL), ('SZ%', 3, 2, 'EC', NULL), ('SZ%', 3, 3, 'Temperature', NULL),
  ('GZ%', 4, 1, 'Temperature', 'Air temperature'), ('GZ%', 4, 2, 'Humidity', 'Relative humidity'),
  ('GZ%', 4, 3, 'Light', 'Light intensity')),
s AS (SELECT sensor_type, min(sensor_id) AS sensor_id FROM sensors GROUP BY sensor_type)
SELECT d.device_id * 1000 + t.pos AS device_sensor_id, d.device_id, s.sensor_id,
       coalesce(t.label, 'Sensor ' || s.sensor_id) AS sensor_label,
       t.pos::INTEGER AS sensor_order
FROM devices d JOIN t ON d.code LIKE t.pattern JOIN s ON s.sensor_type = t.sensor_type
"""
