"""Declared schemas of every stored and landed table.

Tables are always read under these schemas, never inferred, so a file with a
drifted type fails loudly instead of silently changing a query's meaning.
Times are UTC wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLANTS = _schema(("plant_id", L), ("name", S), ("media_type", S), ("description", S))
SENSORS = _schema(("sensor_id", L), ("sensor_type", S), ("unit", S), ("sensor_model", S),
                  ("divisor", I))
ZONES = _schema(("zone_id", L), ("plant_id", L), ("zone_code", S), ("zone_label", S),
                ("location_description", S))
DEVICES = _schema(("device_id", L), ("zone_id", L), ("code", S), ("description", S))
DEVICE_SENSORS = _schema(("device_sensor_id", L), ("device_id", L), ("sensor_id", L),
                         ("sensor_label", S), ("sensor_order", I))
READINGS = _schema(("reading_id", L), ("device_id", L), ("ts", TS), ("encoded_data", S))
FEED_READINGS = _schema(*((f.name, f.dataType) for f in READINGS), ("feed", S))
ALLOWLIST = _schema(("app_name", S), ("app_order", I), ("device_code", S))
ALIASES = _schema(("alias", S), ("device_code", S))
MESSAGES = _schema(("message_id", L), ("received_at", TS), ("client_ip", S),
                   ("content_length", L), ("body", S))
POLL_RESPONSES = _schema(("response_id", L), ("run_id", L), ("app_name", S),
                         ("device_code", S), ("attempt", I), ("http_status", I),
                         ("fetched_at", TS), ("body", S))
LOG_LINES = _schema(("value", S))
METRICS = _schema(("entity", S), ("ts", TS), ("metric", S), ("value", D))

TABLES: dict[str, T.StructType] = {
    "plants": PLANTS,
    "sensors": SENSORS,
    "zones": ZONES,
    "devices": DEVICES,
    "device_sensors": DEVICE_SENSORS,
    "readings": READINGS,
    "feed_readings": FEED_READINGS,
    "allowlist": ALLOWLIST,
    "aliases": ALIASES,
    "messages": MESSAGES,
    "poll_responses": POLL_RESPONSES,
    "log_lines": LOG_LINES,
    "metrics": METRICS,
}

CATALOG_TABLES = ("plants", "zones", "devices", "sensors", "device_sensors")
