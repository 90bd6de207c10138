"""Data-quality checks over the catalog and readings.

Each check is a table of rules applied in one scan per table; findings come
back as rows, never as driver-side lists, so the checks run unchanged on a
readings table of any size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared column rules: (table, column, kind, parameter).
CONSTRAINT_RULES = [
    ("plants", "name", "not_null", None),
    ("plants", "media_type", "not_null", None),
    ("zones", "zone_code", "not_null", None),
    ("devices", "zone_id", "not_null", None),
    ("devices", "code", "not_null", None),
    ("sensors", "sensor_type", "not_null", None),
    ("sensors", "unit", "not_null", None),
    ("device_sensors", "device_id", "not_null", None),
    ("device_sensors", "sensor_id", "not_null", None),
    ("device_sensors", "sensor_order", "not_null", None),
    ("readings", "device_id", "not_null", None),
    ("readings", "encoded_data", "not_null", None),
    ("plants", "name", "max_length", 50),
    ("plants", "media_type", "max_length", 20),
    ("zones", "zone_code", "max_length", 10),
    ("zones", "zone_label", "max_length", 50),
    ("devices", "code", "max_length", 50),
    ("sensors", "sensor_type", "max_length", 30),
    ("sensors", "unit", "max_length", 15),
    ("sensors", "sensor_model", "max_length", 50),
    ("device_sensors", "sensor_label", "max_length", 50),
    ("readings", "encoded_data", "max_length", 64),
    ("plants", "media_type", "check", "media_type IN ('Tanah', 'Hidroponik')"),
    ("device_sensors", "sensor_order", "check", "sensor_order >= 1"),
]

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("zones", "plant_id", "plants", "plant_id"),
    ("devices", "zone_id", "zones", "zone_id"),
    ("device_sensors", "device_id", "devices", "device_id"),
    ("device_sensors", "sensor_id", "sensors", "sensor_id"),
    ("readings", "device_id", "devices", "device_id"),
]

# Primary keys and UNIQUE constraints: (table, key columns).
KEYS = [
    ("plants", ("plant_id",)),
    ("zones", ("zone_id",)),
    ("zones", ("zone_code",)),
    ("devices", ("device_id",)),
    ("devices", ("code",)),
    ("sensors", ("sensor_id",)),
    ("device_sensors", ("device_sensor_id",)),
    ("device_sensors", ("device_id", "sensor_order")),
    ("readings", ("reading_id",)),
]

TABLE_ORDER = ("plants", "zones", "devices", "sensors", "device_sensors", "readings")


def _broken(column: str, kind: str, parameter) -> Column:
    c = F.col(column)
    if kind == "not_null":
        return c.isNull()
    if kind == "max_length":
        return F.coalesce(F.char_length(c) > F.lit(parameter), F.lit(False))
    # A null value breaks only not_null rules.
    return F.coalesce(~F.expr(parameter), F.lit(False))


def check_constraints(tables: dict[str, DataFrame], rules=CONSTRAINT_RULES) -> DataFrame:
    """``table_name, row_key, rule``: one row per broken rule per row.

    All rules of a table are evaluated in one projection and exploded, so each
    table is scanned once whatever the number of rules.
    """
    parts = []
    for table in TABLE_ORDER:
        table_rules = [r for r in rules if r[0] == table]
        if not table_rules or table not in tables:
            continue
        df = tables[table]
        key = df.columns[0]
        flags = F.array_compact(F.array(*[
            F.when(_broken(column, kind, parameter), F.lit(f"{column}:{kind}"))
            for _, column, kind, parameter in table_rules]))
        parts.append(df.select(F.lit(table).alias("table_name"),
                               F.col(key).cast("bigint").alias("row_key"),
                               F.explode(flags).alias("rule")))
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(tables: dict[str, DataFrame], foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """``child_table, child_key, fk_column, fk_value`` for keys that match no parent.

    Anti-joins against the parent's distinct keys; null keys never report.
    """
    parts = []
    for child, column, parent, parent_column in foreign_keys:
        df = tables[child]
        keys = tables[parent].select(F.col(parent_column).alias(column)).distinct()
        missing = (df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
                   .select(*df.columns))
        parts.append(missing.select(F.lit(child).alias("child_table"),
                                    F.col(df.columns[0]).cast("bigint").alias("child_key"),
                                    F.lit(column).alias("fk_column"),
                                    F.col(column).cast("bigint").alias("fk_value")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(tables: dict[str, DataFrame], keys=KEYS) -> DataFrame:
    """``table_name, key_columns, key_value, n`` for key values held by several rows."""
    parts = []
    for table, columns in keys:
        df = tables[table]
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
        counted = df.where(not_null).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.where(F.col("n") > 1).select(
            F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("key_columns"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in columns]).alias("key_value"),
            "n"))
    return reduce(DataFrame.unionByName, parts)


def catalog_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All findings in one report: ``audit, table_name, row_key, detail, n``.

    ``audit`` is constraint, orphan or duplicate; duplicates have no single row
    key and report how many rows share the key instead.
    """
    constraints = check_constraints(tables).select(
        F.lit("constraint").alias("audit"), "table_name", "row_key",
        F.col("rule").alias("detail"), F.lit(1).cast("bigint").alias("n"))
    orphans = orphan_rows(tables).select(
        F.lit("orphan").alias("audit"), F.col("child_table").alias("table_name"),
        F.col("child_key").alias("row_key"),
        F.concat(F.col("fk_column"), F.lit("="), F.col("fk_value").cast("string")).alias("detail"),
        F.lit(1).cast("bigint").alias("n"))
    duplicates = duplicate_keys(tables).select(
        F.lit("duplicate").alias("audit"), "table_name", F.lit(None).cast("bigint").alias("row_key"),
        F.concat(F.col("key_columns"), F.lit("="), F.col("key_value")).alias("detail"), "n")
    return constraints.unionByName(orphans).unionByName(duplicates)


def cascade_delete(tables: dict[str, DataFrame], plant_ids=(), sensor_ids=()
                   ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete plants and sensors with everything that cascades from them.

    Returns the removed rows as ``table_name, row_key`` and the surviving
    version of each table. The removal walks the key chain with semi-joins
    (plants → zones → devices → layouts and readings); zones without a plant
    and rows whose keys match nothing survive.
    """
    plants, zones, devices = tables["plants"], tables["zones"], tables["devices"]
    sensors, layouts, readings = tables["sensors"], tables["device_sensors"], tables["readings"]

    def matching(df: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
        # A join on a column name lists that column first; keep the table's order.
        return df.join(keys, column, how).select(*df.columns)

    gone_plants = plants.where(F.col("plant_id").isin(list(plant_ids))).select("plant_id")
    gone_zones = matching(zones, gone_plants, "plant_id", "left_semi").select("zone_id")
    gone_devices = matching(devices, gone_zones, "zone_id", "left_semi").select("device_id")
    gone_sensors = sensors.where(F.col("sensor_id").isin(list(sensor_ids))).select("sensor_id")
    layout_flags = (layouts
                    .join(gone_devices.withColumn("_by_device", F.lit(True)), "device_id", "left")
                    .join(gone_sensors.withColumn("_by_sensor", F.lit(True)), "sensor_id", "left"))
    layout_gone = F.coalesce(F.col("_by_device"), F.col("_by_sensor"), F.lit(False))
    removed = {
        "plants": matching(plants, gone_plants, "plant_id", "left_semi"),
        "zones": matching(zones, gone_zones, "zone_id", "left_semi"),
        "devices": matching(devices, gone_devices, "device_id", "left_semi"),
        "sensors": matching(sensors, gone_sensors, "sensor_id", "left_semi"),
        "device_sensors": layout_flags.where(layout_gone).select(*layouts.columns),
        "readings": matching(readings, gone_devices, "device_id", "left_semi"),
    }
    survivors = {
        "plants": matching(plants, gone_plants, "plant_id", "left_anti"),
        "zones": matching(zones, gone_zones, "zone_id", "left_anti"),
        "devices": matching(devices, gone_devices, "device_id", "left_anti"),
        "sensors": matching(sensors, gone_sensors, "sensor_id", "left_anti"),
        "device_sensors": layout_flags.where(~layout_gone).select(*layouts.columns),
        "readings": matching(readings, gone_devices, "device_id", "left_anti"),
    }
    listing = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("bigint").alias("row_key"))
        for name, df in removed.items()])
    return listing, survivors


ORPHAN_ROWS_SQL = """
SELECT 'zones' AS child_table, zone_id AS child_key, 'plant_id' AS fk_column, plant_id AS fk_value
FROM zones WHERE plant_id IS NOT NULL AND plant_id NOT IN (SELECT plant_id FROM plants WHERE plant_id IS NOT NULL)
UNION ALL
SELECT 'devices', device_id, 'zone_id', zone_id
FROM devices WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)
UNION ALL
SELECT 'device_sensors', device_sensor_id, 'device_id', device_id
FROM device_sensors WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
UNION ALL
SELECT 'device_sensors', device_sensor_id, 'sensor_id', sensor_id
FROM device_sensors WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensors WHERE sensor_id IS NOT NULL)
UNION ALL
SELECT 'readings', reading_id, 'device_id', device_id
FROM readings WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
"""

DUPLICATE_KEYS_SQL = """
SELECT 'plants' AS table_name, 'plant_id' AS key_columns, plant_id::VARCHAR AS key_value, count(*)::BIGINT AS n
FROM plants WHERE plant_id IS NOT NULL GROUP BY plant_id HAVING count(*) > 1
UNION ALL SELECT 'zones', 'zone_id', zone_id::VARCHAR, count(*) FROM zones WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) > 1
UNION ALL SELECT 'zones', 'zone_code', zone_code, count(*) FROM zones WHERE zone_code IS NOT NULL GROUP BY zone_code HAVING count(*) > 1
UNION ALL SELECT 'devices', 'device_id', device_id::VARCHAR, count(*) FROM devices WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(*) > 1
UNION ALL SELECT 'devices', 'code', code, count(*) FROM devices WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'sensors', 'sensor_id', sensor_id::VARCHAR, count(*) FROM sensors WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING count(*) > 1
UNION ALL SELECT 'device_sensors', 'device_sensor_id', device_sensor_id::VARCHAR, count(*) FROM device_sensors WHERE device_sensor_id IS NOT NULL GROUP BY device_sensor_id HAVING count(*) > 1
UNION ALL SELECT 'device_sensors', 'device_id,sensor_order', device_id::VARCHAR || '|' || sensor_order::VARCHAR, count(*)
  FROM device_sensors WHERE device_id IS NOT NULL AND sensor_order IS NOT NULL GROUP BY device_id, sensor_order HAVING count(*) > 1
UNION ALL SELECT 'readings', 'reading_id', reading_id::VARCHAR, count(*) FROM readings WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1
"""


def _constraints_sql() -> str:
    keys = {"plants": "plant_id", "zones": "zone_id", "devices": "device_id",
            "sensors": "sensor_id", "device_sensors": "device_sensor_id", "readings": "reading_id"}
    parts = []
    for table, column, kind, parameter in CONSTRAINT_RULES:
        if kind == "not_null":
            cond = f"{column} IS NULL"
        elif kind == "max_length":
            cond = f"length({column}) > {parameter}"
        else:
            cond = f"NOT ({parameter})"
        parts.append(f"SELECT '{table}' AS table_name, {keys[table]}::BIGINT AS row_key, "
                     f"'{column}:{kind}' AS rule FROM {table} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _constraints_sql()

CATALOG_QUALITY_AUDIT_SQL = f"""
SELECT 'constraint' AS audit, table_name, row_key, rule AS detail, 1::BIGINT AS n
FROM ({CHECK_CONSTRAINTS_SQL}) c
UNION ALL
SELECT 'orphan', child_table, child_key, fk_column || '=' || fk_value::VARCHAR, 1::BIGINT
FROM ({ORPHAN_ROWS_SQL}) o
UNION ALL
SELECT 'duplicate', table_name, NULL::BIGINT, key_columns || '=' || key_value, n
FROM ({DUPLICATE_KEYS_SQL}) d
"""
