"""Catalog, quality and monitoring jobs over the tables in ``location``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.operators import catalog, monitoring, quality
from sensorlake.operators import log_templates as templates
from sensorlake.plans.params import DEFAULT_AS_OF
from sensorlake.session import new_work_dir
from sensorlake.sources import storage
from sensorlake.sources.tables import read_table, read_tables


def _stored(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    names = (*schemas.CATALOG_TABLES, "readings")
    return {name: read_table(spark, location, name) for name in names}


def list_devices(spark: SparkSession, location: str) -> DataFrame:
    return catalog.list_devices(*read_tables(spark, location, "devices", "zones", "plants"))


def list_device_sensors(spark: SparkSession, location: str, code: str | None = None) -> DataFrame:
    tables = read_tables(spark, location, "device_sensors", "devices", "sensors")
    return catalog.list_device_sensors(*tables, code)


def assign_sensor_layouts(spark: SparkSession, location: str) -> DataFrame:
    devices, sensors = read_tables(spark, location, "devices", "sensors")
    return catalog.assign_sensor_layouts(devices, sensors, catalog.templates_frame(spark))


def plant_zone_counts(spark: SparkSession, location: str) -> DataFrame:
    return catalog.plant_zone_counts(*read_tables(spark, location, "plants", "zones"))


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_constraints(_stored(spark, location))


def orphan_rows(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_rows(_stored(spark, location))


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_keys(_stored(spark, location))


def catalog_quality_audit(spark: SparkSession, location: str) -> DataFrame:
    return quality.catalog_quality_audit(_stored(spark, location))


def _events(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.parse_logs(read_table(spark, location, "log_lines"))


def parse_logs(spark: SparkSession, location: str) -> DataFrame:
    return _events(spark, location)


def log_outcome_counts(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.log_outcome_counts(_events(spark, location))


def log_device_counts(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.log_device_counts(_events(spark, location))


def log_tail(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    return monitoring.log_tail(_events(spark, location), k)


def log_templates(spark: SparkSession, location: str) -> DataFrame:
    """Kinds of log lines, found from the lines themselves."""
    shapes = templates.line_shapes(_events(spark, location))
    return templates.log_templates(storage.staged(spark, shapes, new_work_dir(spark, "line-shapes")))


def threshold_status(spark: SparkSession, location: str) -> DataFrame:
    metrics = read_table(spark, location, "metrics")
    return monitoring.threshold_status(metrics, monitoring.thresholds_frame(spark))


def issue_counts(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.issue_counts(read_table(spark, location, "metrics"))


def host_health_report(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.host_health_report(read_table(spark, location, "metrics"))


def deployment_check(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    tables = read_tables(spark, location, "allowlist", "devices", "readings")
    return monitoring.deployment_check(*tables, as_of)


def webhook_monitor_report(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    readings, devices = read_tables(spark, location, "readings", "devices")
    return monitoring.webhook_monitor_report(readings, devices, _events(spark, location), as_of)
