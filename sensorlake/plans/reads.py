"""Read jobs: each loads the tables it needs from ``location`` and runs one query.

``location`` is a folder holding one ``<table>.parquet`` per table. Every job
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import climate, comparison, conditions, decode, feeds, outages, retention, timeseries
from sensorlake.plans.params import DEFAULT_AS_OF, DEFAULT_DEVICE_CODE
from sensorlake.sources.tables import read_tables


def latest_readings(spark: SparkSession, location: str) -> DataFrame:
    readings, devices, zones = read_tables(spark, location, "readings", "devices", "zones")
    return timeseries.latest_readings(readings, devices, zones)


def latest_decoded(spark: SparkSession, location: str) -> DataFrame:
    readings, devices, zones = read_tables(spark, location, "readings", "devices", "zones")
    return timeseries.latest_decoded(readings, devices, zones)


def latest_for_device(spark: SparkSession, location: str,
                      code: str = DEFAULT_DEVICE_CODE) -> DataFrame:
    readings, devices = read_tables(spark, location, "readings", "devices")
    return timeseries.latest_for_device(readings, devices, code)


def device_history(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                   code: str | None = None) -> DataFrame:
    readings, devices = read_tables(spark, location, "readings", "devices")
    return timeseries.device_history(readings, devices, as_of, code)


def sample_4h(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
              code: str | None = None) -> DataFrame:
    readings, devices = read_tables(spark, location, "readings", "devices")
    return timeseries.sample_4h(readings, devices, as_of, code)


def recent_readings(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                    k: int = 10) -> DataFrame:
    readings, devices = read_tables(spark, location, "readings", "devices")
    return timeseries.recent_readings(readings, devices, as_of, k)


def reading_counts(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    (readings,) = read_tables(spark, location, "readings")
    return timeseries.reading_counts(readings, as_of)


def device_activity(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    devices, readings = read_tables(spark, location, "devices", "readings")
    return timeseries.device_activity(devices, readings, as_of)


def daily_average_raw(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                      code: str | None = None) -> DataFrame:
    readings, devices = read_tables(spark, location, "readings", "devices")
    return timeseries.daily_average_raw(readings, devices, as_of, code)


def daily_average_decoded(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                          code: str | None = None) -> DataFrame:
    tables = read_tables(spark, location, "readings", "devices", "device_sensors", "sensors")
    return timeseries.daily_average_decoded(*tables, as_of, code)


def decoded_history(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    tables = read_tables(spark, location, "readings", "devices", "device_sensors", "sensors")
    return timeseries.decoded_history(*tables, as_of)


def decode_wide(spark: SparkSession, location: str) -> DataFrame:
    """Every stored payload decoded, one column for each quantity."""
    readings, devices = read_tables(spark, location, "readings", "devices")
    return decode.decode_wide(readings, devices)


def decode_long(spark: SparkSession, location: str) -> DataFrame:
    readings, devices, layouts, sensors = read_tables(
        spark, location, "readings", "devices", "device_sensors", "sensors")
    return decode.decode_long(readings, devices, layouts, sensors)


def retain_hourly(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    (readings,) = read_tables(spark, location, "readings")
    return retention.retain_hourly(readings, as_of)


def retain_daily(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    (readings,) = read_tables(spark, location, "readings")
    return retention.retain_daily(readings, as_of)


def retain_weekly(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    (readings,) = read_tables(spark, location, "readings")
    return retention.retain_weekly(readings, as_of)


def retain_tiered(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    (readings,) = read_tables(spark, location, "readings")
    return retention.retain_tiered(readings, as_of)


def retention_report(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    (readings,) = read_tables(spark, location, "readings")
    return retention.retention_report(readings, as_of)


def silent_devices(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    devices, readings = read_tables(spark, location, "devices", "readings")
    return timeseries.silent_devices(devices, readings, as_of)


def crop_conditions(spark: SparkSession, location: str) -> DataFrame:
    """The conditions that each crop grew in, by week."""
    return conditions.crop_conditions(*read_tables(
        spark, location, "readings", "devices", "device_sensors", "sensors", "zones", "plants"))


def decode_alerts(spark: SparkSession, location: str) -> DataFrame:
    return conditions.decode_alerts(*read_tables(spark, location, "readings", "devices", "device_sensors", "sensors"))


def device_gaps(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return outages.device_gaps(*read_tables(spark, location, "readings", "devices"), as_of)


def probe_health(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which installed sensors need service."""
    return outages.probe_health(*read_tables(spark, location, "readings", "devices", "device_sensors", "sensors"), as_of)


def poll_outages(spark: SparkSession, location: str) -> DataFrame:
    return outages.poll_outages(*read_tables(spark, location, "poll_responses", "devices"))


def poll_push_overlap(spark: SparkSession, location: str) -> DataFrame:
    return outages.poll_push_overlap(*read_tables(spark, location, "feed_readings"))


def ambient_at_reading(spark: SparkSession, location: str) -> DataFrame:
    """Every crop reading with the climate in the crop house at that moment."""
    return climate.ambient_at_reading(*read_tables(spark, location, "readings", "devices", "zones"))


def gridded_readings(spark: SparkSession, location: str) -> DataFrame:
    """All probes on one quarter-hour grid."""
    return comparison.gridded_readings(*read_tables(spark, location, "readings", "devices", "device_sensors", "sensors"))


def probe_drift(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which probes need calibration."""
    return comparison.probe_drift(*read_tables(spark, location, "readings", "devices", "device_sensors", "sensors", "zones"), as_of)


def unify_feeds(spark: SparkSession, location: str) -> DataFrame:
    """One clean history per device out of both feeds."""
    return feeds.unify_feeds(*read_tables(spark, location, "feed_readings"))


def polling_cutover(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which devices no longer need polling."""
    return feeds.polling_cutover(*read_tables(spark, location, "feed_readings", "devices"), as_of)
