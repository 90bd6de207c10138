"""Every query with a SQL statement of what it returns, checked against DuckDB."""

from __future__ import annotations

import pytest

from sensorlake.operators import catalog, climate, comparison, conditions, decode, feeds, ingest, log_templates, monitoring, outages, poll, quality
from sensorlake.operators import retention, timeseries
from sensorlake.plans import catalog_jobs, ingest_jobs, reads, storage_jobs
from tests.oracle import assert_same, connect

CASES = {
    "latest_readings": (reads.latest_readings, timeseries.LATEST_READINGS_SQL),
    "latest_decoded": (reads.latest_decoded, timeseries.LATEST_DECODED_SQL),
    "latest_for_device": (reads.latest_for_device, timeseries.LATEST_FOR_DEVICE_SQL),
    "device_history": (reads.device_history, timeseries.DEVICE_HISTORY_SQL),
    "sample_4h": (reads.sample_4h, timeseries.SAMPLE_4H_SQL),
    "recent_readings": (reads.recent_readings, timeseries.RECENT_READINGS_SQL),
    "reading_counts": (reads.reading_counts, timeseries.READING_COUNTS_SQL),
    "device_activity": (reads.device_activity, timeseries.DEVICE_ACTIVITY_SQL),
    "daily_average_raw": (reads.daily_average_raw, timeseries.DAILY_AVERAGE_RAW_SQL),
    "decoded_history": (reads.decoded_history, timeseries.DECODED_HISTORY_SQL),
    "daily_average_decoded": (reads.daily_average_decoded, timeseries.DAILY_AVERAGE_DECODED_SQL),
    "decode_wide": (reads.decode_wide, decode.DECODE_WIDE_SQL),
    "decode_long": (reads.decode_long, decode.DECODE_LONG_SQL),
    "retain_hourly": (reads.retain_hourly, retention.RETAIN_HOURLY_SQL),
    "retain_daily": (reads.retain_daily, retention.RETAIN_DAILY_SQL),
    "retain_weekly": (reads.retain_weekly, retention.RETAIN_WEEKLY_SQL),
    "retain_tiered": (reads.retain_tiered, retention.RETAIN_TIERED_SQL),
    "retention_report": (reads.retention_report, retention.RETENTION_REPORT_SQL),
    "list_devices": (catalog_jobs.list_devices, catalog.LIST_DEVICES_SQL),
    "list_device_sensors": (catalog_jobs.list_device_sensors, catalog.LIST_DEVICE_SENSORS_SQL),
    "plant_zone_counts": (catalog_jobs.plant_zone_counts, catalog.PLANT_ZONE_COUNTS_SQL),
    "assign_sensor_layouts": (catalog_jobs.assign_sensor_layouts, catalog.ASSIGN_SENSOR_LAYOUTS_SQL),
    "check_constraints": (catalog_jobs.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    "orphan_rows": (catalog_jobs.orphan_rows, quality.ORPHAN_ROWS_SQL),
    "duplicate_keys": (catalog_jobs.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "validate_payloads": (ingest_jobs.validate_payloads, ingest.VALIDATE_PAYLOADS_SQL),
    "filter_oversize": (ingest_jobs.filter_oversize, ingest.FILTER_OVERSIZE_SQL),
    "rate_limit": (ingest_jobs.rate_limit, ingest.RATE_LIMIT_SQL),
    "missing_devices": (ingest_jobs.missing_devices, ingest.MISSING_DEVICES_SQL),
    "threshold_status": (catalog_jobs.threshold_status, monitoring.THRESHOLD_STATUS_SQL),
    "issue_counts": (catalog_jobs.issue_counts, monitoring.ISSUE_COUNTS_SQL),
    "host_health_report": (catalog_jobs.host_health_report, monitoring.HOST_HEALTH_REPORT_SQL),
    "deployment_check": (catalog_jobs.deployment_check, monitoring.DEPLOYMENT_CHECK_SQL),
    "silent_devices": (reads.silent_devices, timeseries.SILENT_DEVICES_SQL),
    "parse_logs": (catalog_jobs.parse_logs, monitoring.PARSE_LOGS_SQL),
    "log_outcome_counts": (catalog_jobs.log_outcome_counts, monitoring.LOG_OUTCOME_COUNTS_SQL),
    "log_device_counts": (catalog_jobs.log_device_counts, monitoring.LOG_DEVICE_COUNTS_SQL),
    "log_tail": (catalog_jobs.log_tail, monitoring.LOG_TAIL_SQL),
    "catalog_quality_audit": (catalog_jobs.catalog_quality_audit,
                              quality.CATALOG_QUALITY_AUDIT_SQL),
    "scan_tables": (storage_jobs.scan_tables, storage_jobs.SCAN_TABLES_SQL),
    "cascade_delete": (storage_jobs.cascade_delete, storage_jobs.CASCADE_DELETE_SQL),
    "poll_run_summary": (ingest_jobs.poll_run_summary, poll.POLL_RUN_SUMMARY_SQL),
    "crop_conditions": (reads.crop_conditions, conditions.CROP_CONDITIONS_SQL),
    "decode_alerts": (reads.decode_alerts, conditions.DECODE_ALERTS_SQL),
    "gridded_readings": (reads.gridded_readings, comparison.GRIDDED_READINGS_SQL),
    "probe_drift": (reads.probe_drift, comparison.PROBE_DRIFT_SQL),
    "log_templates": (catalog_jobs.log_templates, log_templates.LOG_TEMPLATES_SQL),
    "device_gaps": (reads.device_gaps, outages.DEVICE_GAPS_SQL),
    "probe_health": (reads.probe_health, outages.PROBE_HEALTH_SQL),
    "poll_outages": (reads.poll_outages, poll.POLL_OUTAGES_SQL),
    "ambient_at_reading": (reads.ambient_at_reading, climate.AMBIENT_AT_READING_SQL),
    "unify_feeds": (reads.unify_feeds, feeds.UNIFY_FEEDS_SQL),
    "polling_cutover": (reads.polling_cutover, feeds.POLLING_CUTOVER_SQL),
    "poll_push_overlap": (reads.poll_push_overlap, outages.POLL_PUSH_OVERLAP_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """The medium tables, and the small copy with nulls, repeats and dangling keys."""
    location = str(data_root / request.param)
    return location, connect(location)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    location, con = tables
    job, sql = CASES[name]
    assert_same(job(spark, location), con, sql)
