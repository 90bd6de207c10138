"""Log parsing, host health, poll ingest and data-quality checks on built rows."""

from __future__ import annotations

import datetime as dt

from sensorlake.operators import monitoring, poll, quality
from tests.seed import DEVICES, PLANTS, SENSORS, ZONES, frame


def test_log_shapes(spark):
    # Made-up service log lines in each shape, plus a traceback line and a blank.
    lines = [
        "2025-08-15 10:00:00,123 [INFO] webhook: Webhook processed: CZ1 -> 01F4",
        "2025-08-15 10:00:01,456 [ERROR] MELON/MZ1 - Timeout (attempt 1)",
        "[2025-08-15 03:00:02] Database connection: OK",
        "2025-08-15 10:05:00 - Data fetch completed",
        "2025-08-15 10:06:00,000 [INFO] webhook: ✅ CZ2 saved",
        "2025-08-15 10:07:00,000 [INFO] webhook: \U0001f4e8 received from GZ1",
        "  File \"handler.py\", line 68, in save",
        "",
    ]
    rows = monitoring.parse_logs(frame(spark, "log_lines", [(v,) for v in lines])).collect()
    by_line = {r.value: r for r in rows}
    a = by_line[lines[0]]
    assert (a.ts, a.level, a.logger, a.message, a.kind, a.device_code) == (
        dt.datetime(2025, 8, 15, 10, 0, 0, 123000), "INFO", "webhook",
        "Webhook processed: CZ1 -> 01F4", "success", "CZ1")
    b = by_line[lines[1]]
    assert (b.level, b.logger, b.kind, b.device_code) == ("ERROR", None, "error", "MZ1")
    c = by_line[lines[2]]
    assert (c.ts, c.level, c.logger, c.message, c.kind) == (
        dt.datetime(2025, 8, 15, 3, 0, 2), None, None, "Database connection: OK", "other")
    d = by_line[lines[3]]
    assert (d.ts, d.message, d.kind) == (dt.datetime(2025, 8, 15, 10, 5), "Data fetch completed",
                                         "other")
    assert by_line[lines[4]].kind == "success"
    assert by_line[lines[5]].kind == "received"
    e = by_line[lines[6]]
    assert (e.ts, e.level, e.message) == (None, None, lines[6])
    assert len(rows) == len(lines)


def test_health_grades_and_issues(spark):
    t = dt.datetime(2026, 2, 28, 10, 0)
    metrics = frame(spark, "metrics", [
        ("h1", t, "disk", 95.0), ("h1", t, "memory", 85.0), ("h1", t, "swap", 60.0),
        ("h1", t, "cpu_temp", 70.0), ("h1", t, "swap", 60.0),
        ("h1", t - dt.timedelta(minutes=5), "disk", 10.0),
        ("h2", t, "disk", None), ("h2", t, "load", 99.0)])
    status = {(r.entity, r.metric, r.ts): r.status for r in monitoring.threshold_status(
        metrics, monitoring.thresholds_frame(spark)).collect()}
    assert status[("h1", "disk", t)] == "critical"
    assert status[("h1", "memory", t)] == "warning"
    assert status[("h1", "cpu_temp", t)] == "good"
    assert status[("h2", "disk", t)] is None
    issues = {(r.entity, r.ts): r.issues for r in monitoring.issue_counts(metrics).collect()}
    assert issues[("h1", t)] == 3
    assert issues[("h2", t)] == 0
    report = {r.entity: r for r in monitoring.host_health_report(metrics).collect()}
    assert (report["h1"].status, report["h1"].issues, report["h1"].ts) == ("critical", 3, t)
    assert report["h2"].status is None


def test_poll_attempts(spark):
    # Made-up poll responses: server errors, a timeout, malformed and good bodies.
    good = '{"m2m:cin":{"con":"{\\"data\\":\\"01F4006400C8\\"}"}}'
    t = dt.datetime(2026, 2, 28, 0, 0)
    rows = [
        # run 1: 500, timeout, then good -> one reading at the third fetch time
        (1, 1, "MELON", "MZ1", 1, 500, t, "err"), (2, 1, "MELON", "MZ1", 2, None, t, None),
        (3, 1, "MELON", "MZ1", 3, 200, t + dt.timedelta(seconds=9), good),
        # malformed 200, then good -> the second
        (4, 1, "MELON", "MZ2", 1, 200, t, "<html>"),
        (5, 1, "MELON", "MZ2", 2, 200, t + dt.timedelta(seconds=5), good),
        # well-formed without data ends the retries: no reading
        (6, 1, "CHILI", "CZ1", 1, 200, t, '{"m2m:cin":{"con":"{\\"x\\":1}"}}'),
        (7, 1, "CHILI", "CZ1", 2, 200, t, good),
        # non-hex data is stored unchanged
        (8, 1, "CHILI", "CZ2", 1, 200, t, '{"m2m:cin":{"con":"{\\"data\\":\\"zz\\"}"}}'),
        # device not in the catalog
        (9, 1, "X", "Nope", 1, 200, t, good),
    ]
    responses = frame(spark, "poll_responses", rows)
    devices = frame(spark, "devices", DEVICES)
    got = {r.response_id: (r.device_id, r.ts, r.encoded_data)
           for r in poll.ingest_poll_responses(responses, devices).collect()}
    assert got == {3: (5, t + dt.timedelta(seconds=9), "01F4006400C8"),
                   5: (6, t + dt.timedelta(seconds=5), "01F4006400C8"),
                   8: (2, t, "zz")}
    summary = poll.poll_run_summary(responses, devices).first()
    assert (summary.successful, summary.total) == (3, 5)


def test_planted_violations(spark):
    # Catalog rows deliberately broken for the test: long and missing names,
    # wrong case, dangling keys and repeated keys.
    plants = frame(spark, "plants", PLANTS + [(4, "x" * 51, "tanah", None), (4, None, None, None)])
    zones = frame(spark, "zones", ZONES + [(11, 77, "Z11", None, None), (12, None, "Z12", None, None)])
    devices = frame(spark, "devices", DEVICES + [(20, 99, "CZ1", None)])
    sensors = frame(spark, "sensors", SENSORS)
    layouts = frame(spark, "device_sensors", [(1, 1, 1, "Sensor 1", 1), (2, 1, 9, None, 0),
                                              (3, 1, 2, None, 1)])
    readings = frame(spark, "readings", [(1, 1, None, "01F4"), (1, 555, None, None)])
    tables = {"plants": plants, "zones": zones, "devices": devices, "sensors": sensors,
              "device_sensors": layouts, "readings": readings}
    broken = {(r.table_name, r.row_key, r.rule) for r in quality.check_constraints(tables).collect()}
    assert ("plants", 4, "name:max_length") in broken
    assert ("plants", 4, "media_type:check") in broken
    assert ("plants", 4, "name:not_null") in broken
    assert ("device_sensors", 2, "sensor_order:check") in broken
    assert ("readings", 1, "encoded_data:not_null") in broken
    orphans = {(r.child_table, r.child_key, r.fk_column, r.fk_value)
               for r in quality.orphan_rows(tables).collect()}
    assert orphans == {("zones", 11, "plant_id", 77), ("devices", 20, "zone_id", 99),
                       ("device_sensors", 2, "sensor_id", 9), ("readings", 1, "device_id", 555)}
    dups = {(r.table_name, r.key_columns, r.key_value, r.n)
            for r in quality.duplicate_keys(tables).collect()}
    assert dups == {("plants", "plant_id", "4", 2), ("devices", "code", "CZ1", 2),
                    ("device_sensors", "device_id,sensor_order", "1|1", 2),
                    ("readings", "reading_id", "1", 2)}


def test_cascade_delete(spark):
    tables = {"plants": frame(spark, "plants", PLANTS), "zones": frame(spark, "zones", ZONES),
              "devices": frame(spark, "devices", DEVICES),
              "sensors": frame(spark, "sensors", SENSORS),
              "device_sensors": frame(spark, "device_sensors",
                                      [(1, 1, 1, None, 1), (2, 5, 6, None, 1), (3, 10, 5, None, 1)]),
              "readings": frame(spark, "readings", [(1, 1, None, "01"), (2, 10, None, "02")])}
    removed, survivors = quality.cascade_delete(tables, plant_ids=[1], sensor_ids=[6])
    got = sorted((r.table_name, r.row_key) for r in removed.collect())
    assert got == sorted([("plants", 1), ("zones", 1), ("zones", 2), ("zones", 3), ("zones", 4),
                          ("devices", 1), ("devices", 2), ("devices", 3), ("devices", 4),
                          ("sensors", 6), ("device_sensors", 1), ("device_sensors", 2),
                          ("readings", 1)])
    assert survivors["zones"].where("zone_id = 10").count() == 1
    assert survivors["readings"].count() == 1


def test_grade_measurements(spark):
    from sensorlake.operators import catalog, decode
    devices = frame(spark, "devices", DEVICES)
    sensors = frame(spark, "sensors", SENSORS)
    layouts = catalog.assign_sensor_layouts(devices, sensors, catalog.templates_frame(spark))
    readings = frame(spark, "readings", [(1, 1, dt.datetime(2026, 1, 1), "02BC02BC006403E8")])
    long = decode.decode_long(readings, devices, layouts, sensors)
    limits = monitoring.thresholds_frame(spark, [("Temperature", 30.0, 40.0), ("pH", 6.5, 7.5)])
    graded = {r.sensor_type: r.status
              for r in monitoring.grade_measurements(long, limits).collect()}
    # pH 7.00 is above 6.5 (warning); temperature 100.0 is above 40 (critical).
    assert graded == {"pH": "warning", "Temperature": "critical"}
