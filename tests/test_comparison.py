"""Gridded values, drift, log wording and the kept daily summary, on built rows and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from sensorlake.operators import comparison, log_templates
from sensorlake.operators.daily_summary import DAILY_SUMMARY_SQL
from sensorlake.plans import storage_jobs
from sensorlake.session import new_work_dir
from sensorlake.sources.storage import staged
from sensorlake.sources.tables import read_tables
from tests.oracle import assert_same, connect, rows_of_spark
from tests.seed import frame

NIGHT = dt.datetime(2026, 2, 1, 23, 50)


def minutes(n: float) -> dt.datetime:
    return NIGHT + dt.timedelta(minutes=n)


def test_short_gaps_are_bridged_over_midnight(spark):
    devices = frame(spark, "devices", [(1, 1, "GZ1", None)])
    layout = frame(spark, "device_sensors", [(7, 1, 4, None, 1)])
    sensors = frame(spark, "sensors", [(4, "Temperature", "°C", None, 10)])
    words = [(0, "0064"), (5, "ZZZZ"), (20, "0078"), (20, "008C"), (80, "0000"), (141, "0064"), (145, "000A")]
    readings = frame(spark, "readings", [(n, 1, minutes(m), w) for n, (m, w) in enumerate(words)] + [(9, 1, None, "0001")])
    got = sorted((r.grid_ts, round(r.value, 6), r.measured) for r in comparison.gridded_readings(readings, devices, layout, sensors).collect())
    # 23:50 is 10, 00:10 the mean of 12 and 14; exactly an hour later comes 0; the next gap is a minute longer; 02:15 is measured.
    assert got == [(minutes(10), 11.5, False), (minutes(25), 11.916667, False), (minutes(40), 8.666667, False), (minutes(55), 5.416667, False),
                   (minutes(70), 2.166667, False), (minutes(145), 1.0, True)]
    with pytest.raises(ValueError, match="divide"):
        comparison.gridded_readings(readings, devices, layout, sensors, step=dt.timedelta(minutes=7))


def test_drift_against_the_group(spark):
    devices = frame(spark, "devices", [(n, 1 if n < 4 else 2, f"GZ{n}", None) for n in range(1, 5)])
    layout = frame(spark, "device_sensors", [(10 + n, n, 4, None, 1) for n in range(1, 5)])
    sensors = frame(spark, "sensors", [(4, "Temperature", "°C", None, 10)])
    zones = frame(spark, "zones", [(1, 1, "Z1", None, None), (2, None, "Z2", None, None)])
    # All rise together; the third probe gains another 2.4 degrees a day.
    rows = [(100 * n + h, n, NIGHT + dt.timedelta(hours=h), f"{200 + 5 * h + (h if n == 3 else 0):04X}") for n in range(1, 5) for h in range(30)]
    got = comparison.probe_drift(frame(spark, "readings", rows), devices, layout, sensors, zones, "2026-03-01 00:00:00").collect()
    assert {r.device_sensor_id: (r.hours, round(r.mean_offset, 6), round(r.drift_per_day, 6)) for r in got} == {
        11: (30, 0.0, 0.0), 12: (30, 0.0, 0.0), 13: (30, 1.45, 2.4)}


def test_wording_of_log_lines(spark):
    lines = [("disk  sda1 at 91 % full", "error"), ("disk sdb at 7 % full", "other"), ("disk sdc at 8 % full", "other"), ("  ", "other"), (None, "other")]
    parsed = spark.createDataFrame([(m, k, NIGHT) for m, k in lines], "message string, kind string, ts timestamp_ntz")
    shapes = staged(spark, log_templates.line_shapes(parsed), new_work_dir(spark, "test-shapes"))
    assert [tuple(r) for r in log_templates.log_templates(shapes, one_in=2).collect()] == [("disk * at * % full", 3, 1, NIGHT, NIGHT)]
    assert log_templates.log_templates(shapes.limit(0)).count() == 0


def test_summary_of_batches_equals_one_of_all_readings(spark, data_root):
    location, path = str(data_root / "odd"), new_work_dir(spark, "test-summary")
    readings, *catalog = read_tables(spark, location, "readings", "devices", "device_sensors", "sensors")
    middle = readings.selectExpr("percentile(reading_id, 0.5)").first()[0]
    old, new = readings.where(f"reading_id <= {middle}"), readings.where(f"reading_id > {middle}")
    for rows, batch in [(new.where("reading_id % 2 = 0"), "even"), (old, "old"), (new.where("reading_id % 2 = 1"), "odd")]:
        storage_jobs.refresh_daily_summary(spark, path, rows, *catalog, batch)
    storage_jobs.refresh_daily_summary(spark, path, old, *catalog, "old")  # a retry adds nothing
    got = storage_jobs.stored_daily_summary(spark, path, ["even", "odd"])
    con = connect(location)
    assert_same(got.drop("refreshed"), con, DAILY_SUMMARY_SQL)
    con.execute(f"CREATE OR REPLACE VIEW readings AS SELECT * FROM read_parquet('{location}/readings.parquet') WHERE reading_id > {middle}")
    touched = con.execute(f"SELECT device_sensor_id, day FROM ({DAILY_SUMMARY_SQL})").fetchall()
    assert {k[0] for k in touched} and len(touched) == sum(rows_of_spark(got.where("refreshed"), ["device_sensor_id", "day"]).values())
