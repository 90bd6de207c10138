"""Tasks stay as large as they are when tables grow."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from sensorlake.operators import comparison, outages
from sensorlake.plans import storage_jobs
from sensorlake.session import new_work_dir
from sensorlake.sources import storage
from tests.seed import DEVICES, SENSORS, ZONES, frame

AS_OF = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(n, 1, AS_OF - dt.timedelta(minutes=10 * n), "0001") for n in range(40)]
    layout = [(1, 1, 1, None, 1)]
    return {"readings": frame(spark, "readings", rows), "devices": frame(spark, "devices", DEVICES),
            "device_sensors": frame(spark, "device_sensors", layout), "sensors": frame(spark, "sensors", SENSORS),
            "zones": frame(spark, "zones", ZONES)}


def parts(df, *key):
    columns = ", ".join(rf"{name}#\d+L?" for name in key)
    return int(re.search(rf"RepartitionByExpression \[{columns}\], (\d+)", df._jdf.queryExecution().optimizedPlan().toString())[1])


def test_probe_health_sorts_parts_of_bounded_size(tables, monkeypatch):
    monkeypatch.setattr(outages, "TOGETHER", 2)
    got = outages.probe_health(*[tables[t] for t in ("readings", "devices", "device_sensors", "sensors")], AS_OF)
    assert parts(got, "device_sensor_id", "day") == 20
    assert [(r.readings, r.bad, r.stuck_s) for r in got.collect()] == [(40, 0, 39 * 600)]


def test_probe_drift_compares_parts_of_bounded_size(tables, monkeypatch):
    monkeypatch.setattr(comparison, "TOGETHER", 2)
    got = comparison.probe_drift(*[tables[t] for t in ("readings", "devices", "device_sensors", "sensors", "zones")], AS_OF, 1, 1)
    assert parts(got, "code", "hour") == parts(got, "plant_id", "sensor_type", "hour") == 20
    assert [(r.hours, r.mean_offset) for r in got.collect()] == [(8, 0)]


def test_retention_writes_payloads_to_the_store_alone(spark, tables):
    work = new_work_dir(spark, "test-retention")
    storage.write_readings_store(tables["readings"], f"{work}/readings")
    removed = storage_jobs.apply_retention_to_store(spark, f"{work}/readings", AS_OF + dt.timedelta(days=30), f"{work}/pass")
    assert removed == {0: 32, 1: 0, 2: 0}
    scratch = spark.read.option("recursiveFileLookup", True).parquet(f"{work}/pass")
    assert "encoded_data" not in scratch.columns
