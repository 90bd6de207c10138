"""Looking up message devices in the catalog and allowlist. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt

from sensorlake.operators import ingest
from sensorlake.plans import storage_jobs
from sensorlake.session import new_work_dir
from tests.seed import frame

NAMES = ["CZ1", "cz1", " CZ1", "MZ1", "Probe_NFT_01", None, "CZ1"]


def messages(spark):
    bodies = ['{"data":"01"}' if name is None else '{"deviceName":"%s","data":"01"}' % name for name in NAMES]
    return frame(spark, "messages", [(n, dt.datetime(2026, 1, 5), "10.0.0.1", 40, body) for n, body in enumerate(bodies)])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_device_ids_by_exact_name(spark):
    devices = frame(spark, "devices", [(7, 1, "CZ1", None), (8, 1, "MZ1", None), (9, 1, "SZ1", None)])
    assert rows(ingest.resolve_device_ids(messages(spark), devices)) == [(0, "CZ1", 7), (3, "MZ1", 8), (6, "CZ1", 7)]


def test_known_devices_once_each(spark):
    listed = frame(spark, "allowlist", [("B", 2, "CZ1"), ("A", 1, "CZ1"), ("A", 1, "CZ1"), ("A", 1, "Probe_NFT_01"), ("A", 1, " CZ1")])
    assert rows(ingest.filter_known_devices(messages(spark), listed)) == [(0, "CZ1"), (2, " CZ1"), (4, "Probe_NFT_01"), (6, "CZ1")]


def test_first_application_by_order(spark):
    listed = frame(spark, "allowlist", [("A", 2, "CZ1"), ("Z", 1, "CZ1"), ("Z", 1, "CZ1"), ("A", 2, "MZ1")])
    assert rows(ingest.attach_application(messages(spark), listed)) == [
        (0, "CZ1", "Z"), (1, "cz1", None), (2, " CZ1", None), (3, "MZ1", "A"), (4, "Probe_NFT_01", None), (6, "CZ1", "Z")]


def test_catalog_load_resolves_zone_codes(spark):
    zones = frame(spark, "zones", [(5, 1, "Z1", None, None), (6, None, "Z01", None, None)])
    load = spark.createDataFrame([(1, "CZ1", "Z1", "soil"), (2, "CZ2", "z1", None), (3, "CZ3", None, None), (4, "CZ4", "Z01", None)],
                                 "device_id bigint, code string, zone_code string, description string")
    folder = new_work_dir(spark, "test-load")
    assert rows(storage_jobs.load_catalog(spark, load, zones, folder)) == [(1, 5, "CZ1", "soil"), (4, 6, "CZ4", None)]
    assert spark.read.parquet(f"{folder}/devices.parquet").count() == 2
    assert {r.device_id: r.zone_code for r in spark.read.parquet(f"{folder}/rejected-load-rows").collect()} == {2: "z1", 3: None}
