"""Decoding and catalog queries on a hand-built catalog."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.operators import catalog, decode, timeseries
from tests.seed import DEVICES, PLANTS, SENSORS, ZONES, frame

TS = dt.datetime(2025, 8, 15, 10, 0)

# (code, payload, ph, moisture, ec, temperature, humidity, light)
GOLDEN = [
    ("CZ1", "01F402BC006400C8", 5.00, 70.0, 1.00, 20.0, None, None),
    ("CZ2", "01E802A0005A00B4", 4.88, 67.2, 0.90, 18.0, None, None),
    ("MZ1", "01F4006400C8", 5.00, None, 1.00, 20.0, None, None),
    ("MZ2", "01D4005A00B4", 4.68, None, 0.90, 18.0, None, None),
    ("SZ12", "01C8004B00A0", 4.56, None, 0.75, 16.0, None, None),
    ("SZ3", "01DC005000AA", 4.76, None, 0.80, 17.0, None, None),
    ("SZ4", "01E0005500B4", 4.80, None, 0.85, 18.0, None, None),
    ("GZ1", "00C801F4012C", None, None, None, 20.0, 50.0, 300.0),
    # Edge cases: truncated payload, junk word, maximal word, lower-case hex.
    ("CZ1", "01F402", 5.00, None, None, None, None, None),
    ("MZ1", "ZZZZ006400C8", None, None, 1.00, 20.0, None, None),
    ("CZ2", "01F402BC0064FFFF", 5.00, 70.0, 1.00, 6553.5, None, None),
    ("MZ2", "01f4006400c8", 5.00, None, 1.00, 20.0, None, None),
]


@pytest.fixture(scope="module")
def catalog_frames(spark):
    return (frame(spark, "devices", DEVICES + [(11, 1, "XZ9", None)]), frame(spark, "zones", ZONES),
            frame(spark, "plants", PLANTS), frame(spark, "sensors", SENSORS))


def readings_for(spark, payloads):
    code_to_id = {code: i for i, _, code, _ in DEVICES + [(11, 1, "XZ9", None)]}
    rows = [(n + 1, code_to_id[code], TS, payload) for n, (code, payload) in enumerate(payloads)]
    return frame(spark, "readings", rows)


def test_golden_payloads(spark, catalog_frames):
    devices = catalog_frames[0]
    readings = readings_for(spark, [(g[0], g[1]) for g in GOLDEN])
    got = {r.reading_id: r for r in decode.decode_wide(readings, devices).collect()}
    for n, expected in enumerate(GOLDEN):
        row = got[n + 1]
        values = (row.ph, row.moisture, row.ec, row.temperature, row.humidity, row.light)
        for value, want in zip(values, expected[2:]):
            assert (value is None and want is None) or value == pytest.approx(want), expected


def test_unknown_prefix_decodes_to_nulls(spark, catalog_frames):
    devices = catalog_frames[0]
    row = decode.decode_wide(readings_for(spark, [("XZ9", "01F402BC006400C8")]), devices).first()
    assert all(row[c] is None for c in ("ph", "moisture", "ec", "temperature", "humidity", "light"))


def test_seed_layouts(spark, catalog_frames):
    devices, _, _, sensors = catalog_frames
    layouts = catalog.assign_sensor_layouts(devices, sensors, catalog.templates_frame(spark))
    rows = layouts.collect()
    assert len(rows) == 34
    melon = sorted((r.sensor_order, r.sensor_label) for r in rows if r.device_id == 5)
    assert melon == [(1, "Sensor 1"), (2, "Sensor 3"), (3, "Sensor 4")]
    ambient = sorted((r.sensor_order, r.sensor_label) for r in rows if r.device_id == 10)
    assert ambient == [(1, "Air temperature"), (2, "Relative humidity"), (3, "Light intensity")]
    assert len({r.device_sensor_id for r in rows}) == 34


def test_directory_and_zone_counts(spark, catalog_frames):
    devices, zones, plants, _ = catalog_frames
    listing = catalog.list_devices(devices, zones, plants).collect()
    # Codes sort as text: SZ12 comes before SZ3.
    assert [r.code for r in listing] == sorted(c for _, _, c, _ in DEVICES) + ["XZ9"]
    assert {r.code: r.plant_name for r in listing}["GZ1"] is None
    counts = {r.name: r.zone_count for r in catalog.plant_zone_counts(plants, zones).collect()}
    assert counts == {"Chili": 4, "Melon": 2, "Lettuce": 3}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["CZ1", "MZ1", "SZ3", "GZ1"]),
                          st.text(alphabet="0123456789abcdefABCDEFZx ", max_size=20)),
                min_size=1, max_size=8))
def test_wide_and_long_agree(spark, catalog_frames, payloads):
    devices, _, _, sensors = catalog_frames
    layouts = catalog.assign_sensor_layouts(devices, sensors, catalog.templates_frame(spark))
    readings = readings_for(spark, payloads)
    wide = {r.reading_id: r for r in decode.decode_wide(readings, devices).collect()}
    column = {"pH": "ph", "Soil Moisture": "moisture", "EC": "ec", "Temperature": "temperature",
              "Humidity": "humidity", "Light": "light"}
    for r in decode.decode_long(readings, devices, layouts, sensors).collect():
        expected = wide[r.reading_id][column[r.sensor_type]]
        assert (r.value is None and expected is None) or r.value == pytest.approx(expected)


def test_latest_prefers_time_then_id(spark, catalog_frames):
    devices, zones, _, _ = catalog_frames
    rows = [(1, 1, dt.datetime(2025, 1, 1), "0001"), (2, 1, dt.datetime(2025, 1, 2), "0002"),
            (3, 1, dt.datetime(2025, 1, 2), "0003"), (4, 1, None, "0004"),
            (5, 2, None, "0005"), (6, 99, dt.datetime(2026, 1, 1), "0006")]
    latest = timeseries.latest_readings(frame(spark, "readings", rows), devices, zones).collect()
    assert [(r.code, r.reading_id) for r in latest] == [("CZ1", 3), ("CZ2", 5)]
