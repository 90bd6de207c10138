"""Climate at a reading, percentiles from summaries and matched feeds, on built rows and the test tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from sensorlake import schemas
from sensorlake.operators import climate, percentiles
from sensorlake.plans import storage_jobs
from sensorlake.session import new_work_dir
from sensorlake.sources.tables import read_table
from sensorlake.streaming.feed_match import FEED_MATCH_SQL, start_stream_feed_match
from tests.oracle import assert_same, connect
from tests.seed import frame

T0 = dt.datetime(2026, 2, 1, 23, 59)


def test_climate_is_carried_over_days_and_places(spark):
    devices = frame(spark, "devices", [(1, 1, "CZ1", None), (2, 2, "MZ1", None), (3, 1, "GZ1", None), (4, 3, "GZ2", None), (5, 9, "XZ1", None)])
    zones = frame(spark, "zones", [(1, 1, "Z1", None, None), (2, 1, "Z2", None, None), (3, None, "Z3", None, None)])
    day = dt.timedelta(days=1)
    readings = frame(spark, "readings", [
        (10, 1, T0, "0001"), (11, 3, T0 + day, "00C8"), (12, 3, T0 + day, "00D2"),  # at one time: the greater id counts
        (13, 1, T0 + day, "0001"), (14, 3, T0 + 2 * day, "ZZZZ"), (15, 1, T0 + 40 * day, None), (15, 1, T0 + 40 * day, None),
        (16, 2, T0 + day, "0001"), (17, 4, T0 + day - dt.timedelta(milliseconds=1500), "00640032"), (18, 2, None, "0001"), (19, 5, T0, "0001")])
    got = sorted((r.reading_id, r.ambient_id, r.age_s, r.temperature, r.humidity) for r in climate.ambient_at_reading(readings, devices, zones).collect())
    assert got == [(10, None, None, None, None), (13, 12, 0.0, 21.0, None), (15, 12, 39 * 86400.0, 21.0, None),
                   (15, 12, 39 * 86400.0, 21.0, None), (16, 17, 1.5, 10.0, 5.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_are_within_their_error(spark, data_root, folder):
    location = str(data_root / folder)
    got = {(r.device_sensor_id, r.days): r for r in storage_jobs.value_percentiles(spark, location).collect()}
    con = connect(location)
    exact = {}
    from sensorlake.operators.decode import DECODE_LONG_SQL
    for days in (1, 7, 30, 365):
        exact |= {(probe, days): values for probe, values in con.execute(f"""
            SELECT device_sensor_id, list(value) FROM ({DECODE_LONG_SQL}) WHERE value IS NOT NULL
              AND ts >= TIMESTAMP '2026-03-01' - INTERVAL {days} DAY AND ts < TIMESTAMP '2026-03-01' GROUP BY 1""").fetchall()}
    assert got.keys() == exact.keys()
    for key, values in exact.items():
        row, n = got[key], len(values)
        assert row.n == n and row.p50 <= row.p95
        for p, result in ((0.5, row.p50), (0.95, row.p95)):
            assert sum(v < result for v in values) <= (p + 0.01) * n and sum(v <= result for v in values) >= (p - 0.01) * n


def test_other_periods_come_from_the_same_summaries(spark, data_root):
    path = new_work_dir(spark, "test-sketches")
    storage_jobs.value_percentiles(spark, str(data_root / "odd"), summaries=path)
    stored = spark.read.schema(percentiles.SUMMARIES).parquet(path)
    two = percentiles.percentiles(stored, "2026-02-20 00:00:00", (2,))
    want = stored.where("day BETWEEN DATE '2026-02-18' AND DATE '2026-02-19'").groupBy("device_sensor_id").sum("n")
    assert {(r.device_sensor_id, r.n) for r in two.collect()} == {tuple(r) for r in want.collect()}
    assert not math.isnan(two.agg({"p50": "max"}).first()[0])


@pytest.mark.parametrize("batches", [1, 3])
def test_matched_feeds_equal_the_whole_table(spark, data_root, batches):
    location, work = str(data_root / "odd"), new_work_dir(spark, "test-match")
    rows = read_table(spark, location, "feed_readings").orderBy("reading_id").collect()
    size = -(-len(rows) // batches)
    for at in range(0, len(rows), size):
        spark.createDataFrame(rows[at:at + size], schemas.FEED_READINGS).coalesce(2).write.mode("append").parquet(f"{work}/in")
        query = start_stream_feed_match(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint")  # a restart each time
        query.awaitTermination()
        assert query.exception() is None
    assert_same(spark.read.parquet(f"{work}/out"), connect(location), FEED_MATCH_SQL)
