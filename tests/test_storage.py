"""Retention, the readings store and the writing jobs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.operators import retention
from pyspark.sql import functions as F
from sensorlake import schemas
from sensorlake.sources.tables import read_table
from sensorlake.plans import storage_jobs
from sensorlake.session import new_work_dir
from sensorlake.sources import storage
from tests.seed import ALLOWLIST, DEVICES, frame

AS_OF = dt.datetime(2025, 8, 15, 3, 30)

# Retention boundaries around the 7-, 90- and 365-day cutoffs; (id, ts, kept).
BOUNDARY = [
    (1, dt.datetime(2024, 8, 11, 23, 0), True),    # Sunday, first of its week
    (2, dt.datetime(2024, 8, 12, 1, 0), True),     # Monday starts a new week
    (3, dt.datetime(2024, 8, 14, 9, 0), False),    # same week as 2
    (4, dt.datetime(2024, 8, 15, 2, 0), False),    # same week as 2
    (5, dt.datetime(2024, 8, 15, 5, 0), False),    # loses its day to 4 first
    (6, dt.datetime(2024, 8, 16, 5, 0), True),     # first of its day
    (7, dt.datetime(2025, 5, 17, 1, 0), True),     # first of its day
    (8, dt.datetime(2025, 5, 17, 3, 10), False),   # same day as 7
    (9, dt.datetime(2025, 5, 17, 3, 40), False),   # loses its hour to 8 first
    (10, dt.datetime(2025, 5, 17, 4, 0), True),    # first of its hour
    (11, dt.datetime(2025, 8, 8, 3, 5), True),     # wins the tie by id
    (12, dt.datetime(2025, 8, 8, 3, 5), False),    # loses the tie
    (13, dt.datetime(2025, 8, 8, 3, 30), True),    # exactly at the cutoff
    (14, dt.datetime(2025, 8, 14, 10, 0), True),   # recent
    (15, dt.datetime(2025, 8, 14, 10, 5), True),   # recent
]


@pytest.fixture()
def boundary(spark):
    rows = [(i, 1, ts, "0001") for i, ts, _ in BOUNDARY] + [(16, 1, None, "0002")]
    return frame(spark, "readings", rows)


def kept_ids(df):
    return sorted(r.reading_id for r in df.collect())


EXPECTED = sorted([i for i, _, keep in BOUNDARY if keep] + [16])


def test_one_pass_equals_three(spark, boundary):
    assert kept_ids(retention.retain_tiered(boundary, AS_OF)) == EXPECTED
    assert kept_ids(retention.retain_sequential(boundary, AS_OF)) == EXPECTED


def test_retention_is_idempotent(spark, boundary):
    once = retention.retain_tiered(boundary, AS_OF)
    assert kept_ids(retention.retain_tiered(once, AS_OF)) == EXPECTED


def test_passes_report_their_deletions(spark, boundary):
    counts = retention.pass_deletions(boundary, AS_OF).first()
    # Pass 1 removes 9 and 12, pass 2 removes 5 and 8, pass 3 removes 3 and 4.
    assert (counts.hourly_deleted, counts.daily_deleted, counts.weekly_deleted) == (2, 2, 2)


def test_store_retention_rewrites_and_drops_emptied_dates(spark, boundary):
    work = new_work_dir(spark, "test-retention")
    store = f"{work}/readings"
    storage.write_readings_store(boundary, store)
    removed = storage_jobs.apply_retention_to_store(spark, store, AS_OF, f"{work}/a")
    assert sum(removed.values()) == len(BOUNDARY) + 1 - len(EXPECTED)
    assert kept_ids(storage.open_store(spark, store)) == EXPECTED
    # 2024-08-14 lost its only row: the store has no such date any more.
    assert dt.date(2024, 8, 14) not in {r.reading_date for r in storage.open_store(spark, store).collect()}
    # What was stored before is still there for whoever cleans up.
    assert kept_ids(spark.read.parquet(f"{store}/version=0")) == sorted([i for i, _, _ in BOUNDARY] + [16])
    again = storage_jobs.apply_retention_to_store(spark, store, AS_OF, f"{work}/b")
    assert sum(again.values()) == 0
    assert kept_ids(storage.open_store(spark, store)) == EXPECTED


def test_ingest_appends_with_fresh_ids(spark):
    work = new_work_dir(spark, "test-ingest")
    store = f"{work}/readings"
    existing = frame(spark, "readings", [(100, 1, dt.datetime(2025, 1, 1), "0001")])
    storage.write_readings_store(existing, store)
    arrival = dt.datetime(2025, 8, 15, 12, 0)
    bodies = ['{"deviceName":"CZ1","data":"01F4"}', '{"deviceName":"CZ1","data":"01F4"}',
              '{"deviceName":"nope","data":"01F4"}']
    messages = frame(spark, "messages", [(i + 1, arrival, "10.0.0.1", 40, b)
                                         for i, b in enumerate(bodies)])
    accepted = storage_jobs.ingest_messages_into(
        spark, store, messages, frame(spark, "allowlist", ALLOWLIST),
        frame(spark, "devices", DEVICES), work)
    assert accepted.count() == 2
    rows = storage.open_store(spark, store).collect()
    assert len(rows) == 3
    assert len({r.reading_id for r in rows}) == 3
    quarantine = spark.read.parquet(f"{work}/quarantine").collect()
    assert [(r.message_id, r.outcome) for r in quarantine] == [(3, "unknown_device")]


def test_ingest_retried_under_its_name_adds_nothing(spark, monkeypatch):
    work = new_work_dir(spark, "test-retry")
    arrival = dt.datetime(2025, 8, 15, 12, 0)
    messages = frame(spark, "messages", [(1, arrival, "a", 40, '{"deviceName":"CZ1","data":"01F4"}'), (2, None, "a", 40, '{"deviceName":"CZ1","data":"01F5"}'),
                                         (3, arrival, "a", 40, "no json")])
    tables = [messages, frame(spark, "allowlist", ALLOWLIST), frame(spark, "devices", DEVICES)]

    def ingest(attempt):
        return storage_jobs.ingest_messages_into(spark, f"{work}/readings", *tables, f"{work}/{attempt}", quarantine=f"{work}/quarantine",
                                                 batch="one", as_of=AS_OF)

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(storage, "write_table")  # the store is written, the quarantine isn't
        patch.setattr(storage, "reserve_ids", lambda *_: (1, False))
        ingest("first")
    storage.write_table(spark.createDataFrame([("one", 1, 4)], "batch string, first_id bigint, next_id bigint"), f"{work}/readings-ids")
    for attempt in ("second", "third"):
        ingest(attempt)
        rows = storage.open_store(spark, f"{work}/readings").orderBy("reading_id").collect()
        assert [(r.ts, r.encoded_data) for r in rows] == [(arrival, "01F4"), (AS_OF, "01F5")]
        assert [r.message_id for r in spark.read.parquet(f"{work}/quarantine").collect()] == [3]


def test_export_document_shape(spark):
    readings = frame(spark, "readings", [
        (1, 1, dt.datetime(2026, 2, 28, 1, 0), "0001"),
        (2, 1, dt.datetime(2026, 2, 28, 2, 0), "0002"),
        (3, 1, dt.datetime(2026, 2, 28, 9, 0, 0, 5), "0003"),
        (4, 2, dt.datetime(2026, 2, 27, 9, 0), "0004")])
    docs = storage_jobs.export_documents(readings, frame(spark, "devices", DEVICES),
                                         "2026-03-01 00:00:00").collect()
    assert len(docs) == 1
    doc = json.loads(docs[0].doc)
    assert doc == {"status": "success", "device_code": "CZ1", "interval": "4h", "count": 2,
                   "readings": [{"encoded_data": "0003", "timestamp": "2026-02-28T09:00:00.000005"},
                                {"encoded_data": "0002", "timestamp": "2026-02-28T02:00:00.000000"}]}


def test_nightly_maintenance_thins_the_store_once(spark, sf_small):
    work = new_work_dir(spark, "test-nightly")
    store = f"{work}/readings"
    storage.write_readings_store(read_table(spark, sf_small, "readings"), store)
    first, second = (storage_jobs.run_nightly_maintenance(spark, store, log=f"{work}/log").first() for _ in range(2))
    assert first.total_before > first.total_after == second.total_before == second.total_after
    assert storage.open_store(spark, store).count() == first.total_after
    assert spark.read.text(f"{work}/log").count() == 2


def test_scan_rejects_other_columns(spark, sf_small):
    assert storage_jobs.scan_tables(spark, sf_small).columns[-1] == "reading_date"
    folder = new_work_dir(spark, "test-scan")
    for name in (*schemas.CATALOG_TABLES, "readings"):
        table = read_table(spark, sf_small, name)
        table = table.withColumn("code", F.lit(1)) if name == "devices" else table
        table.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(ValueError, match="devices: column code"):
        storage_jobs.scan_tables(spark, folder)


def test_compaction_keeps_every_reading_in_few_files(spark):
    store = f"{new_work_dir(spark, 'test-compact')}/readings"
    times = [dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 2), None]
    rows = [(i, i % 5, times[i % 3], f"{i:04X}") for i in range(60)] + [(60, 1, None, None)] * 2
    for part in range(3):
        storage.append_to_store(frame(spark, "readings", rows[part::3] + [(100 + part, 1, times[0], "00")]), store)
    storage.append_to_store(frame(spark, "readings", [(200, 1, dt.datetime(2025, 1, 3), "00")]), store)
    before = sorted(storage.open_store(spark, store).collect(), key=str)
    sizes = {r.reading_date: (r.readings, r.files_before, r.files_after) for r in storage_jobs.compact_store(spark, store).collect()}
    assert sizes[dt.date(2025, 1, 1)] == (23, 3, 1) and sizes[dt.date(2025, 1, 3)] == (1, 1, 1)
    assert sizes[None][0] == 22 and all(after == 1 for _, _, after in sizes.values())
    assert sorted(storage.open_store(spark, store).collect(), key=str) == before
    assert not storage.compact(spark, store, 128 << 20)
    # Which versions count is decided from folder names, before any file is read.
    plan = storage.open_store(spark, store)._jdf.queryExecution().simpleString()
    assert "version" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0] and "DataFilters: []" in plan
    # The date with one file was left alone.
    assert [r.reading_id for r in storage.read_store(spark, store).where("reading_date = '2025-01-03'").collect()] == [200]


def test_large_dates_are_split_and_interrupted_rewrites_change_nothing(spark, monkeypatch):
    store = f"{new_work_dir(spark, 'test-split')}/readings"
    day = dt.datetime(2025, 1, 1)
    for part in range(8):
        rows = spark.range(part * 20000, part * 20000 + 20000).select(
            F.col("id").alias("reading_id"), F.lit(1).cast("bigint").alias("device_id"), F.lit(day).cast("timestamp_ntz").alias("ts"),
            F.md5(F.col("id").cast("string")).alias("encoded_data"))
        storage.append_to_store(rows.coalesce(1), store)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        def stop(*_):
            raise InterruptedError
        patch.setattr(storage, "switch_dates", stop)
        storage.compact(spark, store, 2_000_000)
    assert storage.open_store(spark, store).count() == 160_000
    result = storage_jobs.compact_store(spark, store, 2_000_000).first()
    assert result.files_before == 8 and 2 <= result.files_after < 8
    ids = storage.open_store(spark, store).agg(F.count("*"), F.countDistinct("reading_id")).first()
    assert tuple(ids) == (160_000, 160_000)
    assert not storage.compact(spark, store, 2_000_000)
