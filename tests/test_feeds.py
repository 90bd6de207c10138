"""Storing both feeds, replaying the quarantine and overdue maintenance, on a store built from the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import ingest, poll
from sensorlake.plans import storage_jobs
from sensorlake.sources import storage
from sensorlake.sources.tables import read_table, read_tables


@pytest.fixture
def store(spark, sf_small, tmp_path):
    path = str(tmp_path / "readings")
    storage.write_readings_store(read_table(spark, sf_small, "readings"), path)
    return path


def test_batch_retried_is_stored_once(spark, sf_small, tmp_path, store):
    messages, responses, allowlist, devices = read_tables(spark, sf_small, "messages", "poll_responses", "allowlist", "devices")
    before = storage.open_store(spark, store).count()
    pushed = ingest.ingest_messages(messages, allowlist, devices).count()
    polled = poll.ingest_poll_responses(responses, devices).count()
    logs, results = str(tmp_path / "logs"), []
    for _ in range(2):
        out = storage_jobs.ingest_both_feeds(spark, store, messages, responses, allowlist, devices, logs, "one")
        results.append(sorted(out.collect(), key=lambda r: r.device_id))
        ids = storage.open_store(spark, store).agg(F.count("*"), F.countDistinct("reading_id")).first()
        assert tuple(ids) == (before + pushed + polled,) * 2
        assert spark.read.parquet(f"{logs}/quarantine").count() == messages.count() - pushed
    assert results[0] == results[1]
    assert sum(r.pushed for r in results[0]) == pushed and sum(r.polled for r in results[0]) == polled
    assert pushed and polled


def test_replay_takes_accepted_messages_out(spark, sf_small, tmp_path, store):
    messages, allowlist, devices, aliases = read_tables(spark, sf_small, "messages", "allowlist", "devices", "aliases")
    work = str(tmp_path / "work")
    storage_jobs.ingest_messages_into(spark, store, messages, allowlist, devices, work)
    before, held = storage.open_store(spark, store).count(), spark.read.parquet(f"{work}/quarantine").count()

    def replay(batch):
        return storage_jobs.replay_quarantine(spark, store, f"{work}/quarantine", messages, allowlist, devices, aliases, work, batch)

    rows = replay("one").collect()
    unrecognised = ingest.route_messages(messages, allowlist, devices).where("outcome IN ('unknown_device', 'unregistered_device')")
    assert sorted((r.message_id, r.first_outcome) for r in rows) == sorted(map(tuple, unrecognised.collect()))
    accepted = [r for r in rows if r.retry_outcome == "accepted"]
    codes = {r.code: r.device_id for r in devices.collect()}
    assert accepted and all(codes[r.device_code] == r.device_id and r.ts and r.encoded_data for r in accepted)
    assert all(r.device_id is r.ts is r.encoded_data is None for r in rows if r.retry_outcome != "accepted")
    assert not [r for r in replay("two").collect() if r.retry_outcome == "accepted"]
    assert storage.open_store(spark, store).count() == before + len(accepted)
    assert storage_jobs.still_quarantined(spark, f"{work}/quarantine", work).count() == held - len(accepted)


def test_overdue_nights_follow_each_other(spark, tmp_path, store):
    nights, log = ["2026-02-28 00:00:00", "2026-03-01 00:00:00"], str(tmp_path / "log")
    first = storage_jobs.catch_up_maintenance(spark, store, nights, log).orderBy("as_of").collect()
    assert first[0].total_after == first[1].total_before < first[0].total_before
    again = storage_jobs.catch_up_maintenance(spark, store, nights, log).collect()
    assert all(r.total_before == r.total_after == first[1].total_after for r in again)
    assert spark.read.text(log).count() == 4
