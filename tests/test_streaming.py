"""Streams equal their batch twins across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from sensorlake import schemas
from sensorlake.operators import ingest, monitoring, timeseries
from sensorlake.session import new_work_dir
from sensorlake.sources import storage
from sensorlake.streaming import ingest as stream_ingest
from sensorlake.streaming import rate_limit
from sensorlake.streaming.ingest import start_stream_ingest, stream_rate_limit_to
from sensorlake.streaming.latest import latest_from_snapshot, read_snapshot, start_stream_latest
from sensorlake.streaming.logs import start_stream_log_events
from sensorlake.streaming.poll import start_stream_poll_ingest
from sensorlake.streaming.sinks import write_batch
from tests.seed import ALLOWLIST, DEVICES, ZONES, frame

T0 = dt.datetime(2025, 8, 15, 10, 0, 0)


def burst_messages(spark):
    """Made-up bursts: client a sends 5 messages in each of three minutes, b sends 2."""
    rows, n = [], 0
    for minute in range(3):
        for k in range(5):
            n += 1
            rows.append((n, T0 + dt.timedelta(minutes=minute, seconds=k), "a", 30,
                         '{"deviceName":"CZ1","data":"01F4"}'))
        n += 1
        rows.append((n, T0 + dt.timedelta(minutes=minute, seconds=30), "b",
                     9_000_000 if minute == 1 else 30, '{"deviceName":"MZ1","data":"01F4"}'))
    return frame(spark, "messages", rows)


def land_in_batches(df, folder, order_col, n):
    """Append one file per slice of ``order_col`` ranks, in order."""
    rows = df.orderBy(order_col).collect()
    size = (len(rows) + n - 1) // n
    for i in range(n):
        part = rows[i * size:(i + 1) * size]
        if part:
            df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.mode(
                "append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_rate_limit_matches_batch_over_restart(spark):
    work = new_work_dir(spark, "test-stream-rl")
    messages = burst_messages(spark)
    rows = messages.orderBy("received_at").collect()
    first, rest = rows[:8], rows[8:]
    spark.createDataFrame(first, messages.schema).coalesce(1).write.parquet(f"{work}/in")
    run(stream_rate_limit_to(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt", limit=3))
    for chunk in (rest[:5], rest[5:]):
        spark.createDataFrame(chunk, messages.schema).coalesce(1).write.mode("append").parquet(
            f"{work}/in")
    run(stream_rate_limit_to(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt", limit=3))
    streamed = {r.message_id: r.admitted for r in spark.read.parquet(f"{work}/out/admitted").collect()}
    batch = {r.message_id: r.admitted for r in ingest.rate_limit(messages, limit=3).collect()}
    assert streamed == batch
    assert list(batch.values()).count(False) == 6


def test_stream_ingest_matches_batch(spark, tmp_path):
    work = new_work_dir(spark, "test-stream-ingest")
    catalog_dir = str(tmp_path / "catalog")
    frame(spark, "allowlist", ALLOWLIST).write.parquet(f"{catalog_dir}/allowlist.parquet")
    frame(spark, "devices", DEVICES).write.parquet(f"{catalog_dir}/devices.parquet")
    messages = burst_messages(spark)
    land_in_batches(messages, f"{work}/in", "received_at", 3)
    store = f"{work}/readings"
    storage.write_readings_store(frame(spark, "readings", [(70, 1, T0, "0001")]), store)
    run(start_stream_ingest(spark, f"{work}/in", catalog_dir, store, f"{work}/out", f"{work}/ckpt",
                            limit=3))
    cols = ["message_id", "device_id", "ts", "encoded_data", "ts_defaulted"]
    readings = storage.open_store(spark, store)
    streamed = sorted(tuple(r) for r in readings.join(spark.read.parquet(f"{work}/out/accepted"), "reading_id").select(*cols).collect())
    batch = sorted(tuple(r) for r in ingest.ingest_messages(
        messages, frame(spark, "allowlist", ALLOWLIST), frame(spark, "devices", DEVICES),
        limit=3).select(*cols).collect())
    assert streamed == batch
    quarantined = spark.read.parquet(f"{work}/out/quarantine").count()
    assert quarantined + len(streamed) == messages.count()
    assert readings.count() == readings.select("reading_id").distinct().count() == len(streamed) + 1
    newest = timeseries.latest_readings(readings, frame(spark, "devices", DEVICES), frame(spark, "zones", ZONES)).first()
    assert newest.reading_id > 70


def test_stream_latest_keeps_newest_even_when_older_arrives_later(spark):
    work = new_work_dir(spark, "test-stream-latest")
    rows = [(1, 1, T0, "0001"), (2, 2, T0, "0002"), (3, 1, T0 + dt.timedelta(hours=1), "0003"),
            (4, 1, T0 - dt.timedelta(days=3), "0004"), (5, 2, None, "0005"),
            (6, 2, T0, "0006")]
    readings = frame(spark, "readings", rows)
    land_in_batches(readings, f"{work}/in", "reading_id", 3)
    run(start_stream_latest(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt"))
    devices, zones = frame(spark, "devices", DEVICES), frame(spark, "zones", ZONES)
    streamed = latest_from_snapshot(read_snapshot(spark, f"{work}/out"), devices, zones).collect()
    batch = timeseries.latest_readings(readings, devices, zones).collect()
    assert streamed == batch
    assert [(r.code, r.reading_id) for r in batch] == [("CZ1", 3), ("CZ2", 6)]


def test_stream_log_events_matches_batch(spark):
    work = new_work_dir(spark, "test-stream-logs")
    lines = ["2025-08-15 10:00:00,123 [INFO] webhook: Webhook processed: CZ1 -> 01F4",
             "2025-08-15 10:00:01,456 [ERROR] MELON/MZ1 - Timeout (attempt 1)",
             "[2025-08-15 03:00:02] Database connection: OK", "", "", "KeyError: 0",
             "2025-08-15 10:05:00 - Data fetch completed"]
    for chunk in (lines[:3], lines[3:]):
        spark.createDataFrame([(v,) for v in chunk], "value string").coalesce(1).write.mode(
            "append").option("lineSep", "\n").text(f"{work}/in")
        run(start_stream_log_events(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt"))
    streamed = sorted(map(tuple, spark.read.parquet(f"{work}/out").collect()), key=str)
    batch = sorted(map(tuple, monitoring.parse_logs(frame(spark, "log_lines", [(v,) for v in lines]))
                       .collect()), key=str)
    assert streamed == batch


def test_late_message_is_counted_with_its_minute(spark):
    """A message two minutes behind the newest shares the quota of its minute; far behind, its counter has expired."""
    work = new_work_dir(spark, "test-late")
    body = '{"deviceName":"CZ1","data":"01F4"}'
    batches = [[(1, T0, "a", 30, body), (2, T0, "a", 30, body)], [(3, T0 + dt.timedelta(minutes=2), "a", 30, body)],
               [(4, T0, "a", 30, body), (5, T0, "b", 30, body)], [(6, T0 + dt.timedelta(minutes=10), "a", 30, body)],
               [(7, T0, "a", 30, body)]]
    for rows in batches:
        frame(spark, "messages", rows).write.mode("append").parquet(f"{work}/in")
        run(stream_rate_limit_to(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt", limit=2))
    got = {r.message_id: r.admitted for r in spark.read.parquet(f"{work}/out/admitted").collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: True, 6: True, 7: True}


def test_replayed_batch_leaves_nothing_behind(spark):
    work = new_work_dir(spark, "test-replay")
    rows = spark.createDataFrame([(1, T0), (2, T0 + dt.timedelta(days=1))], "id int, ts timestamp_ntz")
    write_batch(rows, 7, f"{work}/out")
    write_batch(rows.filter("id = 2"), 7, f"{work}/out")
    assert [r.id for r in spark.read.parquet(f"{work}/out").collect()] == [2]


def test_replay_under_another_catalog_follows_the_first_decision(spark, monkeypatch):
    """A batch fails before, or after, its readings are stored; then the allowlist changes and the batch is replayed."""
    messages = burst_messages(spark)
    for broken in ("append_batch", "write_batch"):
        work = new_work_dir(spark, "test-changed-catalog")
        frame(spark, "allowlist", ALLOWLIST).write.parquet(f"{work}/first/allowlist.parquet")
        frame(spark, "allowlist", []).write.parquet(f"{work}/second/allowlist.parquet")
        for catalog in ("first", "second"):
            frame(spark, "devices", DEVICES).write.parquet(f"{work}/{catalog}/devices.parquet")

        def fail(*_):
            raise OSError("made-up failure")

        with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
            patch.setattr(stream_ingest, broken, fail)
            stream_ingest.ingest_batch(messages, 0, f"{work}/first", f"{work}/readings", f"{work}/out", limit=3)
        for _ in range(2):
            stream_ingest.ingest_batch(messages, 0, f"{work}/second", f"{work}/readings", f"{work}/out", limit=3)
        accepted = [r.message_id for r in spark.read.parquet(f"{work}/out/accepted").collect()]
        rejected = [r.message_id for r in spark.read.parquet(f"{work}/out/quarantine").collect()]
        assert accepted and sorted(accepted + rejected) == sorted(r.message_id for r in messages.collect())
        assert storage.open_store(spark, f"{work}/readings").count() == len(accepted)


def test_poll_stream_and_push_stream_share_the_store(spark):
    work = new_work_dir(spark, "test-poll-stream")
    for name, rows in (("allowlist", ALLOWLIST), ("devices", DEVICES)):
        frame(spark, name, rows).write.parquet(f"{work}/catalog/{name}.parquet")
    messages = burst_messages(spark)
    stream_ingest.ingest_batch(messages, 0, f"{work}/catalog", f"{work}/readings", f"{work}/push")
    pushed = storage.open_store(spark, f"{work}/readings").count()
    body = '{"m2m:cin":{"con":"{\\"data\\":\\"01F4\\"}"}}'
    columns = ["response_id", "run_id", "app_name", "device_code", "attempt", "fetched_at", "http_status", "body"]
    rows = [dict(zip(columns, (n, n, "app", "CZ1", 1, T0, 200, body), strict=True)) for n in (1, 2)]
    names = schemas.POLL_RESPONSES.names
    for row in rows:  # one run at a time, with a restart in between
        frame(spark, "poll_responses", [tuple(row.get(n) for n in names)]).write.mode("append").parquet(f"{work}/in")
        run(start_stream_poll_ingest(spark, f"{work}/in", f"{work}/catalog", f"{work}/readings", f"{work}/poll", f"{work}/ckpt"))
    ids = [r.reading_id for r in storage.open_store(spark, f"{work}/readings").collect()]
    assert pushed and len(ids) == len(set(ids)) == pushed + 2
    assert {r.response_id for r in spark.read.parquet(f"{work}/poll/stored").collect()} == {1, 2}


def test_rate_counters_expire_and_survive_a_restart(spark):
    work, stored = new_work_dir(spark, "test-expiry"), []
    clients = [f"10.0.0.{n}" for n in range(5)]  # made up
    for batch in range(51):
        at = T0 + dt.timedelta(minutes=batch)
        rows = [(batch * 10 + n, at + dt.timedelta(seconds=n), client, 30, "{}") for n, client in enumerate(clients)]
        before = rate_limit.counted_earlier(frame(spark, "messages", rows), batch, f"{work}/counts").collect()
        assert {r.minute for r in before} == {at - dt.timedelta(minutes=n) for n in (1, 2, 3) if n <= batch}
        stored.append(sum(1 for _ in open_counters(spark, f"{work}/counts")))
    assert set(stored[6:]) == {30}  # two folders with three minutes each
    again = rate_limit.counted_earlier(frame(spark, "messages", rows), 50, f"{work}/counts").collect()
    assert sorted(again) == sorted(before)  # a replay sees what the first attempt saw
    assert sum(1 for _ in open_counters(spark, f"{work}/counts")) == 30


def open_counters(spark, path):
    return spark.read.schema(rate_limit.COUNTERS).option("recursiveFileLookup", True).parquet(path).collect()
