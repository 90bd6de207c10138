"""Alarms on unsafe values equal a plain walk through the messages, over a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sensorlake.operators import decode, ingest
from sensorlake.operators.conditions import SAFE_RANGES
from sensorlake.session import new_work_dir
from sensorlake.sources.tables import read_tables
from sensorlake.streaming import alerts


def walked(spark, location):
    """Each alarm as a row of the alarm table, found one value at a time."""
    messages, allowlist, *catalog = read_tables(spark, location, "messages", "allowlist", "devices", "device_sensors", "sensors")
    readings = ingest.accepted_readings(ingest.route(messages, allowlist, catalog[0])).withColumnRenamed("message_id", "reading_id")
    arrived = {r.message_id: r.received_at for r in messages.collect()}
    values = decode.decode_long(readings, *catalog).where("value IS NOT NULL AND ts IS NOT NULL").collect()
    found, still_open = [], {}
    for v in sorted(values, key=lambda v: (arrived[v.reading_id], v.reading_id)):
        at = arrived[v.reading_id]
        if v.sensor_type not in SAFE_RANGES or abs(v.ts - at) > dt.timedelta(hours=1):
            continue
        low, high = SAFE_RANGES[v.sensor_type]
        alarm = still_open.get(v.device_sensor_id)
        if low <= v.value <= high:
            if alarm:
                still_open.pop(v.device_sensor_id)[5] = at
        elif alarm:
            alarm[6:] = [alarm[6] + 1, min(alarm[7], v.value), max(alarm[8], v.value)]
        else:
            alarm = [v.device_sensor_id, v.reading_id, v.code, v.sensor_type, at, None, 1, v.value, v.value]
            still_open[v.device_sensor_id] = alarm
            found.append(alarm)
    return sorted(map(tuple, found), key=str)


def test_alarms_equal_a_walk_over_a_restart(spark, sf_small):
    work = new_work_dir(spark, "test-alerts")
    messages = read_tables(spark, sf_small, "messages")[0]
    middle = messages.agg(F.percentile_approx(F.unix_micros(F.col("received_at").cast("timestamp")), 0.5)).first()[0]
    late = F.unix_micros(F.col("received_at").cast("timestamp")) > middle
    for part in (messages.where(~late), messages.where(late)):
        part.write.mode("append").parquet(f"{work}/landing")
        query = alerts.start_stream_alerts(spark, f"{work}/landing", sf_small, f"{work}/out", f"{work}/checkpoint")
        query.awaitTermination()
    got = sorted(map(tuple, alerts.alarms(spark, f"{work}/out").collect()), key=str)
    want = walked(spark, sf_small)
    assert got == want
    assert any(a[5] is None for a in want) and any(a[6] > 1 for a in want)
