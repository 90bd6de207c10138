"""Reports without a fixed shape: the monitoring report and the JSON export."""

from __future__ import annotations

import json
from collections import defaultdict

from sensorlake.operators import monitoring, timeseries
from sensorlake.plans import catalog_jobs, storage_jobs
from sensorlake.sources.tables import read_table

AS_OF = "2026-03-01 00:00:00"


def test_monitoring_report_sections(spark, sf_small):
    report = catalog_jobs.webhook_monitor_report(spark, sf_small).collect()
    sections = defaultdict(list)
    for row in report:
        sections[row.section].append(row)
        json.loads(row.detail)
    assert set(sections) == {"service", "reading_counts", "device_activity", "log_outcomes",
                             "device_successes", "recent_events"}
    assert len(sections["service"]) == len(sections["reading_counts"]) == 1
    devices = read_table(spark, sf_small, "devices").count()
    assert len(sections["device_activity"]) == devices
    events = monitoring.parse_logs(read_table(spark, sf_small, "log_lines"))
    assert len(sections["log_outcomes"]) == monitoring.log_outcome_counts(events).count()
    assert len(sections["recent_events"]) == min(10, monitoring.log_tail(events, 10).count())


def test_export_matches_sampled_rows(spark, sf_small):
    docs = {r.code: json.loads(r.doc) for r in storage_jobs.export_json(spark, sf_small).collect()}
    readings = read_table(spark, sf_small, "readings")
    devices = read_table(spark, sf_small, "devices")
    sampled = defaultdict(list)
    for r in timeseries.sample_4h(readings, devices, AS_OF).collect():
        sampled[r.code].append(r)
    assert set(docs) == set(sampled)
    for code, rows in sampled.items():
        rows.sort(key=lambda r: (r.ts, r.reading_id), reverse=True)
        want = {"status": "success", "device_code": code, "interval": "4h", "count": len(rows),
                "readings": [{"encoded_data": r.encoded_data,
                              "timestamp": r.ts.strftime("%Y-%m-%dT%H:%M:%S.%f")} for r in rows]}
        assert docs[code] == want
