"""Queries without a SQL statement, checked against plain-Python versions of
their rules over the whole medium tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from sensorlake.operators import ingest, monitoring, poll
from sensorlake.sources.tables import read_table


class Invalid(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise Invalid(name)


def strict_json(text):
    """JSON that rejects repeated keys and NaN/Infinity; Invalid otherwise."""
    if not isinstance(text, str):
        raise Invalid("not text")
    try:
        return json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_no_constants)
    except (ValueError, RecursionError) as err:
        raise Invalid(str(err)) from err


def _embedded(value):
    if not isinstance(value, str):
        return None
    try:
        inner = strict_json(value)
    except Invalid:
        return None
    return inner if isinstance(inner, dict) else None


def _at(doc, *keys):
    for key in keys:
        if not isinstance(doc, dict):
            return None
        doc = doc.get(key)
    return doc


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def medium(request, spark, data_root):
    """The medium tables, and the small copy with nulls, repeats and dangling keys."""
    location = str(data_root / request.param)
    names = ("messages", "allowlist", "devices", "poll_responses", "log_lines")
    frames = {n: read_table(spark, location, n) for n in names}
    rows = {n: frames[n].collect() for n in names}
    return frames, rows


LOG_A = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}),(\d{3}) \[([^\]]*)\] (.*)",
                   re.S | re.ASCII)
LOG_B = re.compile(r"\[(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\] (.*)", re.S | re.ASCII)
LOG_C = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}) - (.*)", re.S | re.ASCII)
LOGGER = re.compile(r"([A-Za-z0-9_.\-]+): (.*)", re.S | re.ASCII)


def parse_line(value):
    ts = level = logger = None
    rest = None
    for pattern, has_ms in ((LOG_A, True), (LOG_B, False), (LOG_C, False)):
        m = pattern.fullmatch(value)
        if m:
            parts = list(map(int, m.groups()[:6]))
            ms = int(m.group(7)) if has_ms else 0
            ts = dt.datetime(*parts, ms * 1000)
            level = m.group(8) if has_ms else None
            rest = m.groups()[-1]
            break
    message = value
    if rest is not None:
        lm = LOGGER.fullmatch(rest)
        logger, message = (lm.group(1), lm.group(2)) if lm else (None, rest)
    if "✅" in value or "processed:" in value:
        kind = "success"
    elif "❌" in value or level in ("ERROR", "CRITICAL"):
        kind = "error"
    elif "\U0001f4e8" in value:
        kind = "received"
    else:
        kind = "other"
    device = None
    if "processed: " in value:
        device = value.split("processed: ", 1)[1].split(" ", 1)[0]
    else:
        pm = re.match(r"[^ /]+/([^ /]+) - ", message)
        device = pm.group(1) if pm else None
    return value, ts, level, logger, message, kind, device


def test_parse_logs(spark, medium):
    frames, rows = medium
    got = sorted(map(tuple, monitoring.parse_logs(frames["log_lines"]).collect()), key=repr)
    want = sorted((parse_line(r.value) for r in rows["log_lines"]), key=repr)
    assert got == want


def test_ingest_poll_responses(spark, medium):
    frames, rows = medium
    codes = {d.code: d.device_id for d in rows["devices"]}
    attempts = defaultdict(list)
    for r in rows["poll_responses"]:
        attempts[(r.run_id, r.app_name, r.device_code)].append(r)
    want = set()
    for key, group in attempts.items():
        for r in sorted(group, key=lambda r: (r.attempt, r.response_id)):
            if r.http_status != 200:
                continue
            try:
                doc = strict_json(r.body)
            except Invalid:
                continue
            inner = _embedded(_at(doc, "m2m:cin", "con")) if isinstance(doc, dict) else None
            if inner is None:
                continue
            data = inner.get("data")
            if data is not None and key[2] in codes:
                text = data if isinstance(data, str) else json.dumps(data)
                want.add((r.response_id, r.run_id, codes[key[2]], r.fetched_at, text))
            break
    got = {tuple(r) for r in poll.ingest_poll_responses(frames["poll_responses"],
                                                        frames["devices"]).collect()}
    assert got == want


def test_parse_notifications(spark, medium):
    frames, rows = medium
    want = {}
    for m in rows["messages"]:
        try:
            doc = strict_json(m.body)
        except Invalid:
            continue
        inner = _embedded(_at(doc, "m2m:sgn", "nev", "rep", "m2m:cin", "con"))
        if inner is None:
            continue
        name = inner.get("deviceName")
        name = name if name not in (None, "") else inner.get("device")
        data = inner.get("data")
        want[m.message_id] = (as_text(name) if name not in (None, "") else None,
                              data if isinstance(data, str) and data else None)
    got = {r.message_id: (r.device_code, r.encoded_data) for r in
           ingest.parse_notifications(frames["messages"]).collect()}
    assert got == want


def test_quarantine_report(spark, medium):
    frames, rows = medium
    outcome = {r.message_id: r.outcome for r in ingest.route_messages(
        frames["messages"], frames["allowlist"], frames["devices"]).collect()}
    groups = defaultdict(list)
    for m in rows["messages"]:
        groups[(m.received_at.date(), outcome[m.message_id])].append(m.client_ip)
    want = {k: (len(v), len(set(v))) for k, v in groups.items()}
    got = {(r.day, r.outcome): (r.n, r.clients) for r in ingest.quarantine_report(
        frames["messages"], frames["allowlist"], frames["devices"]).collect()}
    assert got == want


def test_poll_run_summary(spark, medium):
    frames, rows = medium
    stored = {(r.run_id, r.response_id) for r in poll.ingest_poll_responses(
        frames["poll_responses"], frames["devices"]).collect()}
    by_response = {r.response_id: r for r in rows["poll_responses"]}
    pairs = defaultdict(set)
    for r in rows["poll_responses"]:
        pairs[r.run_id].add((r.app_name, r.device_code))
    ok = defaultdict(set)
    for run_id, response_id in stored:
        r = by_response[response_id]
        ok[run_id].add((r.app_name, r.device_code))
    want = {run: (len(ok[run]), len(p)) for run, p in pairs.items()}
    got = {r.run_id: (r.successful, r.total) for r in poll.poll_run_summary(
        frames["poll_responses"], frames["devices"]).collect()}
    assert got == want
