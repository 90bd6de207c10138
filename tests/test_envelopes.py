"""Message bodies and the fields they should give. All bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from sensorlake.operators import ingest, poll
from tests.seed import frame

ARRIVAL = dt.datetime(2026, 1, 5, 12, 0)

# body -> device_code, encoded_data, data_kind, ts_text
ENVELOPES = {
    '{"deviceName":"CZ1","data":"01F4","timestamp":"2026-01-01T00:00:00Z"}': ("CZ1", "01F4", "string", "2026-01-01T00:00:00Z"),
    '{"device":"CZ1","data":"01F4"}': ("CZ1", "01F4", "string", None),
    '{"deviceName":"","device":"CZ2","data":12}': ("CZ2", None, "other", None),
    '{"deviceName":"CZ1"}': ("CZ1", None, "missing", None),
    '{"m2m:cin":{"con":"{\\"deviceName\\":\\"CZ1\\",\\"data\\":\\"0A\\"}"}}': ("CZ1", "0A", "string", None),
    '{"m2m:cin":{"con":"{\\"deviceName\\":\\"CZ1\\",\\"data\\":\\"0A\\"} x"}}': (None, None, "missing", None),
    '{"payload":{"deviceName":"CZ1","data":"0A","timestamp":"t"}}': ("CZ1", "0A", "string", "t"),
    '{"deviceName":"CZ1","payload":"text"}': (None, None, "missing", None),
    '{"deviceName":"A","timestamp":"2026-01-01T00:00:00Z","payload":"x"}': (None, None, "missing", None),
    '{"payload":null,"m2m:sgn":{"nev":{"rep":{"m2m:cin":{"con":"{\\"deviceName\\":\\"CZ1\\",\\"data\\":\\"0A\\"}"}}}}}': (None, None, "missing", None),
    '{"m2m:sgn":{"nev":{"rep":{"m2m:cin":{"con":"{\\"deviceName\\":\\"CZ1\\",\\"data\\":\\"0A\\"}"}}}}}': ("CZ1", "0A", "string", None),
    '{"deviceName":"CZ1","data":"01F4"} trailing': (None, None, "missing", None),
    '{"deviceName":"CZ1","data":"01F4"}{"deviceName":"CZ1","data":"01F4"}': (None, None, "missing", None),
    '{"deviceName":"CZ1","data":"01F4"}, {"a":1}': (None, None, "missing", None),
    '{"deviceName":"CZ1","data":"01F4"}], [1': (None, None, "missing", None),
    "[1, 2]": (None, None, "missing", None),
    "": (None, None, "missing", None),
}


def messages(spark, bodies):
    return frame(spark, "messages", [(n, ARRIVAL, "10.0.0.1", 40, body) for n, body in enumerate(bodies)])


def test_envelope_fields(spark):
    got = {r.message_id: (r.device_code, r.encoded_data, r.data_kind, r.ts_text)
           for r in ingest.parse_envelopes(messages(spark, ENVELOPES)).collect()}
    assert got == dict(enumerate(ENVELOPES.values()))


def test_text_after_json_is_malformed(spark):
    good = '{"deviceName":"CZ1","data":"01F4"}'
    bodies = [good, f" {good} ", f"{good} trailing", good + good, f"{good}, 1", "null", "{}", "not json"]
    routed = ingest.route(messages(spark, bodies), frame(spark, "allowlist", [("app", 1, "CZ1")]),
                          frame(spark, "devices", [(1, 1, "CZ1", None)])).collect()
    assert [r.outcome for r in sorted(routed, key=lambda r: r.message_id)] == [
        "accepted", "accepted", "malformed_json", "malformed_json", "malformed_json", "empty_payload", "empty_payload", "malformed_json"]


def test_a_payload_without_fields_ends_parsing(spark):
    note = '"m2m:sgn":{"nev":{"rep":{"m2m:cin":{"con":"{\\"deviceName\\":\\"CZ1\\",\\"data\\":\\"0A\\"}"}}}}'
    bodies = ['{"deviceName":"CZ1","timestamp":"2026-01-01T00:00:00Z","payload":"x"}', '{"payload":null,%s}' % note, "{%s}" % note]
    routed = ingest.route(messages(spark, bodies), frame(spark, "allowlist", [("app", 1, "CZ1")]), frame(spark, "devices", [(1, 1, "CZ1", None)]))
    assert {r.message_id: r.outcome for r in routed.collect()} == {0: "unparseable", 1: "unparseable", 2: "accepted"}


def test_each_json_text_is_parsed_once(spark):
    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")

    responses = frame(spark, "poll_responses", [(1, 1, "app", "CZ1", 1, 200, ARRIVAL, "{}")])
    devices = frame(spark, "devices", [(1, 1, "CZ1", None)])
    assert 0 < parses(poll.poll_run_summary(responses, devices)) <= 5  # body and content in two forms each, one of them for the filter too
    assert parses(ingest.parse_notifications(messages(spark, ["{}"]))) <= 4
    assert parses(ingest.parse_envelopes(messages(spark, ["{}"]))) <= 6


@pytest.mark.parametrize("value, text", [("480.0", "480.0"), ("12345678901234567890123456789012345678901234", "12345678901234567890123456789012345678901234"),
                                         ('\\"01F4\\"', "01F4"), ("true", "true"), ("null", None)])
def test_polled_values_keep_their_text(spark, value, text):
    body = '{"m2m:cin":{"con":"{\\"data\\":%s}"}}' % value
    responses = frame(spark, "poll_responses", [(1, 1, "app", "CZ1", 1, 200, ARRIVAL, body), (2, 1, "app", "CZ2", 1, 200, ARRIVAL, body + " x")])
    assert [(r.device_code, r.data) for r in poll.first_usable_attempts(responses).collect()] == [("CZ1", text)]


def test_aliases_and_merged_feeds(spark):
    named = messages(spark, ['{"deviceName":"C1","data":"01"}', '{"deviceName":"CZ9","data":"01"}', '{"data":"01"}'])
    aliases = spark.createDataFrame([("C1", "CZ1")], "alias string, device_code string")
    got = sorted(tuple(r) for r in ingest.apply_device_aliases(named, aliases).collect())
    assert got == [(0, "C1", "CZ1"), (1, "CZ9", "CZ9")]
    row = "device_id bigint, ts timestamp_ntz, encoded_data string"
    pushed = spark.createDataFrame([(5, 1, ARRIVAL, "01")], f"message_id bigint, {row}")
    polled = spark.createDataFrame([(6, 1, ARRIVAL, "01")], f"response_id bigint, {row}")
    assert sorted(tuple(r) for r in poll.merge_feeds(pushed, polled).collect()) == [
        ("poll", 6, 1, ARRIVAL, "01"), ("push", 5, 1, ARRIVAL, "01")]
