"""Push ingest: envelope parsing, outcomes and event times on hand-built messages."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.operators import ingest
from tests.seed import ALLOWLIST, DEVICES, frame

ARRIVAL = dt.datetime(2025, 8, 15, 12, 0, 0)

# Made-up webhook bodies covering every message shape and reject reason.
CASES = [
    ('{"deviceName":"CZ1","data":"01F402BC006400C8","timestamp":"2025-08-15T10:00:00.000Z"}',
     "accepted"),
    ('{"deviceName":"","device":"MZ1","data":"01f4006400c8"}', "accepted"),
    ('{"m2m:cin":{"con":"{\\"deviceName\\":\\"SZ3\\",\\"data\\":\\"01DC\\"}"}}', "accepted"),
    ('{"m2m:cin":{"con":"broken"},"payload":{"deviceName":"GZ1","data":"00C8"}}', "accepted"),
    ('{"m2m:cin":{"con":"{\\"deviceName\\":\\"CZ2\\"}"},"payload":{"deviceName":"nope","data":"01F4"}}',
     "accepted"),
    ('{"m2m:sgn":{"nev":{"rep":{"m2m:cin":{"con":"{\\"deviceName\\":\\"CZ1\\",\\"data\\":\\"01F4\\"}"}}}}}',
     "accepted"),
    ("{bad", "malformed_json"),
    ('{"deviceName":"CZ1","deviceName":"CZ2","data":"01F4"}', "malformed_json"),
    ("{}", "empty_payload"),
    ("[]", "empty_payload"),
    ("null", "empty_payload"),
    ("0", "empty_payload"),
    ('""', "empty_payload"),
    ('[1]', "unparseable"),
    ('{"deviceName":"CZ1"}', "unparseable"),
    ('{"data":"01F4","payload":{"deviceName":"CZ1"}}', "unparseable"),
    ('{"deviceName":"CZ1","payload":"text"}', "unparseable"),
    ('{"deviceName":"cz1","data":"XYZ"}', "unknown_device"),
    ('{"deviceName":"M2","data":"01F4"}', "unknown_device"),
    ('{"deviceName":" CZ1","data":"01F4"}', "unknown_device"),
    ('{"deviceName":"CZ1","data":"01F"}', "invalid_data"),
    ('{"deviceName":"CZ1","data":"0x1F"}', "invalid_data"),
    ('{"deviceName":"CZ1","data":"01F4\\n"}', "invalid_data"),
    ('{"deviceName":"CZ1","data":1234}', "invalid_data"),
    ('{"deviceName":"Probe_NFT_01","data":"01F4"}', "unregistered_device"),
    ('{"deviceName":"CZ1","data":"' + "01F4" * 16 + '"}', "accepted"),
    ('{"deviceName":"CZ1","data":"' + "01F4" * 16 + '01"}', "too_long"),
]


def messages_frame(spark, bodies, lengths=None, client="10.0.0.1"):
    rows = [(i + 1, ARRIVAL + dt.timedelta(milliseconds=i), client,
             (lengths or {}).get(i, len(b)), b) for i, b in enumerate(bodies)]
    return frame(spark, "messages", rows)


@pytest.fixture(scope="module")
def catalog(spark):
    return frame(spark, "allowlist", ALLOWLIST), frame(spark, "devices", DEVICES)


def test_every_outcome(spark, catalog):
    allowlist, devices = catalog
    msgs = messages_frame(spark, [b for b, _ in CASES])
    got = {r.message_id: r.outcome for r in ingest.route_messages(msgs, allowlist, devices).collect()}
    for i, (body, expected) in enumerate(CASES):
        assert got[i + 1] == expected, body


def test_size_and_rate_limits(spark, catalog):
    allowlist, devices = catalog
    body = '{"deviceName":"CZ1","data":"01F4"}'
    msgs = messages_frame(spark, [body] * 4, lengths={0: 5_242_881, 1: 5_242_880, 2: None})
    got = {r.message_id: r.outcome
           for r in ingest.route_messages(msgs, allowlist, devices, limit=2).collect()}
    # The oversize message uses no quota; messages 2 and 3 fill it.
    assert got == {1: "too_large", 2: "accepted", 3: "accepted", 4: "rate_limited"}


def test_rate_limit_counts_per_client_and_minute(spark):
    rows = [(1, dt.datetime(2025, 1, 1, 10, 0, 59), "a", 10, "{}"),
            (2, dt.datetime(2025, 1, 1, 10, 0, 59), "a", 10, "{}"),
            (3, dt.datetime(2025, 1, 1, 10, 1, 0), "a", 10, "{}"),
            (4, dt.datetime(2025, 1, 1, 10, 0, 1), "b", 10, "{}"),
            (5, dt.datetime(2025, 1, 1, 10, 0, 0), "a", 10, "{}"),
            (6, dt.datetime(2025, 1, 1, 10, 0, 30), "a", 9_000_000, "{}")]
    out = ingest.rate_limit(frame(spark, "messages", rows), limit=2)
    got = {r.message_id: r.admitted for r in out.collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: True, 6: None}


@pytest.mark.parametrize("text, expected", [
    ("2025-08-15T10:00:00.000Z", dt.datetime(2025, 8, 15, 10, 0)),
    ("2025-08-15T10:00:00+07:00", dt.datetime(2025, 8, 15, 3, 0)),
    ("2025-08-15T10:00:00-02:30", dt.datetime(2025, 8, 15, 12, 30)),
    ("2025-08-15T14:30:25.123456", dt.datetime(2025, 8, 15, 14, 30, 25, 123456)),
    ("2025-08-15 10:00:00", dt.datetime(2025, 8, 15, 10, 0)),
    ("20250815T100000", dt.datetime(2025, 8, 15, 10, 0)),
    ("2025-08-15 10:00:00.5", None),
    ("2025-08-15", None),
    ("2025-13-40T10:00:00", None),
    ("2025-02-29T10:00:00", None),
    ("1755252000", None),
    ("T10:00:00", None),
    ("", None),
])
def test_event_times(spark, text, expected):
    body = '{"deviceName":"CZ1","data":"01F4","timestamp":"%s"}' % text
    out = ingest.normalize_timestamps(messages_frame(spark, [body])).collect()[0]
    assert out.ts == (expected or ARRIVAL)
    assert out.ts_defaulted == (expected is None)


def test_envelope_fields(spark):
    bodies = ['{"device":"MZ1","data":"01f4","timestamp":1234}',
              '{"deviceName":"CZ1","payload":{"data":"00C8","timestamp":"2025-01-01 00:00:00"}}',
              '{"deviceName":"CZ1","data":true}']
    rows = {r.message_id: r for r in ingest.parse_envelopes(messages_frame(spark, bodies)).collect()}
    assert (rows[1].device_code, rows[1].encoded_data, rows[1].data_kind, rows[1].ts_text) == \
        ("MZ1", "01f4", "string", None)
    assert (rows[2].encoded_data, rows[2].ts_text) == ("00C8", "2025-01-01 00:00:00")
    assert (rows[3].data_kind, rows[3].encoded_data) == ("other", None)


def test_accepted_plus_rejected_is_input(spark, catalog):
    allowlist, devices = catalog
    msgs = messages_frame(spark, [b for b, _ in CASES])
    routed = ingest.route(msgs, allowlist, devices)
    accepted = ingest.accepted_readings(routed).count()
    rejected = ingest.rejected_messages(routed).count()
    assert accepted + rejected == len(CASES)


# Made-up message fragments combined at random into bodies, valid or not.
NAMES = ["CZ1", "MZ1", "cz1", " CZ1", "Probe_NFT_01", "", "Z"]
DATA = ["01F4", "01f4006400c8", "01F", "0x1F", "ZZZZ", "", "01F4" * 17]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(
    st.builds(lambda n, d: '{"deviceName":"%s","data":"%s"}' % (n, d),
              st.sampled_from(NAMES), st.sampled_from(DATA)),
    st.builds(lambda n, d: '{"payload":{"deviceName":"%s","data":"%s"}}' % (n, d),
              st.sampled_from(NAMES), st.sampled_from(DATA)),
    st.sampled_from(["{", "{}", "null", "[1,2]", '{"data":7}', '"text"'])), min_size=1,
    max_size=20))
def test_every_message_gets_exactly_one_outcome(spark, catalog, bodies):
    allowlist, devices = catalog
    routed = ingest.route(messages_frame(spark, bodies), allowlist, devices, limit=5)
    rows = routed.select("message_id", "outcome").collect()
    assert sorted(r.message_id for r in rows) == list(range(1, len(bodies) + 1))
    assert all(r.outcome in ingest.OUTCOMES for r in rows)
    accepted = ingest.accepted_readings(routed).count()
    assert accepted + ingest.rejected_messages(routed).count() == len(bodies)
